"""Fetch a race into the landing folder from the live feed or from archived responses."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from race_lake.sources.folders import WatchedFolder, epoch_ms
from race_lake.sources.payloads import (
    JSON_SUFFIX,
    RACE_URL_TEMPLATE,
    parse_race_file_name,
)


class Feed(Protocol):
    """Interface for sources that write race files to a landing folder."""

    def land(
        self, spark: SparkSession, season: str, race_round: str, folder: WatchedFolder
    ) -> None:
        """Write the race's files to the folder, never reusing a file name for different content."""


@dataclass(frozen=True)
class LiveFeed:
    """Client for the results API. A failed request raises without writing any files."""

    base_url: str
    timeout_seconds: float = 30

    def land(
        self, spark: SparkSession, season: str, race_round: str, folder: WatchedFolder
    ) -> None:
        """Fetch the race and write the raw response as ``SEASON_ROUND_EPOCHMS.json``."""
        season = quote(season, safe="")
        race_round = quote(race_round, safe="")
        with urlopen(
            RACE_URL_TEMPLATE % (self.base_url, season, race_round),
            timeout=self.timeout_seconds,
        ) as response:
            body = response.read().decode()
        folder.add_file(spark, f"{season}_{race_round}_{epoch_ms()}{JSON_SUFFIX}", body)


@dataclass(frozen=True)
class ArchivedFeed:
    """Feed that replays archived results API responses from a table of files."""

    answers: DataFrame

    def newest_race(self) -> tuple[str, str] | None:
        """Return the season and round of the latest response with a parseable file name, if any."""
        season, race_round = parse_race_file_name(F.col("file_name"))
        races_df = self.answers.filter(season.isNotNull())
        latest = (
            races_df.orderBy(F.desc("landed_at"), F.desc("file_name"))
            .select(season, race_round)
            .first()
        )
        return None if latest is None else (latest[0], latest[1])

    def land(
        self, spark: SparkSession, season: str, race_round: str, folder: WatchedFolder
    ) -> None:
        """Write every response whose file name matches the season and round to the folder."""
        file_season, file_round = parse_race_file_name(F.col("file_name"))
        folder.add_bundle(
            self.answers.filter((file_season == season) & (file_round == race_round))
        )
