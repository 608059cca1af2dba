"""Run configuration and request validation rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from race_lake.plans.datasets import DATASETS
from race_lake.sources.folders import WatchedFolder
from race_lake.sources.payloads import DEFAULT_BASE_URL

SETTING_PREFIX = "spark.race_lake."
MODES = ("run", "validate")

# Validation error codes and messages, in the order the rules are checked.
PROBLEMS = {
    "missing_parameter": "season and round are both required",
    "bad_mode": "the mode must be run or validate",
    "two_refreshes": "ask for a full refresh of one dataset or of all, not both",
    "refresh_needs_run": "a full refresh is not possible in validate mode",
    "unknown_dataset": f"the dataset to refresh must be one of {', '.join(DATASETS)}",
}


class MissingSetting(ValueError):
    """A required folder setting is not configured."""


class InvalidRequest(ValueError):
    """A run request failed validation before anything was written. ``problem`` is a key of ``PROBLEMS``."""

    def __init__(self, problem: str):
        super().__init__(PROBLEMS[problem])
        self.problem = problem


@dataclass(frozen=True)
class RunConfig:
    """Folders and options for a pipeline run.

    ``history_dir`` is a data folder whose ``raw_race`` and ``circuit_track_type`` were loaded before
    the warehouse existed. They are registered in place and preserved by a full refresh.

    A ``strict`` run fails on any line that is not a JSON object. With ``audit``, new derived tables are
    only published if they pass the ``quality.release`` checks.
    """

    warehouse_dir: str
    landing: WatchedFolder
    track_types: WatchedFolder
    history_dir: str | None = None
    database: str | None = None
    base_url: str = DEFAULT_BASE_URL
    mode: str = "run"
    season: str | None = None
    race_round: str | None = None
    full_refresh: str | None = None
    full_refresh_all: bool = False
    strict: bool = False
    audit: bool = False

    @classmethod
    def from_session(cls, spark: SparkSession) -> RunConfig:
        """The configuration in the session's ``spark.race_lake.*`` settings."""

        def get_optional(name: str, default: str | None = None) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, default)

        def get_required(name: str) -> str:
            if value := get_optional(name):
                return value
            raise MissingSetting(f"the setting {SETTING_PREFIX}{name} is required")

        def get_bool(name: str) -> bool:
            return str(get_optional(name)).lower() == "true"

        return cls(
            warehouse_dir=get_required("warehouse"),
            landing=WatchedFolder(get_required("landing"), get_bool("bundled")),
            track_types=WatchedFolder(get_required("track_types"), get_bool("bundled")),
            history_dir=get_optional("history"),
            database=get_optional("database", "race_lake"),
            base_url=get_optional("base_url", DEFAULT_BASE_URL),
            mode=get_optional("mode", "run"),
            season=get_optional("season"),
            race_round=get_optional("round"),
            full_refresh=get_optional("full_refresh"),
            full_refresh_all=get_bool("full_refresh_all"),
            strict=get_bool("strict"),
            audit=get_bool("audit"),
        )

    def check(self, needs_race: bool = False) -> None:
        """Raise ``InvalidRequest`` for the first validation rule that fails."""
        has_refresh_target = self.full_refresh is not None
        violations = {
            "missing_parameter": needs_race and not (self.season and self.race_round),
            "bad_mode": self.mode not in MODES,
            "two_refreshes": has_refresh_target and self.full_refresh_all,
            "refresh_needs_run": self.mode == "validate"
            and (has_refresh_target or self.full_refresh_all),
            "unknown_dataset": has_refresh_target and self.full_refresh not in DATASETS,
        }
        for problem in PROBLEMS:
            if violations[problem]:
                raise InvalidRequest(problem)
