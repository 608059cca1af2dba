"""Convert race payloads between landed JSON files and raw rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from race_lake import schemas
from race_lake.functions.documents import with_parsed_json
from race_lake.operators.packed_sort import sort_packed
from race_lake.sources.folders import WatchedFolder
from race_lake.sources.lines import split_body_lines

JSON_SUFFIX = ".json"
DEFAULT_BASE_URL = "https://feed.example/api"
RACE_URL_TEMPLATE = "%s/%s/%s/race"
_RACE_FILE_NAME_PATTERN = r"^(\d+)_(\d+)_\d+\.json\z"

# Spark pads part file numbers to five digits, so additional files would not sort correctly by name.
_MAX_DELIVERY_FILES = 100_000
# Each task sorts its file's documents in memory, at about 10 KB per document.
_MIN_ROWS_PER_FILE = 500
_MOST_FILE_ROWS = 20_000


def race_url(base_url: str, season: Column, race_round: Column) -> Column:
    """Build the feed URL for a race."""
    return F.format_string(RACE_URL_TEMPLATE, F.lit(base_url), season, race_round)


def parse_race_file_name(file_name: Column) -> tuple[Column, Column]:
    """Extract the season and round from a name like ``2024_7_1720000000000.json``; null if it does not match."""
    season, race_round = (
        F.nullif(F.regexp_extract(file_name, _RACE_FILE_NAME_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return season, race_round


def extract_payload_lines(files_df: DataFrame) -> DataFrame:
    """Return every non-blank ``line`` of the JSON files with its zero-based ``line_index``."""
    return split_body_lines(files_df.filter(F.col("file_name").endswith(JSON_SUFFIX)))


def parse_payloads(
    files_df: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
    strict: bool = False,
    declared: StructType = schemas.PAYLOAD,
) -> DataFrame:
    """Parse each non-blank line of the JSON files into a raw row. Supports streaming DataFrames."""
    return parse_payload_lines(
        extract_payload_lines(files_df), base_url, strict, declared
    )


def parse_payload_lines(
    lines_df: DataFrame,
    base_url: str,
    strict: bool,
    declared: StructType = schemas.PAYLOAD,
) -> DataFrame:
    """Parse each line into a raw row.

    A line that is not a JSON object produces a row with null payload columns, so that malformed
    responses stay visible. With ``strict``, it fails the job instead.
    """
    documents_df = with_parsed_json(lines_df, F.col("line"), declared)
    if strict:
        error_message = F.format_string(
            "line %d of %s is not a JSON object", F.col("line_index") + 1, "file_name"
        )
        documents_df = documents_df.withColumn(
            "document", F.coalesce("document", F.raise_error(error_message))
        )
    return to_raw_rows(documents_df, base_url)


def to_raw_rows(documents_df: DataFrame, base_url: str) -> DataFrame:
    """Convert each parsed ``document``, with its ``file_name``, ``landed_at`` and ``line_index``, to a raw row.

    Lineage columns are derived from the file rather than the ingestion run: the load time is the landing
    time, and the season and round come from the file name, falling back to the document. Reloading a
    file at any later time therefore produces identical rows.
    """
    file_season, file_round = parse_race_file_name(F.col("file_name"))
    season = F.coalesce(file_season, F.col("document.season").cast("string"), F.lit(""))
    race_round = F.coalesce(file_round, "document.races.round", F.lit(""))
    return documents_df.select(
        *(
            F.col("document")[key].alias(column)
            for key, column in schemas.PAYLOAD_COLUMNS.items()
        ),
        race_url(base_url, season, race_round).alias("source_url"),
        season.alias("season_requested"),
        race_round.alias("round_requested"),
        F.col("landed_at").alias("load_date_time"),
        "file_name",
        (_first_payload_id() + F.col("line_index")).alias("payload_id"),
    )


def line_number() -> Column:
    """Return the one-based line number of an ingested raw row in its source file."""
    return F.col("payload_id") - _first_payload_id() + 1


def land_payloads(payloads_df: DataFrame, folder: WatchedFolder) -> None:
    """Write raw rows as a new delivery of JSON Lines files in the feed's schema.

    Documents are written oldest first, one file per task, so that file names and line numbers
    preserve the order of corrections after the lineage columns are dropped.
    """
    row_count = payloads_df.count()
    parallelism = min(
        payloads_df.sparkSession.sparkContext.defaultParallelism,
        row_count // _MIN_ROWS_PER_FILE,
    )
    num_files = min(
        max(parallelism, row_count // _MOST_FILE_ROWS + 1), _MAX_DELIVERY_FILES
    )
    sort_keys = schemas.ARRIVAL.names
    documents_df = sort_packed(
        payloads_df.select(*_feed_columns(), *sort_keys), sort_keys, num_files
    ).drop(*sort_keys)
    writer = documents_df.write.option("maxRecordsPerFile", 0)
    writer.json(folder.new_delivery(), ignoreNullFields=False, compression="none")


def to_payload_files(payloads_df: DataFrame) -> DataFrame:
    """Serialize each raw row as a JSON file for a bundle, using its load time as ``landed_at``.

    The generated names sort by original file name and payload ID, and before the feed's file names.
    """
    unsigned_id = F.lpad(
        (F.col("payload_id").cast("decimal(20)") + Decimal(1 << 63)).cast("string"),
        20,
        "0",
    )
    name = F.format_string(
        f"0-history-%s %s{JSON_SUFFIX}", F.coalesce("file_name", F.lit("")), unsigned_id
    )
    body = F.to_json(F.struct(*_feed_columns()), {"ignoreNullFields": "false"})
    return payloads_df.select(
        name.alias("file_name"),
        F.col("load_date_time").alias("landed_at"),
        body.alias("body"),
    )


def read_documents(spark: SparkSession, folder: WatchedFolder) -> DataFrame:
    """Read a folder's loose JSON files with the feed's schema, adding a ``file_name`` column."""
    reader = spark.read.schema(schemas.PAYLOAD).options(
        pathGlobFilter=f"*{JSON_SUFFIX}", recursiveFileLookup=True
    )
    return reader.json(folder.path).select("_metadata.file_name", "*")


def _feed_columns() -> list[Column]:
    return [F.col(column).alias(key) for key, column in schemas.PAYLOAD_COLUMNS.items()]


def _first_payload_id() -> Column:
    """Hash the file name into a base ID, so that payload IDs need no coordination and are stable across replays."""
    return F.shiftrightunsigned(F.xxhash64("file_name"), 2)
