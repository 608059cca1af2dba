"""Ingestion that quarantines invalid files so they neither fail a run nor add empty rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.functions.conditions import first_match
from race_lake.functions.documents import with_parsed_json
from race_lake.functions.text import has_content, split_lines
from race_lake.operators.conform import enforce_schema
from race_lake.session import run_concurrently
from race_lake.sources.folders import WatchedFolder
from race_lake.sources.ingest import deduplicate_landed_files
from race_lake.sources.payloads import DEFAULT_BASE_URL, JSON_SUFFIX, to_raw_rows
from race_lake.storage.warehouse import Update, Warehouse
from race_lake.streaming.flows import merge_stream

VERDICT_TABLE = "file_verdicts"
QUARANTINE_TABLE = "quarantined_files"
ACCEPTED_TABLE = "accepted_raw_race"

QUARANTINED_STATUSES = ("empty", "not_json", "multi_line", "no_race")
ACCEPTED_STATUSES = ("no_results", "ok")


class BadFileError(ValueError):
    """Raised in strict mode for a file that would otherwise be quarantined."""


def classify_files(landed_df: DataFrame) -> DataFrame:
    """Add each landed file's validation ``status``, size, parsed ``document`` and the document's ``line_index``."""
    is_json_file = F.col("file_name").endswith(JSON_SUFFIX)
    parsed_df = with_parsed_json(
        landed_df, F.when(is_json_file, F.col("body")), schemas.PAYLOAD
    )
    file_stats_df = parsed_df.withColumn(
        "filled", F.transform(split_lines(F.col("body")), has_content)
    ).withColumns(
        {
            "line_count": F.array_size(F.array_remove("filled", False)).cast("long"),
            "line_index": F.array_position("filled", True) - 1,
            "byte_count": F.octet_length("body").cast("long"),
        }
    )
    status = first_match(
        {
            "ignored": ~is_json_file,
            "empty": F.col("line_count") == 0,
            "not_json": F.col("document").isNull(),
            "multi_line": F.col("line_count") > 1,
            "no_race": F.col("document.races.raceId").isNull(),
            "ok": F.array_size("document.races.results") > 0,
        },
        otherwise="no_results",
    )
    classified_df = file_stats_df.withColumn("status", status).drop("filled")
    return classified_df.withColumn(
        "quarantined", F.col("status").isin(*QUARANTINED_STATUSES)
    )


def ingest_with_quarantine(
    warehouse: Warehouse,
    landing: WatchedFolder,
    strict: bool = False,
    base_url: str = DEFAULT_BASE_URL,
) -> None:
    """Validate each new file once, and append it to the accepted table or, unchanged, to the quarantine table.

    In ``strict`` mode, an invalid file raises ``BadFileError`` instead, and nothing in its micro-batch is written.
    """

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        landed_df = landing.files_of(warehouse.spark, batch_df)
        if landing.bundled:
            landed_df = deduplicate_landed_files(
                landed_df,
                (
                    update.read(VERDICT_TABLE)
                    if VERDICT_TABLE in update
                    else landed_df.limit(0)
                ),
            )
        classified_df = (
            classify_files(landed_df)
            .withColumn("body", F.when(F.col("quarantined"), F.col("body")))
            .persist()
        )
        try:
            quarantined_df = classified_df.filter("quarantined").select(
                "file_name", "landed_at", "status", "body"
            )
            if strict and (
                bad_file := quarantined_df.select("file_name", "status")
                .orderBy("file_name")
                .first()
            ):
                raise BadFileError(f"{bad_file.file_name}: {bad_file.status}")
            accepted_df = to_raw_rows(
                classified_df.filter(F.col("status").isin(*ACCEPTED_STATUSES)), base_url
            )
            tables = {
                VERDICT_TABLE: classified_df.select(
                    "file_name", "status", "quarantined", "line_count", "byte_count"
                ),
                QUARANTINE_TABLE: quarantined_df,
                ACCEPTED_TABLE: enforce_schema(accepted_df, schemas.RAW_RACE),
            }
            run_concurrently(
                warehouse.spark,
                [partial(update.append, name, df) for name, df in tables.items()],
            )
        finally:
            classified_df.unpersist()

    merge_stream(
        warehouse, VERDICT_TABLE, landing.arrivals(warehouse.spark), process_batch
    )
