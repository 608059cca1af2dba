"""Convert track types between uploaded CSV files and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.functions.text import content_lines
from race_lake.sources.lines import split_body_lines

CSV_SUFFIX = ".csv"

# Expected track type values in uploaded files.
TRACK_TYPES = ("street", "permanent", "hybrid")

# A bundled file is stored as a single column value; this limit keeps it to about 3 MB.
_LINES_PER_FILE = 100_000


def read_csv_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per uploaded CSV file with its non-blank ``lines``, header first."""
    return files_df.filter(F.col("file_name").endswith(CSV_SUFFIX)).select(
        "file_name", "landed_at", content_lines(F.col("body")).alias("lines")
    )


def parse_track_types(files_df: DataFrame) -> DataFrame:
    """Parse each data line of the CSV files into a row. Supports streaming DataFrames."""
    return parse_track_type_lines(
        split_body_lines(files_df.filter(F.col("file_name").endswith(CSV_SUFFIX)))
    )


def parse_track_type_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into rows, skipping the first line of each file.

    The header is dropped regardless of its content, and fields are mapped by position. Empty values
    become null and all others are kept as is; validation is left to the data quality checks.
    """
    fields = F.from_csv("line", schemas.TRACK_TYPE_LINE.simpleString(), {"escape": '"'})
    return (
        lines_df.filter(~F.col("is_first"))
        .withColumn("fields", fields)
        .select(
            "file_name",
            *(
                F.nullif(F.col("fields")[name], F.lit("")).alias(name)
                for name in schemas.TRACK_TYPE_LINE.names
            ),
            F.col("landed_at").alias("load_date_time"),
        )
    )


def track_type_files(track_types_df: DataFrame) -> DataFrame:
    """Serialize all track type rows as CSV files for a bundle, using their load time as ``landed_at``.

    Each file contains one distinct row and its duplicates. Empty strings are read back as null.
    """
    columns = schemas.TRACK_TYPE_LINE.names
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    line = F.concat(F.to_csv(F.struct(*columns), csv_options), F.lit("\n"))
    counts_df = track_types_df.groupBy(
        line.alias("line"), F.col("load_date_time").alias("landed_at")
    ).count()
    chunks_df = counts_df.withColumn(
        "skipped",
        F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(_LINES_PER_FILE))),
    )
    file_stem = F.concat_ws(
        "-", F.lit("history"), F.unix_micros("landed_at"), F.md5("line"), "skipped"
    )
    line_count = F.least(
        F.col("count") - F.col("skipped"), F.lit(_LINES_PER_FILE)
    ).cast("int")
    body = F.concat(F.lit(",".join(columns) + "\n"), F.repeat("line", line_count))
    return chunks_df.select(
        F.concat(file_stem, F.lit(CSV_SUFFIX)).alias("file_name"),
        "landed_at",
        body.alias("body"),
    )
