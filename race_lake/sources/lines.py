"""Read the lines of landed files, skipping blank ones (empty or only spaces and tabs).

Each line carries its file's ``file_name`` and ``landed_at``, a zero-based ``line_index`` that counts
blank lines too, and an ``is_first`` flag for the first non-blank line. Lines end in LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.functions.text import has_content, split_lines
from race_lake.session import clone_session
from race_lake.sources.folders import loose_file_columns
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import create_empty_df

# Each split has about 200 bytes of metadata. This limit covers 64 TB at the default split size.
_MAX_BROADCAST_SPLITS = 500_000


def split_body_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into one row per non-blank line. Supports streaming DataFrames."""
    first_index = F.array_position(F.transform("lines", has_content), True) - 1
    return (
        files_df.select(
            "file_name", "landed_at", split_lines(F.col("body")).alias("lines")
        )
        .withColumn("first", first_index)
        .select(
            "file_name",
            "landed_at",
            "first",
            F.posexplode_outer("lines").alias("index", "line"),
        )
        .filter(has_content(F.col("line")))
        .withColumns(
            {
                "line_index": F.col("index").cast("long"),
                "is_first": F.col("index") == F.col("first"),
            }
        )
        .select(*schemas.FILE_LINES.names)
    )


def read_loose_file_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the non-blank lines of loose files of any size by input split, without shuffling them.

    The first pass counts the lines in each split; the second uses the resulting offsets to number them.
    """
    if not paths:
        return create_empty_df(spark, schemas.FILE_LINES)
    # Both passes must use the same input splits, which otherwise depend on the cores available at the time.
    spark = clone_session(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    lines_df = spark.read.text(paths, lineSep="\n").select(
        *loose_file_columns(),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
        ).alias("line"),
    )
    is_non_blank = has_content(F.col("line"))
    file_window = Window.partitionBy("path")
    splits_df = materialize(
        lines_df.groupBy("path", "split")
        .agg(
            F.count("*").alias("rows"),
            F.min("row").alias("start"),
            F.min(F.when(is_non_blank, lines_df.row)).alias("filled"),
        )
        .withColumn(
            "shift",
            F.sum("rows").over(file_window.orderBy("split"))
            - F.col("rows")
            - F.col("start"),
        )
        .select(
            "path",
            "split",
            "shift",
            F.min(F.col("filled") + F.col("shift")).over(file_window).alias("first"),
        )
    )
    line_index = F.col("row") + F.col("shift")
    return (
        lines_df.join(
            (
                F.broadcast(splits_df)
                if splits_df.count() <= _MAX_BROADCAST_SPLITS
                else splits_df
            ),
            ["path", "split"],
        )
        .filter(is_non_blank)
        .withColumns(
            {"line_index": line_index, "is_first": line_index == F.col("first")}
        )
        .select(*schemas.FILE_LINES.names)
    )
