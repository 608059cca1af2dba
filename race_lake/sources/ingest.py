"""Ingest files from a watched folder into a streaming table exactly once, without shuffling their content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.operators.conform import enforce_schema
from race_lake.operators.latest import first_per_key
from race_lake.session import run_concurrently
from race_lake.sources.folders import WatchedFolder, collect_arrival_paths
from race_lake.sources.lines import split_body_lines, read_loose_file_lines
from race_lake.sources.tables import ensure_parallelism
from race_lake.storage import files
from race_lake.storage.parquet import write_parquet
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import Snapshot
from race_lake.streaming.flows import for_each_batch


def deduplicate_landed_files(files_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Drop files already in ``loaded_df`` and deduplicate the rest by ``file_name``, keeping the earliest.

    Duplicates are detected from file names alone. If there are none, the files pass through unshuffled.
    Otherwise only files with duplicate names are shuffled, provided those names fit in a broadcast.
    """
    existing_df = loaded_df.join(files_df, "file_name", "left_semi")
    names_df = files_df.select("file_name", F.lit(True).alias("new")).union(
        existing_df.select("file_name", F.lit(False))
    )
    counts_df = names_df.groupBy("file_name").agg(
        F.count_if("new").alias("new"), F.count("*").alias("all")
    )
    duplicates_df = counts_df.filter((F.col("new") > 0) & (F.col("all") > 1))
    if duplicates_df.isEmpty():
        return ensure_parallelism(files_df)
    duplicates_df = materialize(duplicates_df)
    candidates_df = files_df.join(
        duplicates_df.filter(F.col("new") == F.col("all")), "file_name", "left_semi"
    )
    return files_df.join(duplicates_df, "file_name", "left_anti").union(
        first_per_key(candidates_df, ["file_name"], files_df.columns)
    )


def ingest_files(
    snapshot: Snapshot,
    name: str,
    folder: WatchedFolder,
    suffix: str,
    parse: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``parse`` to the lines of new files ending in ``suffix`` and append the result to the table.

    Each micro-batch is staged, committed by a marker that records the staging path, and then moved into
    the table. A batch replayed after a crash finds its marker and only completes the move. The stream's
    checkpoint tracks loose files; the names of bundled files are stored next to the checkpoint.
    """
    spark = snapshot.spark
    state_dir = snapshot.progress(name)
    targets = {"rows": snapshot.locations(name)[0]} | (
        {"names": f"{state_dir}/names"} if folder.bundled else {}
    )
    for target in targets.values():
        files.create_folder(spark, target)

    def stage_batch(arrivals_df: DataFrame, staging_path: str) -> None:
        def write_rows(lines_df: DataFrame) -> None:
            write_parquet(
                enforce_schema(parse(lines_df), snapshot.tables[name].schema),
                f"{staging_path}/rows",
            )

        if not folder.bundled:
            write_rows(read_loose_file_lines(spark, collect_arrival_paths(arrivals_df)))
            return
        files_df = folder.files_of(spark, arrivals_df).filter(
            F.col("file_name").endswith(suffix)
        )
        loaded_df = spark.read.schema("file_name string").parquet(targets["names"])
        run_concurrently(
            spark,
            [
                lambda: write_rows(
                    split_body_lines(deduplicate_landed_files(files_df, loaded_df))
                ),
                lambda: write_parquet(
                    files_df.select("file_name"), f"{staging_path}/names"
                ),
            ],
        )

    def process_batch(arrivals_df: DataFrame, batch_id: int) -> None:
        commit_marker = f"{state_dir}/drafted/{batch_id}"
        if not files.exists(spark, commit_marker):
            staging_subdir = files.unique_name("drafts/")
            stage_batch(arrivals_df, f"{state_dir}/{staging_subdir}")
            files.write_text_atomic(spark, commit_marker, staging_subdir)
        for subdir, target in targets.items():
            files.move_parts(
                spark,
                f"{state_dir}/{files.read_text(spark, commit_marker)}/{subdir}",
                target,
            )

    for_each_batch(
        name, folder.arrivals(spark, suffix).writeStream, process_batch, state_dir
    )
