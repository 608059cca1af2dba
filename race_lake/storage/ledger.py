"""Track each table's processed input files so that a merge reads only new ones.

The ledger is published together with the table's data. Replacing a table resets its ledger.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame

from race_lake.storage import files
from race_lake.storage.warehouse import Snapshot, Update


def filter_unprocessed_files(
    snapshot: Snapshot, name: str, source_df: DataFrame
) -> DataFrame | None:
    """Restrict a Parquet scan to files not yet processed for the table, or return None if none remain."""
    input_files = set(source_df.inputFiles())
    unprocessed_files = input_files - _get_processed_files(snapshot, name)
    if unprocessed_files == input_files:
        return source_df
    paths = [files.escape_glob(unquote(path)) for path in sorted(unprocessed_files)]
    return (
        snapshot.spark.read.schema(source_df.schema).parquet(*paths) if paths else None
    )


def mark_files_processed(update: Update, name: str, paths: Iterable[str]) -> None:
    """Add input files to the table's ledger of processed files."""
    processed_files = _get_processed_files(update, name)
    if (all_paths := processed_files.union(paths)) != processed_files:
        ledger = files.unique_name("_ledgers/")
        files.write_text_atomic(
            update.spark, f"{update.home(name)}/{ledger}", "\n".join(sorted(all_paths))
        )
        update.tables[name] = replace(update.tables[name], ledger=ledger)


def _get_processed_files(snapshot: Snapshot, name: str) -> set[str]:
    if name not in snapshot or (ledger := snapshot.tables[name].ledger) is None:
        return set()
    return set(
        files.read_text(snapshot.spark, f"{snapshot.home(name)}/{ledger}").split("\n")
    )
