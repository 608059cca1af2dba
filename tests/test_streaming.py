"""Tests that streaming jobs match batch results regardless of batching, arrival order and restarts."""

import random
from pathlib import Path

import pytest
from race_lake.sources.tables import stream_table
from race_lake.storage.warehouse import Warehouse
from race_lake.streaming.flows import merge_stream
from tests.builders import append_rows, document, result, write_tables
from tests.compare import to_sorted_tuples


def delete_last_checkpoint_commit(warehouse_dir):
    """Simulate a crash after a batch was written but before Spark committed it to the checkpoint."""
    commit_dirs = list(Path(warehouse_dir).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends payloads to the source data and runs a job, reusing one warehouse."""
    data_dir = write_tables(tmp_path / "data")

    def append_and_run(job, *payloads):
        append_rows(data_dir, "raw_race", payloads)
        return job(spark, data_dir, str(tmp_path / "warehouse"))

    return append_and_run


def test_failed_batch_commits_nothing_and_is_applied_on_retry(
    spark, messy, messy_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    payload_stream = stream_table(spark, messy_dir, "raw_race").select("payload_id")

    def append_batch(batch_df, update):
        update.append("copy", batch_df)

    def append_batch_and_fail(batch_df, update):
        append_batch(batch_df, update)
        raise TimeoutError

    with pytest.raises(TimeoutError):
        merge_stream(warehouse, "copy", payload_stream, append_batch_and_fail)
    assert "copy" not in warehouse.snapshot()
    merge_stream(warehouse, "copy", payload_stream, append_batch)
    assert warehouse.read("copy").count() == len(messy["raw_race"])
