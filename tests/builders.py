"""Test data builders for results, payloads, landed files and input directories."""

import json
import os
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from race_lake import schemas
from race_lake.sources.tables import INPUT_SCHEMAS

FEED_URL = "https://feed.example/api"


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def result(driver_id, team_id="red", position="1", points=0, **fields):
    entry = {
        "driver": {"driverId": driver_id, "name": f"name of {driver_id}"},
        "team": {"teamId": team_id, "teamName": f"name of {team_id}"},
        "position": position,
        "points": points,
    }
    return entry | fields


def document(
    race_id, results, day="2024-05-05", season=2024, race_round="1", circuit_id="ring"
):
    race = {
        "raceId": race_id,
        "date": day,
        "round": race_round,
        "circuit": [{"circuitId": circuit_id}],
        "results": results,
    }
    return {
        "season": season,
        "url": f"{FEED_URL}/{season}/{race_round}/race",
        "races": race,
    }


def raw_row(payload_id, loaded_at, payload, season="2024", race_round="1"):
    """Build a historical raw table row from a payload document."""
    return {schemas.PAYLOAD_COLUMNS[key]: value for key, value in payload.items()} | {
        "payload_id": payload_id,
        "source_url": f"{FEED_URL}/{season}/{race_round}/race",
        "season_requested": season,
        "round_requested": race_round,
        "load_date_time": (
            parse_utc_timestamp(loaded_at) if isinstance(loaded_at, str) else loaded_at
        ),
    }


def landed_file(name, landed_at, content):
    return {
        "file_name": name,
        "landed_at": (
            parse_utc_timestamp(landed_at) if isinstance(landed_at, str) else landed_at
        ),
        "body": content if isinstance(content, str) else json.dumps(content),
    }


def write_landed_files(folder, *files):
    """Write landed files to disk, setting each file's modification time to its landing time."""
    Path(folder).mkdir(exist_ok=True)
    for file in files:
        path = Path(folder, file["file_name"])
        path.write_bytes(file["body"].encode())
        os.utime(path, (file["landed_at"].timestamp(),) * 2)


def append_rows(folder, table_name, rows):
    """Append one Parquet file to an input table, in the format of the historical data."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    if table_name in ("raw_race", "circuit_track_type"):
        schema = schema.remove(schema.get_field_index("file_name"))
    arrow_table = pa.Table.from_pylist(list(rows), schema)
    arrow_table = arrow_table.rename_columns(
        [name.lower() for name in arrow_table.column_names]
    )
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


@contextmanager
def unreadable(uris):
    """Corrupt the given files for the duration of the block, so that any job that reads one fails."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(uri).path)) for uri in uris)
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def frame(spark, rows, ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def create_df(spark, rows, schema):
    """Create a DataFrame from dictionaries, treating missing keys as null."""
    nullable_schema = StructType.fromDDL(schema.simpleString())
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(nullable_schema)), nullable_schema
    )
