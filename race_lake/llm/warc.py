"""Write pages to WARC archives with payload deduplication, and read archives into a DataFrame."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from race_lake.llm.shared_files import (
    BYTES_PER_TASK,
    create_task_file,
    open_file,
    read_manifest,
    repartition_by_bytes,
    write_with_manifest,
)
from race_lake.llm.warc_records import (
    Record,
    compress_record,
    read_records,
    format_sha1_digest,
)
from race_lake.operators.joins import lookup
from race_lake.storage import files
from race_lake.storage.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 1000
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to_page": pa.int64(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = BYTES_PER_TASK,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id is written as a
    response and the rest as revisits with no payload. Null ids sort last, and rows tied for the lowest
    id are all responses. Null html becomes an empty payload, and payloads are never truncated.
    The header for a null id or URL is omitted; spaces and control characters in URLs are percent-encoded.
    Empty input produces an empty manifest. Records are dated ``captured_at``, which defaults to now.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _deduplicate_payloads(pages, min_revisit_bytes)

    def write_files(target_dir: str) -> DataFrame:
        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            members = (
                _build_gzip_member(row, date)
                for batch in batches
                for row in batch.to_pylist()
            )
            for first_member in members:
                file_name, file = create_task_file(target_dir, ".warc.gz")
                file_bytes = record_count = 0
                with file:
                    for member in chain([first_member], members):
                        file_bytes, record_count = (
                            file_bytes + file.write(member),
                            record_count + 1,
                        )
                        if file_bytes >= max_file_bytes:
                            break
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "bytes": [file_bytes],
                        "records": [record_count],
                    }
                )

        return records.mapInArrow(
            write_partition, "file string, bytes long, records long"
        )

    write_with_manifest(pages.sparkSession, output_dir, write_files)


def read_archives(
    spark: SparkSession, archive_dir: str, strict: bool = True
) -> DataFrame:
    """Read one row per record from the files in the manifest, or from all ``.warc.gz`` files if there is none.

    Each file is read sequentially by one task, and all lengths and digests are verified. Corrupt records
    fail the read in ``strict`` mode; otherwise they produce a row with ``problem`` set. A revisit has a
    null ``payload`` and reports the length and digest of the referenced payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(path), _BATCH_BYTES) as file:
                for record in read_records(file):
                    if record.problem and strict:
                        raise ValueError(
                            f"{record.problem} at byte {record.offset} of {path}"
                        )
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.payload or b"") + _ROW_OVERHEAD_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    if files.exists(spark, f"{archive_dir}/manifest"):
        files_df = read_manifest(spark, archive_dir)
    else:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        files_df = reader.load(archive_dir).select(
            "path", F.col("length").alias("bytes")
        )
    return repartition_by_bytes(files_df, "path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return response rows with their ``payload`` and revisit rows with a reference to their ``original``.

    Duplicates are detected by digest and length alone. The payloads themselves are only anti-joined
    against the revisits. That join key includes the page id, so a very common payload causes no skew.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_key = F.struct(
        F.unhex(F.sha1(payload)).alias("digest"), F.length(payload).alias("bytes")
    )
    page_key = F.struct(
        F.col("page_id").isNull().alias("unnamed"),
        F.col("page_id").cast("long").alias("id"),
    )
    keyed_df = pages.select(
        page_key.alias("page"),
        content_key.alias("content"),
        "url",
        payload.alias("payload"),
    )

    digests = materialize(
        keyed_df.drop("payload").where(F.col("content.bytes") >= min_revisit_bytes)
    )
    original = F.min(F.struct("page", "url")).alias("original")
    groups = digests.groupBy("content").agg(original, F.count("*").alias("rows"))
    duplicates = lookup(
        digests, groups.where(F.col("rows") > 1).drop("rows"), "content", "inner"
    )
    revisits = materialize(duplicates.where(F.col("page") != F.col("original.page")))
    responses = keyed_df.join(
        revisits.select("page", "content"), ["page", "content"], "left_anti"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _build_gzip_member(row: dict, date: str) -> bytes:
    content = row["content"]
    original = row["original"]
    digest = format_sha1_digest(content["digest"])

    def format_target_uri(record: dict) -> str | None:
        return record["url"] and _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), record["url"]
        )

    def build_response_id(record: dict) -> str:
        """Derive a deterministic id from the page, so revisits written by other tasks can reference it."""
        return f"<{uuid5(NAMESPACE_URL, repr((record['page']['id'], record['url'], date, digest))).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid4().urn}>" if original else build_response_id(row),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(row),
        "WARC-Payload-Digest": digest,
        "Page-ID": row["page"]["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_response_id(original),
            "WARC-Refers-To-Target-URI": format_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page"]["id"],
        }
    return compress_record(
        headers,
        _HTTP_HEADER_TEMPLATE.format(content["bytes"]).encode()
        + (row["payload"] or b""),
    )


def _record_to_row(path: str, record: Record) -> dict:
    def parse_int64(text: str | None) -> int | None:
        return (
            int(text)
            if re.fullmatch("-?[0-9]{1,19}", text or "")
            and -(1 << 63) <= int(text) < 1 << 63
            else None
        )

    headers, payload = record.headers, record.payload
    return {
        "path": path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "page_id": parse_int64(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload": payload,
        "payload_bytes": (
            parse_int64(record.http_headers.get("content-length"))
            if payload is None
            else len(payload)
        ),
        "payload_digest": headers.get("warc-payload-digest"),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to_page": parse_int64(headers.get("refers-to-page-id")),
        "problem": record.problem,
    }
