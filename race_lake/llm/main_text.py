"""Extract article text from web pages using per-host wrapper induction.

A single shuffle groups pages by host. Large hosts are salted across multiple tasks, and each task
aligns a host's pages in cohorts of bounded size. Every page contributes to its cohort's wrapper.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.llm.columns import url_host
from race_lake.llm.html_tree import parse_page
from race_lake.llm.wrappers import Wrapper

# Only hosts with more than 1 / _MAX_SPLITS of all pages are salted, which bounds the broadcast table's size.
_MAX_SPLITS = 100_000
_COHORTS_PER_SPLIT = 2
_ROWS_PER_BATCH = 256
_OUTPUT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each page's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a
    blank line. Null or empty pages yield empty text, and long pages are not truncated. A page with no
    host, or the only page of its host, is extracted from its markup alone. Duplicate pages count once
    during wrapper induction, but each input row yields one output row, even with a null or duplicate ID.
    The result is independent of input partitioning.
    """
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        (url_host(F.col("url")) != "").alias("has_host"),
        F.unhex(F.md5(url_host(F.col("url")))).alias("site"),
        F.xxhash64("page_id", "url", "html").alias("lot"),
    )
    pages_per_split = max(
        _COHORTS_PER_SPLIT * cohort_pages, pages.count() // _MAX_SPLITS + 1
    )
    large_hosts = (
        keyed_pages.groupBy("site")
        .agg(F.ceil(F.count("*") / pages_per_split).alias("shares"))
        .filter(F.col("shares") > 1)
    )
    salt = F.pmod("lot", F.coalesce("shares", F.lit(1)))
    salted = (
        keyed_pages.join(F.broadcast(large_hosts), "site", "left")
        .withColumn("salt", salt)
        .drop("shares")
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for (_, _, has_host), host_rows in groupby(
            rows, itemgetter("site", "salt", "has_host")
        ):
            for cohort in _iter_cohorts(host_rows, cohort_pages if has_host else 1):
                parsed = [parse_page(row["html"]) for row in cohort]
                wrapper = Wrapper(parsed)
                output_rows = [
                    row | {"text": "\n\n".join(wrapper.article(page))}
                    for row, page in zip(cohort, parsed)
                ]
                yield pa.RecordBatch.from_pylist(output_rows, _OUTPUT_SCHEMA)

    partitioned = salted.repartition("site", "salt").sortWithinPartitions(
        "site", "salt", "lot"
    )
    return partitioned.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def _iter_cohorts(rows: Iterator[dict], size: int) -> Iterator[list[dict]]:
    """Yield lists of ``size`` rows, merging any remainder into the last list to avoid an undersized cohort."""
    cohort = list(islice(rows, size))
    while len(next_cohort := list(islice(rows, size))) == size:
        yield cohort
        cohort = next_cohort
    yield cohort + next_cohort
