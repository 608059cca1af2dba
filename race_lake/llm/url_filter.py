"""Filter URLs against allow/block rules that may be far too large for a per-task hash table.

Rules are stored in Arrow files, sorted by the 64-bit xxhash of their text. Each executor fetches the
files once, and its tasks share them through a memory map. Each URL is expanded into the few candidate
rules that could match it. Their digests are looked up by batched binary search, and each hit is
verified against the stored text. The pages are not shuffled.

If the index is too large to replicate to each executor, the lookups are shuffled by index shard instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.llm.columns import ascii_lower, url_host, url_path
from race_lake.llm.shared_files import (
    create_task_file,
    open_file,
    read_manifest,
    write_with_manifest,
)
from race_lake.operators.joins import lookup
from race_lake.storage.scratch import materialize

_MANIFEST_SCHEMA = "file string, bytes long, shard int, shards int, host_labels array<int>, path_lengths array<int>"


@dataclass(frozen=True)
class DigestArray:
    """Rules sorted by ``digests`` in ascending order."""

    digests: np.ndarray
    rules: pa.Array
    verdicts: pa.Array

    @classmethod
    def mapped(cls, path: str) -> DigestArray:
        """Memory-map an index file for zero-copy access."""
        return cls.read(pa.memory_map(path))

    @classmethod
    def read(cls, file: pa.NativeFile) -> DigestArray:
        """Read the rules from an open Arrow file."""
        batch = pa.ipc.open_file(file).get_batch(0)
        return cls(
            batch["digest"].to_numpy(zero_copy_only=True),
            batch["rule"],
            batch["verdict"],
        )

    def find(self, digests: np.ndarray, rules: pa.Array) -> np.ndarray:
        """Return the index of each rule, or -1 if absent. Hash collisions are resolved by a linear scan."""
        indices = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        positions = np.searchsorted(self.digests, digests)
        while len(pending):
            is_hit = (positions < len(self.digests)) & (
                self.digests.take(positions, mode="clip") == digests[pending]
            )
            pending = pending[is_hit]
            positions = positions[is_hit]
            is_exact_match = np.asarray(
                pc.equal(self.rules.take(positions), rules.take(pending)), bool
            )
            indices[pending[is_exact_match]] = positions[is_exact_match]
            pending = pending[~is_exact_match]
            positions = positions[~is_exact_match] + 1
        return indices


def write_rule_index(
    rules: DataFrame, output_dir: str, rules_per_shard: int = 2_000_000
) -> None:
    """Write ``host``, ``path`` and ``verdict`` rules to a new directory, about ``rules_per_shard`` per file.

    A null path is treated as empty and matches every path. Rules with no host, or with a verdict other
    than ``allow`` or ``block``, are ignored. If a rule has both verdicts, ``block`` takes precedence.
    """
    valid_df = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    )
    grouped = valid_df.groupBy(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    distinct_df = materialize(grouped.agg(F.max("verdict").alias("verdict")))
    if not distinct_df.filter(
        F.col("host").contains("/") | F.col("path").rlike("^[^/]")
    ).isEmpty():
        raise ValueError(
            "a rule's path must start with a slash, and its host must have none"
        )
    num_shards = max(1, math.ceil(distinct_df.count() / rules_per_shard))
    rule = F.concat("host", "path")
    entries = distinct_df.select(
        F.pmod(F.xxhash64(rule), num_shards).cast("int").alias("shard"),
        F.xxhash64(rule).alias("digest"),
        rule.alias("rule"),
        "verdict",
        F.size(F.split("host", r"\.")).alias("host_labels"),
        F.length("path").alias("path_lengths"),
    )

    def write_files(target_dir: str) -> DataFrame:
        def write_shard(shard: pa.Table) -> pa.Table:
            sorted_rules = (
                shard.select(["digest", "rule", "verdict"])
                .sort_by("digest")
                .combine_chunks()
            )
            file_name, file = create_task_file(target_dir, ".arrow")
            with file, pa.ipc.new_file(file, sorted_rules.schema) as writer:
                writer.write_table(sorted_rules)
            shard_info = {
                "shard": shard["shard"][:1],
                "shards": pa.array([num_shards], pa.int32()),
            }
            lengths = {
                column: [shard[column].unique().to_numpy()]
                for column in ("host_labels", "path_lengths")
            }
            return pa.table(
                {
                    "file": [file_name],
                    "bytes": [sorted_rules.nbytes],
                    **shard_info,
                    **lengths,
                }
            )

        return entries.groupBy("shard").applyInArrow(write_shard, _MANIFEST_SCHEMA)

    write_with_manifest(rules.sparkSession, output_dir, write_files)


def classify_urls(
    pages: DataFrame,
    index_dir: str,
    default: str = "allow",
    max_index_bytes: int = 32 << 30,
) -> DataFrame:
    """Return each ``page_id`` with the ``host`` and ``path`` of its ``url``, the matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties going to the longer host. Unmatched URLs get the ``default`` verdict,
    including those that are null or lack ``://``, whose host and path are empty. The output has one row
    per input row, even for null or duplicate ids, and is empty for empty input. An index of up to
    ``max_index_bytes`` is replicated to every executor's disk; for a larger one, the URLs are shuffled
    instead, with the same result.
    """
    shards = [
        row.asDict() for row in read_manifest(pages.sparkSession, index_dir).collect()
    ]
    url = F.col("url")
    parsed = pages.select(
        F.col("page_id").cast("long"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    match_rules = (
        _match_rules_replicated
        if sum(shard["bytes"] for shard in shards) <= max_index_bytes
        else _match_rules_sharded
    )
    return (
        match_rules(parsed, shards)
        .select(*parsed.columns, "rule", "verdict")
        .fillna({"verdict": default})
    )


def _match_rules_replicated(parsed: DataFrame, shards: list[dict]) -> DataFrame:
    """Add ``rule`` and ``verdict``. Every executor, including any added later, fetches and memory-maps all shards."""
    for shard in shards:
        parsed.sparkSession.sparkContext.addFile(shard["path"])

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_indexes = [
            (shard, DigestArray.mapped(SparkFiles.get(shard["file"])))
            for shard in shards
        ]
        for batch in batches:
            rules, verdicts = _find_longest_match(batch["candidates"], shard_indexes)
            yield batch.drop_columns("candidates").append_column(
                "rule", rules
            ).append_column("verdict", verdicts)

    candidates = parsed.withColumn("candidates", _candidate_rules(shards))
    return candidates.mapInArrow(
        match_partition,
        "page_id long, host string, path string, rule string, verdict string",
    )


def _match_rules_sharded(parsed: DataFrame, shards: list[dict]) -> DataFrame:
    """Add ``rule`` and ``verdict``, with each task loading one shard at a time.

    URLs are deduplicated by host and path first. Lookups are range-partitioned by shard and URL hash to
    avoid skew, so a rule looked up by a third of all URLs is spread over a third of the tasks.
    """
    shard_paths = {shard["shard"]: shard["path"] for shard in shards}

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def load_shard(shard_id: int) -> DigestArray:
            with open_file(shard_paths[shard_id]) as file:
                return DigestArray.read(file)

        for batch in batches:
            for shard_id in sorted(
                shard_paths.keys() & batch["shard"].unique().to_pylist()
            ):
                index = load_shard(shard_id)
                queries = batch.filter(pc.equal(batch["shard"], shard_id))
                positions = index.find(queries["digest"].to_numpy(), queries["rule"])
                matches = queries.select(["host", "path", "rank", "rule"]).filter(
                    positions >= 0
                )
                yield matches.append_column(
                    "verdict", index.verdicts.take(positions[positions >= 0])
                )

    distinct_urls = materialize(parsed.select("host", "path").distinct())
    candidates = distinct_urls.select(
        "*", F.posexplode(_candidate_rules(shards)).alias("rank", "candidate")
    )
    shard_col = F.pmod("candidate.digest", shards[0]["shards"]).alias("shard")
    lookups = candidates.select("host", "path", "rank", "candidate.*", shard_col)
    partitioned_df = lookups.repartitionByRange(
        "shard", F.xxhash64("host", "path")
    ).sortWithinPartitions("shard")
    hits = partitioned_df.mapInArrow(
        probe_shards, "host string, path string, rank int, rule string, verdict string"
    )
    longest = F.min(F.struct(-F.length("rule"), "rank", "rule", "verdict")).alias(
        "longest"
    )
    best_matches = (
        hits.groupBy("host", "path")
        .agg(longest)
        .select("host", "path", "longest.rule", "longest.verdict")
    )
    return lookup(parsed, best_matches, ["host", "path"])


def _candidate_rules(shards: list[dict]) -> Column:
    """Build candidate rules and digests for ``host`` and ``path``, using only indexed label counts and path lengths."""

    def get_lengths(field: str) -> Column:
        return F.lit(
            sorted(
                {length for shard in shards for length in shard[field]}, reverse=True
            )
        ).cast("array<int>")

    def get_host_suffix(num_labels: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -num_labels
        )

    hosts = F.array_distinct(F.transform(get_lengths("host_labels"), get_host_suffix))
    lengths = F.filter(
        get_lengths("path_lengths"), lambda length: length <= F.length("path")
    )
    rules = F.transform(
        hosts,
        lambda host: F.transform(
            lengths, lambda length: F.concat(host, F.left("path", length))
        ),
    )
    return F.transform(
        F.flatten(rules),
        lambda rule: F.struct(F.xxhash64(rule).alias("digest"), rule.alias("rule")),
    )


def _find_longest_match(
    candidates: pa.ListArray, shard_indexes: list[tuple[dict, DigestArray]]
) -> tuple[pa.Array, pa.Array]:
    """Return each URL's longest matching rule and its verdict, or nulls if unmatched. Ties go to the first candidate."""
    digests, rules = candidates.flatten().flatten()
    digests = digests.to_numpy()
    row_indices = pc.list_parent_indices(candidates).to_numpy()
    hits = [np.empty(0, np.int64)]
    verdicts = [pa.array([], rules.type)]
    for shard, index in shard_indexes:
        query_indices = np.flatnonzero(digests % shard["shards"] == shard["shard"])
        positions = index.find(digests[query_indices], rules.take(query_indices))
        hits.append(query_indices[positions >= 0])
        verdicts.append(index.verdicts.take(positions[positions >= 0]).cast(rules.type))
    hit_indices = np.concatenate(hits)
    order = np.lexsort(
        [hit_indices, -pc.utf8_length(rules.take(hit_indices)).to_numpy()]
    )
    matched_rows, first_hits = np.unique(
        row_indices[hit_indices[order]], return_index=True
    )
    best_hits = np.full(len(candidates), -1)
    best_hits[matched_rows] = order[first_hits]
    take_indices = pa.array(best_hits, mask=best_hits < 0)
    return rules.take(hit_indices).take(take_indices), pa.concat_arrays(verdicts).take(
        take_indices
    )
