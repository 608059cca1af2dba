"""Mix sources according to target weights, with a cap on epochs per source.

The word budget is allocated by weight. Sources that would exceed the epoch limit are capped, and the
excess is redistributed until none is over the limit. Each source is then repeated for as many full epochs
as fit, and the remainder is sampled by seeded hash. Documents are processed with built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from race_lake.llm.columns import unique_column_name, word_count
from race_lake.operators.ordered import OrderedGroups
from race_lake.storage.scratch import materialize

# Bucket by the top 12 bits of the 62-bit sampling hash, so each window covers only a small fraction of a source.
_BUCKET_SHIFT = 50
_SALTS = 64
_PLAN_ROW_BYTES = 100


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the total word count, with at most ``max_epochs`` epochs per source.

    Per-source tables are broadcast when their estimated size is at most ``max_broadcast_bytes``, and
    joined on a salted key otherwise.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0
    max_broadcast_bytes: int = 16 << 20


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = documents.select(
        "source", F.lit(0).alias("all"), F.col("source").isNull().alias("unnamed")
    )
    ordered = OrderedGroups.of(
        materialize(sources.distinct()), ["all"], ["unnamed", "source"]
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") - 1) % len(cycle)
    ]
    return ordered.running_sum("place", F.lit(1)).rows.select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``size`` in words, its ``repeats`` in the mix and the total words ``taken``.

    ``source_size`` and ``target`` describe the document's ``source``. The words taken from a source differ
    from its target by at most half a document, however long. Null is treated as a regular source. A source's
    ``weight`` is the sum of its rows in ``weights``; sources without a positive weight are not sampled. If
    all sources reach the epoch limit, the mix stays under budget. Null or empty text has size zero. Each
    input row yields one output row, even with a null ID. Rows with the same ID and text share a sampling
    hash and are sampled as one document.
    """
    doc_sizes = _compute_document_sizes(documents, config)
    planned = _with_quota(
        doc_sizes,
        _compute_quotas(doc_sizes, weights, config),
        F.col("lot"),
        "quota",
        config,
    )
    with_repeats = planned.withColumn(
        "repeats", _repeat_count(F.col("quota"), F.col("lot"))
    )
    words_taken = (F.col("repeats") * F.col("size")).alias("taken")
    return with_repeats.select(
        "doc_id",
        "size",
        "quota.source_size",
        "quota.target",
        words_taken,
        "source",
        "repeats",
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each document the number of times given by ``plan_mix``, preserving all columns."""
    quota_col = unique_column_name(documents, "quota")
    copy_col = unique_column_name(documents, "copy")
    planned = _with_quota(
        documents,
        _compute_quotas(_compute_document_sizes(documents, config), weights, config),
        _sampling_hash(config),
        quota_col,
        config,
    )
    copies = F.array_repeat(
        F.lit(0), _repeat_count(F.col(quota_col), _sampling_hash(config)).cast("int")
    )
    return planned.withColumn(copy_col, F.explode(copies)).drop(quota_col, copy_col)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _sampling_hash(config: MixConfig) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 2)


def _repeat_count(quota: Column, sample_hash: Column) -> Column:
    return quota["epochs"] + (sample_hash < quota["cutoff"]).cast("long")


def _compute_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    size = word_count(F.col("text")).alias("size")
    return materialize(
        documents.select("doc_id", "source", size, _sampling_hash(config).alias("lot"))
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and hash ``cutoff`` below which documents get an extra copy.

    The cutoff is found in two passes: first the bucket where the target is reached, then the hash within it.
    """

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - F.col(
            "size"
        )

    bucket = F.shiftright("lot", _BUCKET_SHIFT)
    bucket_sizes = materialize(
        doc_sizes.groupBy(_source_key(), bucket.alias("band")).agg(
            F.sum("size").alias("size")
        )
    )
    targets = _compute_targets(
        bucket_sizes.groupBy("key").agg(F.sum("size").alias("source_size")),
        weights,
        config,
    )

    remaining_words = (
        F.col("target")
        - F.col("epochs") * F.col("source_size")
        - sum_preceding_words("band")
    )
    buckets_at_target = (
        bucket_sizes.join(targets, "key")
        .withColumn("missing", remaining_words)
        .filter("missing > 0 AND missing <= size")
    )
    cutoff_buckets = materialize(buckets_at_target.select("key", "band", "missing"))
    candidates = _with_quota(
        doc_sizes, cutoff_buckets, F.col("lot"), "last", config
    ).filter(bucket == F.col("last.band"))
    sizes_by_hash = candidates.groupBy(_source_key(), "lot", "last.missing").agg(
        F.sum("size").alias("size")
    )
    is_sampled = sum_preceding_words("lot") + F.col("size") / 2 <= F.col("missing")
    bounds = sizes_by_hash.withColumn(
        "cutoff",
        F.when(is_sampled, F.col("lot") + 1).otherwise(
            F.shiftleft(bucket, _BUCKET_SHIFT)
        ),
    )
    cutoffs = bounds.groupBy("key").agg(F.max("cutoff").alias("cutoff"))
    return materialize(targets.join(cutoffs, "key", "left").fillna({"cutoff": 0}))


def _compute_targets(
    source_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit of weight until uncapped sources use the rest."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    max_words = config.max_epochs * F.col("source_size")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = words_per_weight * F.col("weight") > max_words
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        words_per_weight = (
            config.budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_capped_count = capped_count
    target = F.least(max_words, words_per_weight * F.col("weight"))
    epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    return sources.select(
        "key", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _with_quota(
    df: DataFrame,
    quotas: DataFrame,
    sample_hash: Column,
    output_col: str,
    config: MixConfig,
) -> DataFrame:
    """Inner join ``df`` to the materialized ``quotas`` on source, adding the matching row as struct ``output_col``."""
    source_name_bytes = F.zeroifnull(F.octet_length(F.col("key.source").cast("string")))
    join_condition = F.struct("source") == F.col(output_col)["key"]
    if (
        quotas.agg(F.sum(source_name_bytes + _PLAN_ROW_BYTES)).first()[0] or 0
    ) <= config.max_broadcast_bytes:
        return df.join(
            F.broadcast(quotas.select(F.struct("*").alias(output_col))), join_condition
        )
    salted = quotas.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    return df.join(
        salted.select(F.struct("*").alias(output_col)),
        join_condition & (sample_hash % _SALTS == F.col(output_col)["salt"]),
    )
