"""Reject text whose compression ratio is too low or too high for natural language.

Repetitive text compresses to almost nothing with zstandard, while encoded or random data barely compresses.
Prose falls in a band between the two, which shifts lower as text length grows. Fixed-size chunks are also
checked, because repetitive and incompressible sections can cancel out in the document-level ratio.

Static thresholds must be loose enough for any prose. The band is much narrower within one corpus and language,
so it can be fitted to the observed ratios of all documents. Texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from race_lake.functions.conditions import first_match
from race_lake.llm.batches import WordBatch, map_texts, to_struct_array
from race_lake.operators.joins import lookup
from race_lake.storage.scratch import materialize

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_BUCKETS_PER_DOUBLING = 4
_NEIGHBOUR_BUCKETS = 2
_RATIO_DIGITS = 3
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    ratio double, low_limit double, high_limit double, repetitive_share double, incompressible_share double
"""


@dataclass(frozen=True)
class CompressionThresholds:
    """Thresholds that a document must satisfy to be kept.

    Each entry in ``limits`` is a byte length with the minimum and maximum ratio of compressed to raw size at
    zstandard ``level``; other lengths are interpolated on a log scale. The defaults suit alphabetic
    scripts. ``max_chunk_share`` is the maximum fraction of bytes allowed in chunks outside their band.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.40, 1.05),
        (256, 0.34, 0.86),
        (1024, 0.29, 0.72),
        (4096, 0.24, 0.64),
        (16384, 0.20, 0.58),
        (65536, 0.17, 0.55),
        (1048576, 0.14, 0.52),
    )
    level: int = 3
    chunk_bytes: int = 1024
    max_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def at(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interpolate the minimum and maximum allowed ratio for each length."""
        knots, low, high = np.array(self.limits).T
        log_lengths = np.log2(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log2(knots), low), np.interp(
            log_lengths, np.log2(knots), high
        )


@dataclass(frozen=True)
class BandFittingConfig:
    """Parameters for fitting document-level ratio limits per length bucket and ``by`` group.

    Limits lie ``fence`` interquartile ranges outside the quartiles (Tukey's fences), and at least
    ``low_margin`` below and ``high_margin`` above the median, as fractions of it. The upper margin is wider
    because names, numbers and quotations make valid prose less compressible. A deviation of ``slack_bytes``
    from the median is always allowed, so a short text is not rejected for one repeated line. Groups smaller
    than ``min_documents`` have unreliable quartiles and fall back to the static thresholds.
    """

    by: tuple[str, ...] = ()
    fence: float = 2.5
    low_margin: float = 0.09
    high_margin: float = 0.25
    slack_bytes: int = 96
    min_documents: int = 20


def classify_by_compression(
    documents: DataFrame,
    thresholds: CompressionThresholds = CompressionThresholds(),
    fitting: BandFittingConfig | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its text counts, compression ratios, ``kept`` flag and first rejection ``reason``.

    ``base_failed`` flags texts with too few words or too many words in repeated trigrams. Null or empty
    text has zero counts and a ratio of 1, and is rejected as too short. Texts are never truncated, and
    limits are inclusive. Each input row produces one output row, even with a null or duplicate ID, and
    empty input produces empty output. With ``fitting``, the band is fitted to all documents that pass
    the base checks and is never wider than ``thresholds``; null is treated as a regular group value.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return to_struct_array(
            **_compute_text_counts(texts, encoded),
            **_compute_compression_ratios(encoded, thresholds),
        )

    metrics = map_texts(F.col("text"), lambda: compute_metrics, _METRICS_SCHEMA)
    too_short = F.col("n_words") < thresholds.min_words
    too_many_repeats = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    reason = first_match(
        {
            "too_short": too_short,
            "repeated_words": too_many_repeats,
            "repetitive": F.col("ratio") < F.col("low_limit"),
            "incompressible": F.col("ratio") > F.col("high_limit"),
            "chunks_out_of_band": F.col("repetitive_share")
            + F.col("incompressible_share")
            > thresholds.max_chunk_share,
        }
    )
    if fitting is None:
        metrics_df = documents.select("doc_id", metrics.alias("measures")).select(
            "doc_id", "measures.*"
        )
    else:
        keyed_df = documents.select(
            "doc_id", metrics.alias("measures"), _peer_group_key(fitting)
        )
        materialized_df = materialize(keyed_df.select("doc_id", "measures.*", "peers"))
        limits_df = materialize(
            _fit_limits(materialized_df.filter(~too_short & ~too_many_repeats), fitting)
        )
        narrowed_limits = {
            "low_limit": F.greatest("low_limit", "low"),
            "high_limit": F.least("high_limit", "high"),
        }
        metrics_df = (
            lookup(materialized_df, limits_df, "peers")
            .withColumns(narrowed_limits)
            .drop(*limits_df.columns)
        )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _peer_group_key(fitting: BandFittingConfig) -> Column:
    """Build the grouping key for band fitting: a struct of the ``group`` values and log-scale ``length`` bucket."""
    length_bucket = F.floor(
        _BUCKETS_PER_DOUBLING * F.log2(F.greatest(F.octet_length("text"), F.lit(1)))
    )
    group_values = F.array(*(F.col(name).cast("string") for name in fitting.by)).cast(
        "array<string>"
    )
    return F.struct(group_values.alias("group"), length_bucket.alias("length")).alias(
        "peers"
    )


def _fit_limits(metrics_df: DataFrame, fitting: BandFittingConfig) -> DataFrame:
    """Fit ``low`` and ``high`` ratio limits for each ``peers`` group with enough documents.

    Ratios are pre-aggregated into a histogram, which caps each group at about a thousand rows. A large
    cluster of duplicates would collapse its group's band, so no limit may be tighter than the median limit
    of the neighbouring length buckets. Buckets without limits count as unbounded in that median.
    """
    histogram_df = metrics_df.groupBy(
        "peers", F.round("ratio", _RATIO_DIGITS).alias("ratio")
    ).count()
    quartiles = F.percentile("ratio", [0.25, 0.5, 0.75], F.col("count")).alias(
        "quartiles"
    )
    group_stats_df = histogram_df.groupBy("peers").agg(
        quartiles, F.sum("count").alias("documents")
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    iqr_margin = fitting.fence * (q3 - q1)
    slack = fitting.slack_bytes / F.pow(
        2.0, F.col("peers.length") / _BUCKETS_PER_DOUBLING
    )
    fences = {
        "low": F.least(
            q1 - iqr_margin, (1 - fitting.low_margin) * median, median - slack
        ),
        "high": F.greatest(
            q3 + iqr_margin, (1 + fitting.high_margin) * median, median + slack
        ),
    }
    length_window = Window.partitionBy("peers.group").orderBy("peers.length")

    def widen_limit(limit_col: str, unbounded: float) -> Column:
        limits = F.collect_list(limit_col).over(
            length_window.rangeBetween(-_NEIGHBOUR_BUCKETS, _NEIGHBOUR_BUCKETS)
        )
        median_limit = F.coalesce(
            F.get(F.sort_array(limits, asc=unbounded > 0), _NEIGHBOUR_BUCKETS),
            F.lit(unbounded),
        )
        return (F.greatest if unbounded > 0 else F.least)(
            limit_col, median_limit
        ).alias(limit_col)

    limits_df = group_stats_df.filter(
        F.col("documents") >= fitting.min_documents
    ).withColumns(fences)
    return limits_df.select(
        "peers", widen_limit("low", -np.inf), widen_limit("high", np.inf)
    )


def _compute_text_counts(
    texts: pa.Array, encoded: list[bytes]
) -> dict[str, np.ndarray]:
    words = WordBatch.of(texts)
    repeat_mask = np.zeros(len(words.ids), bool)
    for starts in words.repeated_windows(_WINDOW_WORDS):
        repeat_mask[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
        ),
        "n_repeat_words": words.total(repeat_mask),
    }


def _compute_compression_ratios(
    encoded: list[bytes], thresholds: CompressionThresholds
) -> dict[str, np.ndarray]:
    compressor = zstandard.ZstdCompressor(
        level=thresholds.level, write_content_size=False
    )
    frame_overhead = len(compressor.compress(b""))

    def compute_lengths_and_ratios(
        buffers: list[bytes],
    ) -> tuple[np.ndarray, np.ndarray]:
        ratios = [
            (len(compressor.compress(buf)) - frame_overhead) / len(buf) if buf else 1.0
            for buf in buffers
        ]
        return np.array([len(buf) for buf in buffers], np.int64), np.array(ratios)

    chunk_size = thresholds.chunk_bytes
    lengths, ratios = compute_lengths_and_ratios(encoded)
    chunks = [
        text[start : start + chunk_size]
        for text in encoded
        for start in range(0, len(text), chunk_size)
    ]
    chunk_lengths, chunk_ratios = compute_lengths_and_ratios(chunks)
    text_indices = np.repeat(
        np.arange(len(encoded)), (lengths + chunk_size - 1) // chunk_size
    )

    def compute_byte_fraction(chunk_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices, chunk_lengths * chunk_mask, len(encoded)
        ) / np.maximum(lengths, 1)

    (low, high), (chunk_low, chunk_high) = thresholds.at(lengths), thresholds.at(
        chunk_lengths
    )
    return {
        "ratio": ratios,
        "low_limit": low,
        "high_limit": high,
        "repetitive_share": compute_byte_fraction(chunk_ratios < chunk_low),
        "incompressible_share": compute_byte_fraction(chunk_ratios > chunk_high),
    }
