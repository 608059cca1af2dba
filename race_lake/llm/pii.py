"""Detect and redact PII by scoring candidate spans with boosted trees.

Regexes generate candidates with many false positives. The trees score each candidate's format and context,
the score is calibrated to a probability, and a per-kind threshold selects the spans to redact. Well-formed
email and IP addresses, card numbers and international phone numbers are always selected.

The trees are compiled to SQL, so inference is a single projection of built-in functions, with no
Python UDFs and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.functions.binding import bind
from race_lake.llm.arrays import prefix_scan
from race_lake.llm.boosting import BoostedTrees
from race_lake.llm.columns import unique_column_name
from race_lake.llm.logistic import calibrate, sigmoid
from race_lake.llm.pii_candidates import PII_KINDS, candidate_spans
from race_lake.storage.scratch import materialize

_HELD_OUT_EVERY = 4
_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiSpanModel:
    """Boosted trees with their calibration ``slope`` and ``offset`` and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: Mapping[str, float]


def train_span_model(
    examples: DataFrame,
    min_precision: float = 0.98,
    max_candidates: int = 50_000,
    num_trees: int = 60,
    depth: int = 5,
) -> PiiSpanModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (structs of ``kind``, ``start`` and ``end``).

    At most ``max_candidates`` candidates are sampled by hash. Candidates from a quarter of the texts are
    held out to calibrate the trees and to choose, for each kind, the lowest threshold that meets
    ``min_precision``. Thresholds are never below 0.5.
    """
    text = F.coalesce("text", F.lit(""))
    candidates = materialize(examples).select(
        F.xxhash64(text).alias("lot"), "spans", F.inline(candidate_spans(text))
    )
    true_spans = F.col("spans").cast(
        "array<struct<kind: string, start: int, end: int>>"
    )
    label = F.coalesce(
        F.array_contains(true_spans, F.struct("kind", "start", "end")), F.lit(False)
    )
    labelled = materialize(
        candidates.select(
            "lot", "start", "end", "kind", "features", label.alias("label")
        )
    )
    rows = (
        labelled.orderBy("lot", "start", "end", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    if not rows:
        raise ValueError("the examples hold no candidate to learn from")

    features = np.array([row.features for row in rows])
    labels = np.array([row.label for row in rows], float)
    is_holdout = np.array([row.lot % _HELD_OUT_EVERY == 0 for row in rows])
    trees = BoostedTrees.fit(
        features[~is_holdout], labels[~is_holdout], num_trees, depth, rate=0.3
    )
    holdout_scores = trees.log_odds(features[is_holdout])
    holdout_labels = labels[is_holdout]
    slope, offset = calibrate(holdout_scores, holdout_labels)
    probabilities = sigmoid(slope * holdout_scores + offset)
    kinds = np.array([row.kind for row in rows])[is_holdout]
    thresholds = {
        kind: _threshold_for_precision(
            probabilities[kinds == kind], holdout_labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiSpanModel(trees, slope, offset, thresholds)


def find_pii(documents: DataFrame, model: PiiSpanModel) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``: ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Spans are sorted by start, then kind. Offsets are in code points, and the end is exclusive. Spans marked
    ``certain`` are always returned, even if they overlap; others are dropped if nested in a selected span.
    Null and empty texts have no spans, and long texts are not truncated. Each input row yields one output
    row, even with a null or duplicate ID.
    """
    return _with_spans(documents.select("doc_id", "text"), model, "spans").drop("text")


def redact_pii(documents: DataFrame, model: PiiSpanModel) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null text stays null.
    """
    spans_col = unique_column_name(documents, "spans")
    annotated = _with_spans(documents, model, spans_col)
    return annotated.withColumn(
        "text",
        bind(F.col(spans_col), lambda spans: _redact_spans(F.col("text"), spans)),
    ).drop(spans_col)


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold that meets ``min_precision``, trying 0.5 and then just above each false positive."""
    thresholds = [
        0.5,
        *np.unique(probabilities[(labels == 0) & (probabilities >= 0.5)]) + 1e-9,
    ]
    return float(
        next(
            t
            for t in thresholds
            if labels[probabilities >= t].sum()
            >= min_precision * (probabilities >= t).sum()
        )
    )


def _with_spans(
    documents: DataFrame, model: PiiSpanModel, output_col: str
) -> DataFrame:
    log_odds = (
        f"{model.slope!r}D * {model.trees.sql('span.features')} + {model.offset!r}D"
    )
    scored = F.expr(
        f"""transform({output_col}, span -> struct(
            span.kind, span.start, span.end, span.certain, 0.5D + 0.5D * tanh(({log_odds}) / 2) AS probability))"""
    )
    thresholds = F.create_map(
        *(F.lit(value) for entry in model.thresholds.items() for value in entry)
    )
    selected = F.filter(
        scored,
        lambda span: span["certain"]
        | (span["probability"] >= thresholds[span["kind"]]),
    )
    with_candidates = documents.withColumn(
        output_col, candidate_spans(F.coalesce("text", F.lit("")))
    )
    return with_candidates.withColumn(
        output_col, _sort_spans(_drop_nested_spans(selected))
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span, unless they are marked ``certain``."""

    def sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
            span.alias("span"),
        )

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["certain"]
                | (span["end"] > _max_end_before(max_ends, i)),
            )

        return bind(prefix_scan(sorted_spans["end"], F.greatest), filter_spans)

    return bind(F.sort_array(F.transform(spans, sort_key))["span"], drop_nested)


def _max_end_before(max_ends: Column, index: Column) -> Column:
    """Return the maximum end offset of the spans before ``index``, or 0 if there are none."""
    return F.coalesce(F.get(max_ends, index - 1), F.lit(0))


def _sort_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(F.lit(PII_KINDS), span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, sort_key))["span"]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 to avoid scanning from the start for each offset."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_MARK),
                    F.substring(utf32, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def replace_span(span: Column, index: Column) -> Column:
            prev_end = _max_end_before(max_ends, index)
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, replace_span),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(max_ends, lambda ends: build_redacted_text(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
