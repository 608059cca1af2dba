"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other only metadata. In each round, both score all unlabelled
documents, and each one's most confident predictions become pseudo-labels for the other. Both are
calibrated on out-of-fold predictions, so their log odds can be summed and an uninformative view neither
produces pseudo-labels nor affects the score. Features are extracted once and reused across rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.llm.columns import document_key, unique_column_name
from race_lake.llm.logistic import (
    FeatureMatrix,
    LinearModel,
    calibrate,
    fit_logistic,
    prior_log_odds,
    sigmoid,
)
from race_lake.llm.quality_views import (
    METADATA_SLOTS,
    distinct_normalised_words,
    select_marker_words,
    metadata_view,
    text_view,
)
from race_lake.operators.latest import first_per_key, top_n_per_key
from race_lake.storage.scratch import materialize

_OTHER_VIEW = {"text": "metadata", "metadata": "text"}
_RIDGE = {"text": 0.05, "metadata": 1.0}
_FOLDS = 3
_SALTS = 256


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training parameters and decision threshold for the quality classifier.

    The views are fitted on at most ``max_labelled`` labelled documents, sampled by a hash of their IDs.
    Training runs for ``exchanges`` rounds, each raising a view's pseudo-label quota by ``growth``.
    Pseudo-labels are stratified by the class prior and need a probability of at least ``confidence``.
    Documents that score at least ``threshold`` are kept.
    """

    metadata: tuple[str, ...] = ("source", "lang", "n_chars")
    max_labelled: int = 10_000
    exchanges: int = 3
    growth: int = 300
    confidence: float = 0.95
    threshold: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated classifiers for both views, with the number of pseudo-labels each produced per round."""

    settings: CoTrainingConfig
    markers: list[str]
    views: dict[str, LinearModel]
    prior: float
    taught: list[dict[str, int]]

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents in the same way as ``classify_quality``."""
        return _score_documents(
            _extract_views(documents, self.markers, self.settings), self
        ).drop("key")


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` (probability of good quality), ``kept`` flag and per-view scores.

    ``labels`` has a ``doc_id`` and a ``label`` (1 for good, 0 for bad). Null, conflicting and unmatched
    labels are ignored. With no labels, every document scores 0.5 and is kept; with a single class, every
    document is assigned that class. Null text is treated as empty, and null metadata as a regular value.
    Texts are never truncated. Each input row produces one output row, even with a null or duplicate ID.
    """
    return _score_documents(*_co_train(documents, labels, config)).drop("key")


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Filter to the documents that ``classify_quality`` keeps, preserving all columns."""
    key_col = unique_column_name(documents, "key")
    rejected_df = (
        _score_documents(*_co_train(documents, labels, config))
        .filter(~F.col("kept"))
        .select(F.col("key").alias(key_col))
    )
    keyed_df = documents.withColumn(key_col, document_key("text", *config.metadata))
    return keyed_df.join(
        materialize(rejected_df.distinct()), key_col, "left_anti"
    ).drop(key_col)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train and return the model used by ``classify_quality``, for inspection or for scoring other documents."""
    return _co_train(documents, labels, config)[1]


def _co_train(
    documents: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> tuple[DataFrame, QualityModel]:
    """Run co-training and return both feature views of all documents along with the trained model."""
    mean_labels_df = labels.groupBy("doc_id").agg(
        F.avg(F.col("label").cast("double")).alias("label")
    )
    valid_labels_df = materialize(
        mean_labels_df.filter(F.col("label").isin(0, 1)).join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
    )
    sample_df = _sample_labelled(documents, valid_labels_df, config)
    markers = select_marker_words(sample_df)
    features_df = materialize(_extract_views(documents, markers, config))
    labelled = _collect_sorted(
        features_df.join(
            F.broadcast(sample_df.select("key", "label")), "key"
        ).dropDuplicates(["key"])
    )
    unlabelled_df = materialize(
        features_df.join(valid_labels_df, "doc_id", "left_anti")
    )

    classifiers = {
        view: _fit_view(view, labelled, labelled[:0], markers) for view in _OTHER_VIEW
    }
    model = QualityModel(
        config, markers, classifiers, prior_log_odds(labelled["label"].to_numpy()), []
    )
    for round_num in range(1, config.exchanges + 1):
        pseudo_labelled = _collect_sorted(
            _select_pseudo_labels(unlabelled_df, model, round_num * config.growth)
        )
        by_teacher = {
            view: pseudo_labelled.filter(pc.equal(pseudo_labelled["teacher"], view))
            for view in _OTHER_VIEW
        }
        classifiers = {
            view: _fit_view(view, labelled, by_teacher[other], markers)
            for view, other in _OTHER_VIEW.items()
        }
        pseudo_label_counts = {view: len(rows) for view, rows in by_teacher.items()}
        model = QualityModel(
            config,
            markers,
            classifiers,
            model.prior,
            [*model.taught, pseudo_label_counts],
        )
    return features_df, model


def _sample_labelled(
    documents: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    """Return the ``key``, ``label`` and ``words`` of a deduplicated training sample.

    Duplicates would be overweighted and leak across folds, so only one document is kept per
    bottom-k MinHash signature and label.
    """
    sampled_labels_df = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_labelled
    )
    keyed_df = documents.select(
        "doc_id", "text", document_key("text", *config.metadata).alias("key")
    )
    words_df = keyed_df.join(F.broadcast(sampled_labels_df), "doc_id").select(
        "key", "label", distinct_normalised_words(F.col("text")).alias("words")
    )
    signatures_df = words_df.withColumn(
        "signature",
        F.slice(F.sort_array(F.transform("words", lambda w: F.hash(w))), 1, 3),
    )
    deduplicated_df = first_per_key(signatures_df, ["signature", "label"], ["key"])
    return materialize(
        first_per_key(deduplicated_df.drop("signature"), ["key.doc_id"], ["key"])
    )


def _extract_views(
    documents: DataFrame, markers: list[str], config: CoTrainingConfig
) -> DataFrame:
    return documents.select(
        "doc_id",
        document_key("text", *config.metadata).alias("key"),
        text_view(F.col("text"), markers).alias("text"),
        metadata_view(documents, config.metadata).alias("metadata"),
    )


def _collect_sorted(df: DataFrame) -> pa.Table:
    """Collect a bounded set of feature rows to the driver, in an order independent of partitioning."""
    return df.withColumn("lot", F.xxhash64("key")).drop("key").toArrow().sort_by("lot")


def _build_features(
    view: str, view_data: pa.Array, markers: list[str]
) -> FeatureMatrix:
    if view == "text":
        dense = (
            view_data.field("shares").flatten().to_numpy().reshape(len(view_data), -1)
        )
        num_sparse = len(markers)
        active_indices = view_data.field("markers")
    else:
        dense = np.zeros((len(view_data), 0))
        num_sparse = METADATA_SLOTS
        active_indices = view_data
    return FeatureMatrix(
        dense,
        num_sparse,
        pc.list_parent_indices(active_indices).to_numpy(),
        active_indices.flatten().to_numpy().astype(np.intp),
    )


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, markers: list[str]
) -> LinearModel:
    """Fit on true labels and pseudo-labels, then calibrate on out-of-fold predictions for the true labels."""
    train_data = pa.concat_tables(
        [table.select([view, "label"]) for table in (labelled, pseudo_labelled)],
        promote_options="default",
    )
    if not len(train_data):
        return LinearModel(np.zeros(0), 0.0)
    features = _build_features(view, train_data[view].combine_chunks(), markers)
    labels = train_data["label"].to_numpy()
    folds = np.append(
        np.arange(len(labelled)) % _FOLDS, np.full(len(pseudo_labelled), _FOLDS)
    )
    oof_scores = np.zeros(len(train_data))
    for fold in range(_FOLDS):
        held_out = folds == fold
        oof_scores[held_out] = fit_logistic(
            features[~held_out], labels[~held_out], _RIDGE[view]
        )(features[held_out])
    slope, intercept = calibrate(oof_scores[: len(labelled)], labels[: len(labelled)])
    model = fit_logistic(features, labels, _RIDGE[view])
    return LinearModel(slope * model.weights, slope * model.bias + intercept)


def _with_log_odds(features_df: DataFrame, model: QualityModel) -> DataFrame:
    def log_odds(view: str) -> Column:
        weights = F.from_json(
            F.lit(str(model.views[view].weights.tolist())), "array<double>"
        )
        if view == "text":
            terms = F.concat(
                F.transform("text.shares", lambda x, i: x * F.get(weights, i)),
                F.transform(
                    "text.markers",
                    lambda marker_idx: F.get(
                        weights, F.size("text.shares") + marker_idx
                    ),
                ),
            )
        else:
            terms = F.transform(view, lambda feature_idx: F.get(weights, feature_idx))
        return F.aggregate(
            terms, F.lit(model.views[view].bias), lambda acc, x: acc + F.zeroifnull(x)
        )

    return features_df.withColumns(
        {f"{view}_log_odds": log_odds(view) for view in _OTHER_VIEW}
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame, model: QualityModel, quota: int
) -> DataFrame:
    """Select up to ``quota`` high-confidence documents per ``teacher`` view, with the predicted ``label``."""
    predictions = [
        F.struct(F.lit(view).alias("teacher"), F.col(f"{view}_log_odds").alias("odds"))
        for view in _OTHER_VIEW
    ]
    confident_df = (
        _with_log_odds(unlabelled_df, model)
        .select("key", F.inline(F.array(*predictions)))
        .filter(
            F.abs("odds")
            >= math.log(model.settings.confidence / (1 - model.settings.confidence))
        )
        .withColumn("label", (F.col("odds") > 0).cast("double"))
    )
    # There are only a few (teacher, label) keys, so take the top N per salt bucket first to avoid skew.
    order_by = [F.abs("odds").desc(), F.xxhash64("key")]
    salted_df = confident_df.withColumn("salt", F.pmod(F.hash("key"), _SALTS))
    candidates_df = materialize(
        top_n_per_key(salted_df, ["teacher", "label", "salt"], order_by, quota)
    )
    positive_quota = round(quota * float(sigmoid(model.prior)))
    selected_dfs = (
        candidates_df.filter((F.col("teacher") == teacher) & (F.col("label") == label))
        .orderBy(*order_by)
        .limit(count)
        for teacher in _OTHER_VIEW
        for label, count in enumerate([quota - positive_quota, positive_quota])
    )
    return unlabelled_df.join(
        F.broadcast(reduce(DataFrame.union, selected_dfs)), "key"
    ).dropDuplicates(["key", "teacher"])


def _score_documents(features_df: DataFrame, model: QualityModel) -> DataFrame:
    def to_probability(log_odds: Column) -> Column:
        return 0.5 + 0.5 * F.tanh(log_odds / 2)

    # Both views' log odds include the prior, so subtract it once to avoid double counting.
    score = to_probability(
        F.col("text_log_odds") + F.col("metadata_log_odds") - model.prior
    )
    view_scores = [
        to_probability(F.col(f"{view}_log_odds")).alias(f"{view}_score")
        for view in _OTHER_VIEW
    ]
    is_kept = (score >= model.settings.threshold).alias("kept")
    return _with_log_odds(features_df, model).select(
        "doc_id", score.alias("score"), is_kept, *view_scores, "key"
    )
