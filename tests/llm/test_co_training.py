"""Tests for the co-training quality classifier, evaluated on held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from race_lake.llm.co_training import (
    CoTrainingConfig,
    classify_quality,
    train_quality_model,
    drop_low_quality,
)
from race_lake.llm.logistic import FeatureMatrix, calibrate, fit_logistic, sigmoid
from tests.llm.corpus import (
    row_counts,
    create_documents_df,
    frame,
    make_edge_case_documents,
    prose,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})


def shouted(seed):
    """Return synthetic low-quality text in uppercase with excessive punctuation."""
    return prose(seed).upper().replace(" ", "!! ")


def test_logistic_regression_and_calibration_recover_true_coefficients():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    labels = (rng.random(len(features)) < sigmoid(features @ [2, -1] + 0.5)).astype(
        float
    )
    model = fit_logistic(features, labels, ridge=0.1)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.08)
    assert calibrate(4 * model(features) + 4, labels) == pytest.approx(
        (0.25, -1), abs=0.02
    )
    assert calibrate(-model(features), labels)[0] == 0


def test_sparse_feature_fit_matches_dense_fit():
    rng = np.random.default_rng(2)
    dense = rng.normal(size=(2000, 3))
    flags = rng.random((2000, 150)) < 0.05
    full_matrix = np.hstack([dense, flags])
    labels = (rng.random(2000) < sigmoid(full_matrix @ rng.normal(size=153))).astype(
        float
    )
    features = FeatureMatrix(dense, 150, *np.nonzero(flags))
    is_train = np.arange(2000) % 3 > 0
    expected = fit_logistic(full_matrix[is_train], labels[is_train], ridge=0.05)(
        full_matrix
    )
    assert fit_logistic(features[is_train], labels[is_train], ridge=0.05)(
        features
    ) == pytest.approx(expected, abs=0.01)


def test_learns_all_marker_words_including_rare_languages(spark):
    # Synthetic placeholders for toxic words.
    toxic_words = [("en", f"rude{n:02}") for n in range(50)] * 2 + [
        ("es", f"malo{n:02}") for n in range(10)
    ]
    rows = []
    for doc_id in range(68 * len(toxic_words)):
        lang, word = toxic_words[doc_id // 4 % len(toxic_words)]
        rows.append(
            (
                doc_id,
                f"{prose(doc_id)} {f'nice{doc_id % 97:02}' if doc_id % 4 else word}",
                lang,
            )
        )
    n_train = 64 * len(toxic_words)
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(n_train)],
    )
    model = train_quality_model(
        create_documents_df(spark, rows[:n_train]),
        labels_df,
        CoTrainingConfig(exchanges=0),
    )
    rejected_ids = {
        row.doc_id
        for row in model.score(create_documents_df(spark, rows[n_train:])).collect()
        if not row.kept
    }
    assert Counter(rows[doc_id][2] for doc_id in rejected_ids if doc_id % 4 == 0) == {
        "en": 100,
        "es": 10,
    }
    assert all(doc_id % 4 == 0 for doc_id in rejected_ids)
    assert {word for _, word in toxic_words} <= set(model.markers)


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labels_df = labels_df.withColumnRenamed("quality", "label")
    held_out_df = classify_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    rows = held_out_df.collect()
    assert np.mean([row.kept == row.label for row in rows]) > 0.97
    assert np.mean([not row.kept for row in rows if not row.label]) > 0.85
    assert np.mean([(row.score - row.label) ** 2 for row in rows]) < 0.02


def test_each_view_learns_from_pseudo_labels_of_other_view(spark):
    """Only uppercase text is labelled low quality; lists from "farm" and uppercase text from "mill" are unlabelled."""
    generators = [
        ("library", prose),
        ("farm", shouted),
        ("farm", lambda seed: prose(seed).replace(" ", " | ")),
    ]
    generators.append(("mill", shouted))
    rows = [
        (doc_id, generators[doc_id % 4][1](doc_id), "en", generators[doc_id % 4][0])
        for doc_id in range(800)
    ]
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(doc_id, 1 - doc_id % 4) for doc_id in range(400) if doc_id % 4 < 2],
    )
    held_out_df = create_documents_df(
        spark, [(0, generators[2][1](-1), "en", "new"), (1, prose(-2), "en", "mill")]
    )

    def train_and_score(n_rounds):
        model = train_quality_model(
            create_documents_df(spark, rows),
            labels_df,
            CoTrainingConfig(exchanges=n_rounds, growth=500),
        )
        list_row, mill_row = sorted(model.score(held_out_df).collect())
        return list_row.text_score, mill_row.metadata_score, model.taught

    baseline = train_and_score(0)
    co_trained = train_and_score(2)
    assert co_trained[0] < 0.1 < baseline[0] and co_trained[1] < 0.1 < baseline[1]
    assert len(co_trained[2]) == 2 and all(co_trained[2][0].values())


def test_edge_case_rows_are_scored_and_filter_matches_predictions(spark):
    rng = random.Random(1)
    texts = [
        shouted(n) if n % 5 == 0 else prose(n) + " swindle." * (n % 5 == 1)
        for n in range(300)
    ]
    rows = make_edge_case_documents() + [
        (n, text, "en", rng.choice("ab"), len(text)) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 > 1)) for n in range(200)] + [
        (3, 1),
        (4, 0),
        (None, 0),
        (250, None),
        (5000, 0),
        (1004, 1),
    ]
    docs_df = create_documents_df(spark, rows)
    labels_df = frame(spark, LABEL_SCHEMA, labels)
    config = CoTrainingConfig(exchanges=1, max_labelled=180)

    scored_rows = classify_quality(docs_df, labels_df, config).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        row.kept == (row.doc_id % 5 > 1)
        for row in scored_rows
        if row.doc_id in range(300)
    )
    filtered_df = drop_low_quality(docs_df.repartition(5), labels_df, config)
    assert row_counts(filtered_df) <= row_counts(docs_df)
    assert row_counts(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in scored_rows if row.kept
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("count", "known", "kept"), [(0, [], 0), (9, [], 9), (9, [1, 1], 9), (9, [0, 0], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, count, known, kept):
    docs_df = create_documents_df(
        spark, [(doc_id, prose(doc_id)) for doc_id in range(count)]
    )
    scored_rows = classify_quality(
        docs_df,
        frame(spark, LABEL_SCHEMA, list(enumerate(known))),
        CoTrainingConfig(exchanges=1),
    ).collect()
    assert (len(scored_rows), sum(row.kept for row in scored_rows)) == (count, kept)
