"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from race_lake.llm.boosting import BoostedTrees
from race_lake.llm.pii import find_pii, redact_pii, train_span_model
from race_lake.llm.pii_examples import generate_synthetic_examples
from race_lake.storage.scratch import materialize
from tests.llm.corpus import (
    row_counts,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def find_well_formed_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(get_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(get_digits(value)) <= 19 and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_boosted_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(1).integers(0, 10, (2000, 3)).astype(float)
    labels = ((features[:, 0] > 2) != (features[:, 1] > 5)).astype(float)
    trees = BoostedTrees.fit(
        features[:1500], labels[:1500], trees=20, depth=3, rate=0.3
    )
    assert ((trees.log_odds(features[1500:]) > 0) == labels[1500:]).all()
    scored_rows = (
        spark.createDataFrame(pa.table({"x": features[:50].tolist()}))
        .selectExpr(trees.sql("x"))
        .collect()
    )
    assert [row[0] for row in scored_rows] == pytest.approx(
        trees.log_odds(features[:50])
    )


def test_rule_based_spans_match_regex_reference(spark, model):
    rng = random.Random(1)
    fragments = [*"@.. -+()_1é😀\n", "a@b.c", "1.2.3", "255", "256", "007"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100", "00000000"]
    rows = make_edge_case_documents() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(900)
    ]
    expected = Counter((row[0], find_well_formed_spans(row[1] or "")) for row in rows)
    assert len({span[0] for _, spans in expected for span in spans}) == 4
    pii_rows = find_pii(create_documents_df(spark, rows), model).collect()
    assert (
        Counter(
            (row.doc_id, tuple(span[:3] for span in row.spans if span.certain))
            for row in pii_rows
        )
        == expected
    )


def test_ambiguous_spans_are_classified_by_format_and_context(spark, model):
    expected_redactions = {
        "You can reach me on (202) 555-0143 after six.": "You can reach me on [PHONE] after six.",
        "Please call 2025550143 today.": "Please call [PHONE] today.",
        "Send it to kim [at] example [dot] org please.": "Send it to [EMAIL] please.",
        "Their SSN is 219-09-9999.": "Their SSN is [NATIONAL_ID].",
        "Kim was born on 14/03/1987 in Leeds.": "Kim was born on [BIRTH_DATE] in Leeds.",
        "Pay into GB33BUKB20201555555555 by Friday.": "Pay into [IBAN] by Friday.",
        "Log in with password=9f3ab77c01d2e4f5aa first.": "Log in with password=[SECRET] first.",
        "It came from 2001:db8:85a3::8a2e:370:7334 twice.": "It came from [IP] twice.",
        "Use +1 (202) 555-0143 4111111111111111 here.": "Use [PHONE] [CARD] here.",
        "\ufeff😀 a@b.example\ufeff, 192.0.2.1": "\ufeff😀 [EMAIL]\ufeff, [IP]",
        "See 192.0.2.1@mail.example now.": "See [EMAIL] now.",
    }
    non_pii_texts = [
        "Your order 202-555-0143 has shipped.",
        "The counter stood at 2025550143 that day.",
        "The bridge opened on 14/03/1987 at 10:30:00.",
        "Fixed in commit 9f3ab77c01d2e4f5aa by hand.",
        "Licensed under version 4.0.1 in 2019, with pi as 3.14159265358979.",
        "",
        None,
    ]
    cases = [*expected_redactions.items(), *zip(non_pii_texts, non_pii_texts)]
    input_df, expected_df = (
        create_documents_df(spark, list(enumerate(texts))) for texts in zip(*cases)
    )
    assert row_counts(redact_pii(input_df, model)) == row_counts(expected_df)


def test_precision_recall_and_calibration_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 1500, seed=99).distinct()
    examples_df = materialize(held_out_df.selectExpr("xxhash64(text) AS doc_id", "*"))
    expected = {
        (row.doc_id, *span) for row in examples_df.collect() for span in row.spans
    }
    rows = find_pii(examples_df, model).collect()
    detected = {(row.doc_id, *span[:3]): span for row in rows for span in row.spans}
    model_probs = {
        key: span.probability for key, span in detected.items() if not span.certain
    }
    assert len(expected & detected.keys()) > 0.93 * len(expected) and len(
        model_probs
    ) > 0.5 * len(expected)
    precision = len(expected & model_probs.keys()) / len(model_probs)
    assert precision > 0.96 and np.mean(list(model_probs.values())) == pytest.approx(
        precision, abs=0.03
    )


def test_redaction_scales_to_long_runs_and_thousands_of_spans(spark, model):
    runs = [
        "a" * 400_000 + "@",
        "1" * 200_000,
        "1 " * 100_000,
        "+1" + " " * 400_000,
        "a@b" + ".c" * 100_000,
    ]
    rows = [
        (doc_id, f"{run} z@y.example")
        for doc_id, run in enumerate([*runs, "é a@b.example " * 10_000])
    ]
    redacted = dict(
        redact_pii(create_documents_df(spark, rows), model)
        .select("doc_id", "text")
        .collect()
    )
    assert all(text.endswith(" [EMAIL]") for text in redacted.values())
    assert redacted[5] == "é [EMAIL] " * 10_000 + " [EMAIL]"


def test_physical_plan_has_no_python_udfs_or_shuffles(spark, model, sample_dir):
    plan = get_physical_plan(
        find_pii(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert find_pii(create_documents_df(spark, []), model).isEmpty()
