"""Tests for the compression filter: word counts against a pure Python reference, and rejection reasons."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from race_lake.llm.batches import WordBatch
from race_lake.llm.compression_bands import (
    CompressionThresholds,
    BandFittingConfig,
    classify_by_compression,
)
from tests.llm.corpus import (
    row_counts,
    create_documents_df,
    make_edge_case_documents,
    prose,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_encoded_noise(seed, n_words):
    """Return space-separated words of Base85-encoded random bytes."""
    rng = random.Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "<c>", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    rows = make_edge_case_documents() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id * 3))) for doc_id in range(120)
    ]
    rows += [(200, "a b"), (201, "c a b"), (202, "c"), (203, "a a a a")]
    assert row_counts(
        classify_by_compression(create_documents_df(spark, rows)), *COUNT_COLUMNS
    ) == Counter(reference_counts(row[0], row[1] or "") for row in rows)


def test_repeated_windows_are_exact_when_vocabulary_is_too_large_to_pack():
    word_ids = np.array([0, 1, 2, 1 << 20, 1, 2, 0, 1, 2])
    batch = WordBatch(
        pa.nulls(1 << 22),
        word_ids,
        np.zeros(len(word_ids), int),
        np.array([len(word_ids)]),
    )
    assert [starts.tolist() for starts in batch.repeated_windows(3)] == [[0], [6]]


def test_assigns_rejection_reasons_and_keeps_short_and_long_prose(spark):
    def make_padded_text(n_words):
        return " ".join(f"{'=' * 60}{i}" for i in range(n_words))

    unique_words = list(dict.fromkeys(prose(9, 400).split()))
    texts_by_reason = {
        None: [
            *(prose(n, n) for n in (50, 200, 2000, 200_000)),
            " ".join(unique_words[:45] + unique_words[:15]),
        ],
        "too_short": [None, "", prose(1, 49)],
        "repeated_words": [" ".join(unique_words[:44] + unique_words[:15])],
        "repetitive": [make_padded_text(60), make_padded_text(5000)],
        "incompressible": [make_encoded_noise(1, 60), make_encoded_noise(2, 5000)],
        "chunks_out_of_band": [f"{make_encoded_noise(3, 200)} {make_padded_text(100)}"],
    }
    cases = [
        (reason, text) for reason, texts in texts_by_reason.items() for text in texts
    ]
    classified_df = classify_by_compression(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
        )
    )
    assert row_counts(classified_df, "doc_id", "reason", "kept") == Counter(
        (doc_id, reason, reason is None) for doc_id, (reason, _) in enumerate(cases)
    )


def test_thresholds_are_interpolated_by_log_length():
    low, high = CompressionThresholds(limits=((16, 0.5, 1.0), (256, 0.25, 0.5))).at(
        np.array([0, 16, 64, 256, 1 << 30])
    )
    assert (low.tolist(), high.tolist()) == (
        [0.5, 0.5, 0.375, 0.25, 0.25],
        [1.0, 1.0, 0.75, 0.5, 0.5],
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_by_compression(create_documents_df(spark, [])).isEmpty()
    assert classify_by_compression(
        create_documents_df(spark, []), fitting=BandFittingConfig()
    ).isEmpty()


def make_stuffed_text(seed, n_words):
    """Return prose with filler between the words that still passes the fixed thresholds."""
    return prose(seed, n_words).replace(" ", "$$ ")


def get_rejection_reasons(spark, rows, fitting_config):
    classified_df = classify_by_compression(
        create_documents_df(spark, rows), fitting=fitting_config
    )
    return {
        row.doc_id: row.reason for row in classified_df.filter("NOT kept").collect()
    }


def test_fitted_bands_reject_outliers_per_language(spark):
    rows = [(doc_id, prose(doc_id, 200 + doc_id), None) for doc_id in range(600)]
    rows += [
        (1000, make_stuffed_text("junk", 300), None),
        (1001, f"{prose('code', 330)} {make_encoded_noise(1, 20)}", None),
    ]
    rows += [(1002, make_stuffed_text("other script", 300), "xx")]
    outliers = {1000: "repetitive", 1001: "incompressible"}
    assert get_rejection_reasons(spark, rows, None) == {}
    assert (
        get_rejection_reasons(spark, rows, BandFittingConfig(by=("lang",))) == outliers
    )
    assert get_rejection_reasons(spark, rows, BandFittingConfig()) == outliers | {
        1002: "repetitive"
    }


def test_fitted_bands_keep_prose_despite_many_near_duplicates(spark):
    rows = [(doc_id, prose(doc_id, 200 + doc_id)) for doc_id in range(600)]
    rows += [(1000 + i, f"{make_stuffed_text('copied', 300)} {i}") for i in range(900)]
    assert get_rejection_reasons(spark, rows, BandFittingConfig()) == {}


def test_falls_back_to_fixed_thresholds_with_too_few_documents(spark):
    docs_df = create_documents_df(spark, make_edge_case_documents(long_words=5000))
    assert row_counts(
        classify_by_compression(
            docs_df, fitting=BandFittingConfig(by=("lang", "ratio"))
        )
    ) == row_counts(classify_by_compression(docs_df))
