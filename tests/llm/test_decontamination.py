"""Tests for benchmark decontamination against a dynamic programming edit distance reference."""

import random
from collections import Counter

import numpy as np
import pytest

from race_lake.llm.decontamination import (
    MatchConfig,
    find_leaks,
    list_leaks,
    drop_contaminated,
)
from race_lake.llm.edit_distance import (
    batch_substring_distances,
    build_position_masks,
    substring_distance,
)
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    row_counts,
    create_documents_df,
    frame,
    make_edge_case_documents,
    prose,
)


def reference_edit_distance(pattern, text):
    code_points = np.array([ord(char) for char in text])
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(pattern, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def brute_force_matches(rows, items, config):
    def normalize(text):
        return " ".join(
            "".join(
                char.lower()[0] if char.isalnum() else " " for char in text or ""
            ).split()
        )

    matches = Counter()
    for doc_id, text in ((row[0], normalize(row[1])) for row in rows):
        for item_id, item in (
            (item_id, normalize(item)) for item_id, item in set(items)
        ):
            max_edits = len(item) * config.error_percent // 100
            if (
                len(item) >= config.min_chars
                and (distance := reference_edit_distance(item, text)) <= max_edits
            ):
                matches[doc_id, item_id, distance, max_edits] += 1
            elif 0 < len(item) < config.min_chars and f" {item} " in f" {text} ":
                matches[doc_id, item_id, 0, 0] += 1
    return matches


def corrupt_text(text, n_edits, rng):
    """Apply `n_edits` random single-character deletions, substitutions or insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def test_scalar_and_batch_bit_parallel_distances_match_reference():
    rng = random.Random(1)
    patterns = [
        "".join(rng.choices("abc", k=length))
        for length in [*range(1, 65), 65, 130, 300]
    ]
    texts = ["".join(rng.choices("abcd", k=90)) for _ in patterns]
    expected = [reference_edit_distance(*pair) for pair in zip(patterns, texts)]
    assert [substring_distance(*pair) for pair in zip(patterns, texts)] == expected

    pattern_masks = [build_position_masks(pattern) for pattern in patterns[:64]]
    columns = (
        np.array(
            [masks.get(text[i], 0) for masks, text in zip(pattern_masks, texts)],
            np.uint64,
        )
        for i in range(90)
    )
    assert (
        batch_substring_distances(np.arange(1, 65), columns).tolist() == expected[:64]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(0),
        MatchConfig(2),
        MatchConfig(25, min_chars=1),
        MatchConfig(block_chars=300),
    ],
    ids=str,
)
def test_find_leaks_matches_brute_force(spark, matching):
    rng = random.Random(2)
    items = [
        (item_id, prose(f"item {item_id}", n_words))
        for item_id, n_words in enumerate([2, 6, 15, 30, 60])
    ]
    items += [
        (5, items[3][1]),
        items[2],
        (None, prose("unnamed", 20)),
        (6, None),
        (7, ""),
        (8, " ?! "),
    ]
    rows = make_edge_case_documents(long_words=3000)
    for doc_id in range(60):
        item = items[doc_id % 8][1]
        leak = corrupt_text(
            item,
            rng.randrange(len(item) * (matching.error_percent + 4) // 100 + 1),
            rng,
        )
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id % 3 * 20)} {leak} {prose(-doc_id, doc_id % 5 * 10)}",
            )
        )
    expected = brute_force_matches(rows, items, matching)
    assert len(expected) > 15
    assert (
        row_counts(
            find_leaks(
                create_documents_df(spark, rows),
                frame(spark, BENCHMARK_SCHEMA, items),
                matching,
            )
        )
        == expected
    )


def test_finds_leak_when_only_one_segment_is_unedited(spark):
    item = "".join(random.Random(3).choices("abcdefgh", k=99))

    def corrupt_segments_except(*intact_segments):
        return "".join(
            "x" if i % 10 == 4 and i // 10 not in intact_segments else char
            for i, char in enumerate(item)
        )

    rows = [(segment, corrupt_segments_except(segment)) for segment in range(10)] + [
        (10, corrupt_segments_except())
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows), frame(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert row_counts(leaks_df) == Counter((segment, 1, 9, 9) for segment in range(10))


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    item = prose("item", 40)
    rows = [
        (1, item[:100]),
        (2, item[100:]),
        (3, f"{prose(3, 500_000)}\n{item.upper().replace(' ', ' -- ')}"),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows).coalesce(1).sort("doc_id"),
        frame(spark, BENCHMARK_SCHEMA, [(7, item)]),
    )
    assert row_counts(leaks_df, "doc_id", "distance") == Counter([(3, 0)])


def test_short_items_require_exact_whole_word_match(spark):
    # Synthetic benchmark questions.
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, "Who won at Spa?"),
            (2, "谁赢得了比赛？"),
            (3, "who won at spa"),
            (4, "?!"),
        ],
    )
    contaminated_rows = [
        (1, "WHO won, at Spa"),
        (2, "Who won at Spa? Say who won at Spa."),
        (3, "请问谁赢得了比赛呢"),
    ]
    clean_rows = [
        (4, "Who won at Spain?"),
        (5, "Who win at Spa?"),
        (6, "Anywho won at Spa"),
        (7, "Who won"),
        (8, "at Spa"),
    ]
    docs_df = create_documents_df(spark, contaminated_rows + clean_rows).coalesce(1)
    assert row_counts(find_leaks(docs_df, benchmark_df)) == Counter(
        (*pair, 0, 0) for pair in [(1, 1), (1, 3), (2, 1), (2, 3), (3, 2)]
    )
    assert row_counts(drop_contaminated(docs_df, benchmark_df)) == row_counts(
        create_documents_df(spark, clean_rows)
    )


def test_drop_contaminated_preserves_clean_documents(spark):
    items = [(item_id, prose(f"item {item_id}", 30)) for item_id in range(4)]
    clean_rows = make_edge_case_documents()
    docs_df = create_documents_df(
        spark,
        clean_rows + [(item_id, f"{prose(item_id)} {text}") for item_id, text in items],
    )
    filtered_df = drop_contaminated(
        docs_df, frame(spark, BENCHMARK_SCHEMA, items), MatchConfig(block_chars=300)
    )
    assert row_counts(filtered_df) == row_counts(create_documents_df(spark, clean_rows))


def test_rows_with_duplicate_ids_are_matched_independently(spark):
    items = [(item_id, prose(f"item {item_id}", 30)) for item_id in range(4)]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, text)
            for doc_id in (1, None)
            for text in (prose(1), str(items), str(items))
        ],
    )
    for config in (MatchConfig(), MatchConfig(block_chars=200)):
        leak_counts_df = list_leaks(
            docs_df, frame(spark, BENCHMARK_SCHEMA, items), config
        ).selectExpr("doc_id", "size(leaks)")
        assert row_counts(leak_counts_df) == Counter(
            {(1, 0): 1, (1, 4): 2, (None, 0): 1, (None, 4): 2}
        )


def test_empty_inputs_produce_no_leaks(spark):
    docs_df = create_documents_df(spark, [(1, prose(1))])
    assert drop_contaminated(docs_df, frame(spark, BENCHMARK_SCHEMA, [])).count() == 1
    assert find_leaks(
        create_documents_df(spark, []), frame(spark, BENCHMARK_SCHEMA, [(1, prose(1))])
    ).isEmpty()
