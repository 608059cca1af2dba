"""Tests for source mixing: target sizes against an exact water-filling reference, and sampling accuracy."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from race_lake.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.llm.corpus import (
    row_counts,
    create_documents_df,
    frame,
    make_edge_case_documents,
    get_physical_plan,
)

WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})
SOURCE_COUNTS = {
    "hot": 9000,
    "mid": 2000,
    "small": 800,
    "tiny": 20,
    None: 300,
    "unwanted": 50,
}
SOURCE_WEIGHTS = [
    ("hot", 2),
    ("mid", 1),
    ("mid", 1),
    ("small", 1),
    ("tiny", 9),
    (None, 0.25),
    ("unwanted", None),
    ("absent", 5),
]


def make_corpus():
    sources = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
    rows = [
        (2000 + i, "word " * (i % 23), "en", source) for i, source in enumerate(sources)
    ]
    return (
        rows + make_edge_case_documents(long_words=2000) + [(1, None, None, "wordless")]
    )


def reference_targets(sizes, config):
    weights = {
        source: sum(Fraction(w or 0) for name, w in SOURCE_WEIGHTS if name == source)
        for source in sizes
    }
    targets = dict.fromkeys(sizes, 0)
    remaining = Fraction(config.budget) * sum(sizes.values())
    uncapped_sources = {source for source in sizes if weights[source]}
    while remaining and uncapped_sources:
        share = remaining / sum(weights[source] for source in uncapped_sources)
        remaining = 0
        for source in list(uncapped_sources):
            targets[source] += share * weights[source]
            if (
                excess := targets[source] - Fraction(config.max_epochs) * sizes[source]
            ) > 0:
                targets[source], remaining = (
                    targets[source] - excess,
                    remaining + excess,
                )
                uncapped_sources.remove(source)
    return targets


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "mix",
    [
        MixConfig(),
        MixConfig(0.3),
        MixConfig(1.0, 2.5, max_broadcast_bytes=0),
        MixConfig(2.0),
        MixConfig(9.0, 3.0),
    ],
    ids=str,
)
def test_sampled_source_sizes_are_within_half_a_document_of_target(spark, mix):
    rows = make_corpus()
    plan_rows = plan_mix(
        create_documents_df(spark, rows),
        frame(spark, WEIGHTS_SCHEMA, SOURCE_WEIGHTS),
        mix,
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))) for row in rows
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, mix).items():
        group = rows_by_source[source]
        assert [*{(row.source_size, row.target) for row in group}] == [
            (sizes[source], pytest.approx(float(target)))
        ]
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        assert all(
            abs(row.repeats - target / max(sizes[source], 1)) < 1 for row in group
        )


def test_mix_matches_plan_and_depends_on_seed_not_partitioning(spark):
    docs_df = create_documents_df(spark, make_corpus()[8000:])
    weights_df = frame(
        spark, WEIGHTS_SCHEMA, [*SOURCE_WEIGHTS, ("web", 1), ("books", 1)]
    )
    plan_rows = plan_mix(docs_df, weights_df).collect()
    mixed_df = mix_documents(docs_df.repartition(7), weights_df)
    assert row_counts(mixed_df).keys() <= row_counts(docs_df).keys()
    assert row_counts(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan_rows for _ in range(row.repeats)
    )
    assert row_counts(mixed_df, "doc_id") != row_counts(
        mix_documents(docs_df, weights_df, MixConfig(seed=1)), "doc_id"
    )
    assert not re.search(
        "Python|Arrow|Pandas|SortMergeJoin", get_physical_plan(mixed_df)
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark, as_if_large):
    sources = [
        "",
        "B",
        "a",
        *sorted(f"s{i}" for i in range(40)),
        "é",
        "\uffff",
        "😀",
        None,
    ]
    weights_df = assign_cyclic_weights(
        create_documents_df(
            spark, [(1, "x", "en", source) for source in sources[::-1] * 2]
        ),
        (3, 1, 2),
    )
    assert dict(weights_df.collect()) == dict(zip(sources, (3, 1, 2) * 20))


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert mix_documents(empty_df, assign_cyclic_weights(empty_df, (3, 1, 2))).isEmpty()
