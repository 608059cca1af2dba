"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from race_lake.llm import golay
from race_lake.llm.simhash import (
    fuzzy_keys,
    near_duplicate_groups,
    spanning_links,
    deduplicate_by_simhash,
)
from tests.llm.corpus import (
    row_counts,
    create_documents_df,
    make_edge_case_documents,
    prose,
)


def to_bitmask(bits):
    return sum(1 << bit for bit in bits)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_bitmask(
        bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


def make_corpus():
    rows = make_edge_case_documents() + [
        (900, "One"),
        (901, "oNE"),
        (902, "one two"),
        (903, "É"),
        (904, "é"),
    ]
    for cluster in range(8):
        words = prose(cluster, 400).split()
        for variant in range(6):
            words[37 * variant] = f"edit{variant}"
            rows.append((100 - 8 * variant - cluster, " ".join(words)))
    return rows


def test_words_up_to_two_bits_apart_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 300)

    def get_codeword_keys(values):
        return set(zip(*map(np.ndarray.tolist, golay.nearby_codewords(values))))

    assert set(
        Counter(position for position, _ in get_codeword_keys(words)).values()
    ) == {1, 6}
    for first_bit, second_bit in combinations(range(24), 2):
        shared_keys = get_codeword_keys(words) & get_codeword_keys(
            words ^ (1 << first_bit | 1 << second_bit) % (1 << 23)
        )
        assert len({position for position, _ in shared_keys}) == len(words)


def test_fingerprints_up_to_three_bits_apart_share_a_key():
    flip_masks = np.array(
        [
            to_bitmask(bits)
            for count in range(4)
            for bits in combinations(range(64), count)
        ],
        np.uint64,
    )
    for base in np.random.default_rng(2).integers(0, 1 << 64, 6, np.uint64):
        neighbors = (flip_masks ^ base).view(np.int64)
        tables = zip(fuzzy_keys(neighbors[:1]), fuzzy_keys(neighbors))
        matches = [
            fingerprints[np.isin(keys, base_keys)]
            for (base_keys, _), (keys, fingerprints) in tables
        ]
        assert len(np.unique(np.concatenate(matches))) == len(neighbors)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("max_distance", "slice_rows"), [(3, 2048), (3, 8), (1, 8), (2, 64)]
)
def test_spanning_links_are_sparse_and_preserve_components_for_any_slice_size(
    spark, max_distance, slice_rows
):
    rng = random.Random(3)
    bases = [rng.getrandbits(63) - (1 << 62) for _ in range(3)]
    fingerprints = {
        rng.choice(bases) ^ to_bitmask(rng.sample(range(62), rng.randrange(6)))
        for _ in range(1200)
    }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": sorted(fingerprints)})
    )
    edges = [
        tuple(edge)
        for edge in spanning_links(fingerprints_df, max_distance, slice_rows).collect()
    ]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, brute_force_pairs(fingerprints, max_distance)
    )
    assert len(edges) < 3 * len(fingerprints)


def test_groups_and_deduplication_match_brute_force(spark):
    rows = make_corpus()
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = connected_components(
        distinct_fingerprints, brute_force_pairs(distinct_fingerprints)
    )
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    actual = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, value % (1 << 64), min_doc_id) for doc_id, value, min_doc_id in actual
    ) == Counter(
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    )

    deduplicated_df = deduplicate_by_simhash(create_documents_df(spark, rows))
    assert deduplicated_df.columns == create_documents_df(spark, rows).columns
    assert row_counts(deduplicated_df) <= row_counts(create_documents_df(spark, rows))
    assert row_counts(deduplicated_df, "doc_id") == Counter(
        (get_min_doc_id(min(members)),) for members in set(components.values())
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert deduplicate_by_simhash(create_documents_df(spark, [])).isEmpty()


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="up to 3 bits"):
        spanning_links(spark.range(1).toDF("fingerprint"), max_distance=4)
