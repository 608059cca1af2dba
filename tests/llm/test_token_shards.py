"""Test lossless round trips through grammar compression and token shard files."""

import os
import shutil
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from race_lake.llm.grammar import Grammar
from race_lake.llm.token_shards import (
    list_shards,
    read_documents,
    read_span,
    write_token_shards,
)
from race_lake.llm.tokenizing import build_text_encoder
from tests.llm.corpus import create_documents_df, make_edge_case_documents, prose


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    runs=st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 300)),
        max_size=12,
    ),
    scale=st.sampled_from([1, 21_000, 70_000]),
    max_rules=st.sampled_from([0, 3, 2535, 16_000]),
)
def test_grammar_round_trips_token_ids(runs, scale, max_rules):
    ids = np.array(
        [value * scale for values, repeats in runs for value in values * repeats],
        np.uint32,
    )
    grammar = Grammar.of(ids, max_rules)
    assert len(grammar.rules) <= max_rules
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()


def test_grammar_nests_rules_and_decodes_any_range():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 5000, 12) for _ in range(200)]
    ids = np.concatenate([phrases[i] for i in rng.integers(0, 200, 8000)])
    grammar = Grammar.of(ids, 16_000)
    assert len(grammar.sequence) + 2 * len(grammar.rules) < len(ids) / 5
    assert grammar.lengths.max() >= 12 and len(grammar.marks) > 3
    edge_cases = [
        (0, 0),
        (0, 1),
        (len(ids) - 1, len(ids) + 9),
        (grammar.marks[1], grammar.marks[2]),
    ]
    for start, stop in [*edge_cases, *np.sort(rng.integers(0, len(ids), (50, 2)))]:
        assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_full_texts(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = build_text_encoder(tokenizer.to_str())
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2028\u0301",
        "'s",
        "'",
        "Σ",
        "İ",
        "12",
        "the",
        "<|endoftext|>",
        "!",
        "😀",
    ]
    fragments += ["<|ENDOFTEXT|>", "The", "É", "ß", ".", ", ", " "]

    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments) | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts)).to_pylist() == expected

    assert_encodings_match()


def test_shards_contain_all_documents_in_order(spark, tmp_path):
    rows = make_edge_case_documents() + [(50 - i, prose(i, i * 7)) for i in range(80)]
    output_dir = str(tmp_path / "shards with 100% odd name")
    write_token_shards(
        create_documents_df(spark, rows),
        output_dir,
        tokenizer_file(),
        end_id=1,
        shard_tokens=2000,
    )
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(
        next(tmp_path.glob("*/*.repair")), f"{output_dir}/part-0000000-lost.repair"
    )

    tokenizer = Tokenizer.from_file(tokenizer_file())
    stored_rows = sorted(
        read_documents(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in stored_rows
    ) == Counter(
        (row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1)
        for row in rows
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None, None]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(len(row.ids) // 4 for row in stored_rows[:-1])]
    ).tolist()

    token_stream = unpack_token_ids(b"".join(row.ids for row in stored_rows))
    shards = list_shards(spark, output_dir).collect()
    assert len(shards) > len({shard.file for shard in shards}) > 1
    assert sum(shard.bytes for shard in shards) < 2 * len(token_stream)
    span_rows = sorted(read_span(spark, output_dir, 1500, 7000).collect())
    assert len(span_rows) < len(shards) / 2 and span_rows[0].start == 1500
    assert (
        unpack_token_ids(b"".join(row.ids for row in span_rows))
        == token_stream[1500:7000]
    )


def test_empty_table_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    write_token_shards(
        create_documents_df(spark, []), output_dir, tokenizer_file(), end_id=1
    )
    assert read_documents(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(
            create_documents_df(spark, []), output_dir, tokenizer_file(), end_id=1
        )
