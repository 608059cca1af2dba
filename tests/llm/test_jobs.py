"""End-to-end tests for the jobs and the corpus pipeline on complete input folders."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from race_lake.llm import cli, jobs
from race_lake.sql_definitions import build_query
from race_lake.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
    row_counts,
    frame,
    make_edge_case_documents,
    prose,
)
from tests.llm.test_token_shards import tokenizer_file
from tests.llm.test_warc import ROWS as ODD_PAGES

# Job name -> (input table, expected prefix of the output schema).
RESULTS = {
    "benchmark_leaks": ("documents", "doc_id bigint, contaminated boolean"),
    "simhash_groups": (
        "documents",
        "doc_id bigint, fingerprint string, component_id bigint",
    ),
    "compression_verdicts": (
        "documents",
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    ),
    "token_shard_checksums": (
        "documents",
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    ),
    "quality_scores": ("documents", "doc_id bigint, score double, kept boolean"),
    "archived_pages": (
        "pages",
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    ),
    "personal_data_report": (
        "documents",
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    ),
    "page_articles": (
        "pages",
        "page_id bigint, url string, text string, n_chars bigint",
    ),
    "source_mix": (
        "documents",
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    ),
    "url_verdicts": (
        "pages",
        "page_id bigint, host string, path string, rule string, verdict string",
    ),
}
BENCHMARK_ITEM = prose("item", 40)
JUNK = range(0, 200, 5)
INSULTING = range(1, 200, 5)
COPIES = (200, 201, 202)
LEAKING = (203,)


def write_input_folder(spark, path, **rows):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        pq.write_table(
            frame(spark, schema, rows.get(name, [])).toArrow(), path / f"{name}.parquet"
        )
    return str(path)


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory):
    # The low-quality text, toxic words and PII are all synthetic.
    texts = [
        prose(n).replace(" ", "!!! " if n in JUNK else " ")
        + " nitwit" * (n in INSULTING)
        for n in range(200)
    ]
    texts[3], texts[4] = (
        prose(3, 3000),
        f"kim@mail.example 192.0.2.1 {prose(4)} call (202) 555-0143",
    )
    texts += [
        texts[2],
        texts[2].replace(" ", "\n", 3),
        f"{texts[3]} more",
        f"{prose(203)} {BENCHMARK_ITEM}",
    ]
    edge_case_tables = {
        "documents": make_edge_case_documents(long_words=8000)
        + [(n, t, "en", f"s{n % 3}", len(t)) for n, t in enumerate(texts)],
        "labels": [(n, int(n not in JUNK), int(n in INSULTING)) for n in range(150)]
        + [(None, 1, 0), (199,)],
        "benchmark": [(1, BENCHMARK_ITEM), (None, None)],
        "pages": [
            *ODD_PAGES,
            (20, "HTTP://A.Example.NET/en/x?y", "<p>x"),
            (21, "http://example.net", "<p>y"),
        ],
    }
    return {
        "sample": sample_dir,
        "odd": write_input_folder(
            spark, tmp_path_factory.mktemp("odd"), **edge_case_tables
        ),
        "empty": write_input_folder(spark, tmp_path_factory.mktemp("empty")),
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", RESULTS)
def test_job_returns_expected_schema_and_one_row_per_input_row(
    spark, folders, name, tables
):
    table, schema_prefix = RESULTS[name]
    result_df = getattr(jobs, name)(spark, folders[tables])
    input_df = jobs.read_input(spark, folders[tables], table)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
    assert Counter(row[:1] for row in result_df.collect()) == row_counts(
        input_df, input_df.columns[0]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", ["archived_pages", "url_verdicts"])
def test_job_matches_reference_sql(spark, folders, name, tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT page_id, url, html FROM '{folders[tables]}/pages.parquet'"
        )
        expected = connection.sql(build_query(name)).to_arrow_table()
    assert_same_rows(getattr(jobs, name)(spark, folders[tables]), expected)


def test_pii_report_hashes_rule_based_spans_and_lists_all_spans(spark, folders):
    report = jobs.personal_data_report(spark, folders["odd"]).collect()
    rule_based_spans = "email:0:16,ip:17:26"
    phone_start = len(f"kim@mail.example 192.0.2.1 {prose(4)} call ")
    all_spans = f"{rule_based_spans},phone:{phone_start}:{phone_start + 14}"
    digest = hashlib.sha256(rule_based_spans.encode()).hexdigest()
    assert [tuple(row) for row in report if row.spans] == [
        (4, 1, 1, 0, 0, digest, all_spans, 3)
    ]


def test_stages_drop_expected_documents_and_shards_match_mix(spark, folders, tmp_path):
    stage_dfs = [jobs.read_input(spark, folders["odd"], "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folders["odd"])))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    doc_ids = [
        {doc_id for (doc_id,) in row_counts(df, "doc_id") if doc_id in range(1000)}
        for df in stage_dfs
    ]
    assert [before - after for before, after in zip(doc_ids, doc_ids[1:4])] == [
        {*JUNK, *INSULTING},
        {*COPIES},
        {*LEAKING},
    ]
    word_counts = [
        sum(len((row.text or "").split()) for row in df.collect())
        for df in stage_dfs[3:]
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=4500)

    def get_token_count_and_checksum(text):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        return len(token_ids), zlib.crc32(token_ids.tobytes())

    tokenizer = Tokenizer.from_file(tokenizer_file())
    result_df = corpus_pipeline.run(spark, folders["odd"], str(tmp_path / "shards"))
    assert row_counts(result_df.drop("start")) == Counter(
        (row.doc_id, *get_token_count_and_checksum(row.text))
        for row in stage_dfs[-1].collect()
    )


def test_pipeline_handles_empty_tables(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).isEmpty()


def test_cli_exposes_all_jobs_and_writes_output(spark, folders, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rules_dir = tmp_path / "rules"
    output_dir = str(tmp_path / "verdicts")
    cli.main(
        [
            "url_verdicts",
            "--data",
            folders["odd"],
            "--folder",
            str(rules_dir),
            "--output",
            output_dir,
        ]
    )

    assert {job.__name__ for job in cli.JOBS} == RESULTS.keys()
    assert list(rules_dir.glob("*.arrow"))
    assert (
        spark.read.parquet(output_dir).filter("page_id = 20").first().rule
        == "example.net/en/"
    )
