"""Jobs that run each corpus operator with production settings on the full tables in a data directory.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``, each as ``NAME.parquet``.
Jobs that write files accept a new output ``folder`` and default to scratch space.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from race_lake.llm.co_training import classify_quality
from race_lake.llm.compression_bands import BandFittingConfig, classify_by_compression
from race_lake.llm.decontamination import list_leaks
from race_lake.llm.main_text import extract_main_text
from race_lake.llm.mixing import assign_cyclic_weights, plan_mix
from race_lake.llm.pii import find_pii, train_span_model
from race_lake.llm.pii_examples import generate_synthetic_examples
from race_lake.llm.simhash import near_duplicate_groups
from race_lake.llm.token_shards import read_documents, write_token_shards
from race_lake.llm.url_filter import classify_urls, write_rule_index
from race_lake.llm.warc import read_archives, write_archives
from race_lake.sources.tables import table_path
from race_lake.storage import files
from race_lake.storage.scratch import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
_SMALL_FILE_BYTES = 128 << 20


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status, matched benchmark items and minimum edit distance."""
    return list_leaks(
        read_texts(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.array_min("leaks.distance").alias("least_distance"),
        F.to_json("leaks").alias("leaks"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash over three-word shingles differs by at most three bits."""
    groups_df = near_duplicate_groups(
        read_texts(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by word counts and by compression ratio relative to others of similar length in their language."""
    classified_df = classify_by_compression(
        read_texts(spark, data_dir, "documents"),
        fitting=BandFittingConfig(by=("lang",)),
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return classified_df.select(
        *leading_cols,
        *(name for name in classified_df.columns if name not in leading_cols),
    )


def token_shard_checksums(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write compressed token shards and return each document's offset, token count and checksum."""
    return round_trip_token_shards(read_input(spark, data_dir, "documents"), folder)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier co-trained on the quality labels."""
    labels_df = read_input(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return classify_quality(read_texts(spark, data_dir, "documents"), labels_df)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives and read back the verified records."""
    folder = folder or scratch_path(spark, "archives")
    write_archives(read_input(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    return read_archives(spark, folder).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("refers_to_page").alias("refers_to"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a SHA-256 digest of those flagged ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    pii_df = find_pii(
        read_texts(spark, data_dir, "documents"),
        train_span_model(generate_synthetic_examples(spark)),
    )
    return pii_df.select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    return extract_main_text(read_input(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix totalling 150% of the corpus word count, with at most two epochs per source."""
    weights = assign_cyclic_weights(
        read_input(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return plan_mix(read_texts(spark, data_dir, "documents"), weights)


def url_verdicts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Index the URL rules and classify each page as allowed or blocked. Pages with no matching rule are allowed."""
    folder = folder or scratch_path(spark, "url-rules")
    write_rule_index(
        spark.createDataFrame(
            list(URL_RULES), "host string, path string, verdict string"
        ),
        folder,
    )
    return classify_urls(read_input(spark, data_dir, "pages"), folder)


def round_trip_token_shards(
    documents: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_dir`` defaults to the local directory in the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    tokenizer_dir = (
        tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    write_token_shards(documents, folder, f"{tokenizer_dir}/{TOKENIZER}", END_ID)
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return read_documents(spark, folder).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-intensive processing.

    A single small file would be read by one task, so it is repartitioned across all cores.
    """
    df = read_input(spark, data_dir, name)
    path = table_path(data_dir, name)
    if files.is_file(spark, path) and files.size(spark, path) <= _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
