"""Five-stage pipeline that turns raw documents into token shards for training.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, whatever their names. Text is never truncated, null text is
treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from race_lake.llm import jobs
from race_lake.llm.co_training import drop_low_quality
from race_lake.llm.decontamination import drop_contaminated
from race_lake.llm.mixing import assign_cyclic_weights, mix_documents
from race_lake.llm.simhash import deduplicate_by_simhash
from race_lake.storage.scratch import materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a co-trained classifier whose positive class is high-quality and non-toxic.

    Rows with null ids or metadata are classified normally, and duplicate rows get the same prediction.
    If there are no usable labels, all documents are kept.
    """
    is_positive = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return drop_low_quality(
        docs,
        jobs.read_input(spark, sf_dir, "labels").select(
            "doc_id", is_positive.alias("label")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest id in each cluster.

    Null ids sort last, and exactly one row is kept among ties or duplicates. All empty texts form one cluster.
    """
    return deduplicate_by_simhash(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows are checked independently, and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep the original id.

    Null is treated as a separate source, rows with the same id and text are sampled identically, and
    sources with no words are dropped.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as token shards, then read them back and return one row per document.

    Empty text produces only the end-of-document token. Null ids sort last, and every copy is written.
    """
    return jobs.round_trip_token_shards(docs, folder)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage. Shards are written to ``folder``, if given."""
    docs = jobs.read_texts(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return (
        final_stage(spark, docs, sf_dir, folder)
        if folder
        else final_stage(spark, docs, sf_dir)
    )
