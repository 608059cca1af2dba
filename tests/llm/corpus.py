"""Small synthetic corpora with text generated from random syllables."""

import random
from collections import Counter

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """key key_ lot salt size quota copy rank label score kept spans fingerprint leader start ids payload content
    page host path rule verdict site weight ratio n_words item_id distance measures metadata""".split()

_SYLLABLES = [consonant + vowel for consonant in "dlmnrst" for vowel in "aeio"]
_VOCABULARY = [
    "".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 4)) for n in range(3000)
]
_FREQUENCIES = [1 / (rank + 4) for rank in range(len(_VOCABULARY))]


def prose(seed, words=120):
    rng = random.Random(seed)
    sampled_words = rng.choices(_VOCABULARY, _FREQUENCIES, k=words)
    return " ".join(
        word + "." if rng.random() < 0.08 else word for word in sampled_words
    )


def table(schema, rows):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, schema, rows):
    """Create a three-partition DataFrame, padding short rows with nulls and adding columns with conflicting names."""
    arrow_table = table(schema, rows)
    for name in CONFLICTING_COLUMNS:
        if name not in schema.names:
            arrow_table = arrow_table.append_column(
                name, pa.array([f"own {name}"] * len(arrow_table), pa.string())
            )
    return spark.createDataFrame(arrow_table).repartition(3)


def create_documents_df(spark, rows):
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_documents(first_id=1000, long_words=60_000):
    """Return documents covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    duplicate_row = (first_id + 4, prose("twice"), "en", "web", 1)
    return [
        (first_id, None),
        (first_id + 1, "", "en", "web", 0),
        (first_id + 2, " \t\r\n\x0b\x0c ", None, "web", 7),
        (first_id + 3, prose("long", long_words), "en", None, None),
        duplicate_row,
        duplicate_row,
        (first_id + 5, prose("tie"), "de", "web", -5),
        (first_id + 5, prose("other tie"), "de", "books", 1 << 62),
        (
            first_id + 6,
            "Ünï\u00a0çödé ΣΑΣ İ 日本語 😀 e\u0301 \x00 \x1c \u2028 ABC",
            "",
            "",
            3,
        ),
        (None, prose("no id"), "fr", "books", 9),
        (None, None),
    ]


def row_counts(df, *columns):
    """Count the occurrences of each distinct row, optionally restricted to ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
