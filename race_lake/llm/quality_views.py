"""Two feature views of a document with disjoint inputs: one built from its text and one from its metadata."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from race_lake.llm.batches import TextFunction, WordBatch, map_texts, to_struct_array

METADATA_SLOTS = 512
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_MIN_MARKER_DOCUMENTS = 3
_MIN_MARKER_Z_SCORE = 4.0


def distinct_normalised_words(text: Column) -> Column:
    """Return the distinct words of a text, lowercased and stripped of leading and trailing punctuation."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"))
    return F.array_remove(
        F.array_distinct(
            F.transform(words, lambda word: F.btrim(word, F.lit(_PUNCTUATION)))
        ),
        "",
    )


def select_marker_words(labelled: DataFrame) -> list[str]:
    """Return the ``words`` whose documents have a mean ``label`` significantly above or below the overall mean."""
    mean = labelled.agg(F.avg("label")).first()[0]
    if mean in (None, 0, 1):
        return []
    by_word = labelled.select(F.explode("words").alias("word"), "label").groupBy("word")
    z_score = F.sum(F.col("label") - mean) / F.sqrt(F.count("*") * mean * (1 - mean))
    significant_words = by_word.agg(
        F.count("*").alias("documents"), F.round(z_score, 6).alias("deviations")
    ).filter(
        (F.col("documents") >= _MIN_MARKER_DOCUMENTS)
        & (F.abs("deviations") >= _MIN_MARKER_Z_SCORE)
    )
    return sorted(row.word for row in significant_words.select("word").collect())


def text_view(text: Column, markers: Sequence[str]) -> Column:
    """Return word shape and repetition ratios (``shares``) and the indices of the ``markers`` found in the text."""

    def make_featurizer() -> TextFunction:
        return partial(_text_features, markers=pa.array(markers, pa.string()))

    return map_texts(
        text, make_featurizer, "struct<shares: array<float>, markers: array<int>>"
    )


def metadata_view(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column to a feature index. Numbers are bucketed by order of magnitude, and null counts as a value."""

    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.floor(F.log2(F.abs(value.cast("double")) + 1))
        return F.pmod(F.hash(F.lit(name), value), METADATA_SLOTS)

    return F.array(*map(hash_column, columns)).cast("array<int>")


def _text_features(texts: pa.Array, markers: pa.Array) -> pa.Array:
    words = WordBatch.of(texts)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    normalised = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    normalised_lengths = pc.utf8_length(normalised).to_numpy()
    shape_masks = [
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.utf8_is_alpha(normalised),
        pc.ends_with(vocabulary, "."),
        pc.ends_with(vocabulary, ","),
        lengths - normalised_lengths >= 2,
        normalised_lengths == 0,
        normalised_lengths <= 3,
        normalised_lengths >= 8,
        normalised_lengths >= 20,
    ]
    feature_counts = [words.total(np.asarray(mask)[words.ids]) for mask in shape_masks]
    earlier, later = words.repeated_windows(2)
    for repeat_positions in (later, later[later - earlier == 1]):
        feature_counts.append(
            np.bincount(words.owners[repeat_positions], minlength=len(texts))
        )
    ratios = (
        np.column_stack([*feature_counts, np.ones(len(texts))])
        / np.maximum(words.counts, 1)[:, None]
    )

    word_marker_ids = (
        pc.index_in(normalised, markers.cast(normalised.type))
        .fill_null(-1)
        .to_numpy()[words.ids]
    )
    doc_marker_keys = np.unique(
        words.owners[word_marker_ids >= 0].astype(np.int64) * len(markers)
        + word_marker_ids[word_marker_ids >= 0]
    )
    doc_indices, marker_ids = np.divmod(doc_marker_keys, max(len(markers), 1))
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    dense = pa.FixedSizeListArray.from_arrays(
        ratios.astype(np.float32).ravel(), ratios.shape[1]
    )
    return to_struct_array(
        shares=dense.cast(pa.list_(pa.float32())),
        markers=pa.ListArray.from_arrays(
            offsets.astype(np.int32), marker_ids.astype(np.int32)
        ),
    )
