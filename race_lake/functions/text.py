"""Text helpers for line splitting, blank detection and name normalisation."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(body: Column) -> Column:
    """Split text on LF or CRLF, removing the line endings."""
    return F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")


def has_content(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) != ""


def content_lines(body: Column) -> Column:
    """Split text into lines, dropping those that are empty or contain only spaces and tabs."""
    return F.filter(split_lines(body), has_content)


def is_blank(text: Column) -> Column:
    """Check whether a value is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def fold_name(text: Column) -> Column:
    """Normalise a name: strip accents, convert to lowercase, and collapse and trim spaces.

    Spark has no built-in Unicode normalisation, so that step uses an Arrow UDF.
    """
    decompose = F.arrow_udf(lambda names: pc.utf8_normalize(names, "NFD"), "string")
    unaccented = F.regexp_replace(decompose(text), r"\p{M}", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), " +", " "))
