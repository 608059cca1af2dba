"""Parsers for the feed's string fields. Invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^ *[+-]?\d+ *\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_DATE = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_LAP_TIME = r"^(?!0+:00\.000)\d{1,2}:[0-5]\d\.\d{3}\z"
_LENGTH = r"(?i)^ *(\d+(?:\.\d+)?) *k?m *\z"


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as an INT; ``NC`` and ``3.0`` become null."""
    return F.when(text.rlike(_INTEGER), text).try_cast("int")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE), text).try_cast("date")


def parse_birthday(text: Column) -> Column:
    """Parse a date in either of the feed's formats, ``yyyy-MM-dd`` or ``dd/MM/yyyy``."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return (
        F.when(text.rlike(_ISO_DATE), text)
        .when(text.rlike(_DAY_FIRST_DATE), iso_text)
        .try_cast("date")
    )


def clock_ms(text: Column) -> Column:
    """Convert a ``[[H:]M:]S.mmm`` duration to milliseconds. The format must already be validated."""
    parts = F.split(text, "[:.]")
    milliseconds, seconds, minutes, hours = (
        F.coalesce(F.try_element_at(parts, F.lit(-offset)).try_cast("long"), F.lit(0))
        for offset in (1, 2, 3, 4)
    )
    return ((hours * 60 + minutes) * 60 + seconds) * 1000 + milliseconds


def parse_lap_ms(text: Column) -> Column:
    """Parse a positive ``M:SS.mmm`` lap time into milliseconds."""
    parts = (F.substring_index(text, ":", 1), text.substr(-6, 2), text.substr(-3, 3))
    minutes, seconds, milliseconds = (part.try_cast("long") for part in parts)
    return F.when(text.rlike(_LAP_TIME), (minutes * 60 + seconds) * 1000 + milliseconds)


def parse_length_m(text: Column) -> Column:
    """Parse a circuit length such as ``5137m`` or ``5.137 km`` into metres."""
    length = F.regexp_extract(text, _LENGTH, 1).try_cast("double")
    return F.when(text.rlike("[kK]"), length * 1000).otherwise(length)
