"""Test column expressions on individual values. The malformed inputs are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from race_lake.functions.documents import is_json_object
from race_lake.functions.parsing import (
    clock_ms,
    parse_birthday,
    parse_date,
    parse_int,
    parse_lap_ms,
    parse_length_m,
)
from race_lake.functions.text import content_lines, fold_name, is_blank
from race_lake.functions.times import utc_date
from race_lake.session import session_settings
from tests.builders import frame, parse_utc_timestamp

CASES = {
    parse_int: {
        "3": 3,
        " 03 ": 3,
        "+2": 2,
        "-1": -1,
        "000000000000007": 7,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["2147483648", "3.0", "NC", "", "-", "1\n", "\t1", "٣", "1 2", None]
        ),
    },
    parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(["2023-02-29", "2024-2-9", "2024-02-09 ", "2024-02-09T00:00"]),
        **dict.fromkeys(["09/02/2024", "0000-01-01", None]),
    },
    parse_birthday: {
        "1997-09-30": date(1997, 9, 30),
        "01/09/1994": date(1994, 9, 1),
        **dict.fromkeys(
            ["09/30/1997", "1/9/1994", "01/09/1994\n", "01/01/0000", "x", None]
        ),
    },
    parse_lap_ms: {
        "1:29.897": 89_897,
        "10:00.001": 600_001,
        "0:00.001": 1,
        **dict.fromkeys(
            ["0:00.000", "1:60.000", "100:00.000", "1:29.89", " 1:29.897", None]
        ),
    },
    clock_ms: {"1:42:04.642": 6_124_642, "+1:02.534": 62_534, "+104.435": 104_435},
    parse_length_m: {
        "5137m": 5137,
        "5.25 km": 5250,
        **dict.fromkeys(["long", "5137", None]),
    },
    content_lines: {"a\r\n \t\n\nb\rc\n": ["a", "b\rc"], "": []},
    is_blank: {
        **dict.fromkeys(["", " \t", "  \u0085", None], True),
        **dict.fromkeys([" a", "​"], False),
    },
    fold_name: {
        " Zoé  VÄLE ": "zoe vale",
        "Zoé": "zoe",
        "Ørn": "ørn",
        "İz": "iz",
        None: None,
    },
    is_json_object: {
        **dict.fromkeys(
            [
                "{}",
                ' {"a": [1, {"b": null}]}\r\n',
                '{"a": 1, "a": 2}',
                '{"_": {"x": 1}}',
            ],
            True,
        ),
        **dict.fromkeys(
            ["", "null", "[{}]", "{} x", "{}{}", "{},{}", '{"a": {}', "{'a': 1}", None],
            False,
        ),
        **dict.fromkeys(
            [
                '{"a": 1,}',
                '{"a": 01}',
                '{"a": "x\ty"}',
                '{"a": "\\q"}',
                '{"a": 1}]}',
                '{"a": 1}}',
            ],
            False,
        ),
        **dict.fromkeys(["{},{}]}", '{"a": [{}', '{"a": "x', "{", '{"a": NaN}'], False),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_value_for_each_input(spark, function, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        texts_df = frame(spark, [(text,) for text in CASES[function]], "text string")
        assert (
            dict(texts_df.select("text", function(F.col("text"))).collect())
            == CASES[function]
        )


def test_is_json_object_matches_stdlib_parser_on_fuzzed_documents(spark):
    rng = random.Random(6)
    valid_json = json.dumps(
        {"a": [1, -2.5e3, {"b": None, "c": []}], "d": {"e": 'x"é', "f": True}, "g": {}}
    )

    def make_fuzzed_json():
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            inserted_text = rng.choice(["", *'{}[]",:\\ \t0.-ex'])
            num_removed = rng.choice([0, 1, 1, 9, 99])
            text = text[:position] + inserted_text + text[position + num_removed :]
        return text

    def parses_as_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts_df = frame(
        spark, [(make_fuzzed_json(),) for _ in range(20_000)], "text string"
    )
    results = dict(texts_df.select("text", is_json_object(F.col("text"))).collect())
    assert sum(results.values()) > 100
    assert [
        text for text, actual in results.items() if actual != parses_as_object(text)
    ] == []


def test_utc_date_uses_utc_day_boundaries(spark):
    timestamps = [
        "2024-01-01T00:00",
        "2023-12-31T23:59:59.999999",
        "1969-12-31T23:59:59.500000",
    ]
    dates_df = frame(
        spark,
        [(parse_utc_timestamp(timestamp),) for timestamp in timestamps],
        "moment timestamp",
    ).select(utc_date("moment"))
    assert [row[0] for row in dates_df.collect()] == [
        date(2024, 1, 1),
        date(2023, 12, 31),
        date(1969, 12, 31),
    ]
