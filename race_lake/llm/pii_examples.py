"""Synthetic sentences with labelled PII and hard negatives, for training when no annotated text is available.

Values are generated from templates, where ``#`` is a digit, ``%`` a hexadecimal digit, ``?`` a lowercase
letter, ``^`` an uppercase letter or digit and ``*`` any letter or digit. Hardcoded numbers are published
test values.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_NEUTRAL_PREFIXES = (
    "",
    "????? ",
    "?? ",
    "it is ",
    "???????, ",
    "????.\n",
    "see ",
    "(",
    "???: ",
)
_SUFFIXES = (
    "",
    ".",
    ". ????",
    " ????? ???",
    " ?? ??????",
    ", ???",
    "\n?????",
    ") ????",
    "!! ????",
    '" ???',
)
_CARDS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "4111111111111111",
    "3782 822463 10005",
)
_REFERENCE_NUMBERS = (*_CARDS[:3], "###-###-####", "###-##-####")
_OBFUSCATED_EMAILS = (
    "???? at ????? dot org",
    "?????[at]????[dot]com",
    "??? (at) ????.net",
)
_IP_ADDRESSES = (
    "1##.##.1##.#",
    "##.1##.#.##",
    "2001:db8:%%%%::%%%",
    ":".join(["%%%%"] * 8),
)
_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+# (###) ###-####",
    "+## ## #### ####",
)
_LOCAL_PHONES = (
    "##########",
    "### ### ####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0###/#######",
)
_IBANS = (
    "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432",
    "NL91 ABNA 0417 1643 00",
    "BE68539007547034",
)
_DATES = ("19##-0#-1#", "2#/0#/19##", "#.#.19##", "20##-1#-2#", "0#/1#/##")
_CODES = (
    "#" + "%" * 39,
    "%" * 30 + "a#",
    "a#" + "%" * 16,
    "?#" + "*" * 22,
    "??????####",
    "%%%%%%%#-%%%%-%%%%-%%%%",
)
_AMOUNTS = ("### ### ####", "#########", "## ### ###", "################")
_SMALL_NUMBERS = ("##", "####", "#.##.##", "#.#", "3##.4##.##.9##")
_PRODUCTS = ("XK##^^^^^^^^", "RS## #### ####", "?????-####", "????????#", "???_????_##")

# Each entry is (kind, prefixes, values, suffixes). A kind of None marks a hard negative.
_SENTENCE_TEMPLATES = (
    (
        "email",
        (*_NEUTRAL_PREFIXES, "mail "),
        ("?????.##@????#.example.com", "????@??????.example"),
        _SUFFIXES,
    ),
    ("email", (*_NEUTRAL_PREFIXES, "write to "), _OBFUSCATED_EMAILS, _SUFFIXES),
    ("ip", (*_NEUTRAL_PREFIXES, "client "), _IP_ADDRESSES, _SUFFIXES),
    ("card", (*_NEUTRAL_PREFIXES, "card ", "Visa: "), _CARDS, _SUFFIXES),
    ("phone", (*_NEUTRAL_PREFIXES, "call ", "Tel: "), _PHONES, _SUFFIXES),
    (
        "phone",
        ("call ", "phone: ", "Tel. ", "mobile number ", "fax "),
        _LOCAL_PHONES,
        _SUFFIXES,
    ),
    ("iban", (*_NEUTRAL_PREFIXES, "IBAN "), _IBANS, _SUFFIXES),
    (
        "iban",
        ("IBAN: ", "bank account "),
        ("DE## #### #### #### #### ##", "AT##################"),
        _SUFFIXES,
    ),
    ("national_id", (*_NEUTRAL_PREFIXES, "SSN "), ("###-##-####",), _SUFFIXES),
    (
        "national_id",
        ("SSN: ", "social security number "),
        ("#########", "### ## ####"),
        _SUFFIXES,
    ),
    ("birth_date", ("born ", "born on ", "date of birth: ", "DOB "), _DATES, _SUFFIXES),
    (
        "secret",
        ("password=", 'token = "', "api_key: ", "Bearer ", "the secret is "),
        _CODES,
        _SUFFIXES,
    ),
    (
        "secret",
        _NEUTRAL_PREFIXES,
        ("AKIA" + "^" * 15 + "#", "???_" + "*" * 35 + "#", "sk_????_#" + "*" * 23),
        _SUFFIXES,
    ),
    (
        None,
        ("order ", "invoice no. ", "tracking: ", "serial ", "ISBN "),
        _REFERENCE_NUMBERS,
        _SUFFIXES,
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, "timestamp ", "total $"),
        ("##########", "#########", "#############", "0####-####"),
        _SUFFIXES,
    ),
    (None, _NEUTRAL_PREFIXES, _AMOUNTS, (" km", " people", " bytes", " EUR")),
    (
        None,
        (*_NEUTRAL_PREFIXES, "published ", "updated: "),
        (*_DATES, "1#:##:##", "19##-20##"),
        _SUFFIXES,
    ),
    (None, (*_NEUTRAL_PREFIXES, "commit ", "checksum: ", "hash="), _CODES, _SUFFIXES),
    (
        None,
        (*_NEUTRAL_PREFIXES, "version ", "call ", "card ", "key "),
        _SMALL_NUMBERS,
        _SUFFIXES,
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, "scores "),
        ("## ## ## ## ## ##", "19## 19## 20##", "#.##############", "0.########"),
        _SUFFIXES,
    ),
    (None, (*_NEUTRAL_PREFIXES, "model "), _PRODUCTS, _SUFFIXES),
)
_SEPARATORS = (" ", " ", ", ", " or ")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans``. One in eight PII examples has a second, adjacent value."""

    def random_int(salt: str, upper_bound: Column | int, *extra_keys: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), "id", *extra_keys), upper_bound
        ).cast("int")

    def random_choice(salt: str, options: Column) -> Column:
        return options[random_int(salt, F.size(options))]

    def fill_template(template_col: str) -> Column:
        alphabets = F.create_map(
            *(F.lit(text) for entry in _ALPHABETS.items() for text in entry)
        )

        def random_char(symbol: Column, index: Column) -> Column:
            alphabet = F.coalesce(alphabets[symbol], symbol)
            return F.substring(
                alphabet,
                1
                + random_int(
                    template_col, F.greatest(F.length(alphabet), F.lit(1)), index
                ),
                F.lit(1),
            )

        return F.array_join(F.transform(F.split(template_col, ""), random_char), "")

    def build_span(kind_col: str, start: Column, value_col: str) -> Column:
        return F.struct(
            F.col(kind_col).alias("kind"),
            start.alias("start"),
            (start + F.length(value_col)).alias("end"),
        )

    sentences = F.array(*map(_template_struct, _SENTENCE_TEMPLATES))
    standalone_pii = F.array(
        *(
            _template_struct(sentence)
            for sentence in _SENTENCE_TEMPLATES
            if sentence[0] and "" in sentence[1]
        )
    )
    first = random_choice("first", sentences)
    second = F.when(
        (random_int("paired", 8) == 0) & first["kind"].isNotNull(),
        random_choice("second", standalone_pii),
    )
    templates = {
        "opening": F.concat(
            random_choice("filler", _string_array(("", "?????? ?? ", "???. "))),
            random_choice("lead", first["leads"]),
        ),
        "value": random_choice("value", first["values"]),
        "joint": F.when(
            second.isNotNull(), random_choice("joint", _string_array(_SEPARATORS))
        ),
        "next_value": random_choice("next value", second["values"]),
        "ending": random_choice("ending", first["endings"]),
    }
    kinds = {"kind": first["kind"], "next_kind": second["kind"]}
    parts = (
        spark.range(count)
        .withColumns(templates | kinds)
        .withColumns({name: fill_template(name) for name in templates})
    )
    spans = F.array(
        build_span("kind", F.length("opening"), "value"),
        build_span(
            "next_kind", F.length(F.concat("opening", "value", "joint")), "next_value"
        ),
    )
    true_spans = F.filter(spans, lambda span: span["kind"].isNotNull())
    return parts.select(
        F.concat_ws("", *templates).alias("text"), true_spans.alias("spans")
    )


def _string_array(values: Sequence[str]) -> Column:
    return F.split(F.lit("|".join(values)), r"\|")


def _template_struct(sentence: tuple) -> Column:
    kind, *choices = sentence
    fields = (
        _string_array(options).alias(name)
        for name, options in zip(("leads", "values", "endings"), choices)
    )
    return F.struct(F.lit(kind).cast("string").alias("kind"), *fields)
