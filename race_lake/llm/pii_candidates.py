"""Generate candidate PII spans with format and context features.

The generators favour recall, and their candidates may overlap. Their patterns are possessive and anchored
at the start of a character run, so they take linear time and constant stack space on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from race_lake.functions.binding import bind
from race_lake.llm.arrays import prefix_scan

# Keywords that typically precede each PII kind. Spans with the same start are sorted in this order.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|server|from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|dial|telefon|téléphone|teléfono",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "national_id": "ssn|social security|taxpayer|tax id",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "secret": "password|passwd|pwd|token|secret|key|apikey|bearer|passwort|contraseña",
}
PII_KINDS = list(CONTEXT_KEYWORDS)

# Preceding keywords and trailing units that suggest a number or code is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|sku|part|model|ticket|version|release|build|commit|checksum|hash|sha|md5|"
    "uuid|pages|total|price|published|updated|scores|population|timestamp"
)
_UNITS = r"(?i)^ ?(?:[€$£]|%(?!%)|(?:km|kg|ms|bytes|eur|usd|dollars|euros|people|points|units)\b)"
_CONTEXT_CHARS = 32


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return (
        F.aggregate(
            F.transform(reversed_digits, weight_digit), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & _passes_luhn(value)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    return value.rlike("^[A-Z]{2}[0-9]{2}") & (
        F.aggregate(rotated, F.lit(0), update_remainder) == 1
    )


@dataclass(frozen=True)
class _CandidateGenerator:
    """A rule that generates candidates from the leftmost non-overlapping matches of ``pattern``.

    It only runs on texts that match the prefilter named by ``sign``. Matches that pass the ``proof``
    validator are marked ``certain`` and always treated as PII.
    """

    kind: str
    sign: str
    pattern: str
    proof: Callable[[Column], Column] = lambda value: F.lit(False)


_MAILBOX = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"(?: at | ?[\[(]at[\])] ?)"
_OBFUSCATED_DOT = r"(?: dot | ?[\[(]dot[\])] ?|\.)"
_PREFILTERS = {
    "digit": "[0-9]",
    "at": "@",
    "spelt": r"[\[(](?:at|AT)[\])]| (?:dot|DOT) ",
}
_GENERATORS = (
    _CandidateGenerator(
        "email",
        "at",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        lambda value: F.lit(True),
    ),
    _CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    _CandidateGenerator("card", "digit", "[0-9](?:[ -]?[0-9])++", _is_card),
    _CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    _CandidateGenerator(
        "email",
        "spelt",
        rf"(?i)(?<!{_MAILBOX}){_MAILBOX}++{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    _CandidateGenerator(
        "ip",
        "digit",
        "(?<![A-Za-z0-9:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+",
    ),
    # The next two handle numbers adjacent to other numbers, where the greedy patterns above match too much.
    _CandidateGenerator(
        "card",
        "digit",
        "(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    ),
    _CandidateGenerator(
        "phone",
        "digit",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    _CandidateGenerator(
        "phone", "digit", "(?<![0-9])0[0-9]{1,4}(?:[ /.-][0-9]{2,8}+){1,4}+"
    ),
    _CandidateGenerator(
        "iban", "digit", "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?"
    ),
    _CandidateGenerator(
        "national_id", "digit", "(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    _CandidateGenerator(
        "birth_date", "digit", "(?<![0-9])[0-9]{1,4}+[./-][0-9]{1,2}+[./-][0-9]{2,4}+"
    ),
    _CandidateGenerator(
        "secret", "digit", "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
    ),
)


def candidate_spans(text: Column) -> Column:
    """Return candidate spans as structs of ``kind``, ``start``, ``end``, a ``certain`` flag and numeric ``features``.

    Offsets are zero-based code point positions, and the end is exclusive. ``text`` must not be null.
    """

    def generate_candidates(prefilter_flags: Column) -> Column:
        matches = [
            F.when(prefilter_flags[generator.sign], _find_matches(text, generator))
            for generator in _GENERATORS
        ]
        return F.flatten(F.array_compact(F.array(*matches)))

    def add_features(match: Column) -> Column:
        features = F.array(
            *(feature.cast("double") for feature in _extract_features(match))
        )
        return match.dropFields("value", "before", "after").withField(
            "features", features
        )

    prefilter_flags = F.struct(
        *(text.rlike(pattern).alias(name) for name, pattern in _PREFILTERS.items())
    )
    return F.transform(bind(prefilter_flags, generate_candidates), add_features)


def _find_matches(text: Column, generator: _CandidateGenerator) -> Column:
    """Return the generator's matches, or null if there are none. Offsets are prefix sums of match and gap lengths."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                generator.proof(values[index]).alias("certain"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, add), build_match)

    def build_matches_or_null(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind(
                F.split(text, generator.pattern),
                lambda gaps: build_matches(values, gaps),
            ),
        )

    return bind(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_matches_or_null
    )


def _extract_features(match: Column) -> list[Column]:
    kind, value, before, after = (
        match[field] for field in ("kind", "value", "before", "after")
    )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    format_features = [
        *(kind == name for name in PII_KINDS),
        F.length(value),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]", "[A-Z]", "[a-z]", "[A-Za-z0-9]+", " ", "-", r"\.")
        ),
        *(
            value.rlike(pattern)
            for pattern in (
                r"^\+",
                "^0",
                r"[\[(]",
                "^[0-9a-f]+$",
                "^(?:[a-z]{2,4}_|[A-Z]{4})",
            )
        ),
        _is_card(value),
        _is_iban(value),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"(?:[A-Za-z0-9][./-]?|[+#€$£])\z"),
        before.rlike(r"[0-9)] \z"),
        after.rlike("^[./@-]?[A-Za-z0-9]"),
        after.rlike("^ [0-9]"),
        after.rlike(_UNITS),
    ]
    return format_features + context_features
