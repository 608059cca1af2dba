"""Helpers for combining column predicates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null, using separate predicates that Spark can push down."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def first_match(cases: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in cases.items()),
        F.lit(otherwise),
    )
