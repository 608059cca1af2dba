"""Let-bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda or conditional branch, Spark would otherwise re-evaluate it at every reference.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
