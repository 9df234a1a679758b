"""General helpers for building expressions."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into each filter, but Spark
    cannot push a filter below the generator that produces its input.
    """
    return F.explode(F.array(expr))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
