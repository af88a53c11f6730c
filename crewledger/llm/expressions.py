"""Helpers for complex per-row computations with Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark inlines an expression wherever it is used, so inside a lambda it would be re-evaluated
    for each element, which is quadratic in the length of a text.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def indices(array: Column) -> Column:
    """Return the zero-based indices of a non-empty array."""
    return sequence(lit(0), size(array) - 1)
