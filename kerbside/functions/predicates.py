"""Predicates for missing values, and helpers for combining conditions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, isnull, lit
from pyspark.sql.types import DoubleType, FloatType


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none.

    Builds a balanced expression tree, since chaining hundreds of ORs overflows the analyzer's stack.
    """
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def is_floating(df: DataFrame, col_name: str) -> bool:
    """Return whether the column is float or double, and so can contain NaN.

    Check this before calling ``isnan``, which raises an analysis error on a timestamp.
    """
    return any(
        field.name.lower() == col_name.lower()
        and isinstance(field.dataType, (FloatType, DoubleType))
        for field in df.schema
    )


def any_null(columns: Iterable[str]) -> Column:
    """Return true where any column is null. Both this and its negation push down to Parquet."""
    return any_of(isnull(name) for name in columns)


def any_nan(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return true where any column is NaN. The result is never null."""
    return any_of(isnan(name) for name in columns if is_floating(df, name))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")
