"""Arithmetic on measures that may be null, NaN or out of range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    nanvl,
    raise_error,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so ``NaN > 0`` is true."""
    return nanvl(value, lit(None))


def total(value: Column | str) -> Column:
    """Sum a floating-point measure, ignoring null and NaN. Returns 0 if there are no values."""
    return coalesce(F.sum(nan_to_null(value)), lit(0.0))


def sum_as_long(value: Column | str, where: Column | None = None) -> Column:
    """Sum an integer measure with an optional row filter. Returns 0 if there are no values."""
    return coalesce(
        F.sum(value if where is None else when(where, _to_column(value))), lit(0)
    )


def clamp(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    value = _to_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def to_cents(amount: Column | str) -> Column:
    """Convert a monetary amount to integer cents, rounding half up, so ratios can be exact."""
    return (_to_column(amount).cast("decimal(16,2)") * 100).cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of floating-point division."""
    return call_function("div", dividend, lit(divisor))


def cast_fails(col_name: str, data_type: str) -> Column:
    """Return true where a non-null value cannot be cast to the type, such as NaN or 3e9 to int."""
    return isnotnull(col_name) & col(col_name).try_cast(data_type).isNull()


def strict_cast(col_name: str, data_type: str) -> Column:
    """Cast a column, failing the job on any uncastable value regardless of ANSI mode."""
    message = concat(
        lit(f"{col_name} does not fit {data_type}: "), col(col_name).cast("string")
    )
    return when(cast_fails(col_name, data_type), raise_error(message)).otherwise(
        col(col_name).try_cast(data_type)
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
