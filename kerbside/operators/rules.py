"""Validate rows against named rules, quarantining violations with reasons instead of failing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, lit, when

from kerbside.functions.predicates import any_of

FAILED_RULES = "failed_rules"


def violates_any_rule(rules: Mapping[str, Column]) -> Column:
    """Return true where any rule's condition is true. A null condition is not a violation."""
    return coalesce(any_of(rules.values()), lit(False))


def get_passing_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that violate no rules."""
    return df.filter(~violates_any_rule(rules))


def get_violating_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that violate any rule, listing all violated rules in ``failed_rules``."""
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    return df.filter(violates_any_rule(rules)).withColumn(
        FAILED_RULES, array_compact(violations)
    )
