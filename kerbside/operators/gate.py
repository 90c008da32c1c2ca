"""Data quality checks that the cleaned populations must pass before they are published.

All checks come from one aggregation over the output of ``cleaning.count_record_copies``. Results
are returned as data rather than asserted, so a failed run reports every failure, not just the
first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    struct,
)

from kerbside.operators.cleaning import (
    POPULATION_COLUMN,
    CleaningRules,
    reconciliation_aggregates,
    negative_rate,
)


class GateFailure(Exception):
    """A quality check failed. ``verdict`` holds the reconciliation counts and all check results."""

    def __init__(self, verdict: Row) -> None:
        failure = next(check for check in verdict.checks if not check.passed)
        super().__init__(
            f"quality check {failure.check_name} failed on {failure.population}: "
            f"observed {failure.observed}, threshold {failure.threshold}"
        )
        self.verdict = verdict


@dataclass(frozen=True)
class QualityGate:
    """The quality checks for one table, in evaluation order.

    1. ``non_empty``: there is at least one valid row.
    2. ``valid_<label>`` for each defect: no valid row has the defect.
    3. ``negative_<label>`` for each defect: no negative row has the defect.
    4. ``negative_rate``: negative rows are at most ``max_negative_rate`` of the cleaned rows.

    Attributes:
        defects: maps each label to a SQL predicate that is true for a defective row.
    """

    rules: CleaningRules
    defects: Mapping[str, str]
    max_negative_rate: float = 0.05

    def verdicts(self, counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return each group's reconciliation counts, ``checks`` array and ``first_failure``.

        Without ``by`` the result has exactly one row, even for an empty input.
        """
        defect_checks = [
            (f"{prefix}_{label}", population, expr(condition))
            for prefix, population in (
                ("valid", self.rules.valid_name),
                ("negative", self.rules.negative_name),
            )
            for label, condition in self.defects.items()
        ]
        metrics_df = counts_df.groupBy(*by).agg(
            *reconciliation_aggregates(self.rules),
            *(
                count_if((col(POPULATION_COLUMN) == population) & is_defective).alias(
                    name
                )
                for name, population, is_defective in defect_checks
            ),
        )

        valid_count = col(self.rules.valid_name)
        rate = negative_rate(self.rules)
        max_rate = self.max_negative_rate
        checks = [
            ("non_empty", self.rules.valid_name, valid_count, 0, valid_count > 0),
            *(
                (name, population, col(name), 0, col(name) == 0)
                for name, population, _ in defect_checks
            ),
            (
                "negative_rate",
                self.rules.negative_name,
                rate,
                max_rate,
                rate <= max_rate,
            ),
        ]
        results = array(
            *(
                _build_check(order, *check)
                for order, check in enumerate(checks, start=1)
            )
        )
        failures = F.filter("checks", lambda check: ~check.passed)
        return (
            metrics_df.withColumn("checks", results)
            .withColumn("first_failure", get(failures, 0).check_name)
            .drop(*(name for name, _, _ in defect_checks))
        )

    def checks(self, counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return one row per group and check, with the observed value and whether it passed."""
        return self.verdicts(counts_df, by).select(*by, inline("checks"))

    def enforce(self, counts_df: DataFrame) -> Row:
        """Return the result for the whole input, or raise ``GateFailure`` if a check fails."""
        verdict = self.verdicts(counts_df).first()
        if verdict.first_failure is not None:
            raise GateFailure(verdict)
        return verdict


def _build_check(
    order: int,
    name: str,
    population: str,
    observed: Column,
    threshold: float,
    passed: Column,
) -> Column:
    return struct(
        lit(order).alias("check_order"),
        lit(name).alias("check_name"),
        lit(population).alias("population"),
        observed.cast("double").alias("observed"),
        lit(float(threshold)).alias("threshold"),
        coalesce(passed, lit(False)).alias("passed"),
    )
