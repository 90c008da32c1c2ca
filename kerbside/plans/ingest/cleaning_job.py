"""Main batch job: clean and validate a tier's trips, build reports and write the output as a run.

The strict and lenient modes both scan the trip files twice and shuffle once. The first scan counts
the copies of each distinct record; the result is staged in the shared directory and reused for the
checks, the reports and the two cleaned populations. The second scan reads the incomplete rows
using a pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from kerbside.functions.numbers import sum_as_long
from kerbside.operators.cleaning import (
    COPIES_COLUMN,
    NAN_DROPPED,
    NULL_DROPPED,
    POPULATION_COLUMN,
    cast_codes,
    get_cleaned_population,
    get_negative_records,
    get_null_rows,
    split_populations,
    count_record_copies,
    get_valid_records,
)
from kerbside.operators.rules import violates_any_rule, get_violating_rows
from kerbside.plans.reports.headline import build_headline_reports
from kerbside.sources.frames import create_empty_df
from kerbside.sources.runs import Run
from kerbside.sources.scratch import checkpoint, staged
from kerbside.sources.tiers import InputTier
from kerbside.trips import (
    NEGATIVE,
    TRIP_QUALITY_GATE,
    TRIP_RULES,
    VALID,
    structural_rules,
)
from kerbside.zones import cast_zone_key

JOB = "ingest_clean"
REPORTS = "reports"
FINDINGS = "findings"
VIOLATIONS = "rule_violations"

DUPLICATE = "duplicate"
RULE_VIOLATION = "rule_violation"
OUTCOMES = (NULL_DROPPED, NAN_DROPPED, DUPLICATE, RULE_VIOLATION, NEGATIVE, VALID)


def ingest(tier: InputTier, run: Run) -> None:
    """Run the job in strict mode: a failed check raises ``GateFailure`` before the run starts.

    The run contains the three populations and the reports. Its summary is the quality gate verdict,
    including the row counts that reconcile the output with the input.
    """
    run.check_writable()
    raw_df = tier.read_trips(run.spark)
    with staged(count_record_copies(raw_df, TRIP_RULES)) as record_counts_df:
        verdict = TRIP_QUALITY_GATE.enforce(record_counts_df)
        populations = split_populations(raw_df, record_counts_df, TRIP_RULES)
        zones_df = cast_zone_key(tier.read_zones(run.spark))
        run.write(REPORTS, build_headline_reports(populations[VALID], zones_df))
        _write_all(run, populations)
    run.finish(verdict.asDict(recursive=True))


def run_lenient_ingest(raw_df: DataFrame, zones_df: DataFrame, run: Run) -> None:
    """Run the job in lenient mode: quarantine and count trips that violate a structural rule.

    A few reversed timestamps among millions of trips should be reported without blocking the load.
    In addition to the populations and reports, the run contains the excluded trips with the rules
    they violate, and a summary of findings.
    """
    run.check_writable()
    rules = structural_rules()
    is_excluded = col(POPULATION_COLUMN).isin(VALID, NEGATIVE) & violates_any_rule(
        rules
    )
    with staged(count_record_copies(raw_df, TRIP_RULES)) as record_counts_df:
        classified_df = record_counts_df.withColumn(
            POPULATION_COLUMN,
            when(is_excluded, RULE_VIOLATION).otherwise(col(POPULATION_COLUMN)),
        )
        excluded_df = classified_df.filter(
            col(POPULATION_COLUMN) == RULE_VIOLATION
        ).drop(POPULATION_COLUMN)
        populations = split_populations(raw_df, classified_df, TRIP_RULES)
        _write_all(
            run,
            {
                **populations,
                VIOLATIONS: get_violating_rows(excluded_df, rules),
                FINDINGS: _summarize_outcomes(classified_df),
                REPORTS: build_headline_reports(populations[VALID], zones_df),
            },
        )
    run.finish()


def store_populations(raw_df: DataFrame, run: Run) -> None:
    """Write the three populations as a run, without applying the quality gate.

    No staging is needed because the writes do not depend on a verdict. Each population is a
    separate filtered scan, so a resumed run only shuffles rows for the populations still missing.
    """
    run.write(VALID, cast_codes(get_valid_records(raw_df, TRIP_RULES), TRIP_RULES))
    run.write(NULL_DROPPED, get_null_rows(raw_df, TRIP_RULES))
    run.write(
        NEGATIVE, cast_codes(get_negative_records(raw_df, TRIP_RULES), TRIP_RULES)
    )
    run.finish()


def build_gated_reports(raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return the reports without writing a run, or an empty DataFrame if the quality gate fails."""
    with staged(count_record_copies(raw_df, TRIP_RULES)) as record_counts_df:
        verdict = TRIP_QUALITY_GATE.verdicts(record_counts_df).first()
        reports_df = build_headline_reports(
            get_cleaned_population(record_counts_df, TRIP_RULES, VALID), zones_df
        )
        if verdict.first_failure:
            return create_empty_df(raw_df.sparkSession, reports_df.schema)
        return checkpoint(reports_df)


def _write_all(run: Run, datasets: dict[str, DataFrame]) -> None:
    for name, df in datasets.items():
        run.write(name, df)


def _summarize_outcomes(classified_df: DataFrame) -> DataFrame:
    """Return the row count, share and rule violation counts per outcome, including empty ones."""
    population = col(POPULATION_COLUMN)
    copies = col(COPIES_COLUMN)
    keeps_duplicates = population.isin(NULL_DROPPED, NAN_DROPPED)
    rules = structural_rules()

    def build_outcome_metrics(outcome: str) -> Column:
        if outcome == DUPLICATE:
            row_count = when(~keeps_duplicates, copies - 1)
        else:
            row_count = when(
                population == outcome, when(keeps_duplicates, copies).otherwise(1)
            )
        return struct(
            lit(outcome).alias("outcome"),
            sum_as_long(row_count).alias("row_count"),
            try_divide(sum_as_long(row_count), F.sum(copies)).alias("share"),
            sum_as_long(row_count, where=rules["negative_distance"]).alias(
                "negative_distances"
            ),
            sum_as_long(row_count, where=rules["dropoff_before_pickup"]).alias(
                "bad_trip_times"
            ),
        )

    return classified_df.agg(
        array(*map(build_outcome_metrics, OUTCOMES)).alias("all")
    ).select(inline("all"))
