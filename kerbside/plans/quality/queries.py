"""Run each data quality check on a directory of tables. Outputs go to new scratch directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.numbers import total
from kerbside.operators.cleaning import record_columns
from kerbside.operators.profiling import (
    compute_missing_patterns,
    compute_missing_rates,
    profile_numeric_columns,
)
from kerbside.plans.quality import amounts, findings, lookups, monthly_files, repeats
from kerbside.plans.quality.order_lines import check_order_lines
from kerbside.sources.frames import read_table
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import Table
from kerbside.trips import (
    CHARGES,
    DISTANCE,
    FARE,
    PASSENGERS,
    SOURCE_MONTH,
    TOTAL,
    TRIP_RULES,
    get_complete_trips,
    read_trips,
)


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null and NaN rate of each column in each monthly file against a threshold."""
    return compute_missing_rates(
        read_trips(spark, data_dir), [SOURCE_MONTH], findings.MAX_MISSING_RATE
    )


def dq_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and fare total for each combination of missing columns."""
    raw = read_trips(spark, data_dir)
    return compute_missing_patterns(
        raw, record_columns(raw, TRIP_RULES), total(FARE).alias("fare_total")
    )


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, min, max, mean, median and standard deviation for each raw trip measure."""
    return profile_numeric_columns(
        read_trips(spark, data_dir), [PASSENGERS, DISTANCE, *CHARGES, TOTAL]
    )


def dq_trip_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys that occur more than once, as exact duplicates or conflicting records."""
    return repeats.find_duplicate_trip_keys(read_trips(spark, data_dir))


def dq_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate keys in each zone lookup download, and the affected trips."""
    downloads = read_table(spark, data_dir, "zone_reloads")
    return lookups.check_lookup_keys(downloads, read_trips(spark, data_dir))


def dq_unknown_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location ids missing from the zone lookup, and zones that no trip references."""
    return lookups.find_unmatched_ids(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def dq_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record that violates a rule, then read back the quarantine table."""
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    return findings.quarantine_violations(
        read_trips(spark, data_dir), quarantine
    ).read()


def dq_stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each monthly file's check results as JSON and HTML, then read back the JSON."""
    report_dir = new_scratch_path(spark, "quality")
    findings.write_report(
        findings.run_monthly_checks(read_trips(spark, data_dir)), report_dir
    )
    return findings.read_report(spark, report_dir)


def dq_gate_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning row counts and quality gate result for each monthly file and vendor."""
    return findings.run_gate_by_vendor(read_trips(spark, data_dir))


def dq_gate_on_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order lines with the same quality gate that is used for trips."""
    lines, orders = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders")
    )
    return check_order_lines(lines, orders).drop("population", "threshold")


def out_of_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late, early and undated rows in each monthly file."""
    return monthly_files.find_out_of_month_rows(read_trips(spark, data_dir))


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly file's incremental contribution to each pickup month's totals."""
    return monthly_files.compute_restatements(read_trips(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours with no pickups in each monthly file."""
    return monthly_files.find_pickup_gaps(read_trips(spark, data_dir))


def month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each monthly file and the previous one."""
    return monthly_files.compute_monthly_drift(read_trips(spark, data_dir))


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading each month's latest download would add and remove."""
    reloads = read_table(spark, data_dir, "trip_reloads")
    return monthly_files.preview_reload(read_trips(spark, data_dir), reloads)


def cross_month_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records duplicated across monthly files, which per-month loads would double-count."""
    return repeats.find_cross_month_duplicates(read_trips(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse and return daily matched and unmatched totals."""
    return repeats.match_refunds(get_complete_trips(read_trips(spark, data_dir)))


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, by monthly file and vendor."""
    return amounts.audit_totals(read_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier relative to the median fare for their route."""
    return amounts.find_fare_outliers(read_trips(spark, data_dir))
