"""Persist data quality findings: a quarantine of rule violations and a report per monthly file."""

from __future__ import annotations

from html import escape

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from kerbside.operators.cleaning import (
    COPIES_COLUMN,
    NAN_DROPPED,
    NULL_DROPPED,
    POPULATION_COLUMN,
    reconciliation_aggregates,
    count_record_copies,
)
from kerbside.operators.rules import violates_any_rule, get_violating_rows
from kerbside.operators.schemas import missing_columns
from kerbside.sources.files import FileSystemClient, safe_join_path
from kerbside.sources.tables import Table
from kerbside.trips import (
    MONTHLY_RULES,
    NEGATIVE,
    SOURCE_MONTH,
    TRIP_QUALITY_GATE,
    TRIP_RULES,
    VALID,
    VENDOR,
    row_rules,
    structural_rules,
    trip_schema,
)

MAX_MISSING_RATE = 0.05

_FINDINGS_SCHEMA = (
    "source_month string, check_name string, checked bigint, failed bigint, "
    "threshold double, passed boolean"
)


def quarantine_violations(raw: DataFrame, quarantine: Table) -> Table:
    """Overwrite the quarantine table with one raw row per violating record and file.

    Each row lists the rules it violates and its number of copies. Rows that pass every rule are
    filtered out before the shuffle.
    """
    rules = row_rules(raw)
    records = (
        raw.filter(violates_any_rule(rules))
        .groupBy(*raw.columns)
        .agg(count("*").alias(COPIES_COLUMN))
    )
    violations = get_violating_rows(records, rules)
    return quarantine.overwrite(
        violations.select(*violations.drop(COPIES_COLUMN).columns, COPIES_COLUMN)
    )


def run_monthly_checks(raw: DataFrame) -> DataFrame:
    """Run six checks per monthly file in one pass, reporting ``failed`` out of ``checked``.

    A missing required column fails the schema check and is treated as null by the other checks.
    """
    missing = missing_columns(raw.schema, TRIP_RULES.required)
    expected_schema = trip_schema()
    raw = raw.withColumns(
        {name: lit(None).cast(expected_schema[name].dataType) for name in missing}
    )

    is_complete = col(POPULATION_COLUMN).isin(VALID, NEGATIVE)
    metrics = (
        count_record_copies(raw, MONTHLY_RULES)
        .groupBy(SOURCE_MONTH)
        .agg(
            *reconciliation_aggregates(MONTHLY_RULES),
            *(
                count_if(is_complete & rule).alias(name)
                for name, rule in structural_rules().items()
            ),
        )
    )
    distinct_count = col(VALID) + col(NEGATIVE)
    duplicate_count = col("duplicates_removed")
    incomplete_count = col(NULL_DROPPED) + col(NAN_DROPPED)
    checks = array(
        _build_finding("schema", lit(len(TRIP_RULES.required)), lit(len(missing))),
        _build_finding(
            "null_rate", col("input_rows"), incomplete_count, MAX_MISSING_RATE
        ),
        _build_finding("uniqueness", distinct_count + duplicate_count, duplicate_count),
        _build_finding("negative_distance", distinct_count, col("negative_distance")),
        _build_finding("time_order", distinct_count, col("dropoff_before_pickup")),
        _build_finding(
            "negative_fare",
            distinct_count,
            col(NEGATIVE),
            TRIP_QUALITY_GATE.max_negative_rate,
        ),
    )
    return metrics.select(SOURCE_MONTH, inline(checks))


def run_gate_by_vendor(raw: DataFrame) -> DataFrame:
    """Return reconciliation counts and the first failed gate check per monthly file and vendor.

    When a month fails the quality gate, this identifies which vendor's feed is responsible.
    """
    gate_results = TRIP_QUALITY_GATE.verdicts(
        count_record_copies(raw, MONTHLY_RULES), by=[SOURCE_MONTH, VENDOR]
    )
    return gate_results.drop("checks")


def write_report(findings: DataFrame, report_dir: str) -> None:
    """Write findings to a new directory as JSON Lines and as an HTML report.

    The HTML is rendered from the stored JSON (six rows per month), so the two always match.
    """
    spark = findings.sparkSession
    findings.repartition(1).write.json(safe_join_path(report_dir, "findings"))
    stored_findings = sorted(read_report(spark, report_dir).collect())
    FileSystemClient(spark).create(
        safe_join_path(report_dir, "findings.html"), _render_html(stored_findings)
    )


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    return spark.read.schema(_FINDINGS_SCHEMA).json(
        safe_join_path(report_dir, "findings"), mode="FAILFAST"
    )


def _build_finding(
    name: str, checked: Column, failed: Column, threshold: float = 0.0
) -> Column:
    return struct(
        lit(name).alias("check_name"),
        checked.cast("bigint").alias("checked"),
        failed.cast("bigint").alias("failed"),
        lit(threshold).alias("threshold"),
        coalesce(try_divide(failed, checked) <= threshold, lit(True)).alias("passed"),
    )


def _render_html(findings: list[Row]) -> str:
    def render_row(tag: str, *cells: object) -> str:
        return (
            "<tr>"
            + "".join(f"<{tag}>{escape(str(cell))}</{tag}>" for cell in cells)
            + "</tr>"
        )

    failures = sum(not finding.passed for finding in findings)
    return "\n".join(
        [
            "<!DOCTYPE html>",
            '<html lang="en"><head><meta charset="utf-8"><title>Trip data quality</title></head>',
            f"<body><h1>Trip data quality</h1><p>{failures} of {len(findings)} checks failed.</p>",
            "<table>",
            render_row(
                "th", "Month", "Check", "Checked", "Failed", "Threshold", "Result"
            ),
            *(
                render_row("td", *row[:-1], "passed" if row.passed else "FAILED")
                for row in findings
            ),
            "</table></body></html>",
        ]
    )
