"""End-to-end tests for the ingest jobs: outputs, input validation and failure recovery."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from kerbside.operators.gate import GateFailure
from kerbside.plans.ingest import cleaning_job
from kerbside.plans.ingest.backfill import backfill, get_backfill_status
from kerbside.plans.ingest.sample_tier import build_sample_tier
from kerbside.plans.quality import findings
from kerbside.plans.reports.headline import split_reports
from kerbside.sources.runs import RunExistsError, RunStore
from kerbside.sources.tables import Table
from kerbside.sources.tiers import MAIN, SAMPLE, InputTier
from kerbside.trips import read_trips
from tests.builders import NAN, NOON, to_multiset, trip, trips, values, zones

VALID_TRIPS = [
    *(trip(minute, tip_amount=2.0) for minute in range(10)),
    *(trip(minute, tip_amount=4.0, PULocationID=2) for minute in range(60, 70)),
    trip(70, tip_amount=None, PULocationID=99, fare_amount=21.0),
    trip(0, tip_amount=2.0),
    trip(fare_amount=-10.0),
    trip(fare_amount=NAN),
    trip(PULocationID=None),
    trip(PULocationID=None),
]
REVERSED_TIMES_TRIP = trip(tpep_dropoff_datetime=NOON - dt.timedelta(seconds=1))
ZONE_LOOKUP_CSV = '"LocationID","Borough","Zone","service_zone"\r\n1,"North","Quay",""\r\n2,"N/A","N/A",\r\n'


def create_raw_tier(
    spark, root: Path, rows_by_month: dict[str, list], lookup_csv: str = ZONE_LOOKUP_CSV
) -> InputTier:
    """Write a raw tier: one Parquet file per month (no month column) and a zone lookup CSV."""
    tier = InputTier.under(str(root), MAIN)
    Path(tier.trips_path).mkdir(parents=True)
    for month, rows in rows_by_month.items():
        table = trips(spark, rows).drop("source_month").toArrow()
        pq.write_table(table, f"{tier.trips_path}/trips_{month}.parquet")
    Path(tier.zones_path).write_bytes(lookup_csv.encode())
    return tier


def new_run(spark, root: Path, resume: bool = False):
    return RunStore(spark, root / "output", cleaning_job.JOB).run(
        MAIN, "20260601_080000", resume
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_ingest_writes_datasets_reports_and_summary(spark, tmp_path):
    tier = create_raw_tier(
        spark, tmp_path, {"2026-01": VALID_TRIPS[:15], "2026-02": VALID_TRIPS[15:]}
    )
    run = new_run(spark, tmp_path)
    cleaning_job.ingest(tier, run)

    assert run.path == f"{tmp_path}/output/ingest_clean/input_main/20260601_080000"
    row_counts = {"trips_valid": 21, "null_dropped": 2, "negative_fares": 1}
    assert {
        name: spark.read.parquet(f"{run.path}/{name}").count() for name in row_counts
    } == row_counts
    expected_summary = row_counts | {
        "input_rows": 26,
        "nan_dropped": 1,
        "duplicates_removed": 1,
    }
    assert run.summary().items() >= expected_summary.items()
    reports = split_reports(run.read("reports"))
    assert {name: df.collect() for name, df in reports.items()} == {
        "zones": [("N/A", "N/A", 10), ("Quay", "North", 10), (None, None, 1)],
        "hours": [(12, 10.0), (13, 11.0)],
        "tips": [(1, 3.0, 21)],
    }

    mtimes_before = get_file_mtimes(run.path)
    for resume in (False, True):
        with pytest.raises(RunExistsError):
            cleaning_job.ingest(tier, new_run(spark, tmp_path, resume))
    assert get_file_mtimes(run.path) == mtimes_before


def test_failed_quality_gate_writes_nothing(spark, tmp_path):
    tier = create_raw_tier(
        spark, tmp_path, {"2026-01": [*VALID_TRIPS, REVERSED_TIMES_TRIP]}
    )
    with pytest.raises(GateFailure, match="valid_time"):
        cleaning_job.ingest(tier, new_run(spark, tmp_path))
    assert not (tmp_path / "output").exists()


def test_malformed_lookup_key_leaves_run_incomplete(spark, tmp_path):
    tier = create_raw_tier(
        spark,
        tmp_path,
        {"2026-01": VALID_TRIPS},
        ZONE_LOOKUP_CSV + 'x17,"A","B","C"\r\n',
    )
    run = new_run(spark, tmp_path)
    with pytest.raises(PySparkException, match="LocationID does not fit"):
        cleaning_job.ingest(tier, run)
    assert not run.is_complete() and run.datasets() == []


def test_lenient_ingest_quarantines_rule_violations(spark, tmp_path):
    invalid_trip = REVERSED_TIMES_TRIP | {"trip_distance": -1.0, "fare_amount": -3.0}
    run = new_run(spark, tmp_path)
    cleaning_job.run_lenient_ingest(
        trips(spark, [*VALID_TRIPS, REVERSED_TIMES_TRIP, invalid_trip, invalid_trip]),
        zones(spark),
        run,
    )

    assert run.is_complete()
    assert [run.read(name).count() for name in ("trips_valid", "negative_fares")] == [
        21,
        1,
    ]
    assert sorted(
        run.read("rule_violations").select("copies", "failed_rules").collect()
    ) == [
        (1, ["dropoff_before_pickup"]),
        (2, ["negative_distance", "dropoff_before_pickup"]),
    ]
    assert values(run.read("reports").filter("report = 'tips'"), "trip_count") == [21]


def test_resume_completes_run_interrupted_mid_write(spark, tmp_path, monkeypatch):
    raw_df = trips(spark, VALID_TRIPS)
    run = new_run(spark, tmp_path)
    original_declare = Table.declare

    def fail_before_commit(table, schema):
        if table.path.endswith("null_dropped"):
            raise OSError("stopped with the rows written but not marked")
        return original_declare(table, schema)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "declare", fail_before_commit)
        cleaning_job.store_populations(raw_df, run)
    assert not run.is_complete() and run.datasets() == ["trips_valid"]
    mtimes_before = get_file_mtimes(f"{run.path}/trips_valid")

    with pytest.raises(RunExistsError, match="resume"):
        cleaning_job.store_populations(raw_df, new_run(spark, tmp_path))
    cleaning_job.store_populations(raw_df, new_run(spark, tmp_path, resume=True))
    uninterrupted_run = new_run(spark, tmp_path / "other")
    cleaning_job.store_populations(raw_df, uninterrupted_run)
    assert get_file_mtimes(f"{run.path}/trips_valid") == mtimes_before
    for name in uninterrupted_run.datasets():
        assert to_multiset(run.read(name)) == to_multiset(uninterrupted_run.read(name))


def test_backfill_skips_published_months_and_retries_failed_months(spark, tmp_path):
    def with_february(rows):
        return trips(
            spark, [*VALID_TRIPS, *(row | {"source_month": "2026-02"} for row in rows)]
        )

    def collect_status():
        status_df = get_backfill_status(spark, str(tmp_path))
        return sorted(
            status_df.select(
                "source_month", "first_failure", "published_rows"
            ).collect()
        )

    backfill(with_february([*VALID_TRIPS, REVERSED_TIMES_TRIP]), str(tmp_path))
    assert collect_status() == [("2026-01", None, 21), ("2026-02", "valid_time", 0)]
    assert not list(tmp_path.glob("n*/source_month=2026-02"))
    january_mtimes = get_file_mtimes(tmp_path / "trips_valid" / "source_month=2026-01")

    for _ in range(2):
        backfill(with_february(VALID_TRIPS), str(tmp_path))
        assert collect_status() == [("2026-01", None, 21), ("2026-02", None, 21)]
    assert (
        get_file_mtimes(tmp_path / "trips_valid" / "source_month=2026-01")
        == january_mtimes
    )


def test_sample_tier_has_one_file_from_one_month_and_full_lookup(spark, tmp_path):
    rows_by_month = {
        "2026-01": [trip(minute) for minute in range(400)],
        "2026-02": VALID_TRIPS,
    }
    full_tier = create_raw_tier(spark, tmp_path, rows_by_month)
    sample_tier = InputTier.under(str(tmp_path), SAMPLE)
    assert len(full_tier.read_month(spark, "2026-01").inputFiles()) == 1

    assert build_sample_tier(spark, full_tier, sample_tier, "2026-02")[1] == len(
        VALID_TRIPS
    )
    assert build_sample_tier(spark, full_tier, sample_tier, "2026-03")[1] == 0
    first_sample = to_multiset(
        build_sample_tier(spark, full_tier, sample_tier, "2026-01", rows=100)[0]
    )
    assert (
        to_multiset(
            build_sample_tier(spark, full_tier, sample_tier, "2026-01", rows=100)[0]
        )
        == first_sample
    )
    assert 60 < first_sample.total() < 140
    assert first_sample <= to_multiset(full_tier.read_month(spark, "2026-01"))
    assert len(list(Path(sample_tier.trips_path).glob("*.parquet"))) == 1
    assert to_multiset(sample_tier.read_zones(spark)) == to_multiset(
        full_tier.read_zones(spark)
    )
    with pytest.raises(ValueError, match="drawn from"):
        build_sample_tier(spark, full_tier, full_tier)


def test_quality_report_handles_missing_column_and_escapes_html(spark, tmp_path):
    raw_df = trips(spark, [trip(source_month="<b>")]).drop("passenger_count")
    findings.write_report(findings.run_monthly_checks(raw_df), str(tmp_path))

    lines = next((tmp_path / "findings").glob("*.json")).read_text().splitlines()
    records = map(json.loads, lines)
    failed_checks = {
        row["check_name"]: row["failed"] for row in records if not row["passed"]
    }
    assert failed_checks == {"schema": 1, "null_rate": 1}
    html = (tmp_path / "findings.html").read_text()
    assert "2 of 6 checks failed" in html and "&lt;b&gt;" in html and "<b>" not in html
