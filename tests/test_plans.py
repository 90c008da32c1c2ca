"""What the plans must keep doing to hold up on large, skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import explode, lit, sequence, udf

from kerbside.functions.times import is_on_dates
from kerbside.operators.cleaning import split_populations, count_record_copies
from kerbside.plans.ingest import queries as ingest
from kerbside.plans.quality import queries as quality
from kerbside.plans.reports import queries as reports
from kerbside.plans.reports import routes
from kerbside.plans.reports.headline import build_headline_reports
from kerbside.sources.scratch import checkpoint, staged
from kerbside.trips import PICKUP, TRIP_RULES, read_trips, read_valid_trips
from tests.builders import NOON, zones
from tests.plans import get_final_plan


@pytest.fixture(scope="module")
def verbose(spark):
    """A session that prints its plans in full."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


def find_trip_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "trips.parquet" in line
    ]


def count_full_row_shuffles(plan: str) -> int:
    """Reused exchanges are the same shuffle read again, and don't count."""
    shuffles = [line for line in plan.splitlines() if "ReusedExchange" not in line]
    return sum(
        bool(re.search(r"Exchange hashpartitioning\(.*total_amount", s))
        for s in shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.trips_valid_rows,
        quality.dq_trip_uniqueness,
        quality.refund_matching,
        reports.airfield_traffic,
        reports.busiest_pickup_zones,
        reports.demand_spikes,
        reports.next_pickup_wait,
        reports.revenue_rollup,
        reports.route_matrix,
        reports.speed_by_borough_hour,
        reports.top_routes_per_borough,
        reports.trips_under_way,
        reports.zone_peak_hour,
    ],
    ids=lambda query: query.__name__,
)
def test_trips_are_read_once_and_shuffled_whole_once(
    verbose, tiny_dir, monkeypatch, query
):
    stored_steps = []

    def recorded(rows):
        stored_steps.append(get_final_plan(rows))
        return checkpoint(rows)

    monkeypatch.setattr(routes, "checkpoint", recorded)
    plan = get_final_plan(query(verbose, tiny_dir)) + "".join(stored_steps)
    assert len(find_trip_scans(plan)) == 1
    assert count_full_row_shuffles(plan) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_the_cleaning_filters_reach_the_scan(verbose, tiny_dir):
    (scan,) = find_trip_scans(get_final_plan(read_valid_trips(verbose, tiny_dir)))
    assert "GreaterThanOrEqual(fare_amount,0.0)" in scan
    assert all(f"IsNotNull({name})" in scan for name in TRIP_RULES.required)
    assert "source_month" not in scan.split("ReadSchema")[1]


def test_a_filter_on_dates_reaches_the_scan(verbose, tiny_dir):
    day = read_trips(verbose, tiny_dir).filter(is_on_dates(PICKUP, [NOON.date()]))
    assert (
        f"GreaterThanOrEqual({PICKUP},2026-01-15T00:00)"
        in find_trip_scans(get_final_plan(day))[0]
    )


def test_the_gaps_between_dates_reach_the_scan_too(verbose, tiny_dir):
    dates = [NOON.date().replace(day=day) for day in (1, 2, 9, 20)]
    (scan,) = find_trip_scans(
        get_final_plan(read_trips(verbose, tiny_dir).filter(is_on_dates(PICKUP, dates)))
    )
    assert f"Or(LessThanOrEqual({PICKUP},2026-01-02T23:59:59.999999),Greater" in scan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (quality.missing_hours, 2),
        (quality.dq_unknown_zones, 3),
        (quality.month_drift, 6),
    ],
    ids=["missing_hours", "dq_unknown_zones", "month_drift"],
)
def test_checks_of_raw_rows_read_only_their_columns(verbose, tiny_dir, query, columns):
    (scan,) = find_trip_scans(get_final_plan(query(verbose, tiny_dir)))
    assert scan.split("ReadSchema")[1].count(":") - 1 == columns


def test_the_populations_come_from_the_staged_tally_and_one_filtered_scan(
    verbose, tiny_dir
):
    raw = read_trips(verbose, tiny_dir)
    with staged(count_record_copies(raw, TRIP_RULES)) as tally:
        populations = split_populations(raw, tally, TRIP_RULES)
        plans = {name: get_final_plan(rows) for name, rows in populations.items()}
    assert "Exchange" not in plans["null_dropped"]
    assert "IsNull(fare_amount)" in find_trip_scans(plans["null_dropped"])[0]
    for name in ("trips_valid", "negative_fares"):
        assert "Exchange" not in plans[name] and not find_trip_scans(plans[name])


def test_copies_are_thinned_out_before_the_shuffle(spark, tiny_dir):
    one_trip = read_valid_trips(spark, tiny_dir).limit(1)
    copies = one_trip.withColumn("n", explode(sequence(lit(1), lit(1000)))).drop("n")
    plan = get_final_plan(count_record_copies(copies.repartition(4), TRIP_RULES))
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_count", plan)


def test_the_ledger_hashes_whole_trips_and_does_not_sort_them(verbose, tiny_dir):
    plan = get_final_plan(ingest.row_ledger(verbose, tiny_dir))
    assert not re.search("SortAggregate.*total_amount", plan)


def test_the_three_reports_read_the_trips_once(verbose, tiny_dir):
    reads = verbose.sparkContext.accumulator(0)
    counted = udf(lambda: reads.add(1) or True, "boolean").asNondeterministic()
    raw = read_trips(verbose, tiny_dir)
    build_headline_reports(raw.filter(counted()), zones(verbose)).collect()
    assert reads.value == raw.count()


def test_the_route_matrix_joins_without_shuffling_again_and_ranks_in_one_sort(
    verbose, tiny_dir
):
    session = verbose.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_final_plan(reports.route_matrix(session, tiny_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Window [") == 1
