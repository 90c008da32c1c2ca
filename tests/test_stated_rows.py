"""Edge case tests for the reports and data quality jobs, with hand-computed expected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from kerbside.operators.profiling import compute_missing_patterns
from kerbside.plans.ingest import recovery
from kerbside.plans.quality import findings, monthly_files, repeats
from kerbside.plans.reports import demand, fleet, revenue, sharing
from kerbside.plans.warehouse import zone_dimension
from kerbside.sources.frames import create_small_df
from kerbside.sources.runs import RunStore
from tests.builders import NAN, NOON, to_multiset, trip, trips, zones

MINUTES_PER_DAY = 24 * 60
ZONE_DOWNLOADS_SCHEMA = "LocationID string, Borough string, Zone string, service_zone string, fetched_at timestamp_ntz"


def at(minute: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minute)


def rows(df, *columns) -> set[tuple]:
    row_counts = to_multiset(df, *columns)
    assert set(row_counts.values()) <= {1}
    return set(row_counts)


def test_back_to_back_trips_do_not_overlap(spark):
    trips_df = trips(spark, [trip(0), trip(10), trip(55), trip(58), trip(70)])
    assert rows(fleet.peak_concurrency(trips_df)) == {
        (at(0), 4, 2, at(58)),
        (at(60), 1, 2, at(60)),
    }


def test_sixty_minute_window_end_is_exclusive(spark):
    trips_df = trips(spark, map(trip, [0, 30, 60, 700, 719, 759.99]))
    assert rows(fleet.busiest_sixty_minutes(trips_df)) == {(1, at(700), 3, 6)}
    trips_df = trips(spark, map(trip, [0, 30, 60]))
    assert rows(fleet.busiest_sixty_minutes(trips_df)) == {(1, at(0), 2, 3)}


def test_next_pickup_includes_one_hour_wait_and_excludes_zero_wait(spark):
    departures = [
        trip(minute, PULocationID=2, DOLocationID=9) for minute in (10, 70, 370.01)
    ]
    waits_df = fleet.waits_for_next_pickup(
        trips(spark, [trip(0), trip(300), *departures])
    )
    assert rows(waits_df.filter("DOLocationID = 2")) == {
        (2, 12, 1, 1, 3600.0, 3600.0),
        (2, 17, 1, 0, None, None),
    }


def test_trend_windows_use_calendar_days(spark):
    trips_df = trips(spark, [trip(day * MINUTES_PER_DAY) for day in (10, 10, 16, 17)])
    assert rows(demand.daily_totals_with_trend(trips_df, zones(spark))) == {
        ("North", dt.date(2026, 1, 25), 2, 20.0, 2 / 7, 0, 20.0),
        ("North", dt.date(2026, 1, 31), 1, 10.0, 3 / 7, 0, 30.0),
        ("North", dt.date(2026, 2, 1), 1, 10.0, 2 / 7, 2, 10.0),
    }


def test_ties_share_rank_and_previous_rank_is_null_after_month_gap(spark):
    pickups = [(0, 1), (0, 1), (0, 2), (0, 3), (31, 2), (59, 1)]
    trips_df = trips(
        spark, [trip(day * MINUTES_PER_DAY, PULocationID=zone) for day, zone in pickups]
    )
    assert rows(demand.monthly_zone_ranks(trips_df)) == {
        ("2026-01", 1, 2, 1, 0.5, None, None),
        ("2026-01", 2, 1, 2, 1.0, None, None),
        ("2026-01", 3, 1, 2, 1.0, None, None),
        ("2026-02", 2, 1, 1, 1.0, 2, 1),
        ("2026-03", 1, 1, 1, 1.0, None, None),
    }


def test_spike_baseline_uses_preceding_and_following_weeks(spark):
    trips_df = trips(
        spark,
        map(
            trip,
            [
                0,
                7 * MINUTES_PER_DAY,
                7 * MINUTES_PER_DAY + 1,
                7 * MINUTES_PER_DAY + 59,
                7 * MINUTES_PER_DAY + 60,
            ],
        ),
    )
    assert rows(demand.largest_spikes(trips_df)) == {
        (1, 1, at(7 * MINUTES_PER_DAY), 3, 0.5, 2.5),
        (2, 1, at(7 * MINUTES_PER_DAY + 60), 1, 0.0, 1.0),
        (3, 1, at(0), 1, 1.5, -0.5),
    }


def test_rollup_level_distinguishes_subtotal_from_unknown_zone(spark):
    trips_df = trips(
        spark, [trip(), trip(fare_amount=-4.0), trip(PULocationID=9, fare_amount=0.0)]
    )
    assert rows(revenue.rollup_revenue_by_location(trips_df, zones(spark))) == {
        ("zone", "2026-01", "North", "Quay", 1, 10.0, 1, 4.0),
        ("zone", "2026-01", None, None, 1, 0.0, 0, 0.0),
        ("borough", "2026-01", "North", None, 1, 10.0, 1, 4.0),
        ("borough", "2026-01", None, None, 1, 0.0, 0, 0.0),
        ("month", "2026-01", None, None, 2, 10.0, 1, 4.0),
        ("total", None, None, None, 2, 10.0, 1, 4.0),
    }


def test_tip_band_lower_bound_is_inclusive(spark):
    paid_trips = [
        trip(fare_amount=8.2, tip_amount=tip)
        for tip in (1.23, 1.22, 0.004, 99.0, None, NAN)
    ]
    assert rows(revenue.tip_bands(trips(spark, paid_trips), zones(spark))) == {
        ("North", 15, 1, 0, 0.25),
        ("North", 10, 1, 0, 0.25),
        ("North", 0, 1, 1, 0.25),
        ("North", 50, 1, 0, 0.25),
    }


def test_fare_bridge_separates_volume_route_mix_and_price_effects(spark):
    january = [trip(), trip(DOLocationID=3, fare_amount=30.0)]
    february = [
        trip(31 * MINUTES_PER_DAY, fare_amount=fare)
        for fare in (11.0, 13.0, float("inf"))
    ]
    other_trips = [
        trip(31 * MINUTES_PER_DAY, DOLocationID=4, fare_amount=5.0),
        trip(90 * MINUTES_PER_DAY),
    ]
    assert rows(
        revenue.fare_bridge(
            trips(spark, january + february + other_trips), zones(spark)
        )
    ) == {("North", "2026-02", 2, 3, 2, 40.0, 60.0, 25.0, 29.0, 1.2)}


def test_ride_sharing_matches_within_five_minutes_across_hour_boundary(spark):
    chained_minutes = [55, 60, 62, 67]
    isolated_minutes = [72.001, 200]
    other_trips = [
        trip(200, VendorID=None),
        trip(200, tip_amount=0.0),
        trip(55, passenger_count=3),
    ]
    result_df = sharing.ride_sharing(
        trips(spark, [*map(trip, chained_minutes + isolated_minutes), *other_trips])
    )
    assert rows(result_df) == {(1, 2, 7, 4, 6, 3)}


def test_incomplete_trips_are_imputed_from_closest_peers_or_quarantined(
    spark, tmp_path
):
    valid_trips = [
        trip(0, fare_amount=8.0),
        trip(1, fare_amount=12.0),
        trip(2, DOLocationID=3, fare_amount=9.0),
    ]
    incomplete_trips = [
        trip(10, fare_amount=None, trip_distance=NAN),
        trip(11, fare_amount=NAN, DOLocationID=7),
        trip(12, passenger_count=None, PULocationID=7),
        trip(0, passenger_count=None),
        trip(13, fare_amount=None, total_amount=-1.0),
        trip(14, PULocationID=None),
    ]
    run = RunStore(spark, tmp_path, recovery.JOB).run("main")
    recovery.recover_trips(
        trips(spark, valid_trips + incomplete_trips + incomplete_trips), run
    )
    recovered_df = run.read(recovery.RECOVERED).orderBy("tpep_pickup_datetime")
    recovered_df = recovered_df.select(
        *recovery.MEASURES, "filled_columns", "basis", "peer_count"
    )
    assert recovered_df.collect() == [
        (1, 2.0, 8.0, ["trip_distance", "fare_amount"], "route", 2),
        (1, 2.0, 9.0, ["fare_amount"], "zone", 3),
        (1, 2.0, 10.0, ["passenger_count"], "all", 3),
    ]
    reasons = rows(run.read(recovery.QUARANTINE), "reason")
    assert reasons == {("already_valid",), ("refund",), ("no_time_or_place",)}


def test_pickup_gaps_extend_to_month_boundaries(spark):
    trips_df = trips(
        spark,
        [trip(), trip(61), trip(31 * MINUTES_PER_DAY), trip(source_month="2026-13")],
    )
    assert rows(monthly_files.find_pickup_gaps(trips_df)) == {
        ("2026-01", dt.datetime(2026, 1, 1), at(0), 14 * 24 + 12),
        ("2026-01", at(120), dt.datetime(2026, 2, 1), 16 * 24 + 10),
    }


def test_drift_is_measured_against_previous_available_month(spark):
    january = [trip(fare_amount=fare) for fare in (1.0, 4.9, 500.0, None)]
    march = [trip(fare_amount=fare, source_month="2026-03") for fare in (100.0, NAN)]
    drift_df = monthly_files.compute_monthly_drift(trips(spark, january + march))
    assert rows(drift_df.filter("drift > 0")) == {("2026-03", "fare", "2026-01", 0.5)}
    assert drift_df.count() == 5


def test_restatements_include_late_rows_and_ignore_duplicates(spark):
    late_trips = [trip(minute, source_month="2026-02") for minute in (0, 3)]
    assert rows(
        monthly_files.compute_restatements(
            trips(spark, [trip(0), trip(1), trip(2), *late_trips])
        )
    ) == {
        ("2026-01", "2026-01", 3, 30.0, 3, 0.75),
        ("2026-01", "2026-02", 1, 10.0, 4, 1.0),
    }


def test_duplicate_keys_are_classified_as_exact_or_conflicting(spark):
    exact_duplicates = [
        trip(0, VendorID=None, fare_amount=NAN, source_month=m)
        for m in ("2026-01", "2026-02")
    ]
    trips_df = trips(
        spark,
        [*exact_duplicates, trip(1), trip(1), trip(1, fare_amount=-10.0), trip(2)],
    )
    assert rows(repeats.find_duplicate_trip_keys(trips_df)) == {
        (None, at(0), at(10), 1, 2, 2, 1, 0, 2, False),
        (1, at(1), at(11), 1, 2, 3, 2, 1, 1, True),
    }


def test_cross_month_duplicates_are_traced_to_first_source_month(spark):
    months = ["2026-01", "2026-02", "2026-02", "2026-03"]
    trips_df = trips(
        spark, [*(trip(source_month=month) for month in months), trip(1), trip(1)]
    )
    assert rows(repeats.find_cross_month_duplicates(trips_df)) == {
        ("2026-01", "2026-02", 1, 2, 10.0),
        ("2026-01", "2026-03", 1, 1, 10.0),
    }


def test_charge_matches_at_most_one_refund(spark):
    refunds = [trip(fare_amount=-10.0, tip_amount=tip) for tip in (0.0, 1.0)]
    trips_df = trips(
        spark, [trip(), *refunds, trip(fare_amount=-3.0), trip(5, fare_amount=0.0)]
    )
    assert rows(repeats.match_refunds(trips_df)) == {
        (NOON.date(), 1, 3, 1, 2, 10.0, 13.0)
    }


@pytest.fixture
def lookups(spark):
    """Return lookup snapshots in which zone 1 is deleted, then re-added with the same attributes."""
    snapshot_entries = [("2", at(10)), (" 01 ", at(20)), ("2", at(20))]
    attributes = {
        "2": ("South", "Yards", "Outer Ring"),
        " 01 ": ("North", "Quay", "Inner Ring"),
    }
    return create_small_df(
        spark,
        [(key, *attributes[key], fetched_at) for key, fetched_at in snapshot_entries],
        ZONE_DOWNLOADS_SCHEMA,
    )


def test_deleted_and_readded_zone_gets_new_version(spark, lookups):
    history_df = zone_dimension.build_zone_history(zones(spark), lookups)
    assert rows(history_df, "LocationID", "version", "valid_from", "valid_to") == {
        (1, 1, None, at(10)),
        (1, 2, at(20), None),
        (2, 1, None, None),
    }


def test_zone_snapshot_is_effective_from_fetch_time_inclusive(spark, lookups):
    trips_df = trips(spark, map(trip, [9, 10, 19, 20, 21]))
    assert rows(
        zone_dimension.count_pickups_by_as_of_zone_name(trips_df, zones(spark), lookups)
    ) == {
        ("2026-01", "Quay", "North", 3),
        ("2026-01", None, None, 2),
    }


def test_columns_missing_together_form_one_pattern(spark):
    trips_df = trips(
        spark,
        [trip(), *[trip(fare_amount=NAN, tip_amount=None)] * 2, trip(tip_amount=None)],
    )
    patterns_df = compute_missing_patterns(
        trips_df, ["fare_amount", "tip_amount"]
    ).orderBy("missing")
    assert patterns_df.collect() == [
        ([], 1, 0.25),
        (["fare_amount", "tip_amount"], 2, 0.5),
        (["tip_amount"], 1, 0.25),
    ]


def test_quality_gate_identifies_failing_vendor(spark):
    trips_df = trips(spark, [trip(), trip(), trip(VendorID=2, trip_distance=-1.0)])
    results_df = findings.run_gate_by_vendor(trips_df).selectExpr(
        "VendorID", "input_rows", "trips_valid", "first_failure IS NULL"
    )
    assert rows(results_df) == {(1, 2, 1, True), (2, 1, 1, False)}
