"""Tests that time-partitioned jobs produce correct rows and keep their checkpoints small."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from kerbside.operators import periods, queues
from kerbside.operators.graph import chains
from kerbside.plans.models import features
from kerbside.plans.reports import itineraries
from kerbside.sources.scratch import CheckpointWorkspace
from kerbside.trips import DROPOFF, PICKUP, ROUTE
from tests.builders import to_multiset, trips
from tests.plans import count_scanned_rows
from tests.test_trip_histories import new_run, make_route_trip


@pytest.fixture
def step_sizes(monkeypatch):
    """Record the row count of each intermediate DataFrame that a job checkpoints."""
    row_counts = []
    original_store = CheckpointWorkspace.store

    def store_and_count(workspace, *args, **kwargs):
        stored_df = original_store(workspace, *args, **kwargs)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(CheckpointWorkspace, "store", store_and_count)
    return row_counts


def reference_features(trip, all_trips):
    pickup, _, origin, destination = trip
    history = [other for other in all_trips if other[0] < other[1] < pickup]
    route_history = [
        (end, (end - start) // dt.timedelta(seconds=1))
        for start, end, *route in history
        if route == [origin, destination]
    ]
    last_duration = max(
        route_history, key=lambda entry: (entry[0], -entry[1]), default=(None, None)
    )[1]
    week_durations = [
        seconds
        for end, seconds in route_history
        if pickup - end <= dt.timedelta(days=7)
    ]
    hour_dropoff_zones = [
        other[3] for other in history if pickup - other[1] <= dt.timedelta(hours=1)
    ]
    mean_duration = (
        sum(week_durations) / len(week_durations) if week_durations else None
    )
    return (
        *trip,
        last_duration,
        len(week_durations),
        mean_duration,
        len(hour_dropoff_zones),
        hour_dropoff_zones.count(origin),
    )


def test_features_match_point_in_time_reference(spark, tmp_path, step_sizes):
    rng, rows = random.Random(1), []
    for _ in range(900):
        start = 24 * 60 * rng.choice([0, 1, 7, 8, 30]) + 10 * rng.randrange(20)
        end = start + rng.choice([-10, 0, 0.01, 10, 20, 60, 24 * 60])
        rows.append(make_route_trip(start, end, *rng.choices([1, 1, 2], k=2)))
    run = new_run(spark, tmp_path, features.JOB)
    features.store_features(trips(spark, rows), run)
    keys = [tuple(row[name] for name in (PICKUP, DROPOFF, *ROUTE)) for row in rows]
    expected = Counter(reference_features(key, keys) for key in keys)
    assert to_multiset(run.read(features.FEATURES).drop("pickup_month")) == expected
    assert max(step_sizes) == len(rows)


def test_features_avoid_redundant_trip_scans(spark, tmp_path, monkeypatch):
    size = 400 * spark.sparkContext.defaultParallelism
    # Limit periods to 400 trips so this small input uses every core, as a large one would.
    monkeypatch.setattr(periods, "MAX_EVENTS", 4 * 400)
    rows = [make_route_trip(7 * i, 7 * i + i % 30 - 1) for i in range(size // 2)] * 2
    run = new_run(spark, tmp_path, features.JOB)
    assert (
        count_scanned_rows(
            spark, lambda: features.store_features(trips(spark, rows), run)
        )
        < 3 * size
    )
    keys = [tuple(row[name] for name in (PICKUP, DROPOFF, *ROUTE)) for row in rows]
    actual = to_multiset(run.read(features.FEATURES).drop("pickup_month"))
    assert actual.total() == size
    assert all(
        actual[reference_features(key, keys)] == 2 for key in keys[:: size // 200]
    )


@pytest.mark.parametrize("size", [0, 2000, 100_000])
def test_store_with_periods_distributes_rows_evenly(spark, monkeypatch, size):
    monkeypatch.setattr(periods, "MAX_EVENTS", 5000)
    event_time = periods.EventTime("at")
    df = spark.range(size).selectExpr(
        "timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, 0, id * id DIV 1000) AS at"
    )
    with CheckpointWorkspace(spark) as workspace:
        stored_df, time_periods = periods.store_with_periods(
            df, [event_time], workspace
        )
        rows_per_period = Counter(time_periods.at(event_time.of(stored_df.toArrow())))
    assert rows_per_period.total() == size and len(time_periods) >= size / 5000
    assert all(
        count < 1.5 * size / len(time_periods) for count in rows_per_period.values()
    )


def test_itineraries_preserve_fifo_order_across_periods_and_chunks(
    spark, tmp_path, monkeypatch, step_sizes
):
    monkeypatch.setattr(queues, "BLOCK_BITS", 2)
    monkeypatch.setattr(chains, "CHUNK_ROWS", 1)
    # Four cabs arrive in one zone and stay there, so each takes every fourth ride.
    rows = [make_route_trip(i, 10 + i, 2, 1) for i in range(4)]
    rows += [make_route_trip(5 * i, 5 * i + 4, 1, 1) for i in range(4, 400)]
    run = new_run(spark, tmp_path, itineraries.JOB)
    itineraries.build_itineraries(trips(spark, rows), run)
    rides = run.read(itineraries.RIDES).orderBy(PICKUP).collect()
    itinerary_ids = [row.itinerary for row in rides[:4]]
    assert len(set(itinerary_ids)) == 4
    assert [row[:2] for row in rides] == [
        (itinerary_ids[n % 4], n // 4 + 1) for n in range(400)
    ]
    assert max(step_sizes) == len(rows)
