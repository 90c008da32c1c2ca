"""Tests for jobs that depend on related trips: features, itineraries and the anonymized release."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.operators import queues
from kerbside.operators.graph.chains import rank_chains
from kerbside.operators.running import compute_running_totals
from kerbside.plans.models import features
from kerbside.plans.reports import itineraries
from kerbside.plans.warehouse import release
from kerbside.sources.frames import create_small_df
from kerbside.sources.runs import RunStore
from kerbside.sources.scratch import CheckpointWorkspace
from kerbside.sources.tables import ReconciliationError
from kerbside.trips import PICKUP, ROUTE, TRIP_KEY_BY_TIME
from tests.builders import NOON, to_multiset, trip, trips, values, zones
from tests.plans import count_scanned_rows


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small inputs span many range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def new_run(spark, base_dir, job):
    return RunStore(spark, str(base_dir), job).run("test")


def make_route_trip(
    pickup_minute, dropoff_minute, origin=1, destination=2, **overrides
):
    return trip(
        pickup_minute,
        tpep_dropoff_datetime=NOON + dt.timedelta(minutes=dropoff_minute),
        PULocationID=origin,
        DOLocationID=destination,
        **overrides,
    )


def test_running_totals_match_window_aggregates(uncoalesced):
    df = uncoalesced.range(500).selectExpr(
        "if(id % 9 < 7, null, id % 9) AS series",
        "id",
        "nullif(id % 5, 0) AS a",
        "hash(id) AS b",
    )
    window = Window.partitionBy("series").orderBy("id")
    expected_df = df.withColumns(
        {"a": F.sum("a").over(window), "b": F.max("b").over(window)}
    )
    with CheckpointWorkspace(uncoalesced) as workspace:
        actual_df = compute_running_totals(
            df, ["series"], ["id"], {"a": F.sum, "b": F.max}, workspace
        )
        assert to_multiset(actual_df) == to_multiset(expected_df)


def test_rank_chains_rejects_cycles(spark):
    links_df = create_small_df(
        spark, [(1, None), (2, 3), (3, 2)], "node long, previous long"
    )
    with CheckpointWorkspace(spark) as workspace, pytest.raises(
        ValueError, match="2 nodes"
    ):
        rank_chains(links_df, workspace)


def test_itineraries_match_sequential_reference(uncoalesced, tmp_path, monkeypatch):
    monkeypatch.setattr(queues, "BLOCK_BITS", 3)
    rng, rows = random.Random(1), []
    for _ in range(600):
        start, (origin, destination) = 10 * rng.randrange(90), rng.choices(
            [1, 1, 2], k=2
        )
        end, vendor = start + 10 * rng.randrange(-1, 4), rng.choice([1, 1, 1, None])
        rows.append(make_route_trip(start, end, origin, destination, VendorID=vendor))
    keys = {tuple(row[name] for name in TRIP_KEY_BY_TIME) for row in rows}
    expected_chains = []
    for key in sorted(
        (key for key in keys if key[1] > key[0]), key=lambda key: key[:4]
    ):
        pickup, _, origin, _, vendor = key
        candidates = [
            chain
            for chain in expected_chains
            if chain[-1][3:] == (origin, vendor)
            and dt.timedelta() <= pickup - chain[-1][1] <= dt.timedelta(minutes=30)
        ]
        if candidates:
            min(candidates, key=lambda chain: (chain[-1][1], chain[-1][:4])).append(key)
        else:
            expected_chains.append([key])

    run = new_run(uncoalesced, tmp_path, itineraries.JOB)
    itineraries.build_itineraries(trips(uncoalesced, rows), run)
    actual_chains = {}
    for row in run.read(itineraries.RIDES).orderBy("position").collect():
        actual_chains.setdefault(row.itinerary, []).append(
            tuple(row[name] for name in TRIP_KEY_BY_TIME)
        )
        assert row.position == len(actual_chains[row.itinerary])
    assert set(map(tuple, actual_chains.values())) == set(map(tuple, expected_chains))
    assert max(map(len, expected_chains)) > 8


def test_features_respect_window_bounds_and_exclude_future_data(uncoalesced, tmp_path):
    minutes_per_week = 7 * 24 * 60
    rows = [
        make_route_trip(-minutes_per_week - 9, -minutes_per_week - 1),
        make_route_trip(-minutes_per_week - 4, -minutes_per_week),
        make_route_trip(-72, -61),
        make_route_trip(-66, -61),
        make_route_trip(-66, -61, tip_amount=9.0),
        make_route_trip(-70, -60, 3, 1),
        make_route_trip(-5, -5),
        make_route_trip(-7, 0),
        make_route_trip(0, 10),
        make_route_trip(0, 10, tip_amount=9.0),
    ]
    run = new_run(uncoalesced, tmp_path, features.JOB)
    features.store_features(trips(uncoalesced, rows), run)
    features_df = run.read(features.FEATURES).drop("pickup_month")
    actual = [row[4:] for row in features_df.orderBy("tpep_pickup_datetime").collect()]
    assert len(actual) == len(rows) and actual[0] == (None, 0, None, 0, 0)
    assert actual[-2:] == [(300, 4, 60 * (4 + 11 + 5 + 5) / 4, 1, 1)] * 2


def test_release_generalizes_then_suppresses_rare_trips(spark, tmp_path):
    zones_df = zones(
        spark, *((zone_id, "North", "Quay", None) for zone_id in range(1, 9))
    )
    rows = [make_route_trip(minute, 99) for minute in range(5)]
    rows += [make_route_trip(minute, 99, origin=3 + minute) for minute in range(5)]
    rows += [make_route_trip(60 * hour, 999, destination=77) for hour in range(5)]
    rows += [make_route_trip(300, 310, tip_amount=float(tip)) for tip in range(6)]
    public_run, private_run = (
        new_run(spark, tmp_path, job) for job in (release.JOB, release.PRIVATE_JOB)
    )
    release.write_anonymized_release(
        trips(spark, rows), zones_df, public_run, private_run
    )
    assert to_multiset(public_run.read(release.TRIPS)) == Counter(
        [
            (1, NOON, "North", "North", 1, 2, 2.0, 10.0, 2.0),
            (2, NOON, "North", "North", None, None, 2.0, 10.0, 2.0),
            (3, NOON.replace(hour=0), "North", None, None, None, 2.0, 10.0, 2.0),
        ]
        * 5
    )
    assert values(private_run.read(release.TRIPS), "tip_amount") == list(range(6))
    assert private_run.summary() == {"released": 15, "withheld": 6, "valid": 21}


def test_release_rejects_duplicated_trips_and_undersized_groups(spark, tmp_path):
    trips_df = trips(spark, [make_route_trip(minute, 99) for minute in range(5)])
    zones_df = zones(spark, (1, "North", "Quay", None), (1, "South", "Quay", None))
    public_run, private_run = (
        new_run(spark, tmp_path, job) for job in (release.JOB, release.PRIVATE_JOB)
    )
    with pytest.raises(ReconciliationError, match="add up"):
        release.write_anonymized_release(trips_df, zones_df, public_run, private_run)
    assert not list(tmp_path.iterdir())
    singletons_df = trips_df.select(
        *(col("tpep_pickup_datetime").alias(n) for n in release.QUASI_IDENTIFIERS)
    )
    with pytest.raises(ReconciliationError, match="5 groups"):
        release.validate_release(
            singletons_df, trips_df.limit(0), trips_df.count(), release.MIN_GROUP_SIZE
        )


@pytest.mark.parametrize("min_crowd", [1, release.MIN_GROUP_SIZE])
def test_release_matches_level_by_level_reference(uncoalesced, tmp_path, min_crowd):
    boroughs = {1: "North", 2: "North", 3: "South", 4: None}
    rng = random.Random(1)
    rows = [trip(tpep_pickup_datetime=None)] * 6
    for i in range(1500):
        start = 5 * int(rng.expovariate(1 / 150))
        route = rng.choices([1, 1, 1, 1, 2, 3, 4, 77, None, None, None], k=2)
        rows.append(
            make_route_trip(start, start + 9, *route, tip_amount=float(i % 700))
        )
    expected, remaining_rows = Counter(), rows
    for level in release.GENERALIZATION_LEVELS:
        groups = {}
        for row in remaining_rows:
            start = row[PICKUP] and row[PICKUP].replace(minute=0)
            period = start.replace(hour=0) if start and level == 3 else start
            zone_ids = [row[column] if level == 1 else None for column in ROUTE]
            group_key = (
                level,
                period,
                *(boroughs.get(row[column]) for column in ROUTE),
                *zone_ids,
            )
            groups.setdefault(group_key, []).append(row)
        remaining_rows = []
        for group_key, group_rows in groups.items():
            if len({row[PICKUP] for row in group_rows} - {None}) < min_crowd:
                remaining_rows += group_rows
            else:
                expected.update(
                    (*group_key, 2.0, 10.0, row["tip_amount"]) for row in group_rows
                )

    zones_df = zones(
        uncoalesced,
        *((zone_id, borough, "Quay", None) for zone_id, borough in boroughs.items()),
    )
    public_run, private_run = (
        new_run(uncoalesced, tmp_path, job) for job in ("public", "private")
    )
    release.write_anonymized_release(
        trips(uncoalesced, rows), zones_df, public_run, private_run, min_crowd
    )
    assert to_multiset(public_run.read(release.TRIPS)) == expected
    assert to_multiset(private_run.read(release.TRIPS)) == to_multiset(
        trips(uncoalesced, remaining_rows)
    )
    assert min_crowd == 1 or {group_key[0] for group_key in expected} == set(
        release.GENERALIZATION_LEVELS
    )


def test_release_does_not_rescan_trips_per_level(spark, tmp_path):
    rows = [make_route_trip(i / 10, 999, origin=i) for i in range(3000)]
    public_run, private_run = (
        new_run(spark, tmp_path, job) for job in (release.JOB, release.PRIVATE_JOB)
    )
    trips_df = trips(spark, rows)
    zones_df = zones(spark)
    scanned_rows = count_scanned_rows(
        spark,
        lambda: release.write_anonymized_release(
            trips_df, zones_df, public_run, private_run
        ),
    )
    # Expect three scans of the trips (level assignment, released rows, withheld rows)
    # and three of the release (validation, sampling, sorting).
    assert scanned_rows < 7 * len(rows)
    assert values(private_run.read(release.TRIPS), "PULocationID") == values(
        zones_df, "LocationID"
    )
    assert private_run.summary() == {"released": 2998, "withheld": 2, "valid": 3000}
