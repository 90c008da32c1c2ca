"""Tests for the warehouse layers under reruns, restarts and data corrections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import month

from kerbside.downloads import Download, get_current_rows
from kerbside.plans.warehouse import (
    compaction,
    gold,
    medallion,
    silver,
    star,
    zone_dimension,
)
from kerbside.plans.warehouse.bronze import BronzeTrips
from kerbside.plans.warehouse.queries import compact_by_pickup_date
from kerbside.plans.warehouse.sql import ROWS_BY_PICKUP_DATE
from kerbside.sources.frames import read_table
from kerbside.sources.runs import RunExistsError, RunStore
from kerbside.sources.tables import ReconciliationError, Table
from tests.builders import NAN, to_multiset, reloads, trip, trips, values, zones
from tests.comparison import assert_matches_sql

MAY = dt.datetime(2026, 5, 1)
JUNE = dt.datetime(2026, 6, 1)
MINUTES_PER_DAY = 24 * 60


def test_bronze_load_is_idempotent_and_retains_history(spark, tmp_path):
    bronze = BronzeTrips(spark, str(tmp_path))
    assert bronze.load(trips(spark, [trip(), trip()])) == [Download("2026-01")]
    reloads_df = reloads(spark, [trip(), trip(fare_amount=1.0, fetched_at=MAY)])
    assert bronze.load(reloads_df) == [Download("2026-01", MAY)]
    assert bronze.load(reloads_df) == []
    assert to_multiset(bronze.read(), "fetched_at", "fare_amount") == {
        (None, 10.0): 2,
        (MAY, 1.0): 1,
    }
    assert values(bronze.current(), "fetched_at") == [MAY]


def test_failed_bronze_load_is_not_visible_and_retry_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def fail_update(*_):
        raise OSError("stopped before the download was listed")

    bronze = BronzeTrips(spark, str(tmp_path))
    trips_df = trips(spark, [trip(), trip(1)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "update", fail_update)
        bronze.load(trips_df)
    assert bronze.read().count() == 0
    bronze.load(trips_df)
    assert bronze.read().count() == 2


def test_silver_build_is_idempotent_and_stores_rejected_rows_with_reasons(
    spark, tmp_path
):
    invalid_rows = [trip(fare_amount=NAN, trip_distance=-1.0)] * 2 + [
        trip(RatecodeID=2**40)
    ]
    raw_df = trips(spark, [trip(source_month="2026-02"), trip(), *invalid_rows])
    for _ in range(2):
        silver_df = silver.build_silver(raw_df, str(tmp_path)).read()
        assert silver_df.select("source_month", "duration_seconds").collect() == [
            ("2026-01", 600)
        ]
    failed_rules = values(spark.read.parquet(f"{tmp_path}/rejected"), "failed_rules")
    assert failed_rules == [
        ["code_out_of_range"],
        *[["nan_required", "negative_distance"]] * 2,
    ]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    amounts = silver.TripAmounts(spark, str(tmp_path / "amounts"))
    amounts.create(
        trips(spark, [trip(VendorID=None), trip(1), trip(40 * MINUTES_PER_DAY)])
    )
    february_files = sorted(
        (tmp_path / "amounts" / "pickup_month=2026-02-01").iterdir()
    )
    updates_df = reloads(
        spark,
        [
            trip(VendorID=None, fare_amount=99.0, fetched_at=MAY),
            trip(VendorID=None, fare_amount=11.0, fetched_at=JUNE),
            trip(2, fetched_at=MAY),
        ],
    )
    amounts.merge(updates_df)
    assert values(amounts.read(), "action") == ["inserted", "kept", "kept", "updated"]
    amounts.merge(updates_df)
    assert values(amounts.read(), "fare_amount") == [10.0, 10.0, 10.0, 11.0]
    assert (
        sorted((tmp_path / "amounts" / "pickup_month=2026-02-01").iterdir())
        == february_files
    )


def test_incremental_refresh_recomputes_only_affected_dates_and_matches_full_rebuild(
    spark, tmp_path
):
    february_source = {"source_month": "2026-02"}
    shared_trip = trip(MINUTES_PER_DAY)
    deleted_trip = trip(2 * MINUTES_PER_DAY)
    unchanged_trip = trip(3 * MINUTES_PER_DAY)
    initial_df = trips(
        spark,
        [
            shared_trip,
            unchanged_trip,
            shared_trip | february_source,
            deleted_trip | february_source,
        ],
    )
    reloads_df = reloads(
        spark, [trip(30 * MINUTES_PER_DAY, fetched_at=MAY, **february_source)]
    )
    summary_table = Table(spark, tmp_path / "summary").overwrite(
        gold.build_daily_summary(initial_df)
    )

    expected = to_multiset(
        gold.build_daily_summary(get_current_rows(initial_df, reloads_df))
    )
    for _ in range(2):
        refreshed_dates = gold.refresh_daily_summary(
            summary_table, initial_df, reloads_df
        )
        assert [f"{date:%m-%d}" for date in refreshed_dates] == [
            "01-16",
            "01-17",
            "02-14",
        ]
        assert to_multiset(summary_table.read()) == expected
    assert [date.day for date in values(summary_table.read(), "pickup_date")] == [
        16,
        18,
        14,
    ]


def test_resumed_medallion_run_reuses_stored_layers(spark, tmp_path):
    store = RunStore(spark, tmp_path, medallion.JOB)
    run = store.run("main")
    medallion.store_bronze(
        trips(spark, [trip(), trip(), trip(1), trip(fare_amount=-1.0)]), run
    )
    medallion.store_silver(run)
    resumed_run = store.run("main", run.run_id, resume=True)
    medallion.build_layers(trips(spark, []), zones(spark), resumed_run)
    assert run.summary() == {
        "bronze_trips": 4,
        "silver_trips": 2,
        "rejected_trips": 1,
        **dict.fromkeys(medallion.GOLD, 2),
    }
    assert values(run.read("rejected_trips"), "failed_rules") == [["negative_fare"]]


@pytest.fixture
def repeated_key(spark):
    return zones(spark, (1, "North", "Quay", None), (1, "North", "Wharf", None))


def test_gold_reconciliation_failure_leaves_run_incomplete(
    spark, tmp_path, repeated_key
):
    run = RunStore(spark, tmp_path, medallion.JOB).run("main")
    with pytest.raises(ReconciliationError, match="gold_zones counts 2 of 1"):
        medallion.build_layers(trips(spark, [trip()]), repeated_key, run)
    assert not run.is_complete()


def test_star_schema_with_duplicate_dimension_keys_is_not_published(
    spark, tmp_path, repeated_key
):
    store = RunStore(spark, tmp_path, star.JOB)
    with pytest.raises(ReconciliationError, match="key 1 finds 2 members in dim_zone"):
        star.load_star(trips(spark, [trip()]), repeated_key, store.run("main"))
    assert store.latest("main") is None


def test_star_schema_reload_does_not_duplicate_facts(spark, tmp_path):
    store = RunStore(spark, tmp_path, star.JOB)
    valid_df = trips(spark, [trip(DOLocationID=9)])
    for run_id in ("1", "2"):
        star.load_star(valid_df, zones(spark), store.run("main", run_id))
    with pytest.raises(RunExistsError):
        star.load_star(valid_df, zones(spark), store.run("main", "2"))
    latest_run = store.latest("main")
    assert values(star.read_star(latest_run), "has_inferred") == [True]
    zone_members = set(to_multiset(latest_run.read("dim_zone"), "key", "is_inferred"))
    assert zone_members == {(1, False), (2, False), (9, True)}
    assert latest_run.read("dim_date").count() == 31


def test_out_of_order_zone_upserts_match_single_batch(spark, tmp_path, awkward_dir):
    initial_df, downloads_df = (
        read_table(spark, awkward_dir, name) for name in ("zones", "zone_reloads")
    )
    batch_table = Table(spark, tmp_path / "together")
    incremental_table = Table(spark, tmp_path / "apart")
    for dimension in (batch_table, incremental_table):
        zone_dimension.create_dimension(dimension, initial_df)
    zone_dimension.upsert_zone_downloads(batch_table, downloads_df)
    is_late = month("fetched_at").isin(3, 4)
    for predicate in (is_late, is_late, ~is_late):
        zone_dimension.upsert_zone_downloads(
            incremental_table, downloads_df.filter(predicate)
        )
    assert to_multiset(incremental_table.read()) == to_multiset(batch_table.read())


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_compaction_preserves_all_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    partition_stats_df = compact_by_pickup_date(spark, data_dir)
    assert set(values(partition_stats_df, "file_count")) <= {1}
    assert_matches_sql(
        partition_stats_df.drop("file_count"), data_dir, ROWS_BY_PICKUP_DATE
    )


def test_compacted_date_partition_can_be_read_directly(spark, tmp_path):
    raw_df = trips(
        spark, [trip(), trip(), trip(MINUTES_PER_DAY), trip(tpep_pickup_datetime=None)]
    )
    table = compaction.compact_by_date(raw_df.repartition(4), str(tmp_path / "dates"))
    assert to_multiset(table.read().drop("pickup_date")) == to_multiset(raw_df)
    assert spark.read.parquet(f"{table.path}/pickup_date=2026-01-15").count() == 2


@pytest.mark.parametrize("stuck_at", [JUNE, None], ids=["dated", "undated"])
def test_compaction_splits_skewed_date_of_duplicate_rows_across_tasks(
    spark, tmp_path, monkeypatch, stuck_at
):
    monkeypatch.setattr(compaction, "HOT_DATE_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [trip(tpep_pickup_datetime=stuck_at)] * 200 + [
        trip(minute) for minute in range(20)
    ]

    table = compaction.compact_by_date(
        trips(session, rows).repartition(8), str(tmp_path / "dates")
    )
    file_counts = dict(
        compaction.summarize_date_partitions(table)
        .select("row_count", "file_count")
        .collect()
    )
    assert file_counts[20] == 1 and file_counts[200] > 2
