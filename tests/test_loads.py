"""Tests for incremental warehouse loads: rejected downloads, duplicates and interrupted loads."""

from __future__ import annotations

import datetime as dt

import pytest

from kerbside.downloads import with_fetched_at
from kerbside.operators.key_filter import KeyBloomFilter
from kerbside.plans.warehouse.loads import Warehouse
from kerbside.sources.tables import Table
from tests.builders import NAN, to_multiset, reloads, trip, trips, values, zones
from tests.plans import count_scanned_rows

MONDAY = dt.datetime(2026, 3, 2)
TUESDAY = dt.datetime(2026, 3, 3)
DOWNLOADS = [
    trip(0),
    trip(1, DOLocationID=77),
    trip(2, trip_distance=-1.0),
    # February's file contains a duplicate of a January trip.
    trip(0, source_month="2026-02"),
    # January is reloaded twice: first with too many refunds, then without its two original trips.
    trip(3, fetched_at=MONDAY),
    trip(3, fetched_at=MONDAY, fare_amount=-10.0),
    trip(4, fetched_at=TUESDAY, fare_amount=7.0),
]
EXPECTED_LOAD_LOG = {
    ("2026-01", None, True, 2, 0, 2, 20.0, 1): 1,
    ("2026-02", None, True, 0, 0, 2, 20.0, 1): 1,
    ("2026-01", MONDAY, False, 0, 0, 2, 20.0, 1): 1,
    ("2026-01", TUESDAY, True, 1, 1, 2, 17.0, 0): 1,
}


@pytest.mark.parametrize(
    "step, times",
    [("log", len(EXPECTED_LOAD_LOG)), ("month_totals", len(EXPECTED_LOAD_LOG) - 1)],
)
def test_interrupted_load_resumes_idempotently(
    spark, tmp_path, monkeypatch, step, times
):
    downloads_df = reloads(spark, DOWNLOADS)
    original_update = Table.update
    update_calls = []

    def fail_on_last_update(table, *args):
        if table.path.endswith(f"/{step}"):
            update_calls.append(args)
            if len(update_calls) == times:
                raise OSError("stopped")
        return original_update(table, *args)

    monkeypatch.setattr(Table, "update", fail_on_last_update)
    with pytest.raises(OSError, match="stopped"):
        Warehouse(spark, str(tmp_path), zones(spark)).load(downloads_df)
    warehouse = Warehouse(spark, str(tmp_path), zones(spark))
    for _ in range(2):
        warehouse.load(downloads_df)

    assert (
        to_multiset(warehouse.log()) == EXPECTED_LOAD_LOG
        and len(update_calls) == times + 1
    )
    assert values(warehouse.facts(), "fare_amount") == [7.0, 10.0]
    assert to_multiset(warehouse.dimensions()["dim_zone"], "key", "is_inferred") == {
        (1, False): 1,
        (2, False): 1,
        (77, True): 1,
    }
    assert values(warehouse.rejected(), "failed_rules") == [
        ["download_refused"],
        ["negative_distance"],
        ["negative_fare", "download_refused"],
    ]


def test_load_does_not_read_unaffected_partitions(spark, tmp_path):
    march_fields = {"minute": 60 * 24 * 60, "source_month": "2026-03"}
    warehouse = Warehouse(spark, str(tmp_path), zones(spark))
    warehouse.load(reloads(spark, [trip(0, DOLocationID=77)]))
    # Corrupt January's fact partition so that any attempt to read it fails.
    [january_file] = tmp_path.glob("fact_trip/pickup_month=2026-01-01/part-*.parquet")
    january_file.write_text("unreadable")
    warehouse.load(
        reloads(
            spark,
            [trip(**march_fields), trip(**march_fields, fetched_at=MONDAY, extra=1)],
        )
    )
    assert to_multiset(warehouse.log()) == {
        ("2026-01", None, True, 1, 0, 1, 10.0, 1): 1,
        ("2026-03", None, True, 1, 0, 2, 20.0, 1): 1,
        ("2026-03", MONDAY, True, 1, 1, 2, 20.0, 1): 1,
    }


def test_late_arriving_row_shuffles_only_bloom_filter_matches(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), zones(spark))
    warehouse.load(reloads(spark, [trip(minute) for minute in range(200)]))
    match_counts = []
    arranged_paths = []
    original_passing = KeyBloomFilter.passing

    def spy_passing(bloom_filter, df, *columns):
        match_counts.append(
            (passing_df := original_passing(bloom_filter, df, *columns)).count()
        )
        return passing_df

    monkeypatch.setattr(KeyBloomFilter, "passing", spy_passing)
    monkeypatch.setattr(
        Table, "arranged", lambda table, df: arranged_paths.append(table.path) or df
    )
    minutes = [7, *range(30 * 24 * 60, 30 * 24 * 60 + 200)]
    warehouse.load(
        reloads(spark, [trip(minute, source_month="2026-02") for minute in minutes])
    )
    assert ("2026-02", None, True, 200, 0, 400, 4000.0, 0) in to_multiset(
        warehouse.log()
    )
    assert len(match_counts) == 2 and all(1 <= count < 10 for count in match_counts)
    assert not any(path.endswith("fact_trip") for path in arranged_paths)


def test_load_avoids_extra_scans_for_row_counts(spark, tmp_path):
    num_trips, february_offset = 5000, 30 * 24 * 60
    warehouse = Warehouse(spark, str(tmp_path), zones(spark))
    warehouse.load(reloads(spark, [trip(minute) for minute in range(num_trips)]))
    minutes = [7, *range(february_offset, february_offset + num_trips)]
    download_df = reloads(
        spark, [trip(minute, source_month="2026-02") for minute in minutes]
    )
    # Expected scans: the download's keys and late rows, plus the join, copy and totals per month.
    assert (
        count_scanned_rows(spark, lambda: warehouse.load(download_df)) < 9 * num_trips
    )
    assert (
        "2026-02",
        None,
        True,
        num_trips,
        0,
        2 * num_trips,
        20.0 * num_trips,
        0,
    ) in to_multiset(warehouse.log())


def test_rerun_skips_initial_downloads_already_in_load_log(spark, tmp_path):
    trips(spark, [trip(minute) for minute in range(100)]).write.parquet(
        str(tmp_path / "trips")
    )
    initial_df = with_fetched_at(spark.read.parquet(str(tmp_path / "trips")))
    warehouse = Warehouse(spark, str(tmp_path / "star"), zones(spark))
    warehouse.load(reloads(spark, [trip(0, fare_amount=-1.0, fetched_at=MONDAY)]))
    warehouse.load(initial_df)
    assert count_scanned_rows(spark, lambda: warehouse.load(initial_df)) < 100
    assert to_multiset(warehouse.log(), "fetched_at", "fact_count") == {
        (MONDAY, 0): 1,
        (None, 100): 1,
    }


def test_refund_rate_is_computed_over_distinct_complete_rows(spark, tmp_path):
    incomplete_rows = [trip(0, PULocationID=None), trip(0, fare_amount=NAN)]
    # One refund in twenty distinct records is just within the threshold, regardless of duplicates.
    rows = [trip(minute, VendorID=None) for minute in range(19)] + [
        trip(0, fare_amount=-1.0)
    ] * 9
    rows += incomplete_rows + [row | {"fetched_at": MONDAY} for row in incomplete_rows]
    rows += [trip(3, VendorID=None, fetched_at=TUESDAY)] * 2
    warehouse = Warehouse(spark, str(tmp_path), zones(spark))
    warehouse.load(reloads(spark, []))
    warehouse.load(reloads(spark, rows))
    assert to_multiset(warehouse.log()) == {
        ("2026-01", None, True, 19, 0, 19, 190.0, 0): 1,
        ("2026-01", MONDAY, False, 0, 0, 19, 190.0, 0): 1,
        ("2026-01", TUESDAY, True, 0, 18, 1, 10.0, 0): 1,
    }
