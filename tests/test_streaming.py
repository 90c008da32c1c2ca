"""Tests for streaming jobs with late, duplicate or out-of-order rows and replayed batches."""

from __future__ import annotations

import datetime as dt
import itertools
import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbside.operators.cleaning import split_populations, count_record_copies
from kerbside.streaming import queries, sql, stores
from kerbside.streaming.ingest import BronzeIngest, CleaningRouter, LatestDownloads
from kerbside.streaming.job import read_inbox_stream
from kerbside.streaming.refunds import RefundMatching
from kerbside.streaming.replay import replay
from kerbside.streaming.sessions import ZoneSessions
from kerbside.streaming.totals import RefundRateAlerts, RunningReports, ZoneHourCounts
from kerbside.trips import PICKUP, TRIP_RULES, trip_schema
from tests.builders import NAN, NOON, to_multiset, reloads, trip, trips, values, zones
from tests.comparison import assert_same_table, run_sql

MINUTES_PER_DAY = 24 * 60


def apply_batches_twice(job, *batches, build=trips):
    """Apply every batch twice to simulate a crash just before the batch is committed."""
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            job.apply(build(job.spark, rows), batch_id)
    return job.read()


class Inbox:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = itertools.count()
        folder.mkdir()

    def deliver(self, *rows):
        temp_path = self.folder.parent / "draft.parquet"
        pq.write_table(trips(self.spark, rows).toArrow(), temp_path)
        shutil.move(temp_path, self.folder / f"{next(self.numbers)}.parquet")

    def stream(self, **options):
        return read_inbox_stream(self.spark, str(self.folder), **options)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


def test_bronze_ingest_is_exactly_once_across_restarts(spark, tmp_path, inbox):
    rows = [trip(), trip(), trip(tpep_pickup_datetime=None, source_month="2026-02")]
    inbox.deliver(rows[0])
    inbox.deliver(rows[1])
    query = BronzeIngest(spark, str(tmp_path)).start(inbox.stream(batch_bytes=1))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1

    inbox.deliver(rows[2])
    for _ in range(2):
        restarted_job = BronzeIngest(spark, str(tmp_path))
        restarted_job.catch_up(inbox.stream())
    assert to_multiset(restarted_job.read()) == to_multiset(trips(spark, rows))


def test_crash_between_write_and_commit_does_not_double_count(spark, tmp_path, inbox):
    class CrashingReports(RunningReports):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise OSError("stopped before the progress was saved")

    inbox.deliver(trip(), trip(1, fare_amount=20.0))
    with pytest.raises(StreamingQueryException, match="stopped"):
        CrashingReports(spark, str(tmp_path)).catch_up(inbox.stream())
    inbox.deliver(
        trip(source_month="2026-02"), trip(2, fare_amount=30.0, tip_amount=None)
    )
    restarted_job = RunningReports(spark, str(tmp_path))
    restarted_job.catch_up(inbox.stream())
    assert set(
        to_multiset(restarted_job.read(), "report", "code", "trip_count", "average")
    ) == {
        ("hours", 12, 3, 20.0),
        ("tips", 1, 3, 2.0),
    }


def test_streaming_populations_match_batch_job(spark, tmp_path):
    edge_cases = [
        trip(extra=NAN),
        trip(fare_amount=-1.0),
        trip(DOLocationID=None),
        trip(fare_amount=NAN),
    ]
    batches = (
        [*edge_cases, edge_cases[0]],
        [trip(90 * MINUTES_PER_DAY)],
        [row | {"source_month": "2026-05"} for row in edge_cases],
    )
    job = CleaningRouter(spark, str(tmp_path))
    apply_batches_twice(job, *batches)

    raw_df = trips(spark, itertools.chain(*batches))
    for name, expected_df in split_populations(
        raw_df, count_record_copies(raw_df, TRIP_RULES), TRIP_RULES
    ).items():
        assert job.population(name).dtypes == expected_df.dtypes
        assert to_multiset(job.population(name)) == to_multiset(expected_df)


def test_out_of_order_replay_matches_reference_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(queries, "replay", partial(replay, in_order=False))
    # Shrink the filter so that it returns many false positives.
    monkeypatch.setattr(stores, "FILTER_WORDS", 2)
    sql_by_query = {
        queries.stream_bronze_ingest: sql.BRONZE_MONTHS,
        queries.stream_clean_split: sql.POPULATIONS_BY_DATE,
        queries.stream_running_reports: sql.HOUR_AND_TIP_REPORTS,
        queries.stream_zone_hour_counts: sql.ZONE_HOUR_COUNTS,
        queries.stream_refund_rate_alerts: sql.REFUND_RATE_WINDOWS,
        queries.stream_zone_sessions: sql.ZONE_SESSIONS,
        queries.stream_refund_match: sql.MATCHED_REFUNDS,
    }
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(lambda query: query(spark, awkward_dir).toArrow(), sql_by_query)
        )
    for result, statement in zip(results, sql_by_query.values()):
        assert_same_table(result, run_sql(awkward_dir, statement))


def test_trip_log_returns_only_matching_candidates_for_late_rows(spark, tmp_path):
    log = stores.TripLog(spark, str(tmp_path / "log"), trip_schema())
    log.add(
        trips(
            spark,
            [
                trip(day * MINUTES_PER_DAY + i)
                for day in (-40, 0, 1, 2)
                for i in range(5)
            ],
        ),
        0,
    )

    late_trips = [trip(1, tip_amount=9.0)]
    busy_day_trips = [trip(MINUTES_PER_DAY + minute) for minute in (0, 30, 31)]
    candidates_df = log.candidates(trips(spark, late_trips + busy_day_trips), 1)
    assert values(candidates_df, PICKUP) == [
        trip(minute)[PICKUP] for minute in (1, MINUTES_PER_DAY)
    ]
    assert not any("month=2025-12" in path for path in candidates_df.inputFiles())
    assert log.candidates(trips(spark, late_trips + busy_day_trips), 0).isEmpty()


def test_shuffle_size_does_not_grow_with_earlier_batches_for_same_date(spark, tmp_path):
    log = stores.TripLog(spark, str(tmp_path / "log"), trip_schema())
    candidate_counts = []
    for batch_id in range(10):
        new_trips = [trip(minute + batch_id / 10) for minute in range(1, 300)]
        batch_df = trips(spark, [trip(), *new_trips])
        candidate_counts.append(log.candidates(batch_df, batch_id).count())
        assert log.add_unseen(batch_df, batch_id).count() == len(new_trips) + (
            batch_id == 0
        )
    assert candidate_counts == [0] + [1] * 9


def test_compacted_month_survives_replay_and_still_deduplicates(spark, tmp_path):
    job = CleaningRouter(spark, str(tmp_path))
    batches = [[trip(0)], [trip(1)], [trip(0), trip(2)]]
    apply_batches_twice(job, *batches)
    job.compact(dt.date(2026, 1, 1))
    assert {path.name for path in tmp_path.glob("cleaned/*/*/batch=*")} == {
        "batch=-1",
        "batch=2",
    }
    job.apply(trips(spark, batches[-1]), 2)
    job.apply(trips(spark, [trip(1), trip(3)]), 3)
    assert values(job.read(), PICKUP) == [trip(minute)[PICKUP] for minute in range(4)]


def test_report_snapshot_is_readable_while_next_batch_is_published(spark, tmp_path):
    job = RunningReports(spark, str(tmp_path))
    snapshot_df = apply_batches_twice(job, [trip(0)], [trip(1)])
    uncommitted_dir = tmp_path / "totals" / "after-000000000003-batches"
    snapshot_df.write.parquet(str(uncommitted_dir))
    assert values(job.read(), "trip_count") == [2, 2]
    job.apply(trips(spark, [trip(2)]), 2)
    assert values(snapshot_df, "trip_count") == [2, 2] and values(
        job.read(), "trip_count"
    ) == [3, 3]
    assert len({path.parent for path in tmp_path.glob("totals/*/*.parquet")}) == 2


def test_far_future_pickup_does_not_cause_late_rows_to_be_dropped(spark, tmp_path):
    job = ZoneHourCounts(spark, str(tmp_path), zones(spark))
    counts_df = apply_batches_twice(
        job,
        [trip(), trip(3000 * MINUTES_PER_DAY)],
        [trip(), trip(5), trip(PULocationID=9)],
    )
    assert set(to_multiset(counts_df.filter("year(window_start) = 2026"))) == {
        (NOON, "Quay", "North", 2, 20.0),
        (NOON, None, None, 1, 10.0),
    }
    assert counts_df.count() == 3


def test_late_trip_can_clear_refund_rate_alert(spark, tmp_path):
    job = RefundRateAlerts(spark, str(tmp_path))
    job.apply(trips(spark, [trip(fare_amount=-1.0), *map(trip, range(18))]), 0)
    assert values(job.read(), "alert") == [True] * 4
    job.apply(trips(spark, [trip(18)]), 1)
    assert to_multiset(job.read(), "negative_rate", "alert") == {(0.05, False): 4}


def test_late_row_merges_sessions_across_month_boundary(spark, tmp_path):
    midnight = (dt.datetime(2026, 2, 1) - NOON) / dt.timedelta(minutes=1)
    isolated_trips = [trip(midnight - 10), trip(midnight + 10), trip(midnight + 20.001)]
    sessions_df = apply_batches_twice(
        ZoneSessions(spark, str(tmp_path)),
        isolated_trips,
        [trip(midnight), trip(midnight)],
    )
    assert values(sessions_df, "row_count") == [1, 4]


def test_refunds_match_charges_regardless_of_arrival_order(spark, tmp_path):
    def make_refund(minute, **overrides):
        return trip(minute, fare_amount=-10.0, **overrides)

    job = RefundMatching(spark, str(tmp_path))
    job.apply(trips(spark, [trip(0), make_refund(1, VendorID=None), make_refund(2)]), 0)
    assert job.open_refunds().count() == 2
    initial_files = set(tmp_path.rglob("*.parquet"))
    late_trips = [
        make_refund(0, source_month="2026-03"),
        trip(1, VendorID=None),
        trip(2, fare_amount=9.0),
    ]
    for _ in range(2):
        job.apply(trips(spark, late_trips), 1)
    assert set(to_multiset(job.read(), "matched", "refund_month", "charge_month")) == {
        (True, "2026-03", "2026-01"),
        (True, "2026-01", "2026-01"),
        (False, "2026-01", None),
    }
    assert initial_files < set(tmp_path.rglob("*.parquet"))


def test_latest_downloads_does_not_require_seed_data(spark, tmp_path):
    stored_df = apply_batches_twice(
        LatestDownloads(spark, str(tmp_path)), [trip(fetched_at=NOON)], build=reloads
    )
    assert values(stored_df, "fetched_at") == [NOON]


def test_keeps_only_latest_download_per_month(spark, tmp_path):
    def make_download(day):
        return trip(fare_amount=float(day), fetched_at=dt.datetime(2026, 5, day))

    job = LatestDownloads(spark, str(tmp_path))
    seed_df = trips(spark, [trip(), trip(source_month="2026-02")])
    job.seed(seed_df)
    apply_batches_twice(
        job,
        [make_download(2)],
        [make_download(3)],
        [make_download(1), make_download(3)],
        build=reloads,
    )
    job.seed(seed_df)
    job.apply(reloads(spark, [make_download(2)]), 3)
    actual = to_multiset(job.read(), "source_month", "fare_amount")
    assert actual == {("2026-01", 3.0): 2, ("2026-02", 10.0): 1}
