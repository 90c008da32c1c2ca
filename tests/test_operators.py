"""Tests for join, quantile and merge operators, compared against plain Python results."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from kerbside.functions.times import hour_start, month_label, is_on_dates
from kerbside.operators import ordered
from kerbside.operators.changes import deduplicate_by_key, diff_counts, upsert
from kerbside.operators.joins import join_lookup, join_null_safe
from kerbside.operators.ordered import exact_quantiles, rank_rows, value_counts
from kerbside.sources.frames import create_small_df
from tests.builders import NAN, to_multiset, values
from tests.plans import get_final_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return facts with a third of rows on key 7, and a lookup with missing and duplicate keys."""
    facts_df = spark.range(3000).select(
        "id", expr("if(id % 3 = 0, 7, nullif(id % 1500, 1))").alias("key")
    )
    rows = [(key, f"label {key}") for key in [*range(1200), 7]]
    return facts_df, create_small_df(spark, rows, "key int, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(skewed, how):
    facts_df, lookup_df = skewed
    expected = to_multiset(facts_df.join(lookup_df, "key", how))
    assert to_multiset(join_lookup(facts_df, lookup_df, "key", how)) == expected
    assert (
        to_multiset(
            join_lookup(facts_df, lookup_df, "key", how, max_broadcast_bytes=100)
        )
        == expected
    )


def test_shuffled_lookup_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(9000).select(
        "id", expr("if(id % 3 = 0, 7, id)").alias("key")
    )
    lookup_df = session.range(9000).toDF("key")

    joined_df = join_lookup(facts_df, lookup_df, "key", max_broadcast_bytes=100)
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < 3000
    assert "Broadcast" not in get_final_plan(joined_df)
    assert "BroadcastHashJoin" in get_final_plan(
        join_lookup(facts_df, lookup_df, "key")
    )


def test_shuffled_lookup_join_spreads_exact_duplicates_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = session.range(0, 9000, 1, 30).select(
        lit(7).cast("bigint").alias("key")
    )

    joined_df = join_lookup(
        duplicates_df, session.range(100).toDF("key"), "key", max_broadcast_bytes=100
    )
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 9000 and max(partition_sizes) <= 4500


def test_null_safe_full_join_coalesces_join_key(spark):
    left_df = create_small_df(spark, [(None, "a"), (1, "b")], "key int, left string")
    right_df = create_small_df(spark, [(None, "c"), (2, "d")], "key int, right string")
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert set(to_multiset(joined_df)) == {
        (None, "a", "c"),
        (1, "b", None),
        (2, None, "d"),
    }


@pytest.mark.parametrize("largest_sort", [ordered.MAX_SORTED_VALUES, 3])
def test_quantiles_are_exact_for_edge_case_values(spark, monkeypatch, largest_sort):
    monkeypatch.setattr(ordered, "MAX_SORTED_VALUES", largest_sort)
    monkeypatch.setattr(ordered, "PARTS_PER_CUT", 16)
    rng = random.Random(2)
    groups = {
        "one": [3.5],
        "close": [1 + rng.random() * 1e-9 for _ in range(501)],
        "ties": [rng.choice([1.0, 2.0, 2.0, 3.0]) for _ in range(100)],
        "wide": [
            -math.inf,
            -1e300,
            -2.0,
            -5e-324,
            -0.0,
            0.0,
            5e-324,
            1.0,
            1e300,
            math.inf,
        ],
        None: [rng.gauss(0, 100) for _ in range(1000)],
    }
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    df = create_small_df(
        spark, [*rows, ("only null", None)], "name string, value double"
    )
    percentiles = {
        f"p{percentile}": percentile for percentile in (1, 10, 30, 50, 70, 90, 100)
    }

    actual = exact_quantiles(
        value_counts(df, ["name"], "value"), ["name"], "value", percentiles
    )
    actual = {row.name: row for row in actual.collect()}
    assert actual.keys() == groups.keys()
    for name, group in groups.items():
        ranks = [
            math.ceil(percentile * len(group) / 100)
            for percentile in percentiles.values()
        ]
        assert actual[name] == (
            name,
            len(group),
            *(sorted(group)[rank - 1] for rank in ranks),
        )


def test_exact_quantiles_limit_values_sorted_per_task(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SORTED_VALUES", 50)
    df = spark.range(20_000).selectExpr("'all' AS name", "1 + id * 1e-12 AS value")
    median_df = exact_quantiles(
        value_counts(df, ["name"], "value"), ["name"], "value", {"p": 50}
    )
    assert median_df.first() == ("all", 20_000, 1 + 9999 * 1e-12)
    input_dfs = (spark.read.parquet(path) for path in median_df.inputFiles())
    sorted_buckets = [
        row
        for input_df in input_dfs
        if "_values" in input_df.columns
        for row in input_df.collect()
    ]
    assert 0 < sum(bucket["_values"] for bucket in sorted_buckets) <= 50


def test_rank_rows_with_limit_returns_top_n(spark):
    top_df = rank_rows(spark.range(100), desc("id"), limit=3)
    assert sorted(top_df.collect()) == [(1, 99), (2, 98), (3, 97)]


def test_diff_counts_include_duplicates(spark):
    before_df = create_small_df(
        spark, [("a", NAN)] * 3 + [("a", None)], "key string, value double"
    )
    after_df = create_small_df(
        spark, [("a", NAN), ("a", None), ("a", 1.0)], "key string, value double"
    )
    assert diff_counts(before_df, after_df, "key").collect() == [("a", 4, 3, 1, 2)]


def test_deduplicate_by_key_ranks_nulls_lowest(spark):
    rows = [(None, None, "x"), (None, -1, "y"), (1, None, "z")]
    df = create_small_df(spark, rows, "key int, score int, name string")
    assert set(to_multiset(deduplicate_by_key(df, ["key"], ["score"]))) == {
        (None, -1, "y"),
        (1, None, "z"),
    }


def test_upsert_overwrites_with_incoming_nulls_and_keeps_unmatched_rows(spark):
    existing_rows = [
        (None, 1, "kept"),
        (1, 1, "kept"),
        (2, None, "kept"),
        (3, 3, "updated"),
    ]
    merged_df = upsert(
        create_small_df(spark, existing_rows, "key int, value int, action string"),
        create_small_df(
            spark, [(None, None), (2, None), (4, None)], "key int, value int"
        ),
        ["key"],
    )
    assert set(to_multiset(merged_df)) == {
        (None, None, "updated"),
        (1, 1, "kept"),
        (2, None, "unchanged"),
        (3, 3, "updated"),
        (4, None, "inserted"),
    }


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    df = create_small_df(spark, [(dt.datetime(2026, 3, 8, 2, 30),)], "at timestamp_ntz")
    assert df.select(hour_start("at"), month_label("at")).first() == (
        dt.datetime(2026, 3, 8, 2),
        "2026-03",
    )


def test_date_filter_handles_many_non_contiguous_dates(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(start + dt.timedelta(hours=12 * i, microseconds=-1),) for i in range(1600)]
    dates = {start.date() + dt.timedelta(days=day) for day in range(800) if day % 4 < 2}
    filtered_df = create_small_df(spark, rows, "at timestamp_ntz").filter(
        is_on_dates("at", dates)
    )
    assert values(filtered_df, "at") == [
        timestamp for (timestamp,) in rows if timestamp.date() in dates
    ]
