"""Tests for the three-way cleaning split and quality gate, on hand-written and generated trips."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from kerbside.operators.cleaning import (
    CleaningRules,
    split_populations,
    count_record_copies,
)
from kerbside.operators.gate import GateFailure, QualityGate
from kerbside.sources.frames import create_small_df
from kerbside.trips import TRIP_QUALITY_GATE, TRIP_RULES
from tests.builders import NAN, NOON, to_multiset, trip, trips, values


def split(raw_df):
    return split_populations(
        raw_df, count_record_copies(raw_df, TRIP_RULES), TRIP_RULES
    )


def verdict(spark, rows):
    return TRIP_QUALITY_GATE.verdicts(
        count_record_copies(trips(spark, rows), TRIP_RULES)
    ).first()


def test_null_in_any_required_column_quarantines_row(spark):
    rows = [trip(**{name: None}) for name in TRIP_RULES.required]
    populations = split(trips(spark, [*rows, trip(tip_amount=None, payment_type=None)]))
    assert populations["null_dropped"].count() == len(TRIP_RULES.required)
    assert populations["trips_valid"].count() == 1


def test_nan_rows_are_dropped_from_all_outputs_but_counted(spark):
    rows = [trip(fare_amount=NAN), trip(trip_distance=NAN), trip(trip_distance=NAN)]
    assert [df.count() for df in split(trips(spark, rows)).values()] == [0, 0, 0]
    assert verdict(spark, rows).nan_dropped == 3


def test_null_quarantine_takes_precedence_and_preserves_duplicates_and_types(spark):
    incomplete = trip(passenger_count=None, fare_amount=-4.0)
    populations = split(
        trips(spark, [incomplete, incomplete, incomplete | {"fare_amount": NAN}])
    )
    assert to_multiset(populations["null_dropped"], "fare_amount") == {
        (-4.0,): 2,
        ("NaN",): 1,
    }
    assert dict(populations["null_dropped"].dtypes)["payment_type"] == "bigint"
    assert populations["negative_fares"].isEmpty()


def test_deduplicates_on_all_columns_except_lineage(spark):
    rows = [
        trip(tip_amount=None, extra=NAN, tolls_amount=0.0),
        trip(tip_amount=None, extra=NAN, tolls_amount=-0.0, source_month="2026-02"),
        trip(tip_amount=None, extra=NAN, tolls_amount=0.0, note="passes through"),
    ]
    valid_df = split(trips(spark, rows, note="string"))["trips_valid"]
    assert values(valid_df, "note") == [None, "passes through"]
    assert "source_month" not in valid_df.columns


def test_code_columns_are_cast_after_deduplication(spark):
    rows = [trip(passenger_count=1.2), trip(passenger_count=1.7)]
    valid_df = split(trips(spark, rows, passenger_count="double"))["trips_valid"]
    assert values(valid_df, "passenger_count") == [1, 1]
    assert dict(valid_df.dtypes)["passenger_count"] == "int"


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("code", [NAN, 3e9])
def test_nan_or_overflowing_code_fails_int_cast(spark, ansi, code):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    valid_df = split(trips(session, [trip(RatecodeID=code)], RatecodeID="double"))[
        "trips_valid"
    ]
    with pytest.raises(PySparkException, match="RatecodeID does not fit int"):
        valid_df.collect()


def test_rejected_rows_do_not_raise_cast_errors(spark):
    rows = [trip(), *(trip(RatecodeID=2**40, fare_amount=fare) for fare in (None, NAN))]
    assert [len(df.collect()) for df in split(trips(spark, rows)).values()] == [1, 1, 0]


def test_zeros_and_negative_tips_are_valid_and_pass_quality_gate(spark):
    rows = [
        trip(fare_amount=0.0),
        trip(1, fare_amount=-0.0),
        trip(trip_distance=0.0),
        trip(tpep_dropoff_datetime=NOON),
        trip(passenger_count=0),
        trip(tip_amount=-3.0),
    ]
    actual = verdict(spark, rows)
    assert (actual.trips_valid, actual.negative_fares, actual.first_failure) == (
        6,
        0,
        None,
    )


REVERSED_TIMES = {"tpep_dropoff_datetime": NOON - dt.timedelta(microseconds=1)}


@pytest.mark.parametrize(
    ("sound", "others", "failure"),
    [
        (0, [], "non_empty"),
        (0, [trip(fare_amount=-1.0)], "non_empty"),
        (30, [trip(trip_distance=-1.0, **REVERSED_TIMES)], "valid_distance"),
        (
            30,
            [trip(**REVERSED_TIMES), trip(fare_amount=-1.0, trip_distance=-1.0)],
            "valid_time",
        ),
        (
            30,
            [trip(fare_amount=-1.0, trip_distance=-1.0, **REVERSED_TIMES)],
            "negative_distance",
        ),
        (30, [trip(fare_amount=-1.0, **REVERSED_TIMES)], "negative_time"),
        (18, [trip(fare_amount=-0.01)], "negative_rate"),
        (19, [trip(fare_amount=-0.01)] * 5, None),
        (30, [trip(passenger_count=None, trip_distance=-1.0, **REVERSED_TIMES)], None),
    ],
)
def test_quality_gate_reports_first_failed_check(spark, sound, others, failure):
    assert verdict(spark, [*map(trip, range(sound)), *others]).first_failure == failure


def test_enforce_raises_error_with_all_check_results(spark):
    counts_df = count_record_copies(
        trips(spark, [trip(**REVERSED_TIMES), trip(fare_amount=-1.0)]), TRIP_RULES
    )
    with pytest.raises(
        GateFailure, match="valid_time failed on trips_valid"
    ) as exc_info:
        TRIP_QUALITY_GATE.enforce(counts_df)
    passed = [check.passed for check in exc_info.value.verdict.checks]
    assert passed == [True, True, False, True, True, False]


def test_quality_gate_supports_custom_columns_and_thresholds(spark):
    rules = CleaningRules(required=("balance",), amount="balance")
    accounts_df = create_small_df(
        spark, [(1, 5.0), (2, -5.0), (3, None)], "id int, balance double"
    )
    counts_df = count_record_copies(accounts_df, rules)
    assert (
        QualityGate(rules, {"id": "id < 1"}, max_negative_rate=0.5)
        .enforce(counts_df)
        .valid
        == 1
    )
    with pytest.raises(GateFailure, match="negative_rate"):
        QualityGate(rules, {}, max_negative_rate=0.49).enforce(counts_df)


def test_amount_must_be_a_required_column():
    with pytest.raises(ValueError, match="required"):
        CleaningRules(required=("a",), amount="b")


generated_trips = st.lists(
    st.builds(
        trip,
        passenger_count=st.sampled_from([None, 1, 1, 1]),
        trip_distance=st.sampled_from([None, NAN, 1.0, 1.0, 1.0]),
        fare_amount=st.sampled_from([None, NAN, -2.0, -0.0, 0.0, 5.0, math.inf]),
        tip_amount=st.sampled_from([None, NAN]),
        source_month=st.sampled_from(["2026-01", "2026-02"]),
    ),
    max_size=40,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(generated_trips)
def test_reconciliation_counts_match_python_reference(spark, rows):
    distinct_records = set()
    expected = dict.fromkeys(["null_dropped", "nan_dropped"], 0)
    for row in rows:
        required_values = [row[name] for name in TRIP_RULES.required]
        if None in required_values:
            expected["null_dropped"] += 1
        elif any(value != value for value in required_values):
            expected["nan_dropped"] += 1
        else:
            distinct_records.add((row["fare_amount"], repr(row["tip_amount"])))
    expected["duplicates_removed"] = (
        len(rows) - sum(expected.values()) - len(distinct_records)
    )
    expected["negative_fares"] = sum(fare < 0 for fare, _ in distinct_records)
    expected["trips_valid"] = sum(fare >= 0 for fare, _ in distinct_records)

    actual = verdict(spark, rows)
    assert {name: actual[name] for name in expected} == expected
    assert actual.input_rows == sum(expected.values())
