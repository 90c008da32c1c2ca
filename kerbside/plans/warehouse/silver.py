"""Silver layer: one typed row per validated trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbside.functions.numbers import nan_to_null
from kerbside.functions.times import month_start
from kerbside.operators.changes import ACTION_COLUMN, deduplicate_by_key, upsert
from kerbside.operators.cleaning import cast_codes, has_uncastable_code, is_valid
from kerbside.operators.rules import get_violating_rows, get_passing_rows
from kerbside.sources.files import safe_join_path
from kerbside.sources.frames import collect_distinct_values
from kerbside.sources.tables import Table
from kerbside.trips import (
    FARE,
    FETCHED_AT,
    PICKUP,
    SOURCE_MONTH,
    TIP,
    TRIP_KEY,
    TRIP_KEY_BY_TIME,
    TRIP_RULES,
    duration_seconds,
    deduplicate_across_months,
    pickup_date,
    row_rules,
)

PICKUP_MONTH = "pickup_month"


def build_silver(current_trips: DataFrame, root: str) -> Table:
    """Overwrite the ``trips`` and ``rejected`` tables under ``root`` and return ``trips``.

    Trips are complete, deduplicated, plausible and not refunds. Each is attributed to the earliest
    file that contains it. Rejected rows stay raw, including duplicates, and list their failed rules.
    """
    spark = current_trips.sparkSession
    rules = {
        **row_rules(current_trips),
        "code_out_of_range": has_uncastable_code(TRIP_RULES),
    }
    trips = cast_codes(
        deduplicate_across_months(get_passing_rows(current_trips, rules)), TRIP_RULES
    ).select("*", pickup_date(), duration_seconds().alias("duration_seconds"))
    Table(spark, safe_join_path(root, "rejected"), [SOURCE_MONTH]).overwrite(
        get_violating_rows(current_trips, rules)
    )
    silver = Table(spark, safe_join_path(root, "trips"), [SOURCE_MONTH])
    return silver.overwrite(silver.arranged(trips))


class TripAmounts:
    """The latest known fare and tip of every trip, by natural key.

    The table is partitioned by pickup month. The month is derived from the key, so a merge reads
    and rewrites only the partitions that its rows fall in.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path, [PICKUP_MONTH])

    def create(self, raw_trips: DataFrame) -> None:
        """Overwrite the table from raw trips, marking every row as ``kept``."""
        amounts = _deduplicate_by_key(raw_trips).withColumn(ACTION_COLUMN, lit("kept"))
        self._table.overwrite(self._table.arranged(_with_pickup_month(amounts)))

    def merge(self, reloads: DataFrame) -> None:
        """Upsert trips from later downloads. Repeating the merge leaves the amounts unchanged."""
        months = collect_distinct_values(
            _with_pickup_month(_filter_valid_rows(reloads)), PICKUP_MONTH
        )

        def upsert_reloads(existing: DataFrame) -> DataFrame:
            affected = existing.filter(col(PICKUP_MONTH).isin(months))
            merged = upsert(affected, _deduplicate_by_key(reloads), TRIP_KEY_BY_TIME)
            return _with_pickup_month(merged).select(*existing.columns)

        self._table.update(upsert_reloads)

    def read(self) -> DataFrame:
        """Return each trip's amounts and the ``action`` from the last merge that included it."""
        return self._table.read().select(*TRIP_KEY, FARE, TIP, ACTION_COLUMN)


def _filter_valid_rows(raw_trips: DataFrame) -> DataFrame:
    return raw_trips.filter(is_valid(raw_trips, TRIP_RULES))


def _with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PICKUP_MONTH, month_start(PICKUP))


def _deduplicate_by_key(raw_trips: DataFrame) -> DataFrame:
    """Return the latest valid row for each key, breaking ties by highest fare, then highest tip."""
    version_columns = [FETCHED_AT] if FETCHED_AT in raw_trips.columns else []
    amounts = _filter_valid_rows(raw_trips).select(
        *TRIP_KEY, *version_columns, FARE, nan_to_null(TIP).alias(TIP)
    )
    return deduplicate_by_key(
        amounts, TRIP_KEY_BY_TIME, [*version_columns, FARE, TIP]
    ).drop(FETCHED_AT)
