"""Check each monthly file for out-of-month rows, completeness and drift from the previous file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    trim,
    when,
)

from kerbside.downloads import split_replaced
from kerbside.functions.numbers import clamp, nan_to_null
from kerbside.functions.times import (
    HOUR,
    hour_start,
    month_label,
    month_start,
    interval_to_whole_seconds,
)
from kerbside.operators.changes import diff_counts
from kerbside.operators.cleaning import is_valid
from kerbside.operators.profiling import compute_distribution_drift
from kerbside.sources.tiers import MONTH_PATTERN
from kerbside.trips import (
    DISTANCE,
    FARE,
    PAYMENT,
    PICKUP,
    PICKUP_ID,
    SOURCE_MONTH,
    TRIP_RULES,
    deduplicate_across_months,
    pickup_date,
)

FARE_BIN_WIDTH = 5
LOWEST_BIN, HIGHEST_BIN = -1, 20


def find_out_of_month_rows(raw: DataFrame) -> DataFrame:
    """Count each file's late, early and undated rows by pickup month.

    ``forwarded_rows`` counts store-and-forward trips, which the meter buffered and so may
    legitimately arrive late.
    """
    is_forwarded = trim("store_and_fwd_flag").isin("Y", "y")
    counts = raw.groupBy(SOURCE_MONTH, month_start(PICKUP).alias("month")).agg(
        count("*").alias("row_count"), count_if(is_forwarded).alias("forwarded_rows")
    )
    month = col("pickup_month")
    file_month = col(SOURCE_MONTH)
    kind = (
        when(month.isNull(), "undated")
        .when(month < file_month, "late")
        .otherwise("early")
    )
    file_row_count = F.sum("row_count").over(Window.partitionBy(SOURCE_MONTH))
    return (
        counts.withColumn("pickup_month", month_label("month"))
        .withColumns({"kind": kind, "share": col("row_count") / file_row_count})
        .filter(~month.eqNullSafe(file_month))
        .select(
            SOURCE_MONTH, "pickup_month", "kind", "row_count", "share", "forwarded_rows"
        )
    )


def compute_restatements(raw: DataFrame) -> DataFrame:
    """Return the valid trips and fares that each successive file added to each pickup month.

    ``share_of_final`` shows how complete a report on that month would have been after that file,
    which indicates how long figures should be treated as provisional.
    """
    increments = (
        deduplicate_across_months(raw.filter(is_valid(raw, TRIP_RULES)))
        .groupBy(month_start(PICKUP).alias("month"), SOURCE_MONTH)
        .agg(count("*").alias("trips_added"), F.sum(FARE).alias("fare_added"))
    )
    month_window = Window.partitionBy("month")
    cumulative_trips = F.sum("trips_added").over(month_window.orderBy(SOURCE_MONTH))
    return increments.select(
        month_label("month").alias("pickup_month"),
        SOURCE_MONTH,
        "trips_added",
        "fare_added",
        cumulative_trips.alias("trips_so_far"),
        (cumulative_trips / F.sum("trips_added").over(month_window)).alias(
            "share_of_final"
        ),
    )


def find_pickup_gaps(raw: DataFrame) -> DataFrame:
    """Find consecutive clock hours with no pickups in each monthly file, such as during an outage.

    The hours just before and after the month are added as sentinels, so gaps at the month
    boundaries are detected like any other: as the interval between two active hours.
    """
    first_day = concat(SOURCE_MONTH, lit("-01")).try_cast("date")
    start = first_day.cast("timestamp_ntz")
    end = add_months(first_day, 1).cast("timestamp_ntz")
    hour = col("hour")
    in_month_hour = when((hour >= start) & (hour < end), hour)
    active_hours = (
        raw.select(SOURCE_MONTH, hour_start(PICKUP).alias("hour"))
        .distinct()
        .filter(col(SOURCE_MONTH).rlike(rf"\A{MONTH_PATTERN}\z"))
        .select(
            SOURCE_MONTH, explode(array(start - HOUR, in_month_hour, end)).alias("hour")
        )
        .filter(hour.isNotNull())
    )
    previous_hour = lag("hour").over(Window.partitionBy(SOURCE_MONTH).orderBy("hour"))
    return (
        active_hours.select(
            SOURCE_MONTH,
            (previous_hour + HOUR).alias("gap_start"),
            hour.alias("gap_end"),
        )
        .filter(col("gap_start") < col("gap_end"))
        .withColumn(
            "hours",
            (interval_to_whole_seconds(col("gap_end") - col("gap_start")) / 3600).cast(
                "int"
            ),
        )
    )


def compute_monthly_drift(raw: DataFrame) -> DataFrame:
    """Measure the distribution drift of five features between each file and the previous one."""
    features = {
        "fare": _clamped_bin(col(FARE) / FARE_BIN_WIDTH),
        "distance": _clamped_bin(col(DISTANCE)),
        "hour": F.hour(PICKUP),
        "pickup_zone": col(PICKUP_ID),
        "payment_type": col(PAYMENT),
    }
    return compute_distribution_drift(
        raw, SOURCE_MONTH, features, previous="previous_month"
    )


def preview_reload(trips: DataFrame, reloads: DataFrame) -> DataFrame:
    """Count the rows each month's latest download would add and remove, by pickup date."""
    _, replaced, replacements = split_replaced(trips, reloads)
    return diff_counts(replaced, replacements, SOURCE_MONTH, pickup_date())


def _clamped_bin(value: Column) -> Column:
    return floor(clamp(nan_to_null(value), LOWEST_BIN, HIGHEST_BIN))
