"""Revenue reports: fares and refunds by location, tip distribution and airport traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from kerbside.functions.numbers import to_cents, total, integer_divide, sum_as_long
from kerbside.functions.predicates import is_finite
from kerbside.functions.times import month_label, month_start
from kerbside.sources.frames import union_all
from kerbside.sources.scratch import checkpoint
from kerbside.trips import (
    DROPOFF_ID,
    FARE,
    FLAT_RATE_CODE,
    PICKUP,
    PICKUP_ID,
    ROUTE,
    RATE_CODE,
    TIP,
    filter_card_trips,
)
from kerbside.zones import (
    AIRFIELD,
    BOROUGH,
    SERVICE_ZONE,
    ZONE,
    join_pickup_labels,
    prepare_zone_lookup,
)

TIP_BAND_PERCENT = 5
TOP_TIP_BAND = 50


def rollup_revenue_by_location(
    complete_trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Sum fares and refunds by pickup month, borough and zone, with subtotals and a grand total.

    ``level`` distinguishes rollup nulls from null names. Refunds are reported as positive amounts.
    """
    is_refund = col(FARE) < 0
    by_location = complete_trips.groupBy(
        month_start(PICKUP).alias("month"), PICKUP_ID
    ).agg(
        count_if(~is_refund).alias("trip_count"),
        total(when(~is_refund, col(FARE))).alias("fare_total"),
        count_if(is_refund).alias("refund_count"),
        total(when(is_refund, -col(FARE))).alias("refund_total"),
    )
    labelled = join_pickup_labels(by_location, zones, BOROUGH, ZONE)
    labelled = labelled.withColumn("pickup_month", month_label("month"))
    agg_exprs = [
        sum_as_long("trip_count").alias("trip_count"),
        total("fare_total").alias("fare_total"),
        sum_as_long("refund_count").alias("refund_count"),
        total("refund_total").alias("refund_total"),
    ]
    group_cols = ["pickup_month", BOROUGH, ZONE]
    level = when(grouping(BOROUGH) == 1, "month").when(grouping(ZONE) == 1, "borough")
    subtotals = labelled.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(level.otherwise("zone").alias("level"), *agg_exprs)
    # Computed separately because a rollup emits no grand total row for empty input.
    grand_total = by_location.agg(lit("total").alias("level"), *agg_exprs)
    return union_all([subtotals, grand_total]).select(
        "level", *group_cols, *grand_total.columns[1:]
    )


def tip_bands(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the distribution of card tips as a percentage of the fare, per pickup borough.

    Bands are computed in integer cents, so a tip of exactly 15% falls in band 15, not band 10.
    """
    amounts = filter_card_trips(valid).withColumns(
        {"fare": to_cents(FARE), "tip": to_cents(TIP)}
    )
    band_index = integer_divide(col("tip") * 100, col("fare") * TIP_BAND_PERCENT)
    band = (
        least(band_index * TIP_BAND_PERCENT, lit(TOP_TIP_BAND))
        .cast("int")
        .alias("band")
    )
    by_location = amounts.groupBy(PICKUP_ID, band).agg(
        count("*").alias("trips"), count_if(col("tip") == 0).alias("untipped")
    )
    borough_trips = F.sum("trip_count").over(Window.partitionBy(BOROUGH))
    return (
        join_pickup_labels(by_location, zones, BOROUGH)
        .groupBy(BOROUGH, "band")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("untipped").alias("untipped_trips"),
        )
        .withColumn("share", col("trip_count") / borough_trips)
    )


def airfield_flows(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly trips to and from each airport by origin or destination borough.

    A trip between two airports counts for both.
    """
    by_route = valid.groupBy(*ROUTE, month_start(PICKUP).alias("month")).agg(
        count("*").alias("trips"),
        count_if(col(RATE_CODE) == FLAT_RATE_CODE).alias("flat"),
        F.sum(FARE).alias("fares"),
        total("tolls_amount").alias("tolls"),
    )
    endpoints = [
        struct(
            lit(direction).alias("direction"),
            col(airport_col).alias("airfield_id"),
            col(other_col).alias("other_id"),
        )
        for direction, airport_col, other_col in (
            ("from", *ROUTE),
            ("to", DROPOFF_ID, PICKUP_ID),
        )
    ]
    airports = prepare_zone_lookup(
        zones.filter(col(SERVICE_ZONE) == AIRFIELD), "airfield_id"
    )
    boroughs = prepare_zone_lookup(
        zones, "other_id", col(BOROUGH).alias("other_borough")
    )
    return (
        by_route.select("*", inline(array(*endpoints)))
        .join(airports, "airfield_id", "left_semi")
        .join(boroughs, "other_id", "left")
        .groupBy(
            "airfield_id",
            "direction",
            month_label("month").alias("pickup_month"),
            "other_borough",
        )
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("flat").alias("flat_rate_trips"),
            (F.sum("fares") / F.sum("trips")).alias("avg_fare"),
            F.sum("tolls").alias("tolls_total"),
        )
    )


def fare_bridge(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Decompose each borough's month-over-month fare change into volume, mix and price effects.

    ``fare_at_new_volume`` is the current trip count times the previous month's average fare.
    ``fare_at_new_mix`` prices each trip at the previous month's average for its route, or at its
    actual fare if the route had no trips then. The remaining difference to ``fare_total`` is the
    price effect, which ``price_index`` expresses as a ratio over the ``matched_trips``. Only finite
    fares are included. Trips are pre-aggregated to one row per route and month before any join.
    """
    route_totals = checkpoint(
        valid.filter(is_finite(FARE))
        .groupBy(month_start(PICKUP).alias("month"), *ROUTE)
        .agg(count("*").alias("trips"), F.sum(FARE).alias("fares"))
    )
    previous = route_totals.selectExpr(
        "add_months(month, 1) AS month",
        *ROUTE,
        "trips AS old_trips",
        "fares AS old_fares",
    )
    joined = join_pickup_labels(
        route_totals.join(previous, ["month", *ROUTE], "full"), zones, BOROUGH
    )
    fares_at_old_price = col("trips") * (col("old_fares") / col("old_trips"))
    is_matched = fares_at_old_price.isNotNull()
    return (
        joined.groupBy(BOROUGH, month_label("month").alias("pickup_month"))
        .agg(
            F.sum("old_trips").alias("previous_trips"),
            F.sum("trips").alias("trip_count"),
            sum_as_long("trips", where=is_matched).alias("matched_trips"),
            F.sum("old_fares").alias("previous_fare"),
            (F.sum("old_fares") * F.sum("trips") / F.sum("old_trips")).alias(
                "fare_at_new_volume"
            ),
            F.sum(coalesce(fares_at_old_price, "fares")).alias("fare_at_new_mix"),
            F.sum("fares").alias("fare_total"),
            try_divide(
                F.sum(when(is_matched, col("fares"))), F.sum(fares_at_old_price)
            ).alias("price_index"),
        )
        .dropna(subset=["previous_trips", "trip_count"])
    )
