"""Star schema: a trip fact table with role-playing date and zone dimensions for pickup and dropoff.

Keys are derived from the trip itself (the epoch day for a date, the location ID for a zone), so
loading facts needs no lookup and keys are stable across loads. Each load is a separate run that
becomes visible to readers only after its referential integrity check passes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    day,
    explode,
    inline,
    last_day,
    lit,
    quarter,
    sequence,
    struct,
    to_date,
    unix_date,
    year,
)

from kerbside.functions.times import iso_weekday, month_label, month_start
from kerbside.operators.joins import join_lookup
from kerbside.sources.frames import union_all
from kerbside.sources.runs import Run
from kerbside.sources.scratch import staged
from kerbside.sources.tables import ReconciliationError
from kerbside.trips import DROPOFF, DROPOFF_ID, FARE, PICKUP, PICKUP_ID, ROUTE, TIP
from kerbside.zones import BOROUGH, ZONE, ZONE_COLUMNS, ZONE_ID, ZONE_LABELS

JOB = "star"
FACT = "fact_trip"
DIM_DATE = "dim_date"
DIM_ZONE = "dim_zone"

# The fact table's foreign key columns for each dimension.
_FACT_FOREIGN_KEYS = {
    DIM_DATE: ("pickup_date_key", "dropoff_date_key"),
    DIM_ZONE: ("pickup_zone_key", "dropoff_zone_key"),
}


def load_star(valid_trips: DataFrame, zones: DataFrame, run: Run) -> None:
    """Write one fact per trip and the dimension tables, then check referential integrity."""
    run.check_writable()
    facts = build_fact_table(valid_trips)
    run.write(
        FACT, facts.hint("rebalance", "pickup_month"), partition_by=["pickup_month"]
    )

    with staged(get_referenced_keys(run.read(FACT))) as referenced_keys:
        run.write(
            DIM_DATE,
            build_date_dimension(referenced_keys.filter(col("dimension") == DIM_DATE)),
        )
        run.write(
            DIM_ZONE,
            build_zone_dimension(
                referenced_keys.filter(col("dimension") == DIM_ZONE), zones
            ),
        )
        check_referential_integrity(
            referenced_keys, {name: run.read(name) for name in _FACT_FOREIGN_KEYS}
        )
    run.finish()


def build_fact_table(valid_trips: DataFrame) -> DataFrame:
    """Return the trips with their foreign keys and the ``pickup_month`` partition column."""
    return valid_trips.withColumns(
        {
            "pickup_date_key": unix_date(to_date(PICKUP)),
            "dropoff_date_key": unix_date(to_date(DROPOFF)),
            "pickup_zone_key": col(PICKUP_ID),
            "dropoff_zone_key": col(DROPOFF_ID),
            "pickup_month": month_start(PICKUP),
        }
    ).drop(*ROUTE)


def read_star(run: Run) -> DataFrame:
    """Return one denormalized row per fact, joined to its dimensions."""
    trips = run.read(FACT)
    dates = run.read(DIM_DATE)
    zones = run.read(DIM_ZONE)
    for role, id_column in (("pickup", PICKUP_ID), ("dropoff", DROPOFF_ID)):
        date_lookup = dates.select(
            col("key").alias(f"{role}_date_key"),
            col("date").alias(f"{role}_date"),
            col("weekday").alias(f"{role}_weekday"),
        )
        zone_lookup = zones.select(
            col("key").alias(f"{role}_zone_key"),
            col(ZONE_ID).alias(id_column),
            col(ZONE).alias(f"{role}_zone"),
            col(BOROUGH).alias(f"{role}_borough"),
            col("is_inferred").alias(f"{role}_inferred"),
        )
        trips = join_lookup(
            join_lookup(trips, date_lookup, f"{role}_date_key"),
            zone_lookup,
            f"{role}_zone_key",
        )
    return trips.select(
        "pickup_date",
        "pickup_weekday",
        "dropoff_date",
        *ROUTE,
        "pickup_zone",
        "pickup_borough",
        "dropoff_zone",
        "dropoff_borough",
        (col("pickup_inferred") | col("dropoff_inferred")).alias("has_inferred"),
        FARE,
        TIP,
    )


def get_referenced_keys(facts: DataFrame, *group_by: str) -> DataFrame:
    """Return each distinct ``dimension`` and ``key`` the facts reference, per ``group_by`` group.

    ``pickups`` counts every fact once, under its pickup date key.
    """
    keys = [
        struct(
            lit(dimension).alias("dimension"),
            col(column).cast("bigint").alias("key"),
            lit(column == "pickup_date_key").alias("is_pickup_date"),
        )
        for dimension, key_columns in _FACT_FOREIGN_KEYS.items()
        for column in key_columns
    ]
    return (
        facts.select(*group_by, inline(array(*keys)))
        .groupBy(*group_by, "dimension", "key")
        .agg(count_if("is_pickup_date").alias("pickups"))
    )


def build_date_dimension(referenced_keys: DataFrame) -> DataFrame:
    """Return one row for every day of each referenced month.

    Unreferenced months are skipped so that one bad timestamp can't add years of unused dates.
    """
    date = date_from_unix_date(col("key").cast("int"))
    months = referenced_keys.select(month_start(date).alias("month")).distinct()
    days = months.select(explode(sequence("month", last_day("month"))).alias("date"))
    return days.select(
        unix_date("date").alias("key"),
        "date",
        year("date").alias("year"),
        quarter("date").alias("quarter"),
        month_label("date").alias("month"),
        day("date").alias("day"),
        iso_weekday("date").alias("weekday"),
        (iso_weekday("date") >= 6).alias("is_weekend"),
    )


def build_zone_dimension(referenced_keys: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zone lookup plus an unlabelled inferred member for each referenced ID it lacks."""
    known_zones = zones.select(*ZONE_COLUMNS, lit(False).alias("is_inferred"))
    members = known_zones.join(
        referenced_keys.select(col("key").alias(ZONE_ID)), ZONE_ID, "full"
    )
    return members.select(
        col(ZONE_ID).alias("key"), ZONE_ID, *ZONE_LABELS, "is_inferred"
    ).fillna(True, ["is_inferred"])


def check_referential_integrity(
    referenced_keys: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise ``ReconciliationError`` unless every key matches exactly one dimension member."""
    members = union_all(
        df.select(lit(name).alias("dimension"), "key")
        for name, df in dimensions.items()
    )
    member_counts = members.groupBy("dimension", "key").agg(count("*").alias("members"))
    violation = (
        referenced_keys.join(member_counts, ["dimension", "key"], "left")
        .fillna(0, ["members"])
        .filter(col("members") != 1)
        .first()
    )
    if violation:
        raise ReconciliationError(
            f"key {violation.key} finds {violation.members} members in {violation.dimension}"
        )
