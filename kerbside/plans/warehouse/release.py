"""Publish a k-anonymous release in which no trip can be singled out by its time and location.

Each trip is released at the finest generalization level at which enough trips share its
quasi-identifiers. Group size is the number of distinct pickup times, since records with the same
pickup time may all describe a single ride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    isnull,
    lit,
    struct,
    when,
)

from kerbside.functions.numbers import sum_as_long
from kerbside.functions.times import day_start, hour_start
from kerbside.operators.joins import join_lookup, join_null_safe
from kerbside.sources.frames import union_all
from kerbside.sources.runs import Run
from kerbside.sources.scratch import CheckpointWorkspace
from kerbside.sources.tables import ReconciliationError
from kerbside.trips import DISTANCE, FARE, PICKUP, ROUTE, TIP
from kerbside.zones import BOROUGH, prepare_zone_lookup

JOB = "release"
PRIVATE_JOB = "withheld"
TRIPS = "trips"
MIN_GROUP_SIZE = 5
BOROUGH_COLUMNS = ("pickup_borough", "dropoff_borough")
QUASI_IDENTIFIERS = ("level", "period_start", *BOROUGH_COLUMNS, *ROUTE)
MEASURES = (DISTANCE, FARE, TIP)
# Finest level first: how the pickup time is truncated, and whether location IDs are released.
GENERALIZATION_LEVELS = {
    1: (hour_start, True),
    2: (hour_start, False),
    3: (day_start, False),
}
_BY_ROUTE, _BY_HOUR, _BY_DAY, _WITHHELD = range(1, 5)
_RELEASED_ID_COLUMNS = {f"shown_{id_column}": id_column for id_column in ROUTE}
# The period is the leading key; see ``TRIP_KEY_BY_TIME`` for the reason.
_GROUP_KEYS = ("period_start", "level", *_RELEASED_ID_COLUMNS, *BOROUGH_COLUMNS)
# Trips that match on these keys share a group at every level, so they are released together.
_ROUTE_HOUR_KEYS = ("_hour", *ROUTE)


def write_anonymized_release(
    valid_trips: DataFrame,
    zones: DataFrame,
    public_run: Run,
    private_run: Run,
    min_group_size: int = MIN_GROUP_SIZE,
) -> None:
    """Write anonymized trips to ``public_run`` and the full withheld records to ``private_run``.

    Only trips not released at a finer level count towards a coarser level's group sizes. Nothing is
    written unless every group is large enough and no trip is lost or duplicated. Rows are sorted by
    the released columns so that row order does not leak pickup order.
    """
    if public_run.path == private_run.path:
        raise ValueError("withheld trips must not be stored with the release")
    public_run.check_writable()
    with CheckpointWorkspace(valid_trips.sparkSession) as workspace:
        observation = Observation()
        trips = workspace.store(
            valid_trips.observe(observation, count("*").alias("valid"))
        )
        for id_column, borough_column in zip(ROUTE, BOROUGH_COLUMNS, strict=True):
            borough_lookup = prepare_zone_lookup(
                zones, id_column, col(BOROUGH).alias(borough_column)
            )
            trips = join_lookup(trips, borough_lookup, id_column)
        dense_route_hours, sparse_route_hours = _classify_route_hours(
            trips, min_group_size, workspace
        )
        released = workspace.store(
            _build_released_trips(
                trips, union_all([dense_route_hours, sparse_route_hours])
            )
        )
        withheld = workspace.store(
            _select_withheld_trips(trips, sparse_route_hours).select(
                *valid_trips.columns
            )
        )
        counts = validate_release(
            released, withheld, observation.get["valid"], min_group_size
        )
        if not private_run.is_complete():
            private_run.write(TRIPS, withheld)
            private_run.finish(counts)
        public_run.write(TRIPS, released.orderBy(*released.columns))
    public_run.finish()


def validate_release(
    released: DataFrame, withheld: DataFrame, valid_count: int, min_group_size: int
) -> dict[str, int]:
    """Return the released, withheld and valid trip counts.

    Raise ``ReconciliationError`` if the counts do not reconcile or a group is too small.
    """
    groups = released.groupBy(*QUASI_IDENTIFIERS).count()
    released_count, small_group_count = groups.agg(
        sum_as_long("count"), count_if(col("count") < min_group_size)
    ).first()
    if small_group_count:
        raise ReconciliationError(
            f"{small_group_count} groups have fewer than {min_group_size} trips"
        )
    counts = {
        "released": released_count,
        "withheld": withheld.count(),
        "valid": valid_count,
    }
    if released_count + counts["withheld"] != counts["valid"]:
        raise ReconciliationError(f"the trips don't add up: {counts}")
    return counts


def _classify_route_hours(
    trips: DataFrame, min_group_size: int, workspace: CheckpointWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Return the dense and the sparse route-hours, each with its ``level``.

    Dense route-hours meet ``min_group_size`` on their own, while sparse ones miss it at both hourly
    levels. All others are released by hour and boroughs. A group's first ``min_group_size`` pickup
    times are enough to classify it, and an undersized group has no more than that. Each task can
    therefore drop the rest before the shuffle, and one scan of the trips serves all levels.
    """
    level, rank = col("level"), col("rank")
    pickups = trips.select(PICKUP, *ROUTE, *BOROUGH_COLUMNS).distinct()
    pickups = pickups.withColumn("level", lit(_BY_ROUTE))
    for _ in (_BY_ROUTE, _BY_HOUR):
        pickups = _generalize_small_groups(
            _rank_pickup_times(pickups).filter(rank <= max(min_group_size, 1)),
            min_group_size,
        )
    classified = pickups.filter((level == _BY_ROUTE) & (rank == 1) | (level == _BY_DAY))
    classified = workspace.store(
        classified.select(PICKUP, *ROUTE, *BOROUGH_COLUMNS, "level")
    )
    # A daily group contains only undersized hourly groups, so its size is bounded.
    sparse_pickups = _generalize_small_groups(
        _rank_pickup_times(classified.filter(level == _BY_DAY)), min_group_size
    )
    return (
        _with_hour(classified.filter(level == _BY_ROUTE)).select(
            *_ROUTE_HOUR_KEYS, "level"
        ),
        workspace.store(
            _with_hour(sparse_pickups).select(*_ROUTE_HOUR_KEYS, "level").distinct()
        ),
    )


def _rank_pickup_times(pickups: DataFrame) -> DataFrame:
    """Add the group keys for each pickup's level and the dense ``rank`` of its time in the group."""
    window = Window.partitionBy(*_GROUP_KEYS).orderBy(PICKUP)
    return _with_generalized_columns(pickups).withColumn(
        "rank", dense_rank().over(window)
    )


def _generalize_small_groups(ranked: DataFrame, min_group_size: int) -> DataFrame:
    """Move groups with too few distinct pickup times to the next coarser ``level``."""
    time_rank = when(isnull(PICKUP), 0).otherwise(col("rank"))
    is_small = F.max(time_rank).over(Window.partitionBy(*_GROUP_KEYS)) < min_group_size
    return ranked.withColumn("level", col("level") + is_small.cast("int"))


def _build_released_trips(trips: DataFrame, levels: DataFrame) -> DataFrame:
    projected = _with_hour(trips.select(PICKUP, *ROUTE, *BOROUGH_COLUMNS, *MEASURES))
    with_levels = join_null_safe(projected, levels, _ROUTE_HOUR_KEYS, "left").fillna(
        _BY_HOUR, ["level"]
    )
    generalized = _with_generalized_columns(
        with_levels.filter(col("level") != _WITHHELD)
    )
    return (
        generalized.drop(*ROUTE)
        .withColumnsRenamed(_RELEASED_ID_COLUMNS)
        .select(*QUASI_IDENTIFIERS, *MEASURES)
    )


def _select_withheld_trips(
    trips: DataFrame, sparse_route_hours: DataFrame
) -> DataFrame:
    """Return the trips whose route-hour is withheld.

    The lookup stays small at any trip volume: a borough pair has only a few withheld pickup times
    per day.
    """
    join_key = struct(*_ROUTE_HOUR_KEYS).alias("_route_hour")
    withheld_keys = sparse_route_hours.filter(col("level") == _WITHHELD).select(
        join_key
    )
    return join_lookup(
        _with_hour(trips).select("*", join_key),
        withheld_keys,
        "_route_hour",
        "left_semi",
    )


def _with_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn("_hour", hour_start(PICKUP))


def _with_generalized_columns(trips: DataFrame) -> DataFrame:
    """Add the period and location IDs to release for each trip at its ``level``."""
    level = col("level")
    periods = (
        when(level == number, truncate(PICKUP))
        for number, (truncate, _) in GENERALIZATION_LEVELS.items()
    )
    releases_ids = level.isin(
        [
            number
            for number, (_, include_ids) in GENERALIZATION_LEVELS.items()
            if include_ids
        ]
    )
    released_ids = {
        name: when(releases_ids, col(id_column))
        for name, id_column in _RELEASED_ID_COLUMNS.items()
    }
    return trips.withColumns({"period_start": coalesce(*periods), **released_ids})
