"""Point-in-time route and zone features, computed as of each pickup to prevent data leakage.

Each completed trip is added to the running totals of three series at dropoff and subtracted when it
leaves the lookback window. A trip's features are those totals just before its pickup. This avoids
joining trips to their history, so the cost doesn't grow with the number of trips in a window.

Time is partitioned into periods. Running totals are computed only over each series' net change per
period, and each task then derives one period's features from that period's opening totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide
from pyspark.sql.types import LongType, StructField, StructType

from kerbside.functions.times import HOUR, WEEK, month_start
from kerbside.operators.periods import PERIOD, EventTime, Periods, store_with_periods
from kerbside.operators.running import compute_running_totals
from kerbside.sources.runs import Run
from kerbside.sources.scratch import CheckpointWorkspace
from kerbside.trips import DROPOFF, DROPOFF_ID, PICKUP, PICKUP_ID, ROUTE

JOB, FEATURES = "features", "trip_features"
_TRIP_COLUMNS = (PICKUP, DROPOFF, *ROUTE)
_SERIES_KEYS = ["scope", "origin", "destination"]
_ON_ROUTE, _IN_ZONE, _ANYWHERE = range(3)
_LOOKBACK_WINDOWS = {_ON_ROUTE: WEEK, _IN_ZONE: HOUR, _ANYWHERE: HOUR}
_START = EventTime(PICKUP)
_END = EventTime(DROPOFF)
_TOTALS = ["trips", "seconds"]
_HISTORY_COLUMNS = (
    "last_seconds",
    "route_seconds",
    "route_trips",
    "zone_trips",
    "all_trips",
)
_MIN_TIME_SENTINEL = -(2**62)


def store_features(valid: DataFrame, run: Run) -> None:
    """Write one feature row per trip, partitioned by ``pickup_month``.

    Features use only trips with a positive duration that ended before this trip's pickup. They are:
    the duration of the latest trip on the route (the shortest on a tie); the route's trip count and
    mean duration over the last week; and dropoff counts over the last hour, citywide and in the
    pickup zone. With no matching history, counts are 0 and durations are null.
    """
    run.check_writable()
    with CheckpointWorkspace(valid.sparkSession) as workspace:
        event_times = [_START, _END, EventTime(DROPOFF, HOUR), EventTime(DROPOFF, WEEK)]
        trips, periods = store_with_periods(
            valid.select(*_TRIP_COLUMNS), event_times, workspace
        )
        opening_totals = _compute_opening_totals(trips, periods, workspace)
        trips_with_totals = (
            periods.gather(trips, event_times)
            .cogroup(periods.group(opening_totals))
            .applyInArrow(
                lambda key, rows, totals: _compute_point_in_time_totals(
                    rows, totals, key[0].as_py(), periods
                ),
                StructType(
                    [
                        *trips.schema,
                        *(StructField(name, LongType()) for name in _HISTORY_COLUMNS),
                    ]
                ),
            )
        )
        features = trips_with_totals.select(
            *_TRIP_COLUMNS,
            col("last_seconds").alias("last_route_seconds"),
            col("route_trips").alias("route_trips_7d"),
            try_divide("route_seconds", "route_trips").alias("route_mean_seconds_7d"),
            col("all_trips").alias("all_arrivals_1h"),
            col("zone_trips").alias("zone_arrivals_1h"),
            month_start(PICKUP).alias("pickup_month"),
        )
        run.write(FEATURES, features, ["pickup_month"])
    run.finish()


def _compute_opening_totals(
    trips: DataFrame, periods: Periods, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return each series' totals and latest trip at the start of every period that looks it up."""
    columns = [*_SERIES_KEYS, PERIOD, *_TOTALS, "ended", "brevity", "is_read"]

    def aggregate_period(rows: pa.Table) -> pa.Table:
        entries = pd.concat(_build_period_entries(rows, periods), ignore_index=True)
        return pa.table({name: entries[name].to_numpy(np.int64) for name in columns})

    deltas = (
        periods.gather(trips, [_END])
        .applyInArrow(aggregate_period, ", ".join(f"{name} bigint" for name in columns))
        .groupBy(*_SERIES_KEYS, PERIOD)
        .agg(
            *(F.sum(name).alias(name) for name in [*_TOTALS, "is_read"]),
            F.max(struct("ended", "brevity")).alias("last"),
        )
    )
    aggregations = {"trips": F.sum, "seconds": F.sum, "last": F.max}
    opening_totals = compute_running_totals(
        deltas, _SERIES_KEYS, [PERIOD], aggregations, workspace
    )
    return opening_totals.where("is_read > 0").select(
        *_SERIES_KEYS, PERIOD, *_TOTALS, "last.*"
    )


def _build_period_entries(rows: pa.Table, periods: Periods) -> Iterator[pd.DataFrame]:
    """Yield lookup markers, net deltas and latest route dropoffs per series and period.

    Deltas and dropoffs are assigned to the next period, the first whose opening totals they affect.
    """
    defaults = {
        "trips": 0,
        "seconds": 0,
        "ended": _MIN_TIME_SENTINEL,
        "brevity": 0,
        "is_read": 0,
    }

    def with_defaults(entries: pd.DataFrame) -> pd.DataFrame:
        return entries.assign(
            **{name: v for name, v in defaults.items() if name not in entries}
        )

    for scope in _LOOKBACK_WINDOWS:
        lookups = _build_series_keys(rows, scope, PICKUP_ID).assign(
            period=periods.at(_START.of(rows))
        )
        yield with_defaults(lookups.drop_duplicates().assign(is_read=1))
        deltas = _compute_deltas(rows, scope)
        deltas[PERIOD] = periods.at(deltas["at"].to_numpy()) + 1
        yield with_defaults(
            deltas.groupby([*_SERIES_KEYS, PERIOD], as_index=False)[_TOTALS].sum()
        )
        if scope == _ON_ROUTE:
            yield with_defaults(
                _get_sorted_dropoffs(deltas).drop_duplicates(
                    [*_SERIES_KEYS, PERIOD], keep="last"
                )
            )


def _compute_point_in_time_totals(
    rows: pa.Table, opening_totals: pa.Table, period: int, periods: Periods
) -> pa.Table:
    """Return the trips that start in the period, with their series totals just before pickup."""
    pickup_times = _START.of(rows)
    period_indices = np.flatnonzero(periods.at(pickup_times) == period)
    trips = rows.select(_TRIP_COLUMNS).take(
        period_indices[np.argsort(pickup_times[period_indices])]
    )
    opening_totals = opening_totals.to_pandas().assign(at=_MIN_TIME_SENTINEL)
    features = {}

    def asof_join(scope: int, history: pd.DataFrame) -> pd.DataFrame:
        pickups = _build_series_keys(trips, scope, PICKUP_ID).assign(
            at=_START.of(trips)
        )
        return pd.merge_asof(
            pickups, history, on="at", by=_SERIES_KEYS[1:], allow_exact_matches=False
        )

    for scope, name in ((_ON_ROUTE, "route"), (_IN_ZONE, "zone"), (_ANYWHERE, "all")):
        initial = opening_totals[opening_totals["scope"] == scope]
        deltas = _compute_deltas(rows, scope)
        deltas = deltas[periods.at(deltas["at"].to_numpy()) == period]
        history = pd.concat(
            [initial[deltas.columns], deltas.sort_values("at")], ignore_index=True
        )
        history[_TOTALS] = history.groupby(_SERIES_KEYS[1:], sort=False)[
            _TOTALS
        ].cumsum()
        matched = asof_join(scope, history)
        features[f"{name}_trips"], features[f"{name}_seconds"] = (
            matched["trips"],
            matched["seconds"],
        )
        if scope == _ON_ROUTE:
            dropoffs = _get_sorted_dropoffs(deltas).assign(at=lambda df: df["ended"])
            last_trip = asof_join(
                scope,
                pd.concat([initial[dropoffs.columns], dropoffs], ignore_index=True),
            )
            features["last_seconds"] = -last_trip["brevity"].where(
                last_trip["ended"] != _MIN_TIME_SENTINEL
            )
    for name in _HISTORY_COLUMNS:
        trips = trips.append_column(name, pa.array(features[name], pa.int64()))
    return trips


def _compute_deltas(rows: pa.Table, scope: int) -> pd.DataFrame:
    """Return each trip's positive delta at dropoff and negative delta when it leaves the window."""
    rows = rows.filter(_END.of(rows) > _START.of(rows))
    series_keys = _build_series_keys(rows, scope, DROPOFF_ID)
    seconds = (_END.of(rows) - _START.of(rows)) // 10**6
    return pd.concat(
        [
            series_keys.assign(
                at=event_time.of(rows), trips=sign, seconds=sign * seconds
            )
            for sign, event_time in (
                (1, _END),
                (-1, EventTime(DROPOFF, _LOOKBACK_WINDOWS[scope])),
            )
        ],
        ignore_index=True,
    )


def _get_sorted_dropoffs(deltas: pd.DataFrame) -> pd.DataFrame:
    """Return dropoff events sorted by time, with the shortest trip last on a tie."""
    additions = deltas[deltas["trips"] > 0]
    dropoffs = additions.drop(columns=["at", *_TOTALS]).assign(
        ended=additions["at"], brevity=-additions["seconds"]
    )
    return dropoffs.iloc[np.lexsort((dropoffs["brevity"], dropoffs["ended"]))]


def _build_series_keys(rows: pa.Table, scope: int, zone_column: str) -> pd.DataFrame:
    id_columns = {
        _ON_ROUTE: ROUTE,
        _IN_ZONE: (None, zone_column),
        _ANYWHERE: (None, None),
    }[scope]
    values = [
        scope,
        *(rows[name].to_numpy().astype(np.int64) if name else 0 for name in id_columns),
    ]
    return pd.DataFrame(
        dict(zip(_SERIES_KEYS, values, strict=True)), index=range(len(rows))
    )
