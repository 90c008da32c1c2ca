"""Match requests to queued offers in FIFO order without iterating over rows.

Number each queue's offers and requests from 1. Request j takes the first offer that is neither
matched nor expired, provided it has arrived. Let x(j) be the number of offers removed after request
j, minus j. Then x(j) is x(j - 1) clamped between two bounds that depend only on counts. Composing
two clamps gives another clamp, so a queue's entire history can be computed with a prefix scan.

Time is partitioned into periods. One task reduces each queue's requests in a period to a single
pair of bounds, only those bounds are scanned across periods, and another task then matches each
period starting from its initial state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from kerbside.functions.numbers import integer_divide
from kerbside.operators.periods import PERIOD, EventTime, Periods
from kerbside.operators.running import compute_running_totals
from kerbside.sources.scratch import CheckpointWorkspace

# Each window partition of the prefix scan holds at most 2**BLOCK_BITS steps of one queue.
BLOCK_BITS = 8
_UNBOUNDED = 2**62


@dataclass(frozen=True)
class QueueEvent:
    """The queue key columns and timestamp column of an event. Null is a valid key value."""

    queue: Sequence[str]
    at: str


def match_fifo(
    rows: DataFrame,
    request: QueueEvent,
    offer: QueueEvent,
    ties: Sequence[str],
    max_wait: dt.timedelta,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Add a ``previous`` column with the ``node`` of each row's matched offer, or null.

    The input should be checkpointed. Every row produces one request and one offer. Requests are
    ordered by time, then by ``ties``. Each takes the earliest unmatched offer in its queue that
    arrived at most ``max_wait`` before it, inclusive at both ends. The output is clustered by time.
    """
    asked = EventTime(request.at)
    offered = EventTime(offer.at)
    expiry = EventTime(offer.at, max_wait)
    # Periods are at least max_wait long, so an offer spans at most two of them.
    periods = Periods(rows, [asked, offered], max_wait)
    events = [asked, offered, expiry]
    keys = [f"key_{i}" for i in range(len(request.queue))]

    def build_queues(
        table: pa.Table, period: int, *extra_keys: pa.Table
    ) -> _PeriodQueues:
        is_request = periods.at(asked.of(table)) == period
        is_offer = (periods.at(offered.of(table)) == period) | (
            periods.at(expiry.of(table)) == period
        )
        return _PeriodQueues(
            table, request, offer, is_request, is_offer, max_wait, *extra_keys
        )

    def summarize_period(key: tuple, table: pa.Table) -> pa.Table:
        state = build_queues(table, period := key[0].as_py())
        is_expiring = periods.at(expiry.of(table)) == period
        columns = {
            PERIOD: np.full(len(state.queues), period),
            **state.summary(is_expiring),
        }
        return pa.table(dict(zip(keys, state.queues.columns, strict=True)) | columns)

    def match_period(key: tuple, table: pa.Table, initial_state: pa.Table) -> pa.Table:
        table = table.drop_columns(PERIOD).sort_by(
            [(name, "ascending") for name in ties]
        )
        state = build_queues(table, key[0].as_py(), initial_state.select(keys))
        offer_indices = state.serve(initial_state["gone"].to_numpy())
        matched = table.append_column("previous", table["node"].take(offer_indices))
        return matched.take(np.sort(state.requests))

    step_cols = (PERIOD, "requested", "left", "low", "high")
    types = [rows.schema[name].dataType for name in request.queue] + [LongType()] * len(
        step_cols
    )
    summary_schema = StructType(list(map(StructField, [*keys, *step_cols], types)))
    events_df = rows.select(
        *dict.fromkeys([*request.queue, request.at, *offer.queue, offer.at])
    )
    steps_df = periods.gather(events_df, events).applyInArrow(
        summarize_period, summary_schema
    )
    steps_df = workspace.store(
        steps_df.select(struct(*keys).alias("queue"), *step_cols)
    )
    initial_state_df = workspace.store(
        _count_removed_at_start(steps_df, len(periods), workspace)
    )
    output_schema = StructType(list(rows.schema)).add(
        "previous", rows.schema["node"].dataType
    )
    cogrouped = periods.gather(rows, events).cogroup(periods.group(initial_state_df))
    return cogrouped.applyInArrow(match_period, output_schema)


class _PeriodQueues:
    """The requests and offers of one period, held as row indices sorted by queue and time.

    Offers are numbered consecutively across queues. Offers in earlier queues are treated as
    expired, so a single scan handles every queue.
    """

    def __init__(
        self,
        table: pa.Table,
        request: QueueEvent,
        offer: QueueEvent,
        is_request: np.ndarray,
        is_offer: np.ndarray,
        max_wait: dt.timedelta,
        *extra_keys: pa.Table,
    ) -> None:
        self._size = len(table)
        request_ts = EventTime(request.at).of(table)
        offer_ts = EventTime(offer.at).of(table)
        requests = _sort_indices_by_time(is_request, request_ts)
        offers = _sort_indices_by_time(is_offer, offer_ts)
        offered = np.searchsorted(offer_ts[offers], request_ts[requests], "right")
        expired = np.searchsorted(
            EventTime(offer.at, max_wait).of(table)[offers], request_ts[requests]
        )

        self.queues, (request_queue_ids, offer_queue_ids, *self._listed) = (
            _factorize_rows(
                table.select(request.queue).take(requests),
                table.select(offer.queue).take(offers),
                *extra_keys,
            )
        )
        request_order = np.argsort(request_queue_ids, kind="stable")
        offer_order = np.argsort(offer_queue_ids, kind="stable")
        self.requests = requests[request_order]
        self._offers = offers[offer_order]
        self._asked_of = request_queue_ids[request_order]
        self._made_to = offer_queue_ids[offer_order]
        self._first_offer = np.searchsorted(self._made_to, np.arange(len(self.queues)))
        sort_keys = self._made_to * (len(offers) + 1) + offer_order
        self._offered, self._expired = (
            np.searchsorted(
                sort_keys, self._asked_of * (len(offers) + 1) + count[request_order]
            )
            for count in (offered, expired)
        )

    def summary(self, is_expiring: np.ndarray) -> dict[str, np.ndarray]:
        """Return each queue's request count, count of offers expiring this period, and bounds."""
        requested = np.bincount(self._asked_of, minlength=len(self.queues))
        expiring = np.bincount(
            self._made_to[is_expiring[self._offers]], minlength=len(self.queues)
        )
        is_first = np.diff(self._asked_of, prepend=-1) > 0
        max_unavailable = np.where(is_first, self._offered, self._expired)

        def compute_bound(unavailable: np.ndarray, default: int) -> np.ndarray:
            removed = self._gone(unavailable)[np.cumsum(requested)] - self._first_offer
            return np.where(requested > 0, removed - requested, default)

        low = compute_bound(self._expired, -_UNBOUNDED)
        high = compute_bound(max_unavailable, _UNBOUNDED)
        return {"requested": requested, "left": expiring, "low": low, "high": high}

    def serve(self, removed_at_start: np.ndarray) -> pa.Array:
        """Return the row index of each row's matched offer, or null if it has none.

        ``removed_at_start`` holds the number of offers already removed from each queue listed in
        the first ``extra_keys`` table.
        """
        first_available = self._first_offer.copy()
        first_available[self._listed[0]] += np.maximum(removed_at_start, 0)
        unavailable = np.maximum(self._expired, first_available[self._asked_of])
        next_offer = np.maximum(self._gone(unavailable)[:-1], unavailable)
        is_matched = next_offer < self._offered
        offer_indices = np.full(self._size, -1)
        offer_indices[self.requests[is_matched]] = self._offers[next_offer[is_matched]]
        return pa.array(offer_indices, mask=offer_indices < 0)

    def _gone(self, unavailable: np.ndarray) -> np.ndarray:
        """Return the number of offers removed before the first request and after each request."""
        rank = np.arange(1, len(unavailable) + 1)
        low = np.minimum(unavailable + 1, self._offered) - rank
        high = self._offered - rank
        for stride in (2**power for power in range(len(rank).bit_length())):
            clamped = [
                np.clip(bound[:-stride], low[stride:], high[stride:])
                for bound in (low, high)
            ]
            low[stride:], high[stride:] = clamped
        return np.r_[0, low + rank]


def _sort_indices_by_time(mask: np.ndarray, times: np.ndarray) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[np.argsort(times[indices], kind="stable")]


def _factorize_rows(*tables: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the distinct rows across all tables, and each table's row indices into them."""
    schema = tables[0].schema
    stacked = pa.concat_tables(
        table.rename_columns(schema.names).cast(schema) for table in tables
    )
    codes = np.zeros(len(stacked), np.int64)
    for column in stacked.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        combined = pa.array(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        codes = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    distinct_indices = np.zeros(codes.max(initial=-1) + 1, np.int64)
    distinct_indices[codes] = np.arange(len(codes))
    return stacked.take(distinct_indices), np.split(
        codes, np.cumsum([len(t) for t in tables[:-1]])
    )


def _count_removed_at_start(
    steps_df: DataFrame, max_steps: int, workspace: CheckpointWorkspace
) -> DataFrame:
    """Count, as ``gone``, each queue's offers in a period that were removed before it started."""
    period_shift = col("left") - col("requested")
    running_df = steps_df.withColumns(
        {"shift": period_shift, "place": lit(1).cast("bigint")}
    )
    aggs = {"shift": F.sum, "place": F.sum}
    running_df = compute_running_totals(
        running_df, ["queue"], [PERIOD], aggs, workspace
    )
    # Period counts are relative to the start of the period, scan counts to the start of the queue.
    shift = col("shift") - period_shift
    bounds = {name: col(name) + shift for name in ("low", "high")}
    scanned_df = _prefix_scan_bounds(
        running_df.withColumns({**bounds, "place": col("place") - 1}),
        max_steps,
        workspace,
    )
    return scanned_df.select("queue.*", PERIOD, (col("before") - shift).alias("gone"))


def _prefix_scan_bounds(
    steps_df: DataFrame, max_steps: int, workspace: CheckpointWorkspace
) -> DataFrame:
    """Add ``before``: the result of clamping 0 to the bounds of each preceding step in order."""

    def clamp(value: Column) -> Column:
        return least(greatest(value, "low"), "high")

    window = Window.partitionBy("block", "queue").orderBy("place")
    steps_df = steps_df.withColumn("block", integer_divide(col("place"), 2**BLOCK_BITS))
    unbounded = {"low": -(2**63) + 1, "high": 2**63 - 1}
    # Each pass doubles the number of steps covered by a row's bounds.
    for power in range(min(BLOCK_BITS, max_steps.bit_length())):
        steps_df = steps_df.withColumns(
            {
                name: clamp(lag(name, 2**power, limit).over(window))
                for name, limit in unbounded.items()
            }
        )
    if max_steps <= 2**BLOCK_BITS:
        steps_df = steps_df.withColumn("entering", lit(0))
    else:
        steps_df = workspace.store(steps_df)
        blocks_df = steps_df.groupBy("queue", col("block").alias("place")).agg(
            *(max_by(name, "place").alias(name) for name in unbounded)
        )
        carry_df = _prefix_scan_bounds(
            blocks_df, -(-max_steps // 2**BLOCK_BITS), workspace
        ).selectExpr("place AS block", "queue", "before AS entering")
        steps_df = steps_df.join(carry_df, ["block", "queue"])
    previous_value = lag(clamp(col("entering"))).over(window)
    return steps_df.withColumn("before", coalesce(previous_value, "entering"))
