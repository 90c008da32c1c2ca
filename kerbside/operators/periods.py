"""Partition time into periods with roughly equal event counts for parallel processing.

A row is shuffled once to each period it affects, regardless of how many events it has there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql.functions import array, col, collect_list, count, rand, when
from pyspark.sql.types import LongType, StructType

from kerbside.functions.times import epoch_micros
from kerbside.sources.scratch import CheckpointWorkspace

PERIOD = "period"
# Approximate maximum number of events per period. Events with the same timestamp are never split.
MAX_EVENTS = 2**21
_SAMPLES_PER_PERIOD = 200
_MICROSECOND = dt.timedelta(microseconds=1)


@dataclass(frozen=True)
class EventTime:
    """An event time defined by a non-null timestamp column plus an optional fixed ``delay``."""

    column: str
    delay: dt.timedelta = dt.timedelta()

    def of(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each row's event time in epoch microseconds."""
        return (
            rows[self.column].cast(pa.int64()).to_numpy() + self.delay // _MICROSECOND
        )


class Periods:
    """Numbered time ranges that balance the ``events`` of checkpointed rows, one or more per core.

    No period is shorter than ``min_duration``. Boundaries are estimated from a sample and affect
    only how the work is partitioned. The input is scanned for its ``size`` and ``sample`` unless
    they are provided, and is resampled if the given sample is too small for the number of cores.
    """

    def __init__(
        self,
        rows: DataFrame,
        events: Sequence[EventTime],
        min_duration: dt.timedelta = _MICROSECOND,
        size: int | None = None,
        sample: pa.Table | None = None,
    ) -> None:
        size = rows.count() if size is None else size
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_periods = max(-(-size * len(events) // MAX_EVENTS), num_cores)
        if sample is None or len(sample) < num_periods * _SAMPLES_PER_PERIOD / 2:
            fraction = min(num_periods * _SAMPLES_PER_PERIOD / max(size, 1), 1.0)
            columns = {event.column for event in events}
            sample = rows.select(*columns).sample(fraction, seed=0).toArrow()
        times = np.sort(np.concatenate([event.of(sample) for event in events]))
        cuts = (
            times[np.arange(1, num_periods) * len(times) // num_periods]
            if len(times)
            else times
        )
        self._cuts = np.unique(cuts - cuts % max(min_duration // _MICROSECOND, 1))

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def at(self, times: np.ndarray) -> np.ndarray:
        """Return the period index of each timestamp."""
        return np.searchsorted(self._cuts, times, "right")

    def gather(self, rows: DataFrame, events: Sequence[EventTime]) -> GroupedData:
        """Replicate each row to every period containing one of its events and group by period."""

        def replicate_to_periods(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                period_ids = np.sort(
                    [self.at(event.of(batch)) for event in events], axis=0
                )
                is_new = np.diff(period_ids, axis=0, prepend=-1) > 0
                yield batch.take(np.nonzero(is_new)[1]).append_column(
                    PERIOD, period_ids[is_new]
                )

        schema = StructType(list(rows.schema)).add(PERIOD, LongType())
        return self.group(rows.mapInArrow(replicate_to_periods, schema))

    def group(self, rows: DataFrame) -> GroupedData:
        """Group by the existing ``period`` column, using as many partitions as periods."""
        return rows.repartition(len(self), col(PERIOD)).groupBy(PERIOD)


def store_with_periods(
    rows: DataFrame, events: Sequence[EventTime], workspace: CheckpointWorkspace
) -> tuple[DataFrame, Periods]:
    """Checkpoint the rows and derive periods from a count and sample observed in the same pass."""
    observation = Observation()
    columns = sorted({event.column for event in events})
    fraction = _SAMPLES_PER_PERIOD * len(events) / MAX_EVENTS
    times = collect_list(
        when(col("_draw") < fraction, array(*map(epoch_micros, columns)))
    )
    stored_df = workspace.store(
        rows.withColumn("_draw", rand(seed=0))
        .observe(observation, count("*").alias("size"), times.alias("times"))
        .drop("_draw")
    )
    stats = observation.get
    sample = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in stats["times"]]
    )
    return stored_df, Periods(stored_df, events, size=stats["size"], sample=sample)
