"""Estimate the trips saved by pooling small parties with the same route and similar pickup times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    sequence,
)

from kerbside.functions.numbers import integer_divide, sum_as_long
from kerbside.functions.times import epoch_micros
from kerbside.sources.scratch import checkpoint
from kerbside.trips import PASSENGERS, PICKUP, ROUTE, TRIP_KEY

MAX_WAIT_MICROS = 5 * 60 * 10**6
# Pairs are counted in parallel over blocks of this many slots, each slot MAX_WAIT_MICROS long.
SLOTS_PER_BLOCK = 12


def ride_sharing(valid: DataFrame) -> DataFrame:
    """Count each route's rides with one or two passengers and the trips that sharing would save.

    Two rides can share if their pickups are at most five minutes apart. Rides are deduplicated by
    trip key, so ``valid`` may contain duplicates. ``candidate_pairs`` is derived from running totals
    without materializing pairs. Rides are sessionized into chains, split at gaps over five minutes.
    Pairing adjacent rides saves half of a chain's trips, rounded down, which is optimal.
    """
    rides = valid.filter(col(PASSENGERS).isin(1, 2)).select(*TRIP_KEY).distinct()
    pickup_counts = rides.groupBy(*ROUTE, epoch_micros(PICKUP).alias("at")).agg(
        count("*").alias("rides")
    )
    slots = checkpoint(
        _add_pair_counts(pickup_counts)
        .groupBy(*ROUTE, "stretch", "slot")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.sum("rides").alias("rides"),
            F.sum("pairs").alias("pairs"),
        )
    )
    # All rides in a slot belong to one chain, so each route's window sorts slots instead of rides.
    route_window = Window.partitionBy(*ROUTE).orderBy("slot")
    is_chain_start = col("first") - lag("last").over(route_window) > MAX_WAIT_MICROS
    chain_size = col("size")
    return (
        slots.withColumn("is_start", is_chain_start)
        .withColumn("chain", count_if("is_start").over(route_window))
        .groupBy(*ROUTE, "chain")
        .agg(F.sum("rides").alias("size"), F.sum("pairs").alias("pairs"))
        .groupBy(*ROUTE)
        .agg(
            F.sum(chain_size).alias("ride_count"),
            F.sum("pairs").alias("candidate_pairs"),
            sum_as_long(chain_size, where=chain_size > 1).alias("shareable_rides"),
            F.sum(integer_divide(chain_size, 2)).alias("journeys_saved"),
        )
    )


def _add_pair_counts(pickup_counts: DataFrame) -> DataFrame:
    """Add ``pairs``, the number of candidate pairs whose later pickup is at the row's timestamp.

    The last slot of each block (the ``stretch`` column) is replicated into the next block, since
    the lookback never exceeds one slot.
    """
    slot, rides = col("slot"), col("rides")
    block_id = integer_divide(slot - pmod(slot, SLOTS_PER_BLOCK), SLOTS_PER_BLOCK)
    is_last_slot = pmod(slot, SLOTS_PER_BLOCK) == SLOTS_PER_BLOCK - 1
    slot_offset = pmod("at", lit(MAX_WAIT_MICROS))
    block_window = Window.partitionBy(*ROUTE, "stretch").orderBy("at")
    prior_rides, expired_rides = (
        coalesce(
            F.sum(rides).over(
                block_window.rangeBetween(Window.unboundedPreceding, -gap)
            ),
            lit(0),
        )
        for gap in (1, MAX_WAIT_MICROS + 1)
    )
    return (
        pickup_counts.withColumn(
            "slot", integer_divide(col("at") - slot_offset, MAX_WAIT_MICROS)
        )
        .withColumn(
            "stretch", explode(sequence(block_id, block_id + is_last_slot.cast("int")))
        )
        .withColumn(
            "pairs",
            integer_divide(rides * (rides - 1), 2)
            + rides * (prior_rides - expired_rides),
        )
        .filter(col("stretch") == block_id)
    )
