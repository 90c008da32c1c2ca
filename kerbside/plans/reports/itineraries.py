"""Infer plausible itineraries for individual cabs, since trip records have no cab identifier.

After a dropoff, a cab joins a FIFO queue for its zone and vendor, and is matched to the next pickup
once it reaches the front. Its itinerary ends after 30 minutes without a match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
)

from kerbside.functions.times import interval_to_fractional_seconds
from kerbside.operators.graph.chains import rank_chains
from kerbside.operators.queues import QueueEvent, match_fifo
from kerbside.sources.runs import Run
from kerbside.sources.scratch import CheckpointWorkspace
from kerbside.trips import (
    DROPOFF,
    DROPOFF_ID,
    PICKUP,
    PICKUP_ID,
    ROUTE,
    TRIP_KEY,
    VENDOR,
)

JOB, RIDES = "itineraries", "rides"
MAX_WAIT = dt.timedelta(minutes=30)


def build_itineraries(
    valid: DataFrame, run: Run, max_wait: dt.timedelta = MAX_WAIT
) -> None:
    """Write each ride with its run-specific ``itinerary`` id and its ``position`` in the itinerary.

    Rides are trips with a positive duration, deduplicated by vendor, timestamps and location ids.
    A null vendor is treated as a separate vendor. Ties are broken by pickup time, dropoff time and
    then location ids.
    """
    run.check_writable()
    with CheckpointWorkspace(valid.sparkSession) as workspace:
        rides = valid.filter(col(DROPOFF) > col(PICKUP)).select(*TRIP_KEY).distinct()
        rides = workspace.store(rides.withColumn("node", monotonically_increasing_id()))
        pickup_event = QueueEvent((PICKUP_ID, VENDOR), PICKUP)
        dropoff_event = QueueEvent((DROPOFF_ID, VENDOR), DROPOFF)
        tie_breakers = (PICKUP, DROPOFF, *ROUTE)
        matched = match_fifo(
            rides, pickup_event, dropoff_event, tie_breakers, max_wait, workspace
        )
        ranked = rank_chains(matched, workspace)
        run.write(
            RIDES, ranked.select(col("head").alias("itinerary"), "position", *TRIP_KEY)
        )
    run.finish()


def summarize_itineraries(rides: DataFrame) -> DataFrame:
    """Return each itinerary's first ride, end time and location, ride count, busy and idle time."""
    summaries = rides.groupBy("itinerary").agg(
        *(min_by(name, "position").alias(name) for name in TRIP_KEY),
        F.max(DROPOFF).alias("end_time"),
        max_by(DROPOFF_ID, "position").alias("end_location_id"),
        count("*").alias("ride_count"),
        F.sum(col(DROPOFF) - col(PICKUP)).alias("busy"),
    )
    idle_time = col("end_time") - col(PICKUP) - col("busy")
    duration_cols = {
        "busy_seconds": interval_to_fractional_seconds(col("busy")),
        "idle_seconds": interval_to_fractional_seconds(idle_time),
    }
    return summaries.withColumns(duration_cols).drop("itinerary", "busy")
