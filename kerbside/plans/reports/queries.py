"""Report entry points that read the tables in a data directory and clean the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.cleaning import is_valid
from kerbside.plans.reports import (
    demand,
    fleet,
    headline,
    itineraries,
    revenue,
    routes,
    sharing,
)
from kerbside.sources.frames import read_table
from kerbside.sources.runs import RunStore
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tiers import MAIN
from kerbside.trips import (
    FARE,
    PAYMENT,
    TRIP_KEY,
    TRIP_RULES,
    get_complete_trips,
    read_trips,
    read_valid_trips,
)


def busiest_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pickup zones by valid trip count."""
    ranking = headline.rank_zones(*_read_trips_and_zones(spark, data_dir))
    return ranking.withColumnRenamed("trip_count", "count")


def avg_fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average fare for each pickup hour of the day."""
    fares = headline.fares_by_hour(read_valid_trips(spark, data_dir))
    return fares.select("hour", "avg_fare").orderBy("hour")


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tip and trip count for each payment type."""
    return headline.tips_by_payment(read_valid_trips(spark, data_dir)).orderBy(PAYMENT)


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid trips to their pickup zone, keeping trips with no match in the lookup."""
    trips, zones = _read_trips_and_zones(spark, data_dir)
    return headline.with_pickup_zone(trips.select(*TRIP_KEY, FARE), zones)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares and refunds by month, borough and zone, with subtotals."""
    complete_trips = get_complete_trips(read_trips(spark, data_dir))
    return revenue.rollup_revenue_by_location(
        complete_trips, read_table(spark, data_dir, "zones")
    )


def tip_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of card tips as a percentage of the fare, per borough."""
    return revenue.tip_bands(*_read_trips_and_zones(spark, data_dir))


def airfield_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trips to and from each airport by origin or destination borough."""
    return revenue.airfield_flows(*_read_trips_and_zones(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, average fare and duration percentiles for each route."""
    return routes.origin_destination_matrix(read_valid_trips(spark, data_dir))


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each pickup borough."""
    return routes.busiest_routes(*_read_trips_and_zones(spark, data_dir))


def speed_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median speed between boroughs for each hour of the day."""
    return routes.speeds_between_boroughs(*_read_trips_and_zones(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by borough, weekday and hour."""
    return demand.weekly_pattern(*_read_trips_and_zones(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and fares per borough, with rolling and month-to-date metrics."""
    return demand.daily_totals_with_trend(*_read_trips_and_zones(spark, data_dir))


def zone_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup locations within each month and include the previous month's rank."""
    return demand.monthly_zone_ranks(read_valid_trips(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 zone-hours furthest above the same hour's average in the adjacent weeks."""
    return demand.largest_spikes(read_valid_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inflow (dropoffs minus pickups) by zone and hour of the day."""
    return fleet.net_flow(read_valid_trips(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the required fleet size as the peak concurrent trips in each clock hour."""
    return fleet.peak_concurrency(read_valid_trips(spark, data_dir))


def zone_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest 60-minute sliding window for each pickup location."""
    return fleet.busiest_sixty_minutes(read_valid_trips(spark, data_dir))


def cab_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rides to feasible single-cab itineraries, store them and summarize each itinerary."""
    run = RunStore(spark, new_scratch_path(spark, "runs"), itineraries.JOB).run(MAIN)
    itineraries.build_itineraries(read_valid_trips(spark, data_dir), run)
    return itineraries.summarize_itineraries(run.read(itineraries.RIDES))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait between a dropoff and the next pickup in the same zone."""
    return fleet.waits_for_next_pickup(read_valid_trips(spark, data_dir))


def fare_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each borough's monthly fare change into volume, route mix and price effects."""
    return revenue.fare_bridge(*_read_trips_and_zones(spark, data_dir))


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trips saved per route by pooling small parties with similar pickup times."""
    raw_trips = read_trips(spark, data_dir)
    return sharing.ride_sharing(raw_trips.filter(is_valid(raw_trips, TRIP_RULES)))


def _read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_valid_trips(spark, data_dir), read_table(spark, data_dir, "zones")
