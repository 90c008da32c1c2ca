"""DuckDB reference SQL for the expected trip features."""

from kerbside.plans.shared_sql import CLEANED_CTES, DURATION

FEATURES_AT_PICKUP = f"""
WITH {CLEANED_CTES},
history AS (
    SELECT PULocationID AS origin, DOLocationID AS destination, tpep_dropoff_datetime AS ended,
        {DURATION} AS seconds
    FROM valid WHERE tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, route.*, recent.*
FROM valid,
    LATERAL (
        SELECT first(seconds ORDER BY ended DESC, seconds) AS last_route_seconds,
            count(in_week) AS route_trips_7d, avg(in_week) AS route_mean_seconds_7d
        FROM (
            SELECT *, if(ended >= tpep_pickup_datetime - INTERVAL 7 DAY, seconds, NULL) AS in_week
            FROM history
            WHERE origin = PULocationID AND destination = DOLocationID
                AND ended < tpep_pickup_datetime)) route,
    LATERAL (
        SELECT count(*) AS all_arrivals_1h, count(here) AS zone_arrivals_1h
        FROM (
            SELECT nullif(destination = PULocationID, false) AS here
            FROM history
            WHERE ended < tpep_pickup_datetime
                AND ended >= tpep_pickup_datetime - INTERVAL 1 HOUR)) recent"""
