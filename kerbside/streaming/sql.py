"""DuckDB reference queries that compute each streaming job's expected output in a single batch."""

from kerbside.plans.shared_sql import (
    CLEANED_CTES,
    CURRENT_VERSION_CTES,
    IS_COMPLETE,
    LABELLED_CTES,
    PICKUP_DATE,
    TRIP_KEY,
    build_populations_query,
    total,
)

BRONZE_MONTHS = f"""
SELECT source_month, count(*) AS row_count, count(*) - count(tpep_pickup_datetime) AS null_pickups,
    {total("fare_amount")} AS fare_total, max(tpep_pickup_datetime) AS last_pickup
FROM trips GROUP BY source_month"""

POPULATIONS_BY_DATE = f"""
SELECT population, {PICKUP_DATE} AS pickup_date, count(*) AS row_count,
    {total("fare_amount")} AS fare_total
FROM ({build_populations_query()}) GROUP BY ALL"""

HOUR_AND_TIP_REPORTS = f"""
WITH {CLEANED_CTES}
SELECT 'hours' AS report, hour(tpep_pickup_datetime) AS code, count(*) AS trip_count,
    avg(fare_amount) AS average
FROM valid GROUP BY ALL
UNION ALL
SELECT 'tips', payment_type, count(*), avg(tip_amount) FROM valid GROUP BY ALL"""

ZONE_HOUR_COUNTS = f"""
WITH {LABELLED_CTES}
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, Zone, Borough,
    count(*) AS trip_count, sum(fare_amount) AS fare_total
FROM labelled GROUP BY ALL"""

REFUND_RATE_WINDOWS = f"""
WITH {CLEANED_CTES}
SELECT date_trunc('day', tpep_pickup_datetime)::TIMESTAMP
        + to_hours(6 * (hour(tpep_pickup_datetime) // 6 - back)) AS window_start,
    count(*) AS trip_count, count(*) FILTER (WHERE fare_amount < 0) AS negative_fares,
    negative_fares / trip_count AS negative_rate, 20 * negative_fares > trip_count AS alert
FROM complete, range(4) t(back) GROUP BY window_start"""

ZONE_SESSIONS = f"""
WITH gaps AS (
    SELECT PULocationID, tpep_pickup_datetime AS pickup, fare_amount,
        pickup > lag(pickup) OVER (PARTITION BY PULocationID ORDER BY pickup) + INTERVAL 10 MINUTE
            AS starts
    FROM trips WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY PULocationID ORDER BY pickup) AS n
    FROM gaps)
SELECT PULocationID, min(pickup) AS session_start, max(pickup) AS session_end,
    count(*) AS row_count, {total("fare_amount")} AS fare_total
FROM numbered GROUP BY PULocationID, n"""

MATCHED_REFUNDS = f"""
SELECT {TRIP_KEY}, abs(fare_amount) AS amount, bool_or(fare_amount > 0) AS matched,
    min(source_month) FILTER (WHERE fare_amount < 0) AS refund_month,
    min(source_month) FILTER (WHERE fare_amount > 0) AS charge_month
FROM trips WHERE {IS_COMPLETE} GROUP BY {TRIP_KEY}, amount HAVING bool_or(fare_amount < 0)"""

CURRENT_MONTH_VERSIONS = f"""
WITH {CURRENT_VERSION_CTES}
SELECT source_month, fetched_at, count(*) AS row_count,
    count(*) FILTER (WHERE fare_amount < 0) AS negative_rows, {total("fare_amount")} AS fare_total
FROM now GROUP BY ALL"""
