"""DuckDB reference queries for the expected contents of the warehouse layers."""

from kerbside.plans.shared_sql import (
    CLEANED_CTES,
    CURRENT_VERSION_CTES,
    DURATION,
    INT_CODES,
    IS_COMPLETE,
    PASSES_RULES,
    LABELLED_CTES,
    PICKUP_DATE,
    PICKUP_HOUR,
    PICKUP_MONTH,
    RECORD_COLUMNS,
    TRIP_KEY,
    ZONE_KEY,
    total,
)

_LABEL_COLUMNS = "Borough, Zone, service_zone"

# The zones in each downloaded lookup, deduplicated by location ID.
_LISTINGS_CTE = f"""
    listings AS (
        SELECT fetched_at, id::BIGINT AS LocationID, {_LABEL_COLUMNS}
        FROM (SELECT *, {ZONE_KEY} AS id FROM zone_reloads) WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY fetched_at, id
            ORDER BY Borough NULLS LAST, Zone NULLS LAST, service_zone NULLS LAST) = 1)"""

BRONZE_VERSIONS = """
SELECT source_month,
    row_number() OVER (PARTITION BY source_month ORDER BY fetched_at NULLS FIRST)::INT AS version,
    fetched_at, count(*) AS row_count, min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup,
    fetched_at IS NOT DISTINCT FROM max(fetched_at) OVER (PARTITION BY source_month) AS is_current
FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trip_reloads)
GROUP BY source_month, fetched_at"""

SILVER_TRIPS = f"""
WITH {CURRENT_VERSION_CTES},
kept AS (
    SELECT {RECORD_COLUMNS}, min(source_month) AS source_month FROM now
    WHERE {PASSES_RULES}
        AND greatest(passenger_count, RatecodeID, payment_type) <= 2147483647
        AND least(passenger_count, RatecodeID, payment_type) >= -2147483648
    GROUP BY ALL)
SELECT * {INT_CODES}, {PICKUP_DATE} AS pickup_date, {DURATION} AS duration_seconds FROM kept"""

MERGED_AMOUNTS = f"""
WITH usable AS (
    SELECT {TRIP_KEY}, fetched_at, fetched_at IS NOT NULL AS is_reload, fare_amount,
        if(isnan(tip_amount), NULL, tip_amount) AS tip
    FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trip_reloads)
    WHERE {IS_COMPLETE} AND fare_amount >= 0),
sides AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY {TRIP_KEY}, is_reload
        ORDER BY fetched_at DESC, fare_amount DESC, tip DESC NULLS LAST) = 1)
SELECT {TRIP_KEY}, last(fare_amount ORDER BY is_reload) AS fare_amount,
    last(tip ORDER BY is_reload) AS tip_amount,
    CASE WHEN NOT bool_or(is_reload) THEN 'kept' WHEN bool_and(is_reload) THEN 'inserted'
        WHEN count(DISTINCT row(sides.fare_amount, tip)) > 1 THEN 'updated' ELSE 'unchanged'
    END AS action
FROM sides GROUP BY {TRIP_KEY}"""

DAILY_ZONE_MART = f"""
WITH {LABELLED_CTES}
SELECT {PICKUP_DATE} AS pickup_date, PULocationID, Zone, Borough, count(*) AS trip_count,
    sum(passenger_count)::BIGINT AS passengers, {total("trip_distance")} AS distance_total,
    {total("fare_amount")} AS fare_total, {total("tip_amount")} AS tip_total,
    count(*) FILTER (WHERE tip_amount > 0 AND NOT isnan(tip_amount)) AS tipped_trips
FROM labelled GROUP BY ALL"""

DAILY_SUMMARY_BEFORE_AND_AFTER = f"""
WITH {CURRENT_VERSION_CTES},
states AS (
    SELECT DISTINCT false AS is_after, {RECORD_COLUMNS} FROM trips WHERE {IS_COMPLETE}
    UNION ALL
    SELECT DISTINCT true, {RECORD_COLUMNS} FROM now WHERE {IS_COMPLETE})
SELECT {PICKUP_DATE} AS pickup_date,
    count(*) FILTER (WHERE NOT is_after) AS trips_before,
    coalesce(sum(fare_amount) FILTER (WHERE NOT is_after), 0) AS fare_before,
    count(*) FILTER (WHERE is_after) AS trips_after,
    coalesce(sum(fare_amount) FILTER (WHERE is_after), 0) AS fare_after
FROM states WHERE fare_amount >= 0 GROUP BY ALL"""

LAYER_SIZES = f"""
WITH silver AS (SELECT DISTINCT {RECORD_COLUMNS} FROM trips WHERE {PASSES_RULES})
SELECT 'bronze_trips' AS table_name, count(*) AS row_count, count(*) AS trip_count FROM trips
UNION ALL SELECT 'silver_trips', count(*), count(*) FROM silver
UNION ALL SELECT 'rejected_trips', count(*), count(*) FROM trips WHERE NOT {PASSES_RULES}
UNION ALL SELECT 'gold_zones', count(DISTINCT row(Zone, Borough)), count(*)
    FROM silver LEFT JOIN zones ON PULocationID = LocationID
UNION ALL SELECT 'gold_hours', count(DISTINCT {PICKUP_HOUR}), count(*) FROM silver
UNION ALL SELECT 'gold_tips', count(DISTINCT row(payment_type)), count(*) FROM silver"""

# The number of files is unspecified, so this query covers every column except the file count.
ROWS_BY_PICKUP_DATE = f"""
SELECT {PICKUP_DATE} AS pickup_date, count(*) AS row_count,
    count(DISTINCT source_month) AS month_count, {total("fare_amount")} AS fare_total
FROM trips GROUP BY ALL"""

CURRENT_ZONES = f"""
WITH {_LISTINGS_CTE},
latest AS (
    SELECT * FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM zones)
    QUALIFY row_number() OVER (PARTITION BY LocationID ORDER BY fetched_at DESC NULLS LAST) = 1)
SELECT latest.* EXCLUDE (fetched_at), fetched_at AS last_listed,
    CASE WHEN zones.LocationID IS NULL THEN 'inserted'
        WHEN latest.Borough IS DISTINCT FROM zones.Borough
            OR latest.Zone IS DISTINCT FROM zones.Zone
            OR latest.service_zone IS DISTINCT FROM zones.service_zone THEN 'updated'
        ELSE 'unchanged' END AS status,
    coalesce(fetched_at = (SELECT max(fetched_at) FROM zone_reloads), false) AS is_listed
FROM latest LEFT JOIN zones ON latest.LocationID = zones.LocationID"""

ZONE_VERSIONS = f"""
WITH {_LISTINGS_CTE},
listed AS (
    SELECT *, to_json([{_LABEL_COLUMNS}])::VARCHAR AS labels
    FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM zones)),
grid AS (
    SELECT id, moment, {_LABEL_COLUMNS}, labels
    FROM (SELECT DISTINCT LocationID AS id FROM listed)
    CROSS JOIN (SELECT fetched_at AS moment FROM zone_reloads UNION SELECT NULL)
    LEFT JOIN listed ON LocationID = id AND fetched_at IS NOT DISTINCT FROM moment),
changes AS (
    SELECT * FROM grid
    QUALIFY labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY id ORDER BY moment NULLS FIRST))
SELECT id AS LocationID, (count(labels) OVER in_time)::INT AS version, {_LABEL_COLUMNS},
    moment AS valid_from, lead(moment) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY id ORDER BY moment NULLS FIRST)
QUALIFY labels IS NOT NULL"""

PICKUPS_BY_AS_OF_ZONE_NAME = f"""
WITH {CLEANED_CTES}, {_LISTINGS_CTE},
dated AS (
    SELECT valid.*, moment
    FROM valid ASOF LEFT JOIN (SELECT DISTINCT fetched_at AS moment FROM zone_reloads)
        ON tpep_pickup_datetime >= moment)
SELECT {PICKUP_MONTH} AS pickup_month, Zone, Borough, count(*) AS trip_count
FROM dated LEFT JOIN (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM zones)
    ON PULocationID = LocationID AND moment IS NOT DISTINCT FROM fetched_at
GROUP BY ALL"""

DENORMALIZED_FACTS = f"""
WITH {CLEANED_CTES}
SELECT {PICKUP_DATE} AS pickup_date, isodow(tpep_pickup_datetime)::INT AS pickup_weekday,
    tpep_dropoff_datetime::DATE AS dropoff_date, PULocationID, DOLocationID,
    here.Zone AS pickup_zone, here.Borough AS pickup_borough,
    there.Zone AS dropoff_zone, there.Borough AS dropoff_borough,
    here.LocationID IS NULL OR there.LocationID IS NULL AS has_inferred, fare_amount, tip_amount
FROM valid
LEFT JOIN zones here ON PULocationID = here.LocationID
LEFT JOIN zones there ON DOLocationID = there.LocationID"""

LOAD_LOG = f"""
WITH offered AS (
        SELECT *, dense_rank() OVER (ORDER BY fetched_at NULLS FIRST, source_month) AS step
        FROM (FROM trip_reloads UNION ALL BY NAME FROM trips)),
    sound AS (
        SELECT DISTINCT step, {RECORD_COLUMNS} FROM offered
        WHERE {IS_COMPLETE} AND trip_distance >= 0
            AND tpep_dropoff_datetime >= tpep_pickup_datetime),
    steps AS (
        SELECT *, step IN (
            SELECT step FROM sound GROUP BY step
            HAVING 20 * count(*) FILTER (WHERE fare_amount < 0) <= count(*)) AS loaded
        FROM (SELECT DISTINCT step, source_month, fetched_at FROM offered)),
    in_force AS (
        SELECT steps.step AS after, max(earlier.step) AS step
        FROM steps JOIN steps earlier ON earlier.loaded AND earlier.step <= steps.step
        GROUP BY steps.step, earlier.source_month),
    facts AS (
        SELECT DISTINCT after, {RECORD_COLUMNS}
        FROM in_force JOIN sound USING (step) WHERE fare_amount >= 0),
    before AS (SELECT * REPLACE (after + 1 AS after) FROM facts),
    added AS (FROM facts EXCEPT FROM before),
    removed AS (FROM before EXCEPT FROM facts),
    unknown AS (
        FROM (SELECT DISTINCT after, unnest([PULocationID, DOLocationID]) AS id FROM facts)
        WHERE id NOT IN (SELECT LocationID FROM zones))
SELECT source_month, fetched_at, loaded,
    (SELECT count(*) FROM added WHERE after = step) AS facts_added,
    (SELECT count(*) FROM removed WHERE after = step) AS facts_removed,
    (SELECT count(*) FROM facts WHERE after = step) AS fact_count,
    (SELECT coalesce(sum(fare_amount), 0) FROM facts WHERE after = step) AS fare_total,
    (SELECT count(*) FROM unknown WHERE after = step) AS inferred_zones
FROM steps"""

RELEASED_TRIPS = f"""
WITH {CLEANED_CTES},
placed AS (
    SELECT valid.*, p.Borough AS pickup_borough, d.Borough AS dropoff_borough,
        date_trunc('hour', tpep_pickup_datetime) AS hour, {PICKUP_DATE}::TIMESTAMP AS day
    FROM valid
    LEFT JOIN zones p ON PULocationID = p.LocationID
    LEFT JOIN zones d ON DOLocationID = d.LocationID),
by_ids AS (
    SELECT *, count(DISTINCT tpep_pickup_datetime)
        OVER (PARTITION BY hour, PULocationID, DOLocationID) >= 5 AS at_first
    FROM placed),
by_hour AS (
    SELECT *, count(DISTINCT tpep_pickup_datetime)
        OVER (PARTITION BY at_first, hour, pickup_borough, dropoff_borough) >= 5 AS by_second
    FROM by_ids)
SELECT CASE WHEN at_first THEN 1 WHEN by_second THEN 2 ELSE 3 END AS level,
    if(by_second, hour, day) AS period_start, pickup_borough, dropoff_borough,
    if(at_first, PULocationID, NULL) AS PULocationID,
    if(at_first, DOLocationID, NULL) AS DOLocationID, trip_distance, fare_amount, tip_amount
FROM by_hour
QUALIFY count(DISTINCT tpep_pickup_datetime)
    OVER (PARTITION BY by_second, day, pickup_borough, dropoff_borough) >= 5"""
