"""DuckDB reference queries that define the expected results of the reports."""

from kerbside.plans.shared_sql import (
    CLEANED_CTES,
    DURATION,
    LABELLED_CTES,
    PICKUP_DATE,
    PICKUP_HOUR,
    PICKUP_MONTH,
    TRIP_KEY,
    total,
)

ZONE_RANKING = f"""
WITH {LABELLED_CTES}
SELECT row_number() OVER (
        ORDER BY count(*) DESC, Zone NULLS FIRST, Borough NULLS FIRST)::INT AS position,
    Zone, Borough, count(*) AS count
FROM labelled GROUP BY Zone, Borough"""

FARES_BY_HOUR = f"""
WITH {CLEANED_CTES}
SELECT {PICKUP_HOUR} AS hour, avg(fare_amount) AS avg_fare FROM valid GROUP BY ALL"""

TIPS_BY_PAYMENT = f"""
WITH {CLEANED_CTES}
SELECT payment_type::INT AS payment_type, avg(tip_amount) AS avg_tip, count(*) AS trip_count
FROM valid GROUP BY ALL"""

LABELLED_TRIPS = f"""
WITH {LABELLED_CTES}
SELECT {TRIP_KEY}, fare_amount, Borough, Zone, service_zone, LocationID IS NOT NULL AS matched
FROM labelled"""

REVENUE_BY_LOCATION = f"""
WITH {CLEANED_CTES},
named AS (
    SELECT {PICKUP_MONTH} AS pickup_month, Borough, Zone, fare_amount
    FROM complete LEFT JOIN zones ON PULocationID = LocationID)
SELECT ['zone', 'borough', 'month', 'total']
        [1 + grouping(pickup_month) + grouping(Borough) + grouping(Zone)] AS level,
    pickup_month, Borough, Zone,
    count(*) FILTER (WHERE fare_amount >= 0) AS trip_count,
    coalesce(sum(fare_amount) FILTER (WHERE fare_amount >= 0), 0) AS fare_total,
    count(*) FILTER (WHERE fare_amount < 0) AS refund_count,
    coalesce(-sum(fare_amount) FILTER (WHERE fare_amount < 0), 0) AS refund_total
FROM named GROUP BY ROLLUP (pickup_month, Borough, Zone)"""

TIP_BANDS = f"""
WITH {LABELLED_CTES},
amounts AS (
    SELECT Borough, (fare_amount::VARCHAR::DECIMAL(16, 2) * 100)::BIGINT AS fare,
        (tip_amount::VARCHAR::DECIMAL(16, 2) * 100)::BIGINT AS tip
    FROM labelled
    WHERE payment_type = 1 AND fare_amount BETWEEN 0.01 AND 1e6 AND tip_amount BETWEEN 0 AND 1e6),
bands AS (
    SELECT Borough, least(100 * tip // fare // 5 * 5, 50)::INT AS band, count(*) AS trip_count,
        count(*) FILTER (WHERE tip = 0) AS untipped_trips
    FROM amounts GROUP BY ALL)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY Borough) AS share FROM bands"""

AIRPORT_FLOWS = f"""
WITH {CLEANED_CTES},
ends AS (
    SELECT 'from' AS direction, PULocationID AS airfield_id, DOLocationID AS other_id, * FROM valid
    UNION ALL
    SELECT 'to', DOLocationID, PULocationID, * FROM valid)
SELECT airfield_id, direction, {PICKUP_MONTH} AS pickup_month, Borough AS other_borough,
    count(*) AS trip_count, count(*) FILTER (WHERE RatecodeID = 2) AS flat_rate_trips,
    avg(fare_amount) AS avg_fare, {total("tolls_amount")} AS tolls_total
FROM ends LEFT JOIN zones ON other_id = LocationID
WHERE airfield_id IN (SELECT LocationID FROM zones WHERE service_zone = 'Airfield')
GROUP BY ALL"""

ORIGIN_DESTINATION_MATRIX = f"""
WITH {CLEANED_CTES},
routes AS (
    SELECT PULocationID, DOLocationID, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
        count(*) FILTER (WHERE {DURATION} > 0) AS timed_trips,
        list_sort(list({DURATION}) FILTER (WHERE {DURATION} > 0)) AS times
    FROM valid GROUP BY ALL)
SELECT * EXCLUDE (times), times[(timed_trips + 1) // 2] AS median_seconds,
    times[(9 * timed_trips + 9) // 10] AS p90_seconds
FROM routes"""

BUSIEST_ROUTES = f"""
WITH {LABELLED_CTES},
routes AS (
    SELECT Borough, PULocationID, DOLocationID, Zone AS pickup_zone, count(*) AS trip_count
    FROM labelled GROUP BY ALL)
SELECT routes.Borough,
    row_number() OVER (
        PARTITION BY routes.Borough
        ORDER BY trip_count DESC, PULocationID, DOLocationID)::INT AS position,
    PULocationID, DOLocationID, pickup_zone, Zone AS dropoff_zone, trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY routes.Borough) AS share
FROM routes LEFT JOIN zones ON DOLocationID = LocationID
QUALIFY position <= 10"""

BOROUGH_SPEEDS = f"""
WITH {LABELLED_CTES},
speeds AS (
    SELECT labelled.Borough AS pickup_borough, zones.Borough AS dropoff_borough,
        {PICKUP_HOUR} AS hour, 3600 * trip_distance / {DURATION} AS mph
    FROM labelled LEFT JOIN zones ON DOLocationID = zones.LocationID
    WHERE isfinite(trip_distance) AND trip_distance > 0 AND {DURATION} > 0)
SELECT pickup_borough, dropoff_borough, hour, count(*) AS trip_count,
    list_sort(list(mph))[(count(*) + 1) // 2] AS median_mph,
    count(*) FILTER (WHERE mph > 100) AS implausible_trips
FROM speeds GROUP BY pickup_borough, dropoff_borough, hour"""

WEEKLY_PATTERN = f"""
WITH {LABELLED_CTES},
grid AS (
    SELECT Borough, borough_trips, weekday::INT AS weekday, hour::INT AS hour
    FROM (SELECT Borough, count(*) AS borough_trips FROM labelled GROUP BY Borough),
        range(1, 8) w(weekday), range(24) h(hour))
SELECT grid.Borough, weekday, hour, count(fare_amount) AS trip_count,
    count(fare_amount) / borough_trips AS share, avg(fare_amount) AS avg_fare
FROM grid LEFT JOIN labelled ON grid.Borough IS NOT DISTINCT FROM labelled.Borough
    AND weekday = isodow(tpep_pickup_datetime) AND hour = {PICKUP_HOUR}
GROUP BY grid.Borough, borough_trips, weekday, hour"""

DAILY_TOTALS_WITH_TREND = f"""
WITH {LABELLED_CTES},
days AS (
    SELECT Borough, {PICKUP_DATE} AS pickup_date, count(*) AS trip_count,
        sum(fare_amount) AS fare_total
    FROM labelled GROUP BY ALL)
SELECT day.*,
    sum(past.trip_count) FILTER (WHERE past.pickup_date > day.pickup_date - 7) / 7 AS avg_trips_7d,
    coalesce(max(past.trip_count) FILTER (WHERE past.pickup_date = day.pickup_date - 7), 0)
        AS trips_week_before,
    sum(past.fare_total) FILTER (WHERE past.pickup_date >= date_trunc('month', day.pickup_date))
        AS fare_month_to_date
FROM days day JOIN days past
    ON day.Borough IS NOT DISTINCT FROM past.Borough AND past.pickup_date <= day.pickup_date
GROUP BY ALL"""

MONTHLY_ZONE_RANKS = f"""
WITH {CLEANED_CTES},
counts AS (
    SELECT date_trunc('month', tpep_pickup_datetime) AS month, PULocationID, count(*) AS trip_count
    FROM valid GROUP BY ALL),
standings AS (
    SELECT own.*,
        (1 + count(*) FILTER (WHERE peer.trip_count > own.trip_count))::INT AS zone_rank,
        sum(peer.trip_count) FILTER (WHERE peer.trip_count >= own.trip_count)
            / sum(peer.trip_count) AS cumulative_share
    FROM counts own JOIN counts peer USING (month) GROUP BY ALL)
SELECT strftime(own.month, '%Y-%m') AS pickup_month, own.* EXCLUDE (month),
    past.zone_rank AS previous_rank, past.trip_count AS previous_count
FROM standings own LEFT JOIN standings past
    ON own.PULocationID = past.PULocationID AND past.month = own.month - INTERVAL 1 MONTH"""

LARGEST_SPIKES = f"""
WITH {CLEANED_CTES},
counts AS (
    SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        count(*) AS trip_count
    FROM valid GROUP BY ALL),
scored AS (
    SELECT own.*, (coalesce(past.trip_count, 0) + coalesce(ahead.trip_count, 0)) / 2 AS baseline,
        own.trip_count - baseline AS excess
    FROM counts own
    LEFT JOIN counts past
        ON past.PULocationID = own.PULocationID
        AND past.hour_start = own.hour_start - INTERVAL 7 DAY
    LEFT JOIN counts ahead
        ON ahead.PULocationID = own.PULocationID
        AND ahead.hour_start = own.hour_start + INTERVAL 7 DAY)
SELECT row_number() OVER (ORDER BY excess DESC, hour_start, PULocationID)::INT AS position, *
FROM scored QUALIFY position <= 100"""

NET_FLOW = f"""
WITH {CLEANED_CTES},
pickups AS (
    SELECT PULocationID AS location_id, {PICKUP_HOUR} AS hour, count(*) AS n
    FROM valid GROUP BY ALL),
dropoffs AS (
    SELECT DOLocationID AS location_id, hour(tpep_dropoff_datetime)::INT AS hour, count(*) AS n
    FROM valid GROUP BY ALL),
flows AS (
    SELECT location_id, hour, coalesce(pickups.n, 0) AS pickups, coalesce(dropoffs.n, 0) AS dropoffs
    FROM pickups FULL JOIN dropoffs USING (location_id, hour))
SELECT *, dropoffs - pickups AS net_inflow,
    sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hour)::BIGINT AS running_inflow
FROM flows"""

PEAK_CONCURRENCY = f"""
WITH {CLEANED_CTES},
spans AS (
    SELECT tpep_pickup_datetime AS begins, tpep_dropoff_datetime AS ends
    FROM valid WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
instants AS (
    SELECT begins AS instant FROM spans UNION SELECT date_trunc('hour', begins) FROM spans),
levels AS (
    SELECT instant, count(begins) AS under_way, count(*) FILTER (WHERE begins = instant) AS started
    FROM instants LEFT JOIN spans ON begins <= instant AND instant < ends GROUP BY instant)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS trips_started,
    max(under_way) AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels GROUP BY ALL"""

BUSIEST_SIXTY_MINUTES = f"""
WITH {CLEANED_CTES},
windows AS (
    SELECT PULocationID, tpep_pickup_datetime AS window_start,
        count(*) OVER (
            PARTITION BY PULocationID ORDER BY epoch_us(tpep_pickup_datetime)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS peak_trips,
        count(*) OVER (PARTITION BY PULocationID) AS trip_count
    FROM valid)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY peak_trips DESC, window_start) = 1"""

WAITS_FOR_NEXT_PICKUP = f"""
WITH {CLEANED_CTES},
waits AS (
    SELECT trip.DOLocationID, hour(trip.tpep_dropoff_datetime)::INT AS hour,
        (epoch_us(next.tpep_pickup_datetime) - epoch_us(trip.tpep_dropoff_datetime)) / 1e6 AS wait
    FROM valid trip ASOF LEFT JOIN valid next
        ON next.PULocationID = trip.DOLocationID
        AND next.tpep_pickup_datetime > trip.tpep_dropoff_datetime)
SELECT DOLocationID, hour, count(*) AS dropoffs, count(*) FILTER (WHERE wait <= 3600) AS served,
    avg(wait) FILTER (WHERE wait <= 3600) AS avg_wait_seconds,
    max(wait) FILTER (WHERE wait <= 3600) AS max_wait_seconds
FROM waits GROUP BY ALL"""

FARE_BRIDGE = f"""
WITH {LABELLED_CTES},
    dated AS (
        SELECT Borough, date_trunc('month', tpep_pickup_datetime) AS month, PULocationID AS origin,
            DOLocationID AS destination, fare_amount AS fare
        FROM labelled WHERE isfinite(fare_amount)),
    prices AS (
        SELECT month + INTERVAL 1 MONTH AS month, origin, destination, avg(fare) AS old_price
        FROM dated GROUP BY ALL),
    months AS (
        SELECT Borough, month, count(*) AS trips, count(old_price) AS matched, sum(fare) AS fares,
            sum(coalesce(old_price, fare)) AS mixed,
            sum(fare) FILTER (WHERE old_price IS NOT NULL) / nullif(sum(old_price), 0) AS ratio
        FROM dated LEFT JOIN prices USING (month, origin, destination) GROUP BY ALL)
SELECT later.Borough, strftime(later.month, '%Y-%m') AS pickup_month,
    earlier.trips AS previous_trips, later.trips AS trip_count, later.matched AS matched_trips,
    earlier.fares AS previous_fare,
    earlier.fares * later.trips / earlier.trips AS fare_at_new_volume,
    later.mixed AS fare_at_new_mix, later.fares AS fare_total, later.ratio AS price_index
FROM months later JOIN months earlier ON later.Borough IS NOT DISTINCT FROM earlier.Borough
    AND later.month = earlier.month + INTERVAL 1 MONTH"""

RIDE_SHARING = f"""
WITH {CLEANED_CTES},
    rides AS (
        SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS pickup, row_number() OVER (
            PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime) AS number
        FROM (SELECT DISTINCT {TRIP_KEY} FROM valid WHERE passenger_count IN (1, 2))),
    paired AS (
        SELECT *, (
            SELECT count(*) FROM rides other
            WHERE other.PULocationID = own.PULocationID AND other.DOLocationID = own.DOLocationID
                AND other.number < own.number AND other.pickup >= own.pickup - INTERVAL 5 MINUTE
            ) AS pairs
        FROM rides own),
    chains AS (
        SELECT PULocationID, DOLocationID, chain, count(*) AS size, sum(pairs) AS pairs
        FROM (
            SELECT *, sum((pairs = 0)::INT) OVER (
                PARTITION BY PULocationID, DOLocationID ORDER BY number) AS chain
            FROM paired)
        GROUP BY ALL)
SELECT PULocationID, DOLocationID, sum(size)::BIGINT AS ride_count,
    sum(pairs)::BIGINT AS candidate_pairs, sum(if(size > 1, size, 0))::BIGINT AS shareable_rides,
    sum(size // 2)::BIGINT AS journeys_saved
FROM chains GROUP BY ALL"""

# Match each zone's pickups to cabs in order, then traverse each itinerary from its first ride.
ITINERARY_SUMMARIES = f"""
WITH RECURSIVE {CLEANED_CTES},
ends(vendor, pickup, dropoff, origin, destination) AS (
    SELECT DISTINCT {TRIP_KEY} FROM valid WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
rides AS MATERIALIZED (
    SELECT *, row_number() OVER () AS ride,
        row_number() OVER (PARTITION BY vendor, origin ORDER BY pickup, dropoff, destination)
            AS departure,
        row_number() OVER (PARTITION BY vendor, destination ORDER BY dropoff, pickup, origin)
            AS arrival
    FROM ends),
served(vendor, origin, departure, last_taken, ride, previous) AS (
    SELECT DISTINCT vendor, origin, 0::BIGINT, 0::BIGINT, NULL::BIGINT, NULL::BIGINT FROM rides
    UNION ALL
    SELECT r.vendor, r.origin, r.departure, coalesce(min(cab.arrival), min(s.last_taken)), r.ride,
        arg_min(cab.ride, cab.arrival)
    FROM served s
    JOIN rides r ON r.vendor IS NOT DISTINCT FROM s.vendor AND r.origin = s.origin
        AND r.departure = s.departure + 1
    LEFT JOIN rides cab ON cab.vendor IS NOT DISTINCT FROM r.vendor AND cab.destination = r.origin
        AND cab.arrival > s.last_taken
        AND r.pickup BETWEEN cab.dropoff AND cab.dropoff + INTERVAL 30 MINUTE
    GROUP BY r.vendor, r.origin, r.departure, r.ride),
walked(first_ride, ride, ended, waited) AS (
    SELECT ride, ride, dropoff, 0::BIGINT FROM served JOIN rides USING (ride) WHERE previous IS NULL
    UNION ALL
    SELECT w.first_ride, r.ride, r.dropoff, epoch_us(r.pickup) - epoch_us(w.ended)
    FROM walked w JOIN served s ON s.previous = w.ride JOIN rides r ON r.ride = s.ride)
SELECT f.vendor AS VendorID, f.pickup AS tpep_pickup_datetime, f.dropoff AS tpep_dropoff_datetime,
    f.origin AS PULocationID, f.destination AS DOLocationID, max(r.dropoff) AS end_time,
    arg_max(r.destination, r.dropoff) AS end_location_id, count(*) AS ride_count,
    sum(epoch_us(r.dropoff) - epoch_us(r.pickup)) / 1e6 AS busy_seconds,
    sum(w.waited) / 1e6 AS idle_seconds
FROM walked w JOIN rides f ON f.ride = w.first_ride JOIN rides r ON r.ride = w.ride
GROUP BY ALL"""
