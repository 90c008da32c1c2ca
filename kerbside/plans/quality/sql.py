"""DuckDB reference queries that compute the expected results of the data quality checks."""

from kerbside.plans.shared_sql import (
    CLEANED_CTES,
    CURRENT_VERSION_CTES,
    HAS_KEY,
    HAS_NAN,
    HAS_NULL,
    IS_COMPLETE,
    IS_REVERSED,
    PICKUP_DATE,
    PICKUP_HOUR,
    PICKUP_MONTH,
    RECORD_COLUMNS,
    TRIP_KEY,
    ZONE_KEY,
    total,
)

_COLUMNS = [name.strip() for name in RECORD_COLUMNS.split(",")]
_CHARGES = (
    "fare_amount extra tip_amount tolls_amount congestion_surcharge airport_fee".split()
)
_MEASURES = ["passenger_count", "trip_distance", *_CHARGES, "total_amount"]


def _describe_table(table: str) -> str:
    return f"""
    SELECT column_name AS spelling, lower(column_name) AS column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {table})"""


SCHEMA_DIFFERENCES = " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, column_name, expected.data_type AS expected_type,
        found.data_type AS found_type,
        CASE WHEN found.spelling IS NULL THEN 'missing'
            WHEN expected.spelling IS NULL THEN 'unexpected'
            WHEN expected.data_type <> found.data_type THEN 'type_changed'
            WHEN expected.spelling <> found.spelling THEN 'case_changed' ELSE 'ok' END AS status,
        column_name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid',
            'dolocationid', 'passenger_count', 'trip_distance', 'fare_amount') AS required
    FROM ({_describe_table("trips")}) expected FULL JOIN ({_describe_table(table)}) found USING (column_name)
    """ for table in ("trips_legacy", "trips_small"))

MISSING_RATES = " UNION ALL ".join(f"""
    SELECT source_month, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        count(*) FILTER (WHERE typeof({name}) = 'DOUBLE' AND isnan(try_cast({name} AS DOUBLE)))
            AS nan_count,
        (null_count + nan_count) / row_count AS missing_rate, missing_rate <= 0.05 AS passed
    FROM trips GROUP BY source_month
    """ for name in _COLUMNS)

_MISSING = ", ".join(
    f"if({name} IS NULL OR typeof({name}) = 'DOUBLE' AND {name}::TEXT LIKE '%nan', '{name}', NULL)"
    for name in _COLUMNS
)

MISSING_PATTERNS = f"""
SELECT list_filter([{_MISSING}], lambda name: name IS NOT NULL) AS missing, count(*) AS row_count,
    {total("fare_amount")} AS fare_total, count(*) / (SELECT count(*) FROM trips) AS share
FROM trips GROUP BY 1"""

MEASURE_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, count(*) - count(v) AS skipped_count,
        count(DISTINCT v) AS distinct_count, count(*) FILTER (WHERE v = 0) AS zero_count,
        count(*) FILTER (WHERE v < 0) AS negative_count, min(v) AS min_value, max(v) AS max_value,
        avg(v) AS mean_value,
        list_sort(list(v) FILTER (WHERE v IS NOT NULL))[(count(v) + 1) // 2] AS median_value,
        stddev_samp(v) AS stddev_value
    FROM (SELECT if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS v FROM trips)
    """ for name in _MEASURES)

DUPLICATE_TRIP_KEYS = f"""
SELECT {TRIP_KEY}, count(*) AS row_count, count(DISTINCT row({RECORD_COLUMNS})) AS distinct_rows,
    count(*) FILTER (WHERE fare_amount < 0) AS negative_rows,
    count(DISTINCT source_month) AS month_count, distinct_rows > 1 AS conflicting
FROM trips WHERE {HAS_KEY} GROUP BY {TRIP_KEY} HAVING count(*) > 1"""

LOOKUP_KEY_CHECKS = f"""
WITH keyed AS (SELECT *, {ZONE_KEY} AS key FROM zone_reloads),
keys AS (
    SELECT fetched_at, key, count(*) AS n, count(DISTINCT row(Borough, Zone, service_zone)) AS kinds
    FROM keyed WHERE key IS NOT NULL GROUP BY ALL),
downloads AS (
    SELECT fetched_at, count(*) AS row_count, count(*) - count(key) AS bad_keys
    FROM keyed GROUP BY ALL)
SELECT *,
    (SELECT count(*) FROM keys WHERE fetched_at = d.fetched_at AND n > 1) AS repeated_keys,
    (SELECT count(*) FROM keys WHERE fetched_at = d.fetched_at AND kinds > 1) AS conflicting_keys,
    (SELECT count(PULocationID) FROM trips WHERE PULocationID NOT IN (
        SELECT key FROM keys WHERE fetched_at = d.fetched_at)) AS unmatched_trips,
    (SELECT coalesce(sum(n - 1), 0)::BIGINT FROM trips JOIN keys ON key = PULocationID
        WHERE fetched_at = d.fetched_at) AS surplus_matches,
    bad_keys = 0 AND NOT EXISTS (FROM keys WHERE fetched_at = d.fetched_at AND n > 1) AS passed
FROM downloads d"""

UNMATCHED_IDS = """
WITH ends AS (
    SELECT 'unknown_pickup' AS finding, PULocationID AS location_id, source_month FROM trips
    UNION ALL
    SELECT 'unknown_dropoff', DOLocationID, source_month FROM trips)
SELECT finding, location_id, count(*) AS row_count, min(source_month) AS first_month,
    max(source_month) AS last_month
FROM ends ANTI JOIN zones ON location_id = LocationID WHERE location_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'unused_zone', LocationID, 0, NULL, NULL
FROM zones ANTI JOIN ends ON location_id = LocationID"""

RULE_VIOLATIONS = f"""
WITH judged AS (
    SELECT *, list_filter(
        [if({HAS_NULL}, 'missing_required', NULL), if({HAS_NAN}, 'nan_required', NULL),
            if(fare_amount < 0, 'negative_fare', NULL),
            if(trip_distance < 0, 'negative_distance', NULL),
            if({IS_REVERSED}, 'dropoff_before_pickup', NULL)],
        lambda rule: rule IS NOT NULL) AS failed_rules
    FROM trips)
SELECT {RECORD_COLUMNS}, source_month, failed_rules, count(*) AS copies
FROM judged WHERE len(failed_rules) > 0 GROUP BY ALL"""

MONTHLY_FINDINGS = f"""
WITH kept AS (SELECT DISTINCT * FROM trips WHERE {IS_COMPLETE}),
measured AS (
    SELECT source_month, any_value(all_rows) AS all_rows, any_value(whole) AS whole,
        count(fare_amount) AS distinct_rows, count(*) FILTER (WHERE trip_distance < 0) AS distances,
        count(*) FILTER (WHERE {IS_REVERSED}) AS times,
        count(*) FILTER (WHERE fare_amount < 0) AS fares
    FROM (SELECT source_month, count(*) AS all_rows, count(*) FILTER (WHERE {IS_COMPLETE}) AS whole
        FROM trips GROUP BY ALL)
    LEFT JOIN kept USING (source_month) GROUP BY source_month)
SELECT source_month, check_name, checked::BIGINT AS checked, failed::BIGINT AS failed,
    threshold::DOUBLE AS threshold, checked = 0 OR failed / checked <= threshold::DOUBLE AS passed
FROM measured, LATERAL (VALUES
    ('schema', 7, 0, 0), ('null_rate', all_rows, all_rows - whole, 0.05),
    ('uniqueness', whole, whole - distinct_rows, 0),
    ('negative_distance', distinct_rows, distances, 0), ('time_order', distinct_rows, times, 0),
    ('negative_fare', distinct_rows, fares, 0.05)) t(check_name, checked, failed, threshold)"""

GATE_BY_VENDOR = f"""
WITH outcomes AS (
    SELECT *,
        CASE WHEN {HAS_NULL} THEN 'null' WHEN {HAS_NAN} THEN 'nan'
            WHEN row_number() OVER (PARTITION BY {RECORD_COLUMNS}, source_month) > 1 THEN 'repeat'
            WHEN fare_amount < 0 THEN 'negative' ELSE 'valid' END AS outcome
    FROM trips)
SELECT source_month, VendorID, count(*) AS input_rows,
    count(*) FILTER (WHERE outcome = 'null') AS null_dropped,
    count(*) FILTER (WHERE outcome = 'nan') AS nan_dropped,
    count(*) FILTER (WHERE outcome = 'repeat') AS duplicates_removed,
    count(*) FILTER (WHERE outcome = 'negative') AS negative_fares,
    count(*) FILTER (WHERE outcome = 'valid') AS trips_valid,
    CASE WHEN trips_valid = 0 THEN 'non_empty'
        WHEN bool_or(outcome = 'valid' AND trip_distance < 0) THEN 'valid_distance'
        WHEN bool_or(outcome = 'valid' AND {IS_REVERSED}) THEN 'valid_time'
        WHEN bool_or(outcome = 'negative' AND trip_distance < 0) THEN 'negative_distance'
        WHEN bool_or(outcome = 'negative' AND {IS_REVERSED}) THEN 'negative_time'
        WHEN negative_fares * 20 > negative_fares + trips_valid THEN 'negative_rate'
    END AS first_failure
FROM outcomes GROUP BY source_month, VendorID"""

ORDER_LINE_CHECKS = """
WITH kept AS (
    SELECT DISTINCT lineitem.*, o_orderdate, l_extendedprice < 0 AS is_negative
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE NOT isnan(l_quantity) AND NOT isnan(l_extendedprice) AND l_shipdate IS NOT NULL
        AND o_orderdate IS NOT NULL),
measured AS (
    SELECT [count(*) FILTER (WHERE NOT is_negative),
        count(*) FILTER (WHERE NOT is_negative AND l_quantity < 0),
        count(*) FILTER (WHERE NOT is_negative AND l_shipdate < o_orderdate),
        count(*) FILTER (WHERE is_negative AND l_quantity < 0),
        count(*) FILTER (WHERE is_negative AND l_shipdate < o_orderdate),
        count(*) FILTER (WHERE is_negative) / nullif(count(*), 0)] AS numbers
    FROM kept)
SELECT check_order, check_name, numbers[check_order]::DOUBLE AS observed,
    CASE check_order WHEN 1 THEN observed > 0 WHEN 6 THEN coalesce(observed <= 0.05, false)
        ELSE observed = 0 END AS passed
FROM measured, (VALUES (1, 'non_empty'), (2, 'valid_quantity'), (3, 'valid_time'),
    (4, 'negative_quantity'), (5, 'negative_time'), (6, 'negative_rate')) t(check_order, check_name)
"""

OUT_OF_MONTH_ROWS = f"""
WITH dated AS (
    SELECT *, {PICKUP_MONTH} AS pickup_month, count(*) OVER (PARTITION BY source_month) AS file_rows
    FROM trips)
SELECT source_month, pickup_month,
    CASE WHEN pickup_month IS NULL THEN 'undated' WHEN pickup_month < source_month THEN 'late'
        ELSE 'early' END AS kind,
    count(*) AS row_count, count(*) / any_value(file_rows) AS share,
    count(*) FILTER (WHERE trim(store_and_fwd_flag, ' ') IN ('Y', 'y')) AS forwarded_rows
FROM dated WHERE pickup_month IS DISTINCT FROM source_month GROUP BY source_month, pickup_month"""

RESTATEMENTS = f"""
WITH kept AS (
    SELECT {RECORD_COLUMNS}, min(source_month) AS source_month FROM trips
    WHERE {IS_COMPLETE} AND fare_amount >= 0 GROUP BY ALL),
added AS (
    SELECT {PICKUP_MONTH} AS pickup_month, source_month, count(*) AS trips_added,
        sum(fare_amount) AS fare_added
    FROM kept GROUP BY ALL)
SELECT own.*,
    (sum(other.trips_added) FILTER (WHERE other.source_month <= own.source_month))::BIGINT
        AS trips_so_far,
    trips_so_far / sum(other.trips_added) AS share_of_final
FROM added own JOIN added other USING (pickup_month)
GROUP BY own.pickup_month, own.source_month, own.trips_added, own.fare_added"""

PICKUP_GAPS = """
WITH months AS (
    SELECT DISTINCT source_month, try_cast(source_month || '-01' AS TIMESTAMP) AS begins FROM trips
    WHERE regexp_full_match(source_month, '[0-9]{4}-(0[1-9]|1[0-2])')),
hours AS (
    SELECT source_month, unnest(range(begins, begins + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour
    FROM months),
silent AS (
    SELECT * FROM hours
    EXCEPT
    SELECT source_month, date_trunc('hour', tpep_pickup_datetime) FROM trips),
runs AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY source_month ORDER BY hour)) AS run
    FROM silent)
SELECT source_month, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end,
    count(*)::INT AS hours
FROM runs GROUP BY source_month, run"""

MONTHLY_DRIFT = f"""
WITH binned AS (
    SELECT source_month, feature, bin
    FROM trips, LATERAL (VALUES
        ('fare', if(NOT isnan(fare_amount), least(greatest(floor(fare_amount / 5), -1), 20), NULL)),
        ('distance',
            if(NOT isnan(trip_distance), least(greatest(floor(trip_distance), -1), 20), NULL)),
        ('hour', {PICKUP_HOUR}), ('pickup_zone', PULocationID), ('payment_type', payment_type)
    ) t(feature, bin)),
pairs AS (
    SELECT source_month, count(*) AS now_rows,
        lag(source_month) OVER (ORDER BY source_month) AS previous_month,
        lag(count(*)) OVER (ORDER BY source_month) AS past_rows
    FROM trips GROUP BY source_month QUALIFY previous_month IS NOT NULL),
changes AS (
    SELECT pairs.source_month, feature, previous_month,
        count(*) FILTER (WHERE binned.source_month = pairs.source_month) / now_rows
            - count(*) FILTER (WHERE binned.source_month = previous_month) / past_rows AS change
    FROM pairs JOIN binned ON binned.source_month IN (pairs.source_month, previous_month)
    GROUP BY pairs.source_month, feature, previous_month, bin, now_rows, past_rows)
SELECT source_month, feature, previous_month, sum(abs(change)) / 2 AS drift
FROM changes GROUP BY ALL"""

RELOAD_PREVIEW = f"""
WITH {CURRENT_VERSION_CTES},
old AS (SELECT * FROM trips WHERE source_month IN (SELECT source_month FROM newest)),
fresh AS (SELECT * EXCLUDE (fetched_at) FROM newest),
tagged AS (
    SELECT 'before' AS side, * FROM old
    UNION ALL SELECT 'after', * FROM fresh
    UNION ALL SELECT 'added', * FROM (SELECT * FROM fresh EXCEPT ALL SELECT * FROM old)
    UNION ALL SELECT 'removed', * FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM fresh))
SELECT source_month, {PICKUP_DATE} AS pickup_date,
    count(*) FILTER (WHERE side = 'before') AS rows_before,
    count(*) FILTER (WHERE side = 'after') AS rows_after,
    count(*) FILTER (WHERE side = 'added') AS rows_added,
    count(*) FILTER (WHERE side = 'removed') AS rows_removed
FROM tagged GROUP BY ALL"""

CROSS_MONTH_DUPLICATES = f"""
WITH copies AS (
    SELECT *, min(source_month) OVER (PARTITION BY {RECORD_COLUMNS}) AS first_month,
        row_number() OVER (PARTITION BY {RECORD_COLUMNS}, source_month) = 1 AS is_first_copy
    FROM trips)
SELECT first_month, source_month AS later_month,
    count(*) FILTER (WHERE is_first_copy) AS record_count, count(*) AS row_count,
    {total("if(is_first_copy, fare_amount, NULL)")} AS fare_total
FROM copies WHERE source_month > first_month GROUP BY ALL"""

REFUND_PAIRS = f"""
WITH {CLEANED_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {TRIP_KEY}, fare_amount) AS nth
    FROM complete WHERE fare_amount <> 0),
paired AS (
    SELECT *, count(*) OVER (PARTITION BY {TRIP_KEY}, abs(fare_amount), nth) = 2 AS has_partner
    FROM numbered)
SELECT {PICKUP_DATE} AS pickup_date, count(*) FILTER (WHERE fare_amount > 0) AS charges,
    count(*) FILTER (WHERE fare_amount < 0) AS refunds,
    count(*) FILTER (WHERE fare_amount < 0 AND has_partner) AS pairs,
    refunds - pairs AS unpaired_refunds,
    coalesce(-sum(fare_amount) FILTER (WHERE fare_amount < 0 AND has_partner), 0) AS paired_fare,
    coalesce(-sum(fare_amount) FILTER (WHERE fare_amount < 0 AND NOT has_partner), 0)
        AS unpaired_fare
FROM paired GROUP BY 1"""

TOTALS_AUDIT = f"""
WITH gaps AS (
    SELECT source_month, VendorID,
        CASE WHEN isfinite(fare_amount) AND isfinite(total_amount) THEN total_amount
            - ({" + ".join(f"if(isfinite({name}), {name}, 0)" for name in _CHARGES)}) END AS gap
    FROM trips)
SELECT source_month, VendorID, count(*) AS row_count, count(gap) AS checked_rows,
    count(*) FILTER (WHERE gap > 0.005) AS over_rows,
    count(*) FILTER (WHERE gap < -0.005) AS under_rows,
    coalesce(sum(abs(gap)) FILTER (WHERE abs(gap) > 0.005), 0) AS gap_total
FROM gaps GROUP BY ALL"""

FARE_OUTLIERS = f"""
WITH {CLEANED_CTES},
medians AS (
    SELECT PULocationID, DOLocationID, count(*) AS route_trips,
        list_sort(list(fare_amount))[(count(*) + 1) // 2] AS route_median
    FROM valid GROUP BY PULocationID, DOLocationID)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
    fare_amount, route_trips, route_median,
    if(fare_amount > route_median, 'high', 'low') AS direction
FROM valid JOIN medians USING (PULocationID, DOLocationID)
WHERE fare_amount > 4 * route_median OR fare_amount < route_median / 4"""
