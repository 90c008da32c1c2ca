"""DuckDB reference SQL that produces the expected results of the ingest queries."""

from kerbside.plans.shared_sql import (
    CLEANED_CTES,
    CURRENT_VERSION_CTES,
    HAS_KEY,
    HAS_NAN,
    HAS_NULL,
    INT_CODES,
    IS_COMPLETE,
    IS_REVERSED,
    PICKUP_HOUR,
    RECORD_COLUMNS,
    TRIP_KEY,
    ZONE_KEY,
    cleaned,
    build_populations_query,
    total,
)


def _gate_metrics_cte(inputs_sql: str, names_sql: str) -> str:
    """Build CTEs ending in ``measured``, the quality gate metrics per name in ``names_sql``."""
    return f"""
    inputs AS ({inputs_sql}),
    kept AS (SELECT DISTINCT name, {RECORD_COLUMNS} FROM inputs WHERE {IS_COMPLETE}),
    received AS (
        SELECT name, count(*) AS input_rows, count(*) FILTER (WHERE {HAS_NULL}) AS null_dropped
        FROM inputs GROUP BY name),
    counted AS (
        SELECT name,
            count(*) FILTER (WHERE fare_amount >= 0) AS trips_valid,
            count(*) FILTER (WHERE fare_amount < 0) AS negative_fares,
            count(*) FILTER (WHERE fare_amount >= 0 AND trip_distance < 0) AS valid_distance,
            count(*) FILTER (WHERE fare_amount >= 0 AND {IS_REVERSED}) AS valid_time,
            count(*) FILTER (WHERE fare_amount < 0 AND trip_distance < 0) AS negative_distance,
            count(*) FILTER (WHERE fare_amount < 0 AND {IS_REVERSED}) AS negative_time
        FROM ({names_sql}) LEFT JOIN kept USING (name) GROUP BY name),
    measured AS (
        SELECT counted.*, coalesce(input_rows, 0) AS input_rows,
            coalesce(null_dropped, 0) AS null_dropped,
            negative_fares / nullif(negative_fares + trips_valid, 0) AS negative_rate,
            CASE WHEN trips_valid = 0 THEN 'non_empty'
                WHEN valid_distance > 0 THEN 'valid_distance'
                WHEN valid_time > 0 THEN 'valid_time'
                WHEN negative_distance > 0 THEN 'negative_distance'
                WHEN negative_time > 0 THEN 'negative_time'
                WHEN negative_fares * 20 > negative_fares + trips_valid THEN 'negative_rate'
            END AS first_failure
        FROM counted LEFT JOIN received USING (name))"""


_TIER_METRICS = _gate_metrics_cte(
    "SELECT 'input_main' AS name, * FROM trips UNION ALL SELECT 'sample', * FROM trips_small",
    "SELECT unnest(['input_main', 'sample']) AS name",
)

_MONTH_METRICS = _gate_metrics_cte(
    "SELECT source_month AS name, * FROM trips",
    "SELECT DISTINCT source_month AS name FROM trips",
)

_POPULATION_NAMES = (
    "SELECT unnest(['trips_valid', 'null_dropped', 'negative_fares']) AS population"
)


def _truncate_code(column: str, data_type: str) -> str:
    return f"try_cast(trunc({column}) AS {data_type}) AS {column}"


VALID_TRIPS = f"WITH {CLEANED_CTES} SELECT * {INT_CODES} FROM valid"

NEGATIVE_FARES = (
    f"WITH {CLEANED_CTES} SELECT * {INT_CODES} FROM complete WHERE fare_amount < 0"
)

ROWS_WITH_NULLS = f"SELECT {RECORD_COLUMNS} FROM trips WHERE {HAS_NULL}"

MONTHLY_RECONCILIATION = f"""
WITH outcomes AS (
    SELECT source_month,
        CASE WHEN {HAS_NULL} THEN 'null' WHEN {HAS_NAN} THEN 'nan'
            WHEN row_number() OVER (PARTITION BY {RECORD_COLUMNS} ORDER BY source_month) > 1 THEN 'repeat'
            WHEN fare_amount < 0 THEN 'negative' ELSE 'valid' END AS outcome
    FROM trips)
SELECT source_month, count(*) AS input_rows,
    count(*) FILTER (WHERE outcome = 'null') AS null_dropped,
    count(*) FILTER (WHERE outcome = 'nan') AS nan_dropped,
    count(*) FILTER (WHERE outcome = 'repeat') AS duplicates_removed,
    count(*) FILTER (WHERE outcome = 'negative') AS negative_fares,
    count(*) FILTER (WHERE outcome = 'valid') AS trips_valid,
    negative_fares / nullif(negative_fares + trips_valid, 0) AS negative_fare_rate
FROM outcomes GROUP BY source_month"""

CLEANED_LEGACY_TRIPS = f"""
WITH kept AS (SELECT DISTINCT * EXCLUDE (source_month) FROM trips_legacy WHERE {IS_COMPLETE})
SELECT
    CASE WHEN len(list_filter(
            [passenger_count, RatecodeID, payment_type],
            lambda code: code IS NOT NULL AND try_cast(trunc(code) AS INT) IS NULL)) > 0
        THEN 'cast_failed' WHEN fare_amount < 0 THEN 'negative_fares' ELSE 'trips_valid'
    END AS population,
    * REPLACE ({_truncate_code("passenger_count", "INT")}, {_truncate_code("RatecodeID", "INT")},
        {_truncate_code("payment_type", "INT")})
FROM kept"""

GATE_CHECKS = f"""
WITH {_TIER_METRICS}
SELECT name AS source, check_order, check_name,
    if(check_order <= 3, 'trips_valid', 'negative_fares') AS population,
    [trips_valid, valid_distance, valid_time, negative_distance, negative_time, negative_rate]
        [check_order]::DOUBLE AS observed,
    if(check_order = 6, 0.05, 0)::DOUBLE AS threshold,
    coalesce(if(check_order = 1, observed > threshold, observed <= threshold), false) AS passed
FROM measured, (VALUES (1, 'non_empty'), (2, 'valid_distance'), (3, 'valid_time'),
    (4, 'negative_distance'), (5, 'negative_time'), (6, 'negative_rate')) t(check_order, check_name)
"""

RUN_OUTCOMES = f"""
WITH {_TIER_METRICS}
SELECT name AS source, input_rows, trips_valid, null_dropped, negative_fares, first_failure,
    if(first_failure IS NULL, trips_valid + null_dropped + negative_fares, 0) AS rows_written
FROM measured"""

BACKFILL_VERDICTS = f"""
WITH {_MONTH_METRICS}
SELECT name AS source_month, input_rows, trips_valid, null_dropped, negative_fares, first_failure,
    if(first_failure IS NULL, trips_valid, 0) AS published_rows
FROM measured"""

GATED_REPORTS = f"""
WITH {_TIER_METRICS}, {cleaned("trips_small")},
reports AS (
    SELECT 'zones' AS report,
        row_number() OVER (
            ORDER BY count(*) DESC, Zone NULLS FIRST, Borough NULLS FIRST)::INT AS position,
        Zone, Borough, NULL::INT AS code, count(*) AS trip_count, NULL::DOUBLE AS average
    FROM valid LEFT JOIN zones ON PULocationID = LocationID
    GROUP BY Zone, Borough QUALIFY position <= 10
    UNION ALL
    SELECT 'hours', row_number() OVER (ORDER BY {PICKUP_HOUR})::INT, NULL, NULL, {PICKUP_HOUR},
        count(*), avg(fare_amount)
    FROM valid GROUP BY {PICKUP_HOUR}
    UNION ALL
    SELECT 'tips', row_number() OVER (ORDER BY payment_type NULLS FIRST)::INT AS position, NULL,
        NULL, payment_type::INT, count(*), avg(tip_amount)
    FROM valid GROUP BY payment_type QUALIFY position <= 20)
SELECT * FROM reports
WHERE (SELECT first_failure IS NULL FROM measured WHERE name = 'sample')"""

EXCLUSION_FINDINGS = f"""
WITH judged AS (
    SELECT *,
        CASE WHEN {HAS_NULL} THEN 'null_dropped' WHEN {HAS_NAN} THEN 'nan_dropped'
            WHEN row_number() OVER (PARTITION BY {RECORD_COLUMNS}) > 1 THEN 'duplicate'
            WHEN trip_distance < 0 OR {IS_REVERSED} THEN 'rule_violation'
            WHEN fare_amount < 0 THEN 'negative_fares' ELSE 'trips_valid' END AS outcome
    FROM trips)
SELECT outcome, count(source_month) AS row_count,
    count(source_month) / (SELECT nullif(count(*), 0) FROM trips) AS share,
    count(*) FILTER (WHERE trip_distance < 0) AS negative_distances,
    count(*) FILTER (WHERE {IS_REVERSED}) AS bad_trip_times
FROM (SELECT unnest(['null_dropped', 'nan_dropped', 'duplicate', 'rule_violation',
    'negative_fares', 'trips_valid']) AS outcome) LEFT JOIN judged USING (outcome)
GROUP BY outcome"""

RESTARTED_RUN = f"""
SELECT name.population, count(stored.population) AS row_count,
    {total("fare_amount")} AS fare_total, {total("trip_distance")} AS distance_total,
    false AS complete_after_stop, true AS complete_after_restart
FROM ({_POPULATION_NAMES}) name
LEFT JOIN ({build_populations_query()}) stored ON name.population = stored.population
GROUP BY name.population"""

RUN_HISTORY = f"""
WITH {_TIER_METRICS}
SELECT source, run_id, population,
    CASE population WHEN 'trips_valid' THEN trips_valid WHEN 'null_dropped' THEN null_dropped
        ELSE negative_fares END AS row_count,
    is_latest
FROM (VALUES ('sample', '20260601_080000', false), ('input_main', '20260601_080000', true),
    ('sample', '20260601_090000', true)) runs(source, run_id, is_latest)
JOIN measured ON name = source, ({_POPULATION_NAMES})"""

LANDED_MONTHS = f"""
WITH {CURRENT_VERSION_CTES}
SELECT source_month, fetched_at, count(*) AS row_count, {total("fare_amount")} AS fare_total,
    coalesce(
        (SELECT count(*) FROM zone_reloads GROUP BY fetched_at ORDER BY fetched_at DESC LIMIT 1),
        (SELECT count(*) FROM zones)) AS lookup_rows
FROM now GROUP BY source_month, fetched_at"""

CONFORMED_MONTHS = f"""
WITH landed AS (
    SELECT source_month, passenger_count, RatecodeID, payment_type, congestion_surcharge,
        airport_fee
    FROM trips
    UNION ALL
    SELECT source_month, {_truncate_code("passenger_count", "BIGINT")}, {_truncate_code("RatecodeID", "BIGINT")},
        {_truncate_code("payment_type", "BIGINT")}, NULL, Airport_fee
    FROM trips_legacy)
SELECT source_month, count(*) AS row_count, coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    count(*) - count(passenger_count) AS null_passengers,
    count(*) - count(RatecodeID) AS null_ratecodes,
    count(*) - count(payment_type) AS null_payment_types,
    count(*) - count(congestion_surcharge) AS null_surcharges,
    {total("airport_fee")} AS airport_fee_total
FROM landed GROUP BY source_month"""

INPUT_SCHEMAS = """
WITH header AS (
    SELECT string_split(rtrim(line, chr(13)), ',') AS names FROM zone_csv ORDER BY line_no LIMIT 1)
SELECT 'trips' AS dataset, row_number() OVER ()::INT AS position, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS data_type,
    true AS nullable
FROM (DESCRIBE trips)
UNION ALL
SELECT 'zones', generate_subscripts(names, 1)::INT, trim(unnest(names), '"'), 'string', true
FROM header"""

PARSED_ZONE_LINES = f"""
WITH lines AS (
    SELECT regexp_replace(line, chr(13) || '$', '') AS line FROM zone_csv
    WHERE line_no > (SELECT min(line_no) FROM zone_csv)),
split AS (
    SELECT list_transform(
        regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
        lambda field: nullif(trim(field, '"'), '')) AS fields
    FROM lines WHERE trim(line) <> ''),
named AS (
    SELECT fields[1] AS LocationID, fields[2] AS Borough, fields[3] AS Zone,
        fields[4] AS service_zone
    FROM split)
SELECT *, {ZONE_KEY} AS location_key FROM named"""


def _median(name: str) -> str:
    return f"list({name} ORDER BY {name})[(count(*) + 1) // 2] AS {name}"


def _is_missing(name: str) -> str:
    return f"(gappy.{name} IS NULL OR isnan(gappy.{name}::DOUBLE))"


_MEASURES = ("passenger_count", "trip_distance", "fare_amount")
_IMPUTED_VALUES = ", ".join(
    f"if({_is_missing(name)}, peers.{name}, gappy.{name}) AS {name}"
    for name in _MEASURES
)
_MISSING_COLUMNS = ", ".join(
    f"if({_is_missing(name)}, '{name}', NULL)" for name in _MEASURES
)

RECOVERED_TRIPS = f"""
WITH {cleaned()},
    gappy AS (
        SELECT *, row_number() OVER () AS number
        FROM (SELECT DISTINCT {RECORD_COLUMNS} FROM trips WHERE {HAS_KEY} AND NOT {IS_COMPLETE}) own
        WHERE NOT coalesce(fare_amount < 0 OR total_amount < 0, false) AND NOT EXISTS (
            FROM valid WHERE valid.VendorID IS NOT DISTINCT FROM own.VendorID
                AND valid.tpep_pickup_datetime = own.tpep_pickup_datetime
                AND valid.tpep_dropoff_datetime = own.tpep_dropoff_datetime
                AND valid.PULocationID = own.PULocationID
                AND valid.DOLocationID = own.DOLocationID)),
    peers AS (
        SELECT PULocationID AS origin, DOLocationID AS destination,
            grouping(PULocationID) + grouping(DOLocationID) AS width, count(*) AS peer_count,
            {", ".join(map(_median, _MEASURES))}
        FROM valid GROUP BY ROLLUP (PULocationID, DOLocationID) HAVING count(*) > 0)
SELECT {TRIP_KEY}, {_IMPUTED_VALUES},
    list_filter([{_MISSING_COLUMNS}], lambda name: name IS NOT NULL) AS filled_columns,
    ['route', 'zone', 'all'][width + 1] AS basis, peer_count
FROM gappy JOIN peers
    ON (width = 2 OR origin = PULocationID) AND (width > 0 OR destination = DOLocationID)
QUALIFY width = min(width) OVER (PARTITION BY number)"""
