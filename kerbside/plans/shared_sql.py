"""DuckDB SQL fragments shared by the reference queries in each package.

The queries read views named after the tables. They favour simplicity over scalability, so that they
verify the Spark plans independently instead of mirroring their implementation.
"""

RECORD_COLUMNS = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
    tip_amount, tolls_amount, congestion_surcharge, airport_fee, total_amount"""

TRIP_KEY = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID"
)

HAS_NULL = """(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
    OR passenger_count IS NULL OR trip_distance IS NULL OR PULocationID IS NULL
    OR DOLocationID IS NULL OR fare_amount IS NULL)"""

# Avoid isnan: DuckDB 2.0 can wrongly fold it to false alongside a range filter on a Parquet column.
HAS_NAN = "list_contains([passenger_count, trip_distance, fare_amount], 'nan'::DOUBLE)"

IS_COMPLETE = f"(NOT {HAS_NULL} AND NOT {HAS_NAN})"
IS_REVERSED = "tpep_dropoff_datetime < tpep_pickup_datetime"
PASSES_RULES = f"({IS_COMPLETE} AND fare_amount >= 0 AND trip_distance >= 0 AND NOT ({IS_REVERSED}))"

HAS_KEY = """(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)"""

INT_CODES = """REPLACE (passenger_count::INT AS passenger_count, RatecodeID::INT AS RatecodeID,
    payment_type::INT AS payment_type)"""

PICKUP_DATE = "tpep_pickup_datetime::DATE"
PICKUP_HOUR = "hour(tpep_pickup_datetime)::INT"
PICKUP_MONTH = "strftime(tpep_pickup_datetime, '%Y-%m')"
DURATION = "floor((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6)::BIGINT"


def total(expr: str) -> str:
    """Build a sum expression that ignores null and NaN and defaults to 0."""
    return f"coalesce(sum({expr}) FILTER (WHERE NOT isnan({expr})), 0)"


def cleaned(table: str = "trips") -> str:
    """Build the ``complete`` and ``valid`` CTEs over a table of raw trips."""
    return f"""
    complete AS (SELECT DISTINCT {RECORD_COLUMNS} FROM {table} WHERE {IS_COMPLETE}),
    valid AS (SELECT * FROM complete WHERE fare_amount >= 0)"""


def build_populations_query(table: str = "trips") -> str:
    """Build a query for the rows of the three stored populations, tagged by ``population``."""
    return f"""
    SELECT 'null_dropped' AS population, {RECORD_COLUMNS} FROM {table} WHERE {HAS_NULL}
    UNION ALL
    SELECT DISTINCT if(fare_amount < 0, 'negative_fares', 'trips_valid'), {RECORD_COLUMNS}
    FROM {table} WHERE {IS_COMPLETE}"""


CLEANED_CTES = cleaned()

# Adds ``labelled``: valid trips left-joined to their pickup zone.
LABELLED_CTES = f"""{CLEANED_CTES},
    labelled AS (SELECT * FROM valid LEFT JOIN zones ON PULocationID = LocationID)"""

# ``newest`` is each reloaded month's latest download; ``now`` is every month's current version.
CURRENT_VERSION_CTES = """
    newest AS (
        SELECT * FROM trip_reloads
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY source_month)),
    now AS (
        SELECT * FROM newest
        UNION ALL BY NAME
        SELECT * FROM trips WHERE source_month NOT IN (SELECT source_month FROM trip_reloads))"""

ZONE_KEY = """CASE WHEN regexp_full_match(trim(LocationID, ' '), '[0-9]{1,9}')
    THEN trim(LocationID, ' ')::INT END"""
