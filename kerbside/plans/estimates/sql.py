"""DuckDB reference queries for the samples and estimates that have a single correct result."""

WHOLE_TRIP_SAMPLE = """
SELECT * FROM trips
WHERE ('0x' || left(md5(concat(
    '42:', strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ':', PULocationID)), 8))::BIGINT
    < 42949673"""

HEAVY_ROUTES = """
SELECT PULocationID, DOLocationID, count(*) AS est_rows,
    sum(count(*)) OVER ()::BIGINT AS total_rows
FROM trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID QUALIFY 500 * est_rows >= total_rows"""
