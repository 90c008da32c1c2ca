"""DuckDB reference SQL for the network analyses that can be expressed in SQL."""

from kerbside.plans.shared_sql import CLEANED_CTES, DURATION

_GRAPH = f"""{CLEANED_CTES},
nodes AS (SELECT PULocationID AS node FROM valid UNION SELECT DOLocationID FROM valid),
edges AS MATERIALIZED (
    SELECT PULocationID AS src, DOLocationID AS dst, count(*) AS weight,
        sum(count(*)) OVER (PARTITION BY PULocationID) AS leaving
    FROM valid WHERE PULocationID <> DOLocationID GROUP BY PULocationID, DOLocationID)"""

# Power iteration; after 200 iterations the error, on the order of 0.85**200, is negligible.
ZONE_PAGERANK = f"""
WITH RECURSIVE {_GRAPH},
size AS MATERIALIZED (SELECT count(*) AS n FROM nodes),
steps(step, node, score) AS (
    SELECT 0, node, 1 / n FROM nodes, size
    UNION ALL
    SELECT any_value(step) + 1, node,
        (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM steps ANTI JOIN edges ON node = src))
            / any_value(n) + 0.85 * sum(inflow)
    FROM (
        SELECT step, node, 0::DOUBLE AS inflow FROM steps
        UNION ALL
        SELECT step, dst, score * weight / leaving FROM steps JOIN edges ON node = src), size
    WHERE step < 200 GROUP BY node)
SELECT node AS location_id, score,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges WHERE src = node) AS out_trips,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges WHERE dst = node) AS in_trips
FROM steps WHERE step = 200"""

STRONGLY_CONNECTED_ZONES = f"""
WITH RECURSIVE {_GRAPH},
reach(origin, target) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT origin, dst FROM reach JOIN edges ON target = src WHERE 50 * weight >= leaving)
SELECT there.origin AS location_id, min(there.target) AS component_id, count(*) AS component_size
FROM reach there JOIN reach back ON there.origin = back.target AND there.target = back.origin
GROUP BY ALL"""

FASTEST_CONNECTIONS = f"""
WITH RECURSIVE {CLEANED_CTES},
edges AS MATERIALIZED (
    SELECT PULocationID AS src, DOLocationID AS dst,
        list_sort(list({DURATION}))[(count(*) + 1) // 2] AS cost
    FROM valid WHERE PULocationID <> DOLocationID AND {DURATION} > 0
    GROUP BY PULocationID, DOLocationID),
paths(origin_id, destination_id, seconds, legs) USING KEY (origin_id, destination_id) AS (
    SELECT src, dst, cost, 1 FROM edges
    UNION ALL
    SELECT longer.* FROM (
        SELECT origin_id, dst AS destination_id, min(seconds + cost) AS seconds, min(legs) + 1
        FROM paths JOIN edges ON destination_id = src WHERE origin_id <> dst
        GROUP BY origin_id, dst) longer
    LEFT JOIN recurring.paths known USING (origin_id, destination_id)
    WHERE known.seconds IS NULL OR longer.seconds < known.seconds)
SELECT paths.*, cost AS direct_seconds
FROM paths LEFT JOIN edges ON origin_id = src AND destination_id = dst"""
