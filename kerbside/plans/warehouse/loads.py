"""Incremental star schema loads: each download is validated and loaded as it arrives."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from kerbside.downloads import Download, fetched_at_literal, list_downloads
from kerbside.functions.numbers import total, sum_as_long
from kerbside.functions.predicates import any_of
from kerbside.operators.cleaning import deduplicate_records
from kerbside.operators.key_filter import KeyBloomFilter
from kerbside.operators.rules import get_violating_rows, get_passing_rows
from kerbside.plans.warehouse import star
from kerbside.sources.files import safe_join_path
from kerbside.sources.frames import collect_distinct_values, create_empty_df, union_all
from kerbside.sources.scratch import CheckpointWorkspace
from kerbside.sources.tables import Table
from kerbside.trips import (
    DROPOFF,
    FARE,
    FETCHED_AT,
    PICKUP,
    SOURCE_MONTH,
    TRIP_QUALITY_GATE,
    TRIP_RULES,
    row_rules,
    trip_schema,
)

LOAD = "load"
# Lineage columns: the source months that contain a fact, the load that inserted it, and the load
# that soft-deleted it once no source month contained it.
LISTED_IN = "listed_in"
ADDED_BY = "added_by"
REMOVED_BY = "removed_by"
_MONTH = "pickup_month"
_KEY = (PICKUP, DROPOFF, "pickup_zone_key", "dropoff_zone_key")


class Warehouse:
    """Fact, dimension, rejected-row and load log tables under one root directory.

    A record found in several monthly files is stored as one fact and stays active until no file
    contains it. A load lists, reads and rewrites only the affected pickup month partitions. A small
    totals table identifies them and supplies the log's metrics for all other months. Every step is
    idempotent and the facts record their lineage, so a rerun completes any interrupted load.
    """

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame) -> None:
        self._spark, self._zones = spark, zones
        empty_facts = star.build_fact_table(
            deduplicate_records(create_empty_df(spark, trip_schema()), TRIP_RULES)
        )
        empty_keys = star.get_referenced_keys(empty_facts)
        self._columns = empty_facts.columns
        lineage_columns = {
            LISTED_IN: array(lit("")),
            ADDED_BY: lit(""),
            REMOVED_BY: lit(""),
        }
        schema = empty_facts.withColumns(lineage_columns).schema
        self._facts = Table(
            spark, safe_join_path(root, star.FACT), [_MONTH], arranges=False
        ).declare(schema)
        self._dates = Table(spark, safe_join_path(root, star.DIM_DATE))
        self._places = Table(spark, safe_join_path(root, star.DIM_ZONE))
        self._rejected = Table(spark, safe_join_path(root, "rejected"), [LOAD])
        self._log = Table(spark, safe_join_path(root, "log"))
        self._totals = Table(spark, safe_join_path(root, "month_totals"))
        for table in (self._dates, self._places, self._log, self._totals):
            table.recover()
        if not self._totals.exists():
            self._totals.replace(_compute_month_totals(self._facts.read()))
        self._dates.declare(star.build_date_dimension(empty_keys).schema)
        self._places.declare(star.build_zone_dimension(empty_keys, zones).schema)
        self._log.declare(self._outcome(Download(""), False).schema)

    def facts(self) -> DataFrame:
        return self._facts.read().filter(isnull(REMOVED_BY)).select(*self._columns)

    def dimensions(self) -> dict[str, DataFrame]:
        return {star.DIM_DATE: self._dates.read(), star.DIM_ZONE: self._places.read()}

    def rejected(self) -> DataFrame:
        """Return the raw rows that were not loaded, with their ``failed_rules``."""
        return self._rejected.read().drop(LOAD)

    def log(self) -> DataFrame:
        """Return each download's ``loaded`` status, change counts and post-load totals."""
        return self._log.read()

    def load(self, downloads: DataFrame) -> None:
        """Load each download in these raw rows that is not yet logged, oldest first.

        A download with no structurally valid rows, or with too many negative fares, is rejected.
        Its source month then keeps the last good version.
        """
        logged = set(list_downloads(self.log()))
        for download in list_downloads(
            _exclude_logged_initial_files(downloads, logged)
        ):
            if download not in logged:
                is_loaded = self._check_and_load(
                    downloads.filter(download.holds_row()), download
                )
                self._log.update(self._outcome(download, is_loaded).unionByName)

    def _check_and_load(self, raw_trips: DataFrame, download: Download) -> bool:
        rules = row_rules(raw_trips)
        structural_rules = {
            name: rule for name, rule in rules.items() if name != "negative_fare"
        }
        with CheckpointWorkspace(self._spark) as workspace:
            cleaned, observation = (
                deduplicate_records(
                    get_passing_rows(raw_trips, structural_rules), TRIP_RULES
                ),
                Observation(),
            )
            negative_rate = try_divide(count_if(rules["negative_fare"]), count("*"))
            cleaned = workspace.store(
                cleaned.observe(observation, negative_rate.alias("rate"))
            )
            rate = observation.get["rate"]
            is_loaded = rate is not None and rate <= TRIP_QUALITY_GATE.max_negative_rate
            rejected = get_violating_rows(
                raw_trips, rules | {"download_refused": lit(not is_loaded)}
            )
            self._rejected.overwrite_partitions(
                rejected.withColumn(LOAD, lit(_load_dir_name(download)))
            )
            if is_loaded:
                facts = star.build_fact_table(cleaned.filter(~rules["negative_fare"]))
                referenced_keys = workspace.store(
                    star.get_referenced_keys(facts, _MONTH)
                )
                self._extend_dimensions(referenced_keys)
                star.check_referential_integrity(referenced_keys, self.dimensions())
                self._update_facts(facts, referenced_keys, download)
        return is_loaded

    def _extend_dimensions(self, referenced_keys: DataFrame) -> None:
        """Add missing dimension members before facts reference them. Members are never deleted."""
        date_keys, zone_keys = (
            referenced_keys.filter(col("dimension") == name)
            for name in self.dimensions()
        )
        self._dates.update(
            lambda existing: existing.union(
                star.build_date_dimension(date_keys)
            ).distinct()
        )
        self._places.update(
            lambda existing: star.build_zone_dimension(
                existing.select("key").union(zone_keys.select("key")).distinct(),
                self._zones,
            )
        )

    def _update_facts(
        self, incoming: DataFrame, referenced_keys: DataFrame, download: Download
    ) -> None:
        """Merge facts into the pickup months covered by the previous or new version of the file.

        The totals and ``referenced_keys`` give those months and their sizes without scanning trips.
        """
        totals = self._totals.read()
        previous_totals = totals.filter(array_contains(LISTED_IN, download.month))
        months = collect_distinct_values(
            previous_totals.select(_MONTH).union(referenced_keys.select(_MONTH)), _MONTH
        )
        smaller_sides = _get_smaller_sides(totals, referenced_keys)
        self._facts.update(
            lambda existing: _merge_facts(existing, incoming, smaller_sides, download),
            _load_dir_name(download),
            months,
        )
        updated_totals = _compute_month_totals(self._facts.read_partitions(months))
        self._totals.update(
            lambda existing: existing.filter(~col(_MONTH).isin(months)).unionByName(
                updated_totals
            ),
            _load_dir_name(download),
        )

    def _outcome(self, download: Download, is_loaded: bool) -> DataFrame:
        totals = self._totals.read()
        is_active = isnull(REMOVED_BY)
        inferred_zones = self._places.read().filter("is_inferred")
        active_inferred_zones = inferred_zones.join(
            totals.filter(is_active), "key", "left_semi"
        )
        return totals.agg(
            lit(download.month).alias(SOURCE_MONTH),
            fetched_at_literal(download.fetched_at).alias(FETCHED_AT),
            lit(is_loaded).alias("loaded"),
            sum_as_long("facts", col(ADDED_BY) == _load_dir_name(download)).alias(
                "facts_added"
            ),
            sum_as_long("facts", col(REMOVED_BY) == _load_dir_name(download)).alias(
                "facts_removed"
            ),
            sum_as_long("facts", is_active).alias("fact_count"),
            total(when(is_active, col("fares"))).alias("fare_total"),
        ).withColumn("inferred_zones", active_inferred_zones.agg(count("*")).scalar())


def _exclude_logged_initial_files(
    df: DataFrame, logged: Iterable[Download]
) -> DataFrame:
    """Prune logged initial files from the scan. Parquet can't prune reloads by ``fetched_at``."""
    months = sorted(
        download.month for download in logged if download.fetched_at is None
    )
    is_logged = any_of(col(SOURCE_MONTH).eqNullSafe(month) for month in months)
    return df.filter(isnotnull(FETCHED_AT) | ~is_logged)


def _merge_facts(
    existing: DataFrame,
    incoming: DataFrame,
    smaller_sides: list[Row],
    download: Download,
) -> DataFrame:
    """Merge incoming facts into the existing ones and update their lineage columns.

    Only facts that may be on both sides are joined. The rest are copied without a shuffle.
    """
    record = struct(*incoming.columns).alias("record")
    active = existing.filter(isnull(REMOVED_BY))
    overlap_filter = _build_overlap_filter(active, incoming, smaller_sides)

    def project_existing(df: DataFrame) -> DataFrame:
        return df.select(PICKUP, record, LISTED_IN, ADDED_BY)

    def project_incoming(df: DataFrame) -> DataFrame:
        return df.select(PICKUP, record, array(lit(download.month)).alias("now"))

    # Pickup time is the leading join key; see ``TRIP_KEY_BY_TIME`` for the reason.
    joined = project_existing(overlap_filter.passing(active, *_KEY)).join(
        project_incoming(overlap_filter.passing(incoming, *_KEY)),
        [PICKUP, "record"],
        "full",
    )
    # The Bloom filter is built from each month's smaller side, so only the larger side can fail it.
    existing_is_smaller = _is_smaller_side("stored", smaller_sides)
    existing_only = project_existing(
        overlap_filter.failing(active.filter(~existing_is_smaller), *_KEY)
    )
    incoming_only = project_incoming(
        overlap_filter.failing(incoming.filter(existing_is_smaller), *_KEY)
    )
    merged = union_all([joined, existing_only, incoming_only])
    other_months = coalesce(array_remove(LISTED_IN, download.month), array())
    listed_in = concat(other_months, coalesce("now", array()))
    return merged.select(
        "record.*",
        listed_in.alias(LISTED_IN),
        coalesce(ADDED_BY, lit(_load_dir_name(download))).alias(ADDED_BY),
        when(size(listed_in) == 0, _load_dir_name(download)).alias(REMOVED_BY),
    )


def _build_overlap_filter(
    active: DataFrame, incoming: DataFrame, smaller_sides: list[Row]
) -> KeyBloomFilter:
    """Build a Bloom filter on each pickup month's smaller side, usually a few late or early rows."""
    keys = union_all(
        df.filter(_is_smaller_side(side, smaller_sides)).select(*_KEY)
        for side, df in (("offered", incoming), ("stored", active))
    )
    return KeyBloomFilter(keys, *_KEY, count=sum(row.facts for row in smaller_sides))


def _get_smaller_sides(totals: DataFrame, referenced_keys: DataFrame) -> list[Row]:
    """Return the smaller ``side`` and its ``facts`` count for each pickup month of a download."""
    existing_count = sum_as_long("facts", isnull(REMOVED_BY))
    incoming_count = sum_as_long("pickups")
    return (
        union_all([totals, referenced_keys])
        .groupBy(_MONTH)
        .agg(
            when(existing_count > incoming_count, "offered")
            .otherwise("stored")
            .alias("side"),
            least(existing_count, incoming_count).alias("facts"),
            incoming_count.alias("offered"),
        )
        .filter("offered > 0")
        .collect()
    )


def _is_smaller_side(side: str, smaller_sides: list[Row]) -> Column:
    return col(_MONTH).isin([row[_MONTH] for row in smaller_sides if row.side == side])


def _compute_month_totals(facts: DataFrame) -> DataFrame:
    """Aggregate fact counts and fares by pickup month, lineage and zone ``key``.

    Every referenced zone gets a row, but a fact is counted only under its pickup zone.
    """
    is_pickup_zone = col("end") == 0
    zone_keys = posexplode(array("pickup_zone_key", "dropoff_zone_key")).alias(
        "end", "key"
    )
    return (
        facts.select("*", zone_keys)
        .groupBy(_MONTH, LISTED_IN, ADDED_BY, REMOVED_BY, "key")
        .agg(
            count_if(is_pickup_zone).alias("facts"),
            total(when(is_pickup_zone, col(FARE))).alias("fares"),
        )
    )


def _load_dir_name(download: Download) -> str:
    """Return a directory name for the load that is path-safe for any month string."""
    digest = hashlib.sha256(
        f"{download.month} {download.fetched_at}".encode()
    ).hexdigest()
    return f"load-{digest[:24]}"
