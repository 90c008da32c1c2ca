"""CLI command handlers. Each handler's docstring is used as its command's help text."""

from __future__ import annotations

import datetime as dt
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from kerbside.catalog import available_queries, run_report
from kerbside.downloads import with_fetched_at
from kerbside.plans.ingest import cleaning_job, landing, recovery, sample_tier
from kerbside.plans.ingest.backfill import backfill as backfill_months
from kerbside.plans.ingest.backfill import get_backfill_status
from kerbside.plans.ingest.inspection import inspect_tier
from kerbside.plans.models import features as features_job
from kerbside.plans.quality import findings
from kerbside.plans.reports import itineraries as itineraries_job
from kerbside.plans.reports.headline import split_reports
from kerbside.plans.warehouse import compaction, zone_dimension
from kerbside.plans.warehouse import medallion as medallion_job
from kerbside.plans.warehouse import release as release_job
from kerbside.plans.warehouse import star as star_job
from kerbside.plans.warehouse.bronze import BronzeTrips
from kerbside.plans.warehouse.loads import Warehouse
from kerbside.plans.warehouse.silver import build_silver
from kerbside.sources.files import safe_join_path
from kerbside.sources.runs import Run, RunStore, new_run_id
from kerbside.sources.tables import Table
from kerbside.sources.text import read_csv
from kerbside.sources.tiers import MAIN, SAMPLE, InputTier
from kerbside.streaming.ingest import BronzeIngest, CleaningRouter
from kerbside.streaming.job import read_inbox_stream
from kerbside.streaming.refunds import RefundMatching
from kerbside.streaming.sessions import ZoneSessions
from kerbside.streaming.totals import RefundRateAlerts, RunningReports, ZoneHourCounts
from kerbside.trips import FETCHED_AT, SOURCE_MONTH, VALID, get_valid_trips
from kerbside.zones import ZONE_COLUMNS, cast_zone_key

OUTPUT_FOLDER = "output"
MAX_DISPLAY_ROWS = 100

RUN_JOBS = (
    cleaning_job.JOB,
    recovery.JOB,
    medallion_job.JOB,
    star_job.JOB,
    features_job.JOB,
    itineraries_job.JOB,
    release_job.JOB,
)
STREAM_JOBS = {
    "bronze": BronzeIngest,
    "clean": CleaningRouter,
    "reports": RunningReports,
    "zone-hours": ZoneHourCounts,
    "refund-alerts": RefundRateAlerts,
    "refunds": RefundMatching,
    "sessions": ZoneSessions,
}


def land(spark: SparkSession, args: Namespace) -> None:
    """Add or replace one month of the full tier from a downloaded file."""
    tier = InputTier.under(args.data_root, MAIN)
    landing.land_month(tier, spark.read.parquet(args.trips), args.month, _utc_now())
    if args.zones:
        landing.land_lookup(tier, read_csv(spark, args.zones, ZONE_COLUMNS))
    print(f"Landed {args.month} in {tier.trips_path}")


def sample(spark: SparkSession, args: Namespace) -> None:
    """Replace the sample tier with a random sample of one month of the full tier."""
    source, target = (InputTier.under(args.data_root, name) for name in (MAIN, SAMPLE))
    _, count = sample_tier.build_sample_tier(
        spark, source, target, args.month, args.rows, args.seed
    )
    print(f"{target.trips_path} now holds {count} trips")


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the schemas of a tier's trip files and zone lookup."""
    _show(inspect_tier(spark, _get_input_tier(args)))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean a tier's trips, enforce the quality gate, show the reports and store a run."""
    tier = _get_input_tier(args)
    run = _open_run(spark, args, cleaning_job.JOB)
    if args.exclude_invalid:
        cleaning_job.run_lenient_ingest(
            tier.read_trips(spark), _load_zone_lookup(spark, args), run
        )
        _show(run.read(cleaning_job.FINDINGS))
    else:
        cleaning_job.ingest(tier, run)
        counts = {
            name: value
            for name, value in run.summary().items()
            if isinstance(value, int)
        }
        print(", ".join(f"{name} {count}" for name, count in counts.items()))

    for report_df in split_reports(run.read(cleaning_job.REPORTS)).values():
        _show(report_df)
    print(f"Stored in {run.path}")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the valid trips from the latest ingest run."""
    store = RunStore(spark, _output_path(args), cleaning_job.JOB)
    run = store.latest(args.tier)
    if run is None:
        raise FileNotFoundError(
            f"{store.path} has no complete run of {args.tier}; ingest first"
        )
    _write_or_show(
        run_report(args.name, run.read(VALID), _load_zone_lookup(spark, args)), args
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """List a job's completed runs and the row counts of their datasets."""
    runs_df = RunStore(spark, _output_path(args), args.job).history()
    _show(runs_df.orderBy(desc("run_id"), "source", "dataset"))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish each unpublished monthly file that passes the quality gate."""
    root = _output_path(args, "backfill", args.tier)
    backfill_months(_get_input_tier(args).read_trips(spark), root)
    _show(get_backfill_status(spark, root).orderBy(desc(SOURCE_MONTH)))


def quality(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on each monthly file and write the findings as JSON and HTML."""
    report_dir = _output_path(args, "quality", args.tier, new_run_id())
    findings.write_report(
        findings.run_monthly_checks(_get_input_tier(args).read_trips(spark)), report_dir
    )
    _show(findings.read_report(spark, report_dir).filter(~col("passed")))
    print(f"Stored in {report_dir}")


def silver(spark: SparkSession, args: Namespace) -> None:
    """Load new downloads into bronze and rebuild silver from each month's latest download."""
    bronze = BronzeTrips(spark, _output_path(args, "bronze", args.tier))
    new_downloads = bronze.load(_get_input_tier(args).read_trips(spark))
    silver_table = build_silver(
        bronze.current(), _output_path(args, "silver", args.tier)
    )
    print(f"{len(new_downloads)} downloads were new. Stored in {silver_table.path}")


def medallion(spark: SparkSession, args: Namespace) -> None:
    """Build the bronze, silver and gold tables as one run."""
    run = _open_run(spark, args, medallion_job.JOB)
    medallion_job.build_layers(
        _get_input_tier(args).read_trips(spark), _load_zone_lookup(spark, args), run
    )
    _show(medallion_job.get_layer_sizes(run))
    print(f"Stored in {run.path}")


def star(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema as one run."""
    run = _open_run(spark, args, star_job.JOB)
    valid_df = get_valid_trips(_get_input_tier(args).read_trips(spark))
    star_job.load_star(valid_df, _load_zone_lookup(spark, args), run)
    print(f"Stored in {run.path}")


def load(spark: SparkSession, args: Namespace) -> None:
    """Validate new downloads and load them incrementally into the warehouse star schema."""
    root = _output_path(args, "warehouse", args.tier)
    warehouse = Warehouse(spark, root, _load_zone_lookup(spark, args))
    warehouse.load(with_fetched_at(_get_input_tier(args).read_trips(spark)))
    _show(warehouse.log().orderBy(desc(FETCHED_AT), SOURCE_MONTH))
    print(f"Stored in {root}")


def recover(spark: SparkSession, args: Namespace) -> None:
    """Impute missing values in incomplete trips from similar valid trips, as one run."""
    run = _open_run(spark, args, recovery.JOB)
    recovery.recover_trips(_get_input_tier(args).read_trips(spark), run)
    _show(run.read(recovery.RECOVERED).groupBy("filled_columns", "basis").count())
    print(f"Stored in {run.path}")


def features(spark: SparkSession, args: Namespace) -> None:
    """Build point-in-time route and zone features as of each trip's pickup, as one run."""
    run = _open_run(spark, args, features_job.JOB)
    features_job.store_features(
        get_valid_trips(_get_input_tier(args).read_trips(spark)), run
    )
    print(f"Stored in {run.path}")


def itineraries(spark: SparkSession, args: Namespace) -> None:
    """Chain rides into feasible single-cab itineraries, as one run."""
    run = _open_run(spark, args, itineraries_job.JOB)
    itineraries_job.build_itineraries(
        get_valid_trips(_get_input_tier(args).read_trips(spark)), run
    )
    summary_df = itineraries_job.summarize_itineraries(run.read(itineraries_job.RIDES))
    _show(summary_df.orderBy(desc("ride_count")))
    print(f"Stored in {run.path}")


def release(spark: SparkSession, args: Namespace) -> None:
    """Anonymize trips by generalization and store suppressed rare trips separately."""
    public_run, private_run = (
        _open_run(spark, args, job)
        for job in (release_job.JOB, release_job.PRIVATE_JOB)
    )
    valid_df = get_valid_trips(_get_input_tier(args).read_trips(spark))
    release_job.write_anonymized_release(
        valid_df, _load_zone_lookup(spark, args), public_run, private_run
    )
    counts = private_run.summary()
    print(f"Released {counts['released']} trips in {public_run.path}")
    print(f"Withheld {counts['withheld']} trips in {private_run.path}")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a tier's raw trips into a table partitioned by pickup date."""
    path = _output_path(args, "by_date", args.tier)
    table = compaction.compact_by_date(_get_input_tier(args).read_trips(spark), path)
    _show(compaction.summarize_date_partitions(table).orderBy(desc("row_count")))
    print(f"Stored in {path}")


def zones(spark: SparkSession, args: Namespace) -> None:
    """Upsert a downloaded lookup into the zone dimension and diff it against the tier's lookup."""
    dimension = Table(spark, _output_path(args, "dim_zone"))
    lookup_df = _load_zone_lookup(spark, args)
    dimension.recover()
    if not dimension.exists():
        zone_dimension.create_dimension(dimension, lookup_df)
    download_df = with_fetched_at(
        read_csv(spark, args.lookup, ZONE_COLUMNS), _utc_now()
    )
    zone_dimension.upsert_zone_downloads(dimension, download_df)
    diff_df = zone_dimension.diff_against_lookup(dimension.read(), lookup_df)
    _show(diff_df.filter((col("status") != "unchanged") | ~col("is_listed")))
    print(f"Stored in {dimension.path}")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in a directory, resuming from its checkpoint."""
    job_cls = STREAM_JOBS[args.job]
    root = _output_path(args, "stream", args.job)
    job = (
        job_cls(spark, root, _load_zone_lookup(spark, args))
        if job_cls is ZoneHourCounts
        else job_cls(spark, root)
    )
    job.start(read_inbox_stream(spark, args.inbox), args.every).awaitTermination()
    print(f"Stored in {root}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of tables."""
    _write_or_show(available_queries()[args.name](spark, args.data_dir), args)


def _get_input_tier(args: Namespace) -> InputTier:
    return InputTier.under(args.data_root, args.tier)


def _load_zone_lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    return cast_zone_key(_get_input_tier(args).read_zones(spark))


def _output_path(args: Namespace, *parts: str) -> str:
    return safe_join_path(args.data_root, OUTPUT_FOLDER, *parts)


def _open_run(spark: SparkSession, args: Namespace, job: str) -> Run:
    return RunStore(spark, _output_path(args), job).run(
        args.tier, args.run_id, args.resume
    )


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
