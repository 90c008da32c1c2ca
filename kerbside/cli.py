"""Run the jobs from the command line: ``python -m kerbside <command> --help``."""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kerbside import commands
from kerbside.catalog import REPORTS, available_queries
from kerbside.operators.gate import GateFailure
from kerbside.plans.ingest import cleaning_job, sample_tier
from kerbside.session import build_session
from kerbside.sources.files import ForeignFilesError
from kerbside.sources.runs import RunExistsError
from kerbside.sources.tables import ReconciliationError
from kerbside.sources.tiers import SAMPLE, TIER_FOLDERS, parse_month

# A job that declines to go on says why in one line. Any other error keeps its traceback.
EXPECTED_ERRORS = (
    GateFailure,
    RunExistsError,
    ReconciliationError,
    ForeignFilesError,
    FileNotFoundError,
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, and return the exit status: 1 if the job refused its input or its run."""
    args = _build_parser().parse_args(arguments)
    try:
        args.handler(spark or build_session(f"kerbside {args.command}"), args)
    except EXPECTED_ERRORS as refusal:
        print(f"kerbside {args.command}: {refusal}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kerbside", description="Taxi trip data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    rooted = ArgumentParser(add_help=False)
    rooted.add_argument(
        "data_root", help="the folder that holds the input tiers and the output"
    )
    tiered = ArgumentParser(add_help=False, parents=[rooted])
    tiered.add_argument(
        "--tier", choices=TIER_FOLDERS, default=SAMPLE, help="default: sample"
    )
    as_run = ArgumentParser(add_help=False, parents=[tiered])
    as_run.add_argument(
        "--run-id", help="default: the time now, as YYYYmmdd_HHMMSS in UTC"
    )
    as_run.add_argument(
        "--resume", action="store_true", help="finish the stopped run --run-id"
    )
    storable = ArgumentParser(add_help=False)
    storable.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    def add(handler: Callable, *parents: ArgumentParser) -> ArgumentParser:
        about = handler.__doc__
        command = subparsers.add_parser(
            handler.__name__, parents=parents, help=about, description=about
        )
        command.set_defaults(handler=handler)
        return command

    land = add(commands.land, rooted)
    land.add_argument("month", type=parse_month, help="YYYY-MM")
    land.add_argument("trips", help="the downloaded Parquet file")
    land.add_argument(
        "--zones", help="a downloaded lookup CSV, to replace the stored one"
    )

    sample = add(commands.sample, rooted)
    sample.add_argument("--month", type=parse_month, default=sample_tier.SAMPLE_MONTH)
    sample.add_argument("--rows", type=int, default=sample_tier.SAMPLE_ROWS)
    sample.add_argument("--seed", type=int, default=sample_tier.SAMPLE_SEED)

    add(commands.inspect, tiered)
    add(commands.ingest, as_run).add_argument(
        "--exclude-invalid",
        action="store_true",
        help="set impossible trips aside and go on, instead of enforcing the gate",
    )
    report = add(commands.report, tiered, storable)
    report.add_argument("name", choices=REPORTS, metavar="name", help="%(choices)s")
    history = add(commands.history, rooted)
    history.add_argument("--job", choices=commands.RUN_JOBS, default=cleaning_job.JOB)

    add(commands.backfill, tiered)
    add(commands.quality, tiered)
    add(commands.silver, tiered)
    add(commands.medallion, as_run)
    add(commands.star, as_run)
    add(commands.load, tiered)
    add(commands.recover, as_run)
    add(commands.features, as_run)
    add(commands.itineraries, as_run)
    add(commands.release, as_run)
    add(commands.compact, tiered)
    add(commands.zones, tiered).add_argument("lookup", help="the downloaded CSV file")

    stream = add(commands.stream, tiered)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument("inbox", help="the folder that trip files are moved into")
    stream.add_argument(
        "--every", help='keep running, such as "5 minutes"; default: catch up once'
    )

    query = add(commands.query, storable)
    query.add_argument(
        "name", choices=available_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "data_dir", help="a folder with trips.parquet, zones.parquet and so on"
    )
    return parser
