"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from kerbside.catalog import REPORTS, available_queries
from kerbside.cli import main
from tests.builders import NOON, trip, trips


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    """Create a data root with a valid month, its sample, and a month with reversed trip times."""
    data_root = tmp_path_factory.mktemp("cli")
    lookup_path = data_root / "lookup.csv"
    lookup_path.write_text(
        '"LocationID","Borough","Zone","service_zone"\n1,"North","Quay","N/A"\n'
    )
    reversed_trip = trip(tpep_dropoff_datetime=NOON - dt.timedelta(minutes=1))
    for month, rows in (
        ("2026-01", map(trip, range(50))),
        ("2026-02", [reversed_trip]),
    ):
        source_path = str(data_root / f"{month}.parquet")
        pq.write_table(trips(spark, rows).drop("source_month").toArrow(), source_path)
        assert (
            main(
                [
                    "land",
                    str(data_root),
                    month,
                    source_path,
                    "--zones",
                    str(lookup_path),
                ],
                spark,
            )
            == 0
        )
    assert main(["sample", str(data_root), "--rows", "20"], spark) == 0
    return str(data_root)


def test_ingest_defaults_to_sample_tier_and_rejects_duplicate_run_id(
    spark, root, capsys
):
    assert main(["ingest", root, "--run-id", "first"], spark) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("Quay", "avg_fare", "avg_tip", "/sample/first")
    )
    assert main(["ingest", root, "--run-id", "first"], spark) == 1
    assert main(["history", root], spark) == 0
    assert "first" in capsys.readouterr().out


def test_full_tier_fails_quality_gate_unless_invalid_trips_are_excluded(
    spark, root, capsys
):
    assert main(["ingest", root, "--tier", "input_main"], spark) == 1
    assert "valid_time" in capsys.readouterr().err
    assert (
        main(["ingest", root, "--tier", "input_main", "--exclude-invalid"], spark) == 0
    )
    assert "rule_violation" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("inspect", "service_zone"),
        ("backfill", "valid_time"),
        ("quality", "time_order"),
        ("medallion", "gold_zones"),
        ("star", "output/star/input_main"),
        ("silver", "output/silver/input_main"),
        ("load", "facts_added"),
        ("recover", "output/recovery/input_main"),
        ("features", "output/features/input_main"),
        ("itineraries", "idle_seconds"),
        ("release", "output/withheld/input_main"),
        ("compact", "2026-01-15"),
    ],
)
def test_each_job_runs_on_landed_tier(spark, root, capsys, command, expected):
    assert main([command, root, "--tier", "input_main"], spark) == 0
    assert expected in capsys.readouterr().out


def test_report_uses_latest_run_and_fails_if_none_exists(spark, root, tmp_path, capsys):
    assert main(["report", str(tmp_path), "route_matrix"], spark) == 1
    assert "no complete run" in capsys.readouterr().err

    tier_args = ["--tier", "input_main"]
    output_path = str(tmp_path / "zones")
    assert (
        main(
            ["ingest", root, *tier_args, "--exclude-invalid", "--run-id", "stored"],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "report",
                root,
                "busiest_pickup_zones",
                *tier_args,
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).collect() == [(1, "Quay", "North", 50)]
    assert main(["report", root, "route_matrix", *tier_args], spark) == 0
    assert "median_seconds" in capsys.readouterr().out


def test_zones_command_merges_lookup_into_zone_dimension(spark, root, tmp_path):
    lookup_path = tmp_path / "lookup.csv"
    lookup_path.write_text(
        "LocationID,Borough,Zone,service_zone\n02,South,Yards,\nx,,,\n"
    )
    assert main(["zones", root, str(lookup_path)], spark) == 0
    dim_zone_df = spark.read.parquet(f"{root}/output/dim_zone").select(
        "LocationID", "Zone"
    )
    assert sorted(dim_zone_df.collect()) == [(1, "Quay"), (2, "Yards")]


def test_streaming_job_processes_available_input_files(spark, root, tmp_path):
    pq.write_table(
        trips(spark, [trip(), trip(1)]).toArrow(), tmp_path / "first.parquet"
    )
    assert main(["stream", root, "zone-hours", str(tmp_path)], spark) == 0
    totals_df = spark.read.parquet(f"{root}/output/stream/zone-hours/totals")
    assert totals_df.select("Zone", "trip_count").collect() == [("Quay", 2)]


def test_query_writes_result_to_output_path(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        main(["query", "avg_fare_by_hour", tiny_dir, "--output", output_path], spark)
        == 0
    )
    assert spark.read.parquet(output_path).count() == 24


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in available_queries().values())


def test_every_report_name_is_a_registered_query():
    assert REPORTS.keys() <= available_queries().keys()


@pytest.mark.parametrize("month", ["2026-13", "2026-1", "../2026-01"])
def test_land_rejects_invalid_month(month):
    with pytest.raises(SystemExit):
        main(["land", "root", month, "file"])
