"""Tests for tables, run storage and the shared scratch directory."""

from __future__ import annotations

import datetime as dt
import re
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from kerbside.sources.files import FileSystemClient, safe_join_path
from kerbside.sources.frames import create_small_df
from kerbside.sources.runs import RunExistsError, RunStore
from kerbside.sources.scratch import (
    CheckpointWorkspace,
    checkpoint,
    new_scratch_path,
    staged,
)
from kerbside.sources.tables import Table
from tests.builders import to_multiset, trips, values, zones


def parts(spark, *rows):
    return create_small_df(spark, rows, "part string, n bigint")


def add_one(stored):
    return stored.filter("part = 'a'").withColumn("n", col("n") + 1)


def test_partition_columns_preserve_type_and_order(spark, tmp_path):
    timestamp = dt.datetime(2026, 3, 8, 2, 30, 0, 5)
    schema = "code string, at timestamp_ntz, n int"
    df = create_small_df(spark, [("007", timestamp, 1), ("7", None, 2)], schema)
    stored_df = Table(spark, tmp_path / "table", ["code", "at"]).overwrite(df).read()
    assert stored_df.dtypes == df.dtypes
    assert to_multiset(stored_df) == to_multiset(df)


def test_empty_partitioned_table_is_readable(spark, tmp_path):
    assert (
        Table(spark, tmp_path / "table", ["part"])
        .overwrite(parts(spark))
        .read()
        .collect()
        == []
    )


def test_read_partitions_lists_only_requested_partitions(spark, tmp_path):
    days = [dt.date(1, 1, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)]
    df = create_small_df(spark, zip(days, range(3)), "day date, n int")
    table = Table(spark, tmp_path / "table", ["day"]).overwrite(df)
    selected_df = table.read_partitions([*days[:2], dt.date(2030, 1, 1)])
    assert set(to_multiset(selected_df)) == {(days[0], 0), (days[1], 1)}
    assert len(selected_df.inputFiles()) == 2
    assert table.read_partitions([]).collect() == []


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path / "table", ["part"]).overwrite(
        parts(spark, ("a", 1), ("b", 2))
    )
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'a' part", "if(id = 3, raise_error('x'), id) n"
    )
    with pytest.raises(PySparkException):
        table.overwrite_partitions(failing_df)
    assert set(to_multiset(table.read())) == {("a", 1), ("b", 2)}


def test_named_update_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = Table(spark, tmp_path / "table", ["part"]).overwrite(
        parts(spark, ("a", 1), ("b", 2))
    )
    unaffected_files = sorted((tmp_path / "table" / "part=b").iterdir())
    table.update(add_one, name="first").update(add_one, name="first")
    assert set(to_multiset(table.read())) == {("a", 2), ("b", 2)}
    assert sorted((tmp_path / "table" / "part=b").iterdir()) == unaffected_files


def inject_crash_on_rename(monkeypatch, fail_on_nth):
    """Simulate a crash by raising OSError on the nth rename of a table directory."""
    original_move = FileSystemClient.move
    moved_paths = []

    def move_or_fail(fs, source, destination):
        if "/staged/" in source + destination or "/replaced/" in destination:
            if not source.endswith(".draft"):
                moved_paths.append(source)
                if len(moved_paths) == fail_on_nth:
                    raise OSError("stopped")
        original_move(fs, source, destination)

    monkeypatch.setattr(FileSystemClient, "move", move_or_fail)


@pytest.mark.parametrize(
    "partition_by, move", [([], 1), ([], 2), (["part"], 2), (["part"], 3)]
)
def test_update_interrupted_during_publish_is_atomic_and_applied_once(
    spark, tmp_path, monkeypatch, partition_by, move
):
    path = tmp_path / "table"
    add_ten = lambda stored: stored.withColumn("n", col("n") + 10)
    table = Table(spark, path, partition_by).overwrite(parts(spark, ("a", 1), ("b", 2)))
    inject_crash_on_rename(monkeypatch, move)
    with pytest.raises(OSError, match="stopped"):
        table.update(add_ten, name="first")
    reopened_table = Table(spark, path, partition_by)
    assert values(reopened_table.read(), "n") == [11, 12]
    # Staged files are stored next to the table, so scratch directory expiry cannot delete them.
    assert all(
        str(tmp_path) in file_path for file_path in reopened_table.read().inputFiles()
    )
    reopened_table.update(add_ten, name="first")
    assert values(spark.read.parquet(str(path)), "n") == [11, 12]


def test_overwrite_supersedes_interrupted_update(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path / "table").overwrite(parts(spark, ("a", 1)))
    inject_crash_on_rename(monkeypatch, 1)
    with pytest.raises(OSError, match="stopped"):
        table.update(add_one)
    table.overwrite(parts(spark, ("z", 9))).recover()
    assert table.read().collect() == [("z", 9)]


def test_updates_delete_own_old_files_and_back_up_preexisting_data(spark, tmp_path):
    Table(spark, tmp_path / "table").overwrite(parts(spark, ("a", 1)))
    Table(spark, tmp_path / "table").update(add_one).update(add_one).update(add_one)
    (backup_dir,) = {
        path.parent for path in (tmp_path / "table.updates").rglob("*.parquet")
    }
    assert spark.read.parquet(str(backup_dir)).collect() == [("a", 1)]


def test_history_lists_only_completed_runs(spark, tmp_path):
    store = RunStore(spark, tmp_path / "odd root=1", "job")
    assert store.history().collect() == [] and store.latest("main") is None
    for run_id, rows in (("1", [("a", 1), ("b", 2)]), ("2", []), ("3", [("a", 1)])):
        run = store.run("main", run_id)
        run.write("data", parts(spark, *rows), partition_by=["part"])
        if run_id != "3":
            run.finish()
    assert sorted(store.history().collect()) == [
        ("main", "1", "data", 2, False),
        ("main", "2", "data", 0, True),
    ]
    assert store.latest("main").run_id == "2"


def test_completed_run_rejects_writes(spark, tmp_path):
    run = RunStore(spark, tmp_path, "job").run("main")
    assert re.fullmatch(r"\d{8}_\d{6}", run.run_id)
    run.finish({"rows": 0})
    with pytest.raises(RunExistsError):
        run.write("late", parts(spark))
    assert run.summary() == {"rows": 0} and run.datasets() == []


def test_first_writer_wins_when_attempts_share_run_id(spark, tmp_path):
    first_attempt, second_attempt = (
        RunStore(spark, tmp_path, "job").run("main", "1") for _ in range(2)
    )
    first_attempt.check_writable()
    second_attempt.write("data", parts(spark, ("a", 1)))
    with pytest.raises(RunExistsError, match="started before"):
        first_attempt.write("other", parts(spark))


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "_hidden"])
def test_safe_join_path_rejects_traversal_and_invalid_names(name):
    with pytest.raises(ValueError):
        safe_join_path("/data", name)


def test_checkpoint_is_stored_in_scratch_dir_and_survives_source_overwrite(
    spark, tmp_path
):
    source = Table(spark, tmp_path / "source").overwrite(parts(spark, ("a", 1)))
    checkpointed_df = checkpoint(source.read())
    source.overwrite(parts(spark, ("b", 2)))
    scratch_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert values(checkpointed_df, "part") == ["a"]
    assert all(
        scratch_dir.removeprefix("file:") in path
        for path in checkpointed_df.inputFiles()
    )


def test_staged_cleans_up_only_its_own_directory_on_error(spark):
    checkpointed_df = checkpoint(parts(spark, ("a", 1)))
    with pytest.raises(ZeroDivisionError), staged(checkpointed_df) as staged_df:
        assert values(staged_df, "part") == ["a"]
        staging_dir = staged_df.inputFiles()[0].rsplit("/", 1)[0]
        assert FileSystemClient(spark).exists(staging_dir)
        raise ZeroDivisionError
    assert not FileSystemClient(spark).exists(staging_dir)
    assert values(checkpointed_df, "part") == ["a"]


def test_workspace_deletes_checkpoints_unless_kept(spark):
    def checkpoint_exists(df):
        return FileSystemClient(spark).exists(df.inputFiles()[0])

    with CheckpointWorkspace(spark) as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.store(first_df, replacing=first_df)
        assert not checkpoint_exists(first_df)
        result_df = workspace.keep(workspace.store(second_df))
    assert not checkpoint_exists(second_df) and result_df.count() == 3


def test_scratch_path_falls_back_to_warehouse_dir():
    fake_context = SimpleNamespace(getCheckpointDir=lambda: None)
    fake_session = SimpleNamespace(
        sparkContext=fake_context, conf={"spark.sql.warehouse.dir": "hdfs://w"}
    )
    assert new_scratch_path(fake_session, "step").startswith(
        "hdfs://w/kerbside-scratch/step-"
    )
    fake_session.conf["spark.checkpoint.dir"] = "hdfs://shared/work"
    assert new_scratch_path(fake_session, "step").startswith("hdfs://shared/work/step-")
