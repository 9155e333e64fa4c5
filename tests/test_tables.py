"""Tests for safe writes to tables and scratch storage."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch as scratch_module
from tallyhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchDir,
    get_checkpoint_dir,
)
from tallyhouse.sources.storage import Location, claim_output_dir
from tallyhouse.sources.tables import PartitionedTable, Table
from tests.support.compare import list_parquet_files, collect_rows
from tests.support.tables import make_df

SCHEMA = {"part": "int", "value": "int"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, SCHEMA, (dict(zip(SCHEMA, pair)) for pair in pairs)
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = PartitionedTable(Location(spark, str(tmp_path / "t")), SCHEMA, "part")
    table.append(rows((1, 10), (2, 20), (3, 30)))
    return table


def double_part_one(stored):
    return stored.filter("part = 1").withColumn("value", col("value") * 2)


def stop(*_):
    raise InterruptedError


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    empty_df = PartitionedTable(
        Location(spark, str(tmp_path / "none")), SCHEMA, "part"
    ).read()
    assert (empty_df.dtypes, empty_df.count()) == (list(SCHEMA.items()), 0)


def test_append_resolves_columns_by_name(table, rows):
    table.append(rows((1, 11)).select("value", lit("ignored"), "part"))
    assert collect_rows(table.read()) == [(1, 10), (1, 11), (2, 20), (3, 30)]


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    table, rows, tmp_path
):
    original_files = list_parquet_files(tmp_path / "t" / "part=3")
    table.replace([1, 2, 4], rows((1, 11)))
    assert collect_rows(table.read()) == [(1, 11), (3, 30)]
    assert list_parquet_files(tmp_path / "t" / "part=3") == original_files


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrite_and_delete_ignore_session_overwrite_mode(
    table, rows, settings, session_mode
):
    settings({"spark.sql.sources.partitionOverwriteMode": session_mode})
    table.delete([1, 9])
    assert collect_rows(table.read()) == [(2, 20), (3, 30)]
    table.overwrite(rows((1, 12)))
    assert collect_rows(table.read()) == [(1, 12)]
    table.overwrite(rows())
    assert collect_rows(table.read()) == []


def test_failed_overwrite_preserves_existing_rows(table):
    with pytest.raises(PySparkException):
        table.overwrite(table.read().withColumn("value", raise_error(lit("lost"))))
    assert collect_rows(table.read()) == [(1, 10), (2, 20), (3, 30)]


def test_unpartitioned_overwrite_never_exposes_empty_table(
    spark, rows, tmp_path, monkeypatch
):
    unpartitioned_table = Table(Location(spark, str(tmp_path / "whole")), SCHEMA)
    unpartitioned_table.overwrite(rows((1, 10)))
    with pytest.raises(PySparkException):
        unpartitioned_table.overwrite(
            rows((2, 20)).withColumn("value", raise_error(lit("lost")))
        )
    assert collect_rows(unpartitioned_table.read()) == [(1, 10)]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_data_into", stop)
        unpartitioned_table.overwrite(rows((3, 30)))
    assert collect_rows(unpartitioned_table.read()) == [(3, 30)]
    unpartitioned_table.append(rows((4, 40)))
    assert collect_rows(spark.read.parquet(unpartitioned_table.location.uri)) == [
        (3, 30),
        (4, 40),
    ]


def test_update_writes_rows_only_once(table, tmp_path, monkeypatch):
    original_move = Location.move_data_into
    staged_files = set()

    def record_and_move(source, target):
        staged_files.update(file.name for file in list_parquet_files(source.uri))
        original_move(source, target)

    monkeypatch.setattr(Location, "move_data_into", record_and_move)
    table.update([1], double_part_one)
    assert (
        staged_files
        == {file.name for file in list_parquet_files(tmp_path / "t" / "part=1")}
        != set()
    )


def test_update_rewrites_target_partitions_and_leaves_no_staging_files(table, tmp_path):
    table.update([1, 2], double_part_one)
    assert collect_rows(table.read()) == [(1, 20), (3, 30)]
    assert len(list_parquet_files(tmp_path)) == 2


@pytest.fixture
def interrupted_table(table, monkeypatch):
    """Return a table whose update was interrupted between deleting old rows and moving in staged rows."""
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_data_into", stop)
        table.update([1, 2], double_part_one)
    assert collect_rows(table.read()) == [(3, 30)]
    return table


def test_next_write_completes_interrupted_update(interrupted_table):
    interrupted_table.update([1, 2], lambda stored: stored)
    assert collect_rows(interrupted_table.read()) == [(1, 20), (3, 30)]


def test_recover_does_not_replay_completed_update_over_newer_rows(
    interrupted_table, rows
):
    interrupted_table.replace([1], rows((1, 99)))
    interrupted_table.recover()
    assert collect_rows(interrupted_table.read()) == [(1, 99), (3, 30)]


def test_claim_output_dir_rejects_directory_with_unrelated_data(spark, tmp_path):
    (tmp_path / "letter.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        claim_output_dir(spark, str(tmp_path))
    (claim_output_dir(spark, str(tmp_path / "books")) / "table").touch()
    assert "table" in claim_output_dir(spark, str(tmp_path / "books")).children()


def test_scratch_dir_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    (tmp_path / "other").write_text("keep me")
    with ScratchDir(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert list_parquet_files(tmp_path)
    assert not list_parquet_files(tmp_path)
    assert (tmp_path / "other").read_text() == "keep me"


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(scratch_module, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(get_checkpoint_dir(spark)).is_dir()

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        get_checkpoint_dir(spark)


def test_run_concurrently_raises_failure_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
