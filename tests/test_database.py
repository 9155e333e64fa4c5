"""Tests for loading database tables, using an embedded in-process database."""

import pytest
from pyspark.sql.functions import col, spark_partition_id
from tallyhouse.schemas import FACTS, LEDGER, REPORT
from tallyhouse.sources.database import Database
from tallyhouse.sources.storage import Location
from tests.support.compare import connect_duckdb, collect_rows, collect_values
from tests.support.tables import fact_rows


@pytest.fixture
def database(spark, tmp_path):
    return Database.embedded(Location(spark, str(tmp_path)))


@pytest.fixture
def entries(spark):
    # The card number is synthetic test data.
    full_row = {
        "entity": "甲 É𠀀",
        "entry_ts": "2022-03-13 02:30:00",
        "own_card": "000123",
        "memo": "长 " * 20_000,
    }
    sparse_row = {"amount": "-0.0001", "period": "2022-05-01", "memo": ""}
    return fact_rows(
        spark,
        LEDGER,
        [{**full_row, "amount": "9999999999999999.9999"}, sparse_row, sparse_row],
    )


def test_round_trip_preserves_values(database, entries):
    database.refresh("entries", entries)
    assert collect_rows(database.read("entries", split_by="period")) == collect_rows(
        entries
    )


def test_refresh_preserves_schema_and_matches_columns_by_name(database, entries):
    database.append("entries", entries)
    database.refresh("entries", entries.select("memo", "amount"))

    reloaded_df = database.read("entries")
    assert reloaded_df.columns == entries.columns
    assert collect_rows(reloaded_df, "amount", "memo") == collect_rows(
        entries, "amount", "memo"
    )


def test_refresh_reloads_when_task_retry_inserts_duplicates(
    database, entries, monkeypatch
):
    original_row_count = Database.row_count
    duplicated_tables = []

    def row_count_after_simulated_retry(self, table):
        if not duplicated_tables:
            duplicated_tables.append(table)
            self.append(table, entries)
        return original_row_count(self, table)

    monkeypatch.setattr(Database, "row_count", row_count_after_simulated_retry)
    database.refresh("entries", entries)
    assert collect_rows(database.read("entries")) == collect_rows(entries)


def test_refresh_preserves_upstream_parallelism_and_read_balances_partitions(
    spark, database
):
    source_df = spark.range(0, 2000, 1, 20).select(
        (col("id") ** 3).alias("amount"), spark_partition_id().alias("task")
    )
    database.refresh("spread", source_df)
    reloaded_df = database.read("spread", split_by="amount", like=source_df)
    assert collect_rows(reloaded_df) == collect_rows(source_df)
    assert (
        max(collect_values(reloaded_df.groupBy(spark_partition_id()).count(), "count"))
        < 350
    )


def test_connection_is_read_from_settings_and_repr_omits_password(spark, settings):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    settings(
        {
            "spark.tallyhouse.database.url": "jdbc:example:books",
            "spark.tallyhouse.database.password": "made-up",
        }
    )
    database = Database.from_settings(spark)
    assert (database.url, database.options) == (
        "jdbc:example:books",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
