"""Inventory of the shared folder, based on file metadata without parsing the workbooks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, length, lit, upper, when

from tallyhouse.functions import paths
from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.joins import lookup
from tallyhouse.periods import closing_period, open_periods, relative_period
from tallyhouse.sources.workbooks import select_workbooks


def build_workbook_inventory(files: DataFrame, as_of: date) -> DataFrame:
    """Return each file's status and size, plus the entity, period and load job for workbooks."""
    is_workbook = col("status") == paths.WORKBOOK_STATUS
    period = col("period")
    load_job = (
        when(period.isin(open_periods(as_of)), "daily")
        .when(period == closing_period(as_of), "monthly")
        .when(period < closing_period(as_of), "history")
    )
    return (
        files.withColumn("status", paths.classify_file())
        .withColumns(
            {
                "entity": when(is_workbook, paths.entity()),
                "period": when(is_workbook, paths.period()),
            }
        )
        .withColumns(
            {"load_job": load_job, "size_bytes": length("content").cast("bigint")}
        )
        .select("path", "status", "entity", "period", "load_job", "size_bytes")
    )


def retired_workbooks(files: DataFrame, as_of: date) -> DataFrame:
    """Return workbooks from past months that have no exact file name match in the following month.

    `entity_continues` is true if the entity still has a workbook that month (the file was renamed,
    or was one of several) and false if the entity has shut down.
    """
    workbooks = select_workbooks(files).select(
        "period", paths.file_name().alias("file_name"), "entity"
    )
    next_month_workbooks = workbooks.withColumn("period", add_months("period", -1))
    past_workbooks = workbooks.filter(col("period") < relative_period(as_of)).distinct()
    retired = past_workbooks.join(next_month_workbooks, ["period", "file_name"], "anti")

    active_entities = next_month_workbooks.select(
        "period", uppercase_column("entity"), lit(True).alias("entity_continues")
    ).distinct()
    join_keys = {"period": col("period"), "entity": upper("entity")}
    return lookup(retired, active_entities, join_keys, spread_by=["file_name"]).fillna(
        {"entity_continues": False}
    )


def late_workbook_saves(files: DataFrame, close_log: DataFrame) -> DataFrame:
    """Return workbooks modified since their month's last history load, with `closed_at` and `days_late`.

    Refreshes no longer read these files, so the changes are missing from the accounting tables until
    the month is reloaded. Only successful loads count, and their start time is used because a save
    during a load may have been missed. Months not yet closed have no late saves, since the upcoming
    close will pick up the changes.
    """
    latest_closes = (
        close_log.filter(col("status") == "done")
        .groupBy("period")
        .agg(F.max("started_at").alias("closed_at"))
    )
    days_late = datediff(col("modified_at").cast("date"), col("closed_at").cast("date"))
    return (
        lookup(select_workbooks(files), latest_closes, ["period"], "inner")
        .filter(col("modified_at") >= col("closed_at"))
        .select(
            "path",
            "entity",
            "period",
            "modified_at",
            "closed_at",
            days_late.alias("days_late"),
        )
    )


def get_latest_snapshot_paths(files: DataFrame, as_of: date) -> DataFrame:
    """Return the `path` of each source workbook for the account register.

    Includes all of this month's workbooks, plus last month's that have no exact file name match this
    month. Only file existence is checked, so a corrupt new file still supersedes the old one and
    stale accounts are not reloaded.
    """
    return (
        select_workbooks(files, [relative_period(as_of)])
        .select("path")
        .union(get_fallback_workbook_paths(files, as_of))
    )


def get_fallback_workbook_paths(files: DataFrame, as_of: date) -> DataFrame:
    """Return the `path` of each of last month's workbooks that has no file of the same name this month."""
    last_month, this_month = (
        select_workbooks(files, [period]).select(
            "path", paths.file_name().alias("file_name")
        )
        for period in open_periods(as_of)
    )
    return last_month.join(this_month, "file_name", "anti").select("path")
