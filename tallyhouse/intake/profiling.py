"""Profile workbooks before loading them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallyhouse.functions import paths
from tallyhouse.functions.cells import is_named_header
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.text import uppercase_column
from tallyhouse.intake.cleaning import clean_ledger
from tallyhouse.layout import HISTORY, LEDGER_SHEETS, REPORT_SHEET
from tallyhouse.operators.facts import union_by_name
from tallyhouse.sources.workbooks import find_workbooks, read_workbooks, explode_cells

_PROFILED_KINDS = ("number", "text", "date", "blank")


def profile_header_drift(sheet_rows: DataFrame) -> DataFrame:
    """Return the file count, period range, column positions and cell type counts per sheet and header.

    A header found in only a few of a sheet's files indicates a rename or typo. The daily report is
    excluded because its headers are dates.
    """
    sheet_rows = sheet_rows.filter(col("sheet") != REPORT_SHEET)
    count_columns = [f"{kind}_cells" for kind in _PROFILED_KINDS]
    file_stats = (
        explode_cells(sheet_rows)
        .filter(is_named_header(col("header")))
        .groupBy("sheet", "header", "path")
        .agg(
            F.min("col_no").alias("min_position"),
            F.max("col_no").alias("max_position"),
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in zip(_PROFILED_KINDS, count_columns)
            ),
        )
    )
    header_stats = file_stats.groupBy("sheet", "header").agg(
        count("*").alias("files"),
        F.min(paths.period()).alias("first_period"),
        F.max(paths.period()).alias("last_period"),
        F.min("min_position").alias("min_position"),
        F.max("max_position").alias("max_position"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    sheet_stats = sheet_rows.groupBy("sheet").agg(
        count_distinct("path").alias("sheet_files")
    )
    return header_stats.join(sheet_stats, "sheet").select(
        *("sheet", "header", "files", "sheet_files", "first_period", "last_period"),
        *("min_position", "max_position", *count_columns),
    )


def preview_reload_impact(
    files: DataFrame, closed_ledger: DataFrame, periods: Sequence[date]
) -> DataFrame:
    """Compare the closed ledger's row counts and totals with a dry-run reload of the given months."""
    stored = closed_ledger.filter(col("period").isin(list(periods)))
    reloaded = clean_ledger(
        read_workbooks(find_workbooks(files, periods).files, LEDGER_SHEETS), HISTORY
    )
    sources = {"stored": stored, "workbook": reloaded}
    amounts = union_by_name(
        df.select(uppercase_column("entity"), "period", col("amount").alias(source))
        for source, df in sources.items()
    )
    return (
        amounts.groupBy("entity", "period")
        .agg(
            *(count(source).alias(f"{source}_rows") for source in sources),
            *(sum_or_zero(source).alias(f"{source}_amount") for source in sources),
        )
        .withColumn("difference", col("workbook_amount") - col("stored_amount"))
    )
