"""Workbook discovery and parallel decoding.

Jobs take their input files as a DataFrame of (path, modified_at, content). `scan_period_files` builds one
from a shared folder. A Parquet table with the same columns also works, and scales to millions of files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from operator import or_
from os.path import commonprefix

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions import paths
from tallyhouse.layout import ALL_SHEETS
from tallyhouse.periods import folder_name
from tallyhouse.schemas import DECODED_ROWS, to_ddl
from tallyhouse.session import estimate_size_bytes
from tallyhouse.sources import xlsx
from tallyhouse.sources.folders import BYTES_PER_TASK, list_files, with_content
from tallyhouse.sources.storage import Location
from tallyhouse.sources.streams import file_stream

_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# Pickle the decoder by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


class MissingPeriodError(FileNotFoundError):
    """Raised when a requested period has no workbooks."""

    def __init__(self, periods: Iterable[date]):
        super().__init__(
            "no workbooks for " + ", ".join(map(folder_name, sorted(periods)))
        )


@dataclass(frozen=True, eq=False)
class WorkbookListing:
    """The workbooks found for a set of periods.

    Attributes:
        files: One row per workbook, with `entity` and `period` columns.
        missing: Requested periods that have no workbooks.
        newest_save: Latest workbook modification time, as of the listing.
    """

    files: DataFrame
    missing: frozenset[date]
    newest_save: datetime | None

    def required(self) -> WorkbookListing:
        """Return this listing, or raise `MissingPeriodError` if any period has no workbooks.

        Jobs call this before writing: a period without workbooks usually means an unmounted share,
        and loading it would erase that period's data.
        """
        if self.missing:
            raise MissingPeriodError(self.missing)
        return self


def list_month_folders(root: Location) -> list[str]:
    """Return the names of the month folders directly under `root`."""
    return [
        name
        for name in root.children()
        if re.fullmatch(paths.MONTH_FOLDER_PATTERN, name)
    ]


def scan_period_files(
    spark: SparkSession, root: str, periods: Sequence[date]
) -> DataFrame:
    """Scan only the given periods' folders under `root`, returning all files regardless of name or size.

    Paths and modification times (UTC) are listed once. Content is read lazily, when a file is decoded.
    A file that can't be opened at that point is treated as empty, so that the load reports it.
    """
    root_location = Location(spark, root)
    if missing := [
        period
        for period in periods
        if not (root_location / folder_name(period)).exists()
    ]:
        raise MissingPeriodError(missing)
    files = with_content(
        list_files(root_location, list(map(folder_name, periods))), root_location
    )
    return files.select(
        "path", "modified_at", coalesce("content", lit(b"")).alias("content")
    )


def watch_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream new files from the immediate subfolders of `root`, skipping empty and hidden files.

    Files are read as soon as they are discovered, so they must be moved into place atomically.
    """
    Location(spark, root).require_unicode_names()
    return _to_workbook_files(
        file_stream(spark, _BINARY_FILE_SCHEMA).format("binaryFile").load(f"{root}/*")
    )


def select_workbooks(
    files: DataFrame, periods: Sequence[date] | None = None
) -> DataFrame:
    """Filter files to workbooks, optionally by period, and add `entity` and `period` columns."""
    workbooks = files.where(paths.classify_file() == paths.WORKBOOK_STATUS)
    if periods is not None:
        workbooks = workbooks.where(
            paths.folder().isin([folder_name(period) for period in periods])
        )
    return workbooks.withColumns({"entity": paths.entity(), "period": paths.period()})


def find_workbooks(files: DataFrame, periods: Sequence[date]) -> WorkbookListing:
    """Find the workbooks for the given periods in one pass over paths and modification times.

    The same pass determines each period's folder prefix. Spark can push the prefix filter down to the
    scan, which then skips the content of all other periods.
    """
    workbooks = select_workbooks(files, periods)
    stats = (
        workbooks.groupBy("period")
        .agg(F.min("path"), F.max("path"), F.max("modified_at"))
        .collect()
    )
    prefixes = sorted(
        {
            "".join(commonprefix([first, last]).rpartition("/")[:2])
            for _, first, last, _ in stats
        }
    )
    return WorkbookListing(
        files=workbooks.where(
            reduce(or_, map(col("path").startswith, prefixes), lit(False))
        ),
        missing=frozenset(periods) - {row.period for row in stats},
        newest_save=max(
            (modified_at for *_, modified_at in stats if modified_at), default=None
        ),
    )


def require_workbooks(files: DataFrame, periods: Sequence[date]) -> DataFrame:
    """Return the workbooks for the given periods, raising `MissingPeriodError` if any period has none."""
    return find_workbooks(files, periods).required().files


def read_workbooks(
    workbooks: DataFrame, sheets: Sequence[str] = ALL_SHEETS, header_row: int = 2
) -> DataFrame:
    """Decode the named sheets into one row per sheet row: (path, sheet, row_no, cells).

    An unreadable file or a missing sheet produces a row with `error` and `detail` but no cells,
    and decoding continues. A sheet without data produces one blank row so that its headers can
    still be validated. Cell values stay strings to preserve leading zeros in account numbers.
    """
    schema = StructType.fromDDL(to_ddl(DECODED_ROWS))
    decode = partial(
        xlsx.decode_files,
        sheets=tuple(sheets),
        header_row=header_row,
        schema=to_arrow_schema(schema),
    )
    return _ensure_parallelism(workbooks.select("path", "content")).mapInArrow(
        decode, schema
    )


def explode_cells(rows: DataFrame) -> DataFrame:
    """Explode to one row per cell: (path, sheet, row_no, col_no, header, kind, text). `col_no` is 1-based."""
    cells = rows.select(
        "path", "sheet", "row_no", posexplode("cells").alias("offset", "cell")
    )
    return cells.select(
        "path", "sheet", "row_no", (col("offset") + 1).alias("col_no"), "cell.*"
    )


def _to_workbook_files(binary_files: DataFrame) -> DataFrame:
    modified_at_utc = "timestampadd(microsecond, unix_micros(modificationTime), timestamp_ntz '1970-01-01')"
    return binary_files.selectExpr(
        "path", f"{modified_at_utc} as modified_at", "content"
    )


def _ensure_parallelism(files: DataFrame) -> DataFrame:
    """Repartition only if the input is too small to use all cores, as decoding costs far more than reading."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if estimate_size_bytes(files) > num_cores * BYTES_PER_TASK
        else files.repartition(num_cores, "path")
    )
