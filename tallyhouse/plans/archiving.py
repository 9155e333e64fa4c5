"""Archive every version of each workbook so that overwritten data can be recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    explode,
    length,
    lit,
    sha2,
    upper,
)

from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import BOOKING_FIELDS, WORKBOOK_FILES
from tallyhouse.sources.folders import list_files, with_content
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import PartitionedTable
from tallyhouse.sources.workbooks import list_month_folders, select_workbooks

_FILE_VERSION_KEY = ["path", "modified_at"]
_COLUMNS = {
    **WORKBOOK_FILES,
    **BOOKING_FIELDS,
    "run_no": "int",
    "size_bytes": "bigint",
    "sha256": "string",
}


class WorkbookArchive:
    """An append-only table of workbook versions and their binary content, partitioned by archive run."""

    def __init__(self, folder: Location):
        self.table = PartitionedTable(folder / "saves", _COLUMNS, "run_no")

    def add_new_saves(self, source_dir: Location, run_no: int | None = None) -> None:
        """Archive each workbook in the shared folder whose path and modification time are not yet archived.

        Only those files are opened. Empty and corrupt files are included. Files that change or can't be
        opened during the run are picked up by the next one, as are any an interrupted run didn't write.

        Args:
            run_no: The run number to record. Defaults to the highest existing run number plus one.
        """
        if not source_dir.exists():
            raise FileNotFoundError(f"{source_dir.uri} doesn't exist")
        workbooks = select_workbooks(
            list_files(source_dir, list_month_folders(source_dir))
        )
        new_versions = with_content(
            workbooks.join(self.table.read(), _FILE_VERSION_KEY, "anti"),
            source_dir,
            unchanged_only=True,
        )
        content = col("content")
        # Drop null content with explode, because a filter would read each file a second time.
        new_versions = new_versions.withColumn(
            "content", explode(array_compact(array(content)))
        )
        run_no = run_no or max(map(int, self.table.partitions()), default=0) + 1
        metadata_cols = {
            "run_no": lit(run_no),
            "size_bytes": length(content),
            "sha256": sha2(content, 256),
        }
        self.table.append(new_versions.withColumns(metadata_cols))

    def saves(self) -> DataFrame:
        """Return each archived version's metadata. `copies` counts paths with the same period, entity and content hash."""
        versions = self.table.read().drop("content")
        copy_counts = versions.groupBy(
            "period", uppercase_column("entity"), "sha256"
        ).agg(count_distinct("path").alias("copies"))
        join_keys = {
            "period": col("period"),
            "entity": upper("entity"),
            "sha256": col("sha256"),
        }
        return lookup(versions, copy_counts, join_keys, spread_by=_FILE_VERSION_KEY)
