"""List directories and read their files on the executors.

Spark's built-in file source skips empty files and names starting with ``_`` or ``.``, but source
workbooks can have such names. Tasks therefore use PyArrow to access the files, which can be on a
network share mounted on every node, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.storage import Location

BYTES_PER_TASK = 128 * 2**20

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "size": pa.int64()}
)


def list_files(root: Location, subdirs: Sequence[str]) -> DataFrame:
    """Return a checkpointed, non-recursive file listing of `subdirs`: path, modified_at (UTC) and size.

    Paths start with the base name of `root`, so they are independent of its mount point.
    """
    spark, (root_uri, root_name), schema = (
        root.spark,
        _parse_root(root),
        _LISTING_SCHEMA,
    )

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for subdir in (
            subdir for batch in batches for subdir in batch["folder"].to_pylist()
        ):
            files = [
                info
                for info in file_system.get_file_info(
                    FileSelector(f"{base_path}/{subdir}")
                )
                if info.is_file
            ]
            paths = [f"{root_name}/{subdir}/{info.base_name}" for info in files]
            yield pa.record_batch(
                [paths, [f.mtime_ns // 1000 for f in files], [f.size for f in files]],
                schema=schema,
            )

    subdirs_df = spark.createDataFrame(
        [(subdir,) for subdir in subdirs], "folder string"
    )
    return checkpoint(
        subdirs_df.mapInArrow(
            list_partition_files, "path string, modified_at timestamp_ntz, size long"
        )
    )


def with_content(
    files_df: DataFrame, root: Location, unchanged_only: bool = False
) -> DataFrame:
    """Add a lazily read `content` column to a file listing.

    The content is null for missing or inaccessible files and, with `unchanged_only`, for files modified
    since they were listed. The listing is repartitioned to limit the amount of data read per task.
    """
    root_uri, root_name = _parse_root(root)

    @arrow_udf("binary")
    def read_content(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        file_system, base_path = FileSystem.from_uri(root_uri)

        def read_file(path: str, listed_mtime: int) -> bytes | None:
            try:
                with file_system.open_input_file(path) as file:
                    data = file.readall()
            except (FileNotFoundError, PermissionError):
                return None
            is_modified = (
                unchanged_only
                and (file_system.get_file_info(path).mtime_ns or 0) // 1000
                != listed_mtime
            )
            return None if is_modified else data

        for paths, mtimes in batches:
            for path, mtime in zip(
                paths.to_pylist(), mtimes.cast(pa.int64()).to_pylist()
            ):
                yield pa.array(
                    [read_file(base_path + path.removeprefix(root_name), mtime)],
                    pa.binary(),
                )

    num_partitions = (files_df.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_TASK
    repartitioned_df = files_df.repartition(
        max(num_partitions, root.spark.sparkContext.defaultParallelism), "path"
    )
    return repartitioned_df.withColumn("content", read_content("path", "modified_at"))


def _parse_root(root: Location) -> tuple[str, str]:
    """Return the PyArrow URI and base name of a directory."""
    file_system, path = root.hadoop()
    return root.arrow_uri(), file_system.makeQualified(path).getName()
