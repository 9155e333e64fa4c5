"""Fixed-schema Parquet tables that support idempotent jobs.

Each table supports one writer at a time. Existing data is retained until its replacement is fully written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from tallyhouse.schemas import Schema, to_ddl
from tallyhouse.session import run_concurrently
from tallyhouse.sources.storage import Location

# A staging directory holds the new data, the names of the partitions to replace, and a marker per completed step.
_ROWS, _REPLACES = "rows", "replaces"
_READY = "_READY"
_CLEARED = "_CLEARED"
_APPLIED = "_APPLIED"


def repartition_by_month(df: DataFrame, split_key: Column | None = None) -> DataFrame:
    """Rebalance by month to avoid the small files caused by every task writing to every partition.

    Args:
        split_key: Secondary key that subdivides a month. Without it, all of an input task's rows for
            a month go to a single write task, regardless of their size.
    """
    if split_key is None:
        return df.hint("rebalance", "period")
    return (
        df.withColumn("_piece", split_key)
        .hint("rebalance", "period", "_piece")
        .drop("_piece")
    )


class Table:
    """A table that is read and overwritten as a whole. Columns are resolved by name."""

    def __init__(
        self, location: Location, schema: Schema, folders_by: Sequence[str] = ()
    ):
        self.location = location
        self.schema = schema
        self.folders_by = folders_by
        self.spark = location.spark

    def read(self) -> DataFrame:
        """Read the table, which is empty if never written. After an interrupted commit, return the new data."""
        for staging_dir in self._unfinished_stages():
            return self._read(
                staging_dir / _ROWS,
                *([self.location] if (staging_dir / _CLEARED).exists() else []),
            )
        return self._read(self.location)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.recover()
        self._writer(df).mode("append").parquet(self.location.uri)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.recover()
        if self.location.exists():
            self._swap_staged(df)
        else:
            self._write_over(self.location, df, "static")

    def fill(self, df: DataFrame) -> None:
        """Overwrite only the `folders_by` partitions present in `df` (dynamic partition overwrite)."""
        self.recover()
        self._write_over(self.location, df, "dynamic")

    def recover(self) -> None:
        """Complete any staged commit left unfinished by an earlier run. Called before every write."""
        for staging_dir in self._unfinished_stages():
            self._commit(staging_dir)

    def _swap_staged(self, df: DataFrame, partition_names: Sequence[str] = ()) -> None:
        """Write `df` to a staging directory, then replace the named partitions, or the whole table by default."""
        staging_dir = self._stages / uuid4().hex
        self._write_over(staging_dir / _ROWS, df, "static")
        for marker in (
            *(staging_dir / _REPLACES / name for name in partition_names),
            staging_dir / _READY,
        ):
            marker.touch()
        self._commit(staging_dir)
        # Delete the marker first so that a partially deleted staging directory is never treated as ready.
        for location in (staging_dir / _READY, staging_dir):
            file_system, path = location.hadoop()
            file_system.delete(path, True)

    def _commit(self, staging_dir: Location) -> None:
        partition_names = (staging_dir / _REPLACES).children() or [""]
        if not (staging_dir / _CLEARED).exists():
            self._empty(self.location / name for name in partition_names)
            (staging_dir / _CLEARED).touch()
        for name in partition_names:
            (staging_dir / _ROWS / name).move_data_into(self.location / name)
        (staging_dir / _APPLIED).touch()

    @property
    def _stages(self) -> Location:
        parent, slash, name = self.location.uri.rpartition("/")
        return Location(self.spark, f"{parent}{slash}.pending/{name}")

    def _unfinished_stages(self) -> list[Location]:
        staging_dirs = (self._stages / name for name in self._stages.children())
        return [
            path
            for path in staging_dirs
            if (path / _READY).exists() and not (path / _APPLIED).exists()
        ]

    def _empty(self, directories: Iterable[Location]) -> None:
        non_empty = (path for path in directories if path.first_data_file())
        run_concurrently(
            self.spark,
            (
                partial(self._write_over, path, self._no_rows(), "static")
                for path in non_empty
            ),
        )

    def _read(self, *directories: Location) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema))
        first_df, *other_dfs = [
            reader.parquet(path.uri) for path in directories if path.exists()
        ] or [self._no_rows()]
        return reduce(DataFrame.unionByName, other_dfs, first_df).select(*self.schema)

    def _write_over(
        self, directory: Location, df: DataFrame, overwrite_mode: str
    ) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(directory.uri)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        typed_df = df.selectExpr(
            *(
                f"cast({name} as {dtype}) as {name}"
                for name, dtype in self.schema.items()
            )
        )
        return typed_df.write.partitionBy(*self.folders_by)

    def _no_rows(self) -> DataFrame:
        return (
            self.spark.range(0)
            .selectExpr(*(f"cast(null as {t}) as {c}" for c, t in self.schema.items()))
            .limit(0)
        )


class PartitionedTable(Table):
    """A table that supports partition-level writes without touching the files of other partitions.

    Partition values must be non-null dates, integers or strings without special characters.
    """

    def __init__(
        self, location: Location, schema: Schema, partitioned_by: str = "period"
    ):
        super().__init__(location, schema, [partitioned_by])
        self.partitioned_by = partitioned_by

    def read(self) -> DataFrame:
        """Read the table, which is empty if never written. After an interrupted commit, call `recover` first."""
        return self._read(self.location)

    def partitions(self) -> list[str]:
        """Return the value of each partition directory as a string."""
        prefix = self._folder_name("")
        return [
            name.removeprefix(prefix)
            for name in self.location.children()
            if name.startswith(prefix)
        ]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.recover()
        self._swap(self.partitions(), df)

    def replace(self, partitions: Iterable, df: DataFrame) -> None:
        """Overwrite the given partitions with `df`, truncating those that have no rows in `df`."""
        self.recover()
        self._swap(partitions, df)

    def delete(self, partitions: Iterable) -> None:
        """Truncate the given partitions, skipping any that are missing or empty."""
        self.recover()
        self._empty(map(self._folder, partitions))

    def update(
        self, partitions: Iterable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions by applying `transform`, whose output must stay within those partitions.

        The table holds the only copy of the data, so the result is fully staged before its files are
        moved into place. If the move is interrupted, `recover` completes it.
        """
        self.recover()
        values = [str(value) for value in partitions]
        updated_df = transform(
            self.read().filter(col(self.partitioned_by).cast("string").isin(values))
        )
        if any(self._folder(value).first_data_file() for value in values):
            self._swap_staged(updated_df, list(map(self._folder_name, values)))
        elif values:
            self._swap(values, updated_df)

    def _swap(self, partitions: Iterable, df: DataFrame) -> None:
        old_files = {
            value: self._folder(value).first_data_file() for value in partitions
        }
        self._write_over(self.location, df, "dynamic")
        # Dynamic overwrite only replaces partitions that received rows; truncate those that still have old files.
        self._empty(
            self._folder(value)
            for value, old_file in old_files.items()
            if old_file and old_file.exists()
        )

    def _folder(self, value: object) -> Location:
        return self.location / self._folder_name(value)

    def _folder_name(self, value: object) -> str:
        return f"{self.partitioned_by}={value}"
