"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import Schema
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import PartitionedTable, Table


class StreamingJob(ABC):
    """Base class for jobs that apply each micro-batch of a stream to the tables in their folder.

    The checkpoint is stored in the same folder, so tables and stream progress are retained and moved together.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Implementations must be idempotent."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with trigger interval `every` (e.g. ``5 minutes``), or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").uri
        )
        return writer.trigger(**trigger).foreachBatch(self.apply).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then return."""
        self.start(stream_df).awaitTermination()


class BatchLog:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, location: Location, schema: Schema):
        self._table = Table(location, {**schema, "batch_id": "bigint"})
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows to its partition."""
        PartitionedTable(
            self._table.location / f"batch_id={batch_id}", self._schema
        ).overwrite(df)

    def read(self) -> DataFrame:
        """Return the rows of all batches, including the `batch_id` column."""
        return self._table.read()

    def update(
        self, periods: Sequence[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the rows of the given periods in every batch that contains them."""
        for name in self._table.location.children():
            batch_table = PartitionedTable(self._table.location / name, self._schema)
            if name.startswith("batch_id=") and (
                partitions := set(batch_table.partitions()) & set(map(str, periods))
            ):
                batch_table.update(partitions, transform)


def merge_into(
    table: PartitionedTable,
    updates: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by `updates` with ``merge(existing, updates)``."""
    with ScratchDir(updates.sparkSession) as scratch:
        updates = scratch.save(updates)
        table.update(
            distinct_partition_values(updates, table.partitioned_by),
            lambda existing: merge(existing, updates),
        )


def distinct_partition_values(df: DataFrame, partition_column: str) -> list:
    """Collect the distinct partition values. These are months or buckets, so the result is always small."""
    return [value for (value,) in df.select(partition_column).distinct().collect()]
