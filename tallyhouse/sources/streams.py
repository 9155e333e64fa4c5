"""Read incoming files with Structured Streaming."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.schemas import Schema, to_ddl

MAX_BATCH_BYTES = 64 * 2**30


def file_stream(spark: SparkSession, schema: Schema) -> DataStreamReader:
    """Return a stream reader with a bounded micro-batch size and effectively no file age limit.

    By default, Spark ignores files modified more than a week before the newest file it has seen.
    """
    return spark.readStream.schema(to_ddl(schema)).options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d"
    )
