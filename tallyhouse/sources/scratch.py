"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local_mode
from tallyhouse.sources.storage import Location, claim_output_dir

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Claim and return a job's output directory, defaulting to a new one on shared storage."""
    location = claim_output_dir(
        spark, output_dir or f"{get_checkpoint_dir(spark)}/output-{uuid4().hex}"
    )
    log.info("writing tables to %s", location.uri)
    return location


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, where it is retained while in use."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchDir:
    """Context manager for a private directory of intermediate tables that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = (
            Location(spark, get_checkpoint_dir(spark)) / f"scratch-{uuid4().hex}"
        )

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        file_system, path = self._folder.hadoop()
        file_system.delete(path, True)

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` to Parquet and read it back to truncate its lineage and get accurate size statistics."""
        table_uri = (self._folder / uuid4().hex).uri
        df.write.partitionBy(*partition_by).parquet(table_uri)
        return df.sparkSession.read.schema(df.schema).parquet(table_uri)
