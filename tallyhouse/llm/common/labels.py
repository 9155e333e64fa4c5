"""Resolve missing, duplicate and conflicting document labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def resolve_label_conflicts(labels: DataFrame) -> DataFrame:
    """Aggregate (doc_id, quality 0/1, toxic 0/1) labels into one (doc_id, good, toxic) row per document.

    Conflicts resolve to the worse label (low quality or toxic). A flag is null if no label sets it,
    and labels with a null doc_id are ignored.
    """
    return (
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"), (F.max("toxic") > 0).alias("toxic"))
    )
