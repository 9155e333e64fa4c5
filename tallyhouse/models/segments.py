"""Clustering of entities by expense mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import uppercase_column
from tallyhouse.layout import EXPENSE
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import total_before
from tallyhouse.sources.scratch import checkpoint

NUM_SEGMENTS = 4


def entity_cost_segments(
    ledger: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each entity's `spend`, its `segment` and its `distance` from the segment's centroid.

    An entity's profile is the share of each second-level subject in its expenses, so it is independent
    of entity size and currency. Profiles are clustered with k-means until convergence. They are stored
    as sparse vectors, so high-cardinality, manually entered subjects are supported.
    """
    spending = checkpoint(
        ledger.filter((col("subject_l1") == EXPENSE) & (col("amount") < 0))
        .dropna(subset="subject_l2")
        .groupBy(uppercase_column("entity"), "subject_l2")
        .agg(total(-col("amount")).alias("spend"))
    )
    subjects = spending.select("subject_l2").distinct().withColumn("one", lit(1))
    subject_indices = checkpoint(
        total_before(subjects, "one", ["subject_l2"]).selectExpr(
            "subject_l2", "total_before as place"
        )
    )
    if not (num_features := subject_indices.count()):
        return spending.select(
            "entity", "spend", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    entity_totals = spending.groupBy("entity").agg(total("spend").alias("spend"))
    indexed = lookup(
        spending.withColumnRenamed("spend", "part"),
        subject_indices,
        ["subject_l2"],
        spread_by=["entity"],
    )
    # Use decimal division so that equal expense mixes produce identical profiles.
    share = (col("part") / col("spend")).cast("double").alias("share")
    profiles = checkpoint(
        indexed.join(entity_totals, "entity")
        .groupBy("entity", "spend")
        .agg(sort_array(collect_list(struct("place", share))).alias("profile"))
        .withColumn(
            "features",
            _sparse_vector(num_features, col("profile.place"), col("profile.share")),
        )
        .sortWithinPartitions("entity")
    )
    # The default solver fails when there are fewer distinct profiles than segments, and the default
    # two initialization steps can leave a segment without an initial centroid.
    kmeans = KMeans(
        k=num_segments,
        solver="row",
        initSteps=num_segments,
        tol=1e-4,
        maxIter=300,
        seed=0,
    )
    return _with_distance(
        kmeans.setPredictionCol("segment").fit(profiles).transform(profiles)
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its serialized form from JSON, since no SQL function creates one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    udt_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(
        to_json(struct(udt_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _with_distance(clustered: DataFrame) -> DataFrame:
    """Compute each entity's Euclidean distance to its segment's centroid from its non-zero features."""
    shares = checkpoint(
        clustered.select("entity", "spend", "segment", inline("profile"))
    )
    # Safe to broadcast: one row per segment.
    segment_sizes = broadcast(
        clustered.groupBy("segment").agg(count("*").alias("members"))
    )
    share_sums = (
        shares.groupBy("segment", "place")
        .agg(F.sum("share").alias("shares"))
        .join(segment_sizes, "segment")
    )
    centroids = checkpoint(
        share_sums.select(
            "segment", "place", (col("shares") / col("members")).alias("mean")
        )
    )
    squared_norms = broadcast(
        centroids.groupBy("segment").agg(
            F.sum(F.pow("mean", 2)).alias("squared_length")
        )
    )

    entity_term = F.sum(col("share") * (col("share") - 2 * col("mean"))).alias("own")
    by_entity = lookup(
        shares, centroids, ["segment", "place"], spread_by=["entity"]
    ).groupBy("entity", "spend", "segment")
    distance = sqrt(F.abs(F.round(col("own") + col("squared_length"), 12)))
    return (
        by_entity.agg(entity_term)
        .join(squared_norms, "segment")
        .select("entity", "spend", "segment", distance.alias("distance"))
    )
