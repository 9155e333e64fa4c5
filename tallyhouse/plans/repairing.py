"""Deduplication of batches loaded more than once by reruns, preserving legitimate duplicate entries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    sequence,
    upper,
    when,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.facts import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import repeat_rows
from tallyhouse.schemas import BOOKING_FIELDS, FACTS, Fact
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import Table

_BATCH_KEY_SCHEMA = {"tier": "string", **BOOKING_FIELDS}
# Euclid's algorithm takes fewer steps than this for any two 64-bit numbers.
_MAX_GCD_ITERATIONS = 92


class LoadRepair:
    """Splits each fact into `repaired` and `quarantined` tables and records each batch's load count.

    A batch is a fact's rows for one tier, entity and month. Loading it n times multiplies the count of
    each distinct row by n, so n is inferred as the greatest common divisor (GCD) of those counts.
    A batch with a single distinct row is left unchanged because its load count can't be inferred.
    """

    def __init__(self, output_dir: Location):
        self.repaired = {
            fact: Table(output_dir / f"{fact.source}.parquet", fact.source_schema)
            for fact in FACTS
        }
        self.quarantined = {
            fact: Table(output_dir / "quarantine" / fact.source, fact.source_schema)
            for fact in FACTS
        }
        self._loads = {
            fact: Table(
                output_dir / "loads" / fact.source,
                {**_BATCH_KEY_SCHEMA, "loads": "bigint"},
            )
            for fact in FACTS
        }
        self._spark = output_dir.spark

    def repair(self, facts: Mapping[Fact, DataFrame]) -> None:
        """Split each fact into repaired and quarantined rows. Duplicates are counted, never collected."""
        with ScratchDir(self._spark) as scratch:
            run_concurrently(
                self._spark,
                (
                    partial(self._repair, fact, df, scratch)
                    for fact, df in facts.items()
                ),
            )

    def summary(self) -> DataFrame:
        """Summarize the output tables by batch: load count, and the row counts and amounts kept and removed."""
        tables_by_side = {
            "kept": self.repaired,
            "removed": self.quarantined,
            "batch": self._loads,
        }
        combined = union_by_name(
            table.read().select(
                lit(fact.name).alias("fact"),
                *_batch_key(),
                lit(side).alias("side"),
                "loads" if side == "batch" else col(fact.own_amount).alias("amount"),
            )
            for side, tables in tables_by_side.items()
            for fact, table in tables.items()
        )
        side_conditions = {side: col("side") == side for side in ("kept", "removed")}
        return combined.groupBy("fact", *_BATCH_KEY_SCHEMA).agg(
            F.max("loads").alias("loads"),
            *(
                count_if(condition).alias(f"{side}_rows")
                for side, condition in side_conditions.items()
            ),
            *(
                sum_or_zero(when(condition, col("amount"))).alias(f"{side}_amount")
                for side, condition in side_conditions.items()
            ),
        )

    def _repair(self, fact: Fact, df: DataFrame, scratch: ScratchDir) -> None:
        grouped = df.groupBy(
            "tier", upper("entity").alias("owner"), "period", *fact.fields
        )
        distinct_rows = scratch.save(
            grouped.agg(
                F.min("entity").alias("entity"), count("*").alias("copies")
            ).drop("owner")
        )
        duplicate_counts = scratch.save(_get_duplicate_counts(fact, distinct_rows))
        # The collected set stays small: a batch of n rows has fewer than sqrt(2n) distinct copy counts.
        gcd = aggregate(
            collect_set("copies"), lit(0).cast("bigint"), _greatest_common_divisor
        )
        load_count = when(count("*") > 1, gcd).otherwise(1)
        self._loads[fact].overwrite(
            duplicate_counts.groupBy(*_batch_key()).agg(load_count.alias("loads"))
        )

        # The first copy of each distinct row is always kept, so only the extra copies depend on the load count.
        duplicates = lookup(
            duplicate_counts.filter(col("copies") > 1),
            self._loads[fact].read(),
            dict(zip(_BATCH_KEY_SCHEMA, _batch_key())),
        )
        extra_copies = scratch.save(
            repeat_rows(duplicates.withColumn("times", col("copies") - 1), "times")
        )
        should_keep = col("copy_no") < expr("copies div loads")
        self.quarantined[fact].overwrite(extra_copies.filter(~should_keep))
        self.repaired[fact].overwrite(
            union_by_name(
                [
                    distinct_rows.dropna(subset=list(_BATCH_KEY_SCHEMA)),
                    extra_copies.filter(should_keep),
                ]
            )
        )


def _get_duplicate_counts(fact: Fact, distinct_rows: DataFrame) -> DataFrame:
    """Return duplicated rows with their counts, collapsing each entity-month's unique rows into a null placeholder.

    Any row that occurs once makes its batch's GCD 1, so the values and number of such rows don't matter.
    """
    return distinct_rows.withColumns(
        {name: when(col("copies") > 1, col(name)) for name in fact.fields}
    ).distinct()


def _batch_key() -> list[Column]:
    return [col("tier"), uppercase_column("entity"), col("period")]


def _greatest_common_divisor(left: Column, right: Column) -> Column:
    def euclid_step(pair: Column, _: Column) -> Column:
        return when(pair[1] > 0, array(pair[1], pair[0] % pair[1])).otherwise(pair)

    return aggregate(
        sequence(lit(1), lit(_MAX_GCD_ITERATIONS)), array(left, right), euclid_step
    )[0]
