"""An optimizer barrier that prevents repeated evaluation of long parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent Spark from inlining their expressions downstream.

    Spark inlines a column's expression into every filter on it and generates a single method for a
    chain of projections. With dozens of parsed cells, this repeats the parsing and makes the method
    too large for the JVM to JIT-compile. Passing the values through a single-row generator prevents
    both without a shuffle.
    """
    passthrough_cols = (name for name in df.columns if name not in columns)
    return df.select(
        *passthrough_cols,
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
