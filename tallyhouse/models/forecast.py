"""Customer deposit forecasts per entity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    dayofweek,
    explode,
    greatest,
    lit,
    try_divide,
)

from tallyhouse.functions.text import uppercase_column
from tallyhouse.layout import DEPOSIT
from tallyhouse.sources.scratch import checkpoint

LOOKBACK_DAYS = 28
MIN_HISTORY_DAYS = 14
HORIZON_DAYS = 7
HALF_LIFE_DAYS = 14


def deposit_forecast(report: DataFrame, as_of: date) -> DataFrame:
    """Forecast each entity's deposits for the week after `as_of`, with the `actual` value where known.

    The forecast is the entity's level times a weekday factor, both fitted on the full history. The seven
    factors compare each day with a centred four-week moving average, pooled over all entities.
    The level is an exponentially weighted median of the deseasonalized values with a two-week half-life,
    so it tracks trends but is robust to mistyped or late-arriving data. Entities with data for fewer
    than half of the last 28 days get no forecast.
    """
    horizon = [as_of + timedelta(days=offset) for offset in range(1, HORIZON_DAYS + 1)]
    daily = checkpoint(
        report.filter((col("item") == DEPOSIT) & (col("biz_date") <= horizon[-1]))
        .dropna(subset="amount")
        .groupBy(uppercase_column("entity"), "biz_date")
        .agg(F.max("amount").alias("actual"))
    )

    entity_window = Window.partitionBy("entity")
    weekday = dayofweek("biz_date")
    value = greatest(col("actual").cast("double"), lit(0.0))
    age = datediff(lit(as_of), "biz_date")
    centred_window = entity_window.orderBy(age).rangeBetween(
        -LOOKBACK_DAYS // 2, LOOKBACK_DAYS // 2 - 1
    )
    history = daily.filter(age >= 0).withColumns(
        {
            "weekday": weekday,
            "days": count_if(age < LOOKBACK_DAYS).over(entity_window),
            "mean": avg(value).over(centred_window),
        }
    )
    # Smoothing with one average day keeps each factor positive, and close to 1 when data is sparse.
    ratio_to_mean = try_divide(value, col("mean"))
    factor = (F.sum(ratio_to_mean) + 1) / (count(ratio_to_mean) + 1)
    # Safe to broadcast: at most seven rows.
    factors = broadcast(history.groupBy("weekday").agg(factor.alias("factor")))

    def with_weekday_factor(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("weekday", weekday)
            .join(factors, "weekday", "left")
            .fillna({"factor": 1.0})
        )

    deseasonalized = value / col("factor")
    weight = F.pow(0.5, age / HALF_LIFE_DAYS)
    reaches_median = (
        F.sum(weight).over(entity_window.orderBy(deseasonalized))
        >= F.sum(weight).over(entity_window) / 2
    )
    eligible = with_weekday_factor(
        history.filter(col("days") >= MIN_HISTORY_DAYS)
    ).withColumn("past_half", reaches_median)
    levels = (
        eligible.filter("past_half")
        .groupBy("entity")
        .agg(F.min(deseasonalized).alias("level"))
    )
    return (
        with_weekday_factor(levels.withColumn("biz_date", explode(lit(horizon))))
        .join(daily, ["entity", "biz_date"], "left")
        .select(
            "entity",
            "biz_date",
            (col("level") * col("factor")).alias("forecast"),
            "actual",
        )
    )
