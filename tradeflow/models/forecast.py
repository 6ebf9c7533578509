"""Forecast hourly trade counts per exchange for capacity planning.

Hours are relative to the cutoff, so training hours are negative. A `slot` is an hour of the week.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    when,
)

from tradeflow.functions.columns import all_not_null, floor_div
from tradeflow.functions.times import HOUR, epoch_micros, period_number
from tradeflow.sources.workspace import materialize

HOURS_PER_WEEK = 7 * 24
# Expected trade count at which a slot's own history and the prior have equal weight.
PRIOR_TRADES = 200.0
# Cap a slot's busiest week at BURST_FACTOR times the mean of its other weeks, plus BURST_SLACK.
BURST_FACTOR, BURST_SLACK = 4, 20


def forecast_week(trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the 168 hours starting at `cutoff` from earlier trades. `cutoff` must be on the hour.

    Returns one row per exchange and hour with the `actual` count, a `baseline` (the exchange's hourly
    mean) and the `forecast`. The forecast applies market-wide weekly seasonality to the exchange's volume
    and blends it with the exchange's own history for that slot. Single-week spikes are capped as outliers.
    """
    cutoff_hour, remainder = divmod(epoch_micros(cutoff), HOUR)
    if remainder:
        raise ValueError("the cutoff must be on the hour")
    hour = (period_number(col("timestamp"), HOUR) - cutoff_hour).alias("hour")
    counts = materialize(
        trades.filter(all_not_null("exchange", "timestamp"))
        .groupBy("exchange", hour)
        .count()
    )
    training_hours, num_weeks = _measure_training_period(counts.filter(col("hour") < 0))
    slots = _aggregate_weekly_slots(counts, num_weeks)

    exchange_window = Window.partitionBy("exchange")
    seasonality = lit(_estimate_market_seasonality(slots))[col("slot")]
    slots = slots.withColumns(
        {
            "total": F.sum("seen").over(exchange_window),
            "expected": F.sum("usual").over(exchange_window) * seasonality,
        }
    )
    return slots.filter(col("total") > 0).select(
        "exchange",
        timestamp_micros((col("slot") + cutoff_hour) * HOUR).alias("hour_start"),
        "actual",
        (col("total") / training_hours).alias("baseline"),
        (_shrink_to_prior(col("usual"), col("expected")) / num_weeks).alias("forecast"),
    )


def _measure_training_period(training_counts: DataFrame) -> tuple[int, Column]:
    """Return the training length in hours and, per `slot`, the number of weeks with trades on that weekday.

    Counting only days with trades prevents an outlier timestamp far in the past from diluting the forecast.
    """
    day = floor_div(col("hour"), 24)
    weekdays = (
        training_counts.groupBy(pmod(day, lit(7)).alias("weekday"))
        .agg(count_distinct(day).alias("weeks"), F.min("hour").alias("first_hour"))
        .collect()
    )
    week_counts = {row.weekday: row.weeks for row in weekdays}
    weeks_by_weekday = lit([week_counts.get(weekday, 1) for weekday in range(7)])
    return (
        -min((row.first_hour for row in weekdays), default=-1),
        weeks_by_weekday[floor_div(col("slot"), 24)],
    )


def _aggregate_weekly_slots(counts: DataFrame, num_weeks: Column) -> DataFrame:
    """Count trades per exchange and slot: `seen` (training), `usual` (spikes capped) and `actual` (holdout)."""
    all_slots = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("slot")
    slot_grid = counts.select("exchange").distinct().select("exchange", all_slots)
    training_count = when(col("hour") < 0, col("count")).otherwise(0)
    holdout_count = when(col("hour") == col("slot"), col("count")).otherwise(0)

    other_weeks_total = F.sum(training_count) - F.max(training_count)
    burst_cap = (
        BURST_FACTOR * try_divide(other_weeks_total, num_weeks - 1) + BURST_SLACK
    )
    return (
        counts.withColumn("slot", pmod("hour", lit(HOURS_PER_WEEK)))
        .unionByName(slot_grid, allowMissingColumns=True)
        .groupBy("exchange", "slot")
        .agg(
            F.sum(training_count).alias("seen"),
            (other_weeks_total + least(F.max(training_count), burst_cap)).alias(
                "usual"
            ),
            F.sum(holdout_count).alias("actual"),
        )
    )


def _estimate_market_seasonality(slots: DataFrame) -> np.ndarray:
    """Return each slot's share of capped market-wide trades, shrunk toward a multiplicative day-by-hour model."""
    capped_counts = np.zeros((7, 24))
    for slot, trade_count in slots.groupBy("slot").sum("usual").collect():
        capped_counts.flat[slot] = trade_count
    total = max(capped_counts.sum(), 1)
    expected_counts = (
        np.outer(capped_counts.sum(axis=1), capped_counts.sum(axis=0)) / total
    )
    return (_shrink_to_prior(capped_counts, expected_counts) / total).ravel()


def _shrink_to_prior(observed, expected):
    """Shrink `observed` toward `expected`, giving `observed` more weight as `expected` grows."""
    return expected * (observed + PRIOR_TRADES) / (expected + PRIOR_TRADES)
