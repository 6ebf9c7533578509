"""Price time series.

Trades are aggregated to one row per period before sorting, so window partition size is bounded by
the number of periods rather than by a symbol's trade count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from tradeflow.functions.columns import floor_div
from tradeflow.functions.times import (
    HOUR,
    MINUTE,
    micros_between,
    period_start,
    add_micros,
    utc_date,
)
from tradeflow.market.bars import build_period_bars
from tradeflow.market.trades import (
    INSTRUMENT_KEYS,
    INSTRUMENT_DAY_KEYS,
    filter_valid_trades,
)
from tradeflow.operators.smoothing import with_ema
from tradeflow.operators.trailing import compute_trailing_sums


def compute_rolling_vwap(
    trades: DataFrame, window_micros: int = 5 * MINUTE
) -> DataFrame:
    """Compute the VWAP over the trailing `window_micros` microseconds at each trade timestamp."""
    measures = {
        "trades": lit(1),
        "volume": col("quantity"),
        "notional": col("notional"),
    }
    sums = compute_trailing_sums(
        filter_valid_trades(trades),
        INSTRUMENT_KEYS,
        "timestamp",
        window_micros,
        measures,
    )
    return sums.withColumn("vwap", col("notional") / col("volume")).drop("notional")


def resample_hourly_prices(trades: DataFrame, max_fill_hours: int = 24) -> DataFrame:
    """Resample to hourly prices, filling up to `max_fill_hours` of each gap between hours with trades.

    Filled hours carry the last price forward and have zero volume.
    """
    next_start = lead("hour_start").over(
        Window.partitionBy(*INSTRUMENT_KEYS).orderBy("hour_start")
    )
    gap_hours = (
        floor_div(micros_between(col("hour_start"), col("next_start")), HOUR) - 1
    )
    filled_hours = least(coalesce(gap_hours, lit(0)), lit(max_fill_hours))
    is_filled = col("hours_later") > 0
    return (
        build_period_bars(trades, HOUR, "hour_start")
        .withColumns(
            {"next_start": next_start, "last_time": col("last_trade.timestamp")}
        )
        .withColumn("hours_later", explode(sequence(lit(0), filled_hours)))
        .select(
            *INSTRUMENT_KEYS,
            add_micros(col("hour_start"), col("hours_later") * HOUR).alias(
                "hour_start"
            ),
            when(is_filled, 0).otherwise(col("trades")).alias("trades"),
            when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
            col("close").alias("last_price"),
            "last_time",
        )
    )


def compute_realized_volatility(
    trades: DataFrame, period_micros: int = 5 * MINUTE
) -> DataFrame:
    """Compute realized volatility per instrument and day.

    Volatility is the square root of the sum of squared log returns between period closes. Periods
    without trades are skipped, and no return spans midnight.
    """
    previous_close = lag("close").over(
        Window.partitionBy(*INSTRUMENT_DAY_KEYS).orderBy("slot_start")
    )
    log_return = log(col("close") / col("close_before"))
    return (
        build_period_bars(trades, period_micros, "slot_start")
        .withColumn("trade_date", utc_date(col("slot_start")))
        .withColumn("close_before", previous_close)
        .filter(col("close_before").isNotNull())
        .groupBy(*INSTRUMENT_DAY_KEYS)
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return**2)).alias("volatility"),
        )
    )


def compute_price_ema(
    trades: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute hourly VWAP with fast and slow exponential moving averages over the full history.

    A span of n gives a smoothing factor of 2 / (n + 1). Hours without trades are skipped.
    """
    hourly_vwap = (
        filter_valid_trades(trades)
        .groupBy(
            *INSTRUMENT_KEYS, period_start(col("timestamp"), HOUR).alias("hour_start")
        )
        .agg((F.sum("notional") / F.sum("quantity")).alias("vwap"))
    )
    return with_ema(
        hourly_vwap,
        INSTRUMENT_KEYS,
        "hour_start",
        "vwap",
        fast=2 / (fast_span + 1),
        slow=2 / (slow_span + 1),
    )
