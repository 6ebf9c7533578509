"""Price and size deviations from market baselines, used as features by the scoring models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    percentile,
    rint,
    when,
)

from tradeflow.functions.columns import all_positive
from tradeflow.functions.times import utc_date
from tradeflow.market.trades import (
    INSTRUMENT_KEYS,
    INSTRUMENT_DAY_KEYS,
    filter_valid_trades,
)
from tradeflow.sources.workspace import broadcast_if_small

# Bucket width for log prices. Bucketing bounds the distinct values held in memory to compute a median.
_PRICE_STEP = 0.001
# Minimum sample sizes. Below these, a daily median or quartile may be the trade being scored.
_TRADES_FOR_MEDIAN, _TRADES_FOR_QUARTILES = 3, 8
_NEARBY_DAYS = 2
# Maximum interquartile range of the log price on a low-volatility day.
_BASELINE_SPREAD = 0.03
_PRIOR_TRADES = 5


def with_price_deviation(trades: DataFrame, market_trades: DataFrame) -> DataFrame:
    """Add `price_deviation`: the log ratio of each trade's price to the reference price in `market_trades`.

    The reference price is the instrument's daily median, falling back to the median over nearby trading
    days when there are too few trades. The deviation is divided by the daily volatility factor, which is
    added as `turbulence`. The deviation is null if either price is missing.
    """
    deviation = when(
        all_positive("price"), (log("price") - col("usual")) / col("turbulence")
    )
    return (
        trades.withColumn("trade_date", utc_date(col("timestamp")))
        .join(
            broadcast_if_small(_compute_reference_prices(market_trades)),
            list(INSTRUMENT_DAY_KEYS),
            "left",
        )
        .select(*trades.columns, deviation.alias("price_deviation"), "turbulence")
    )


def _compute_reference_prices(market_trades: DataFrame) -> DataFrame:
    """Return each instrument's daily reference log price (`usual`) and volatility factor (`turbulence`, >= 1)."""
    price_bucket = (rint(log("price") / _PRICE_STEP) * _PRICE_STEP).alias("level")
    quartiles = percentile("level", [0.25, 0.5, 0.75], col("count"))
    daily_stats = (
        filter_valid_trades(market_trades)
        .groupBy(*INSTRUMENT_DAY_KEYS, price_bucket)
        .count()
        .groupBy(*INSTRUMENT_DAY_KEYS)
        .agg(
            quartiles[1].alias("median"),
            (quartiles[2] - quartiles[0]).alias("spread"),
            F.sum("count").alias("trades"),
        )
    )
    count = col("trades")
    window = Window.partitionBy(*INSTRUMENT_KEYS).orderBy("trade_date")
    rolling_median = percentile("median", 0.5, count).over(
        window.rowsBetween(-_NEARBY_DAYS, _NEARBY_DAYS)
    )
    reference_log_price = when(count >= _TRADES_FOR_MEDIAN, col("median")).otherwise(
        rolling_median
    )
    volatility = greatest(
        when(count >= _TRADES_FOR_QUARTILES, col("spread") / _BASELINE_SPREAD), lit(1)
    )
    return daily_stats.select(
        *INSTRUMENT_DAY_KEYS,
        reference_log_price.alias("usual"),
        volatility.alias("turbulence")
    )


def with_size_deviation(trades: DataFrame, market_trades: DataFrame) -> DataFrame:
    """Add `size_deviation`: each trade's log quantity minus its broker's smoothed mean log quantity.

    Broker means are shrunk toward the global mean, which dominates for brokers with few or no `market_trades`.
    """
    valid_trades = market_trades.filter(all_positive("quantity"))
    broker_stats = broadcast_if_small(
        valid_trades.groupBy("broker").agg(
            F.sum(log("quantity")).alias("log_sum"), F.count("*").alias("n")
        )
    )
    global_mean = broker_stats.agg(F.sum("log_sum") / F.sum("n")).first()[0] or 0.0
    smoothed_mean = (col("log_sum") + _PRIOR_TRADES * global_mean) / (
        col("n") + _PRIOR_TRADES
    )
    baseline = coalesce(smoothed_mean, lit(global_mean))
    deviation = when(all_positive("quantity"), log("quantity") - baseline)
    return trades.join(broker_stats, "broker", "left").select(
        *trades.columns, deviation.alias("size_deviation")
    )
