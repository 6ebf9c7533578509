"""Reports based on each instrument's daily median price, which is robust to outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    unix_date,
)

from tradeflow.functions.columns import is_finite
from tradeflow.market.trades import (
    INSTRUMENT_KEYS,
    INSTRUMENT_DAY_KEYS,
    filter_valid_trades,
)
from tradeflow.operators import quantiles
from tradeflow.operators.components import connected_components
from tradeflow.operators.correlation import correlate_series
from tradeflow.sources.workspace import broadcast_if_small, materialize

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def find_price_outliers(
    trades: DataFrame, threshold: float = 5.0, min_trades: int = 5
) -> DataFrame:
    """Return trades priced more than `threshold` robust standard deviations from the daily median.

    Days with fewer than `min_trades` trades or a zero MAD (most trades share one price) are skipped.
    """
    keys = list(INSTRUMENT_DAY_KEYS)
    valid_trades = filter_valid_trades(trades)
    price_counts = quantiles.count_values(valid_trades, keys, "price")
    medians = quantiles.compute_medians(price_counts, keys, "price", "median_price")
    medians = medians.filter(col(quantiles.WEIGHT_COLUMN) >= min_trades).drop(
        quantiles.WEIGHT_COLUMN
    )

    deviation = col("price") - col("median_price")
    abs_deviations = price_counts.join(broadcast_if_small(medians), keys).withColumn(
        "distance", F.abs(deviation)
    )
    daily_mad = quantiles.compute_medians(
        abs_deviations, [*keys, "median_price"], "distance", "mad"
    )

    return (
        valid_trades.join(broadcast_if_small(daily_mad.filter(col("mad") > 0)), keys)
        .withColumn("score", deviation / (MAD_TO_SIGMA * col("mad")))
        .filter(F.abs("score") > threshold)
        .select(*trades.columns, "median_price", "mad", "score")
    )


def compute_return_correlation(
    trades: DataFrame, min_common_days: int = 3
) -> DataFrame:
    """Correlate the daily log returns of each symbol pair in a currency over their common days."""
    pairs = correlate_series(
        _compute_daily_returns(compute_daily_median_prices(trades)), min_common_days
    )
    return pairs.toDF("currency", "symbol_a", "symbol_b", "common_days", "correlation")


def find_comovement_groups(
    trades: DataFrame, min_correlation: float = 0.7, min_common_days: int = 20
) -> DataFrame:
    """Group each currency's symbols into connected components of the return correlation graph.

    An edge requires a correlation of at least `min_correlation`. Each group is identified by the
    symbol that sorts first, and `links` is a symbol's degree in the graph.
    """
    prices = materialize(compute_daily_median_prices(trades))
    correlated_pairs = correlate_series(
        _compute_daily_returns(prices), min_common_days, at_least=min_correlation
    )
    edges = materialize(
        correlated_pairs.select(col("group").alias("currency"), "a", "b")
    )
    components = connected_components(edges, ["currency"]).withColumnRenamed(
        "node", "symbol"
    )
    endpoints = edges.select("currency", explode(array("a", "b")).alias("symbol"))
    members = (
        prices.select(*INSTRUMENT_KEYS)
        .unionByName(
            endpoints.withColumn("is_link", lit(True)), allowMissingColumns=True
        )
        .unionByName(components, allowMissingColumns=True)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(
            coalesce(F.min("component"), col("symbol")).alias("group_symbol"),
            count("is_link").alias("links"),
        )
    )
    group_keys = ["currency", "group_symbol"]
    group_sizes = members.groupBy(*group_keys).agg(count("*").alias("group_size"))
    return members.join(group_sizes, group_keys).select(
        "currency", "symbol", "group_symbol", "group_size", "links"
    )


def compute_daily_median_prices(trades: DataFrame) -> DataFrame:
    """Compute the exact `median_price` per instrument and day."""
    price_counts = quantiles.count_values(
        filter_valid_trades(trades), INSTRUMENT_DAY_KEYS, "price"
    )
    return quantiles.compute_medians(
        price_counts, INSTRUMENT_DAY_KEYS, "price", "median_price"
    )


def _compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute log returns between consecutive calendar days, in the schema `correlate_series` expects."""
    epoch_day = unix_date("trade_date")
    previous_day_window = (
        Window.partitionBy(*INSTRUMENT_KEYS).orderBy(epoch_day).rangeBetween(-1, -1)
    )
    returns = prices.select(
        col("currency").alias("group"),
        col("symbol").alias("series"),
        epoch_day.alias("step"),
        log(
            col("median_price") / F.max("median_price").over(previous_day_window)
        ).alias("value"),
    )
    return returns.filter(is_finite(col("value")))
