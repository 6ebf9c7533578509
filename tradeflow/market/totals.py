"""Trade aggregates and distributions for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    percentile_approx,
)

from tradeflow.functions.columns import all_positive
from tradeflow.market.trades import INSTRUMENT_KEYS, filter_valid_trades
from tradeflow.operators.as_of import as_of_join


def build_trade_cube(trades: DataFrame) -> DataFrame:
    """Build a cube of trade totals by date, exchange and broker for each currency.

    Rolled-up dimensions are null and flagged in the `level` bitmask: 4 for date, 2 for exchange and
    1 for broker. This distinguishes subtotals from nulls in the data.
    """
    dimensions = ["trade_date", "exchange", "broker"]
    grouping_sets = [
        ["currency", *(name for bit, name in enumerate(dimensions) if mask >> bit & 1)]
        for mask in range(2 ** len(dimensions))
    ]
    # Pre-aggregate at the finest grain to avoid replicating every trade across the eight grouping sets.
    base_totals = (
        filter_valid_trades(trades)
        .groupBy("currency", *dimensions, "symbol")
        .agg(
            count("*").alias("n"),
            F.sum("quantity").alias("q"),
            F.sum("notional").alias("v"),
        )
    )
    totals = base_totals.groupingSets(grouping_sets, "currency", *dimensions).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("n").alias("trades"),
        count_distinct("symbol").alias("symbols"),
        F.sum("q").alias("volume"),
        F.sum("v").alias("notional"),
    )
    return totals.select(
        "currency", "level", *dimensions, "trades", "symbols", "volume", "notional"
    )


def estimate_notional_quantiles(
    trades: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 notional per instrument using mergeable quantile sketches.

    Each estimate is an observed value whose rank error is at most `relative_error` times the group size.
    """
    estimates = percentile_approx(
        "notional", [0.5, 0.9, 0.99], round(1 / relative_error)
    )
    return (
        filter_valid_trades(trades)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(
            count("*").alias("trades"),
            *(estimates[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        )
    )


def convert_to_base_currency(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each trade's as-of exchange rate and its notional in the base currency.

    Only finite, positive rates are used, taking the highest when several share a timestamp. Trades
    before their currency's first quote are kept with a null `base_notional`.
    """
    quotes = (
        rates.filter(all_positive("rate"))
        .groupBy("currency", "quoted_at")
        .agg(F.max("rate").alias("rate"))
    )
    with_rate = as_of_join(
        trades, quotes, "currency", event_time="timestamp", quote_time="quoted_at"
    )
    return with_rate.withColumn(
        "base_notional", col("price") * col("quantity") * col("rate")
    )
