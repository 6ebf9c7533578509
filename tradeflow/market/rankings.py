"""Top-N rankings. Spark limits each task's rows to the top N per group before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lag, row_number, when

from tradeflow.market.bars import build_daily_bars
from tradeflow.market.trades import INSTRUMENT_KEYS, filter_valid_trades


def get_largest_trades(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each instrument's `top_n` trades by notional, breaking ties on the other columns."""
    tie_breakers = ["timestamp", "id", "price", "quantity", "broker", "exchange"]
    rank_window = Window.partitionBy(*INSTRUMENT_KEYS).orderBy(
        desc("notional"), *tie_breakers
    )
    return (
        filter_valid_trades(trades)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*INSTRUMENT_KEYS, "place", "notional", *tie_breakers[1:], "timestamp")
    )


def get_top_movers(trades: DataFrame, listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` gainers and `top_n` losers per day and currency.

    Price changes are measured from the close of the instrument's previous trading day. Issuer and
    sector come from `listings` and are null for unlisted symbols.
    """
    previous_close = lag("close").over(
        Window.partitionBy(*INSTRUMENT_KEYS).orderBy("trade_date")
    )
    ratio = col("ratio")
    price_changes = (
        build_daily_bars(trades)
        .withColumn("previous_close", previous_close)
        .withColumn("ratio", col("close") / col("previous_close"))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "up").otherwise("down"))
    )
    partition_keys = ["trade_date", "currency", "direction"]
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(sort_key, "symbol")
    )
    return (
        price_changes.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(listings, "symbol", "left")
        .select(
            *partition_keys,
            "place",
            "symbol",
            "issuer",
            "sector",
            "close",
            "previous_close",
            "ratio"
        )
    )
