"""OHLCV (open, high, low, close, volume) bars per instrument and period.

Trades are ordered by timestamp, id (nulls first) and price, so results do not depend on arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tradeflow.functions.times import period_start
from tradeflow.market.trades import INSTRUMENT_KEYS, filter_valid_trades


def build_daily_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per instrument and trade date."""
    bars = combine_bars(trades_to_bars(trades, col("trade_date")), "trade_date")
    return bars.drop("first_trade", "last_trade")


def build_period_bars(
    trades: DataFrame, period_micros: int, start_column: str
) -> DataFrame:
    """Build one bar per instrument and period of `period_micros` microseconds."""
    bar_start = period_start(col("timestamp"), period_micros).alias(start_column)
    return combine_bars(trades_to_bars(trades, bar_start), start_column)


def trades_to_bars(trades: DataFrame, period: Column) -> DataFrame:
    """Convert each valid trade to a single-trade bar. `period` must be a named column."""
    sort_key = struct("timestamp", "id", "price")
    return filter_valid_trades(trades).select(
        *INSTRUMENT_KEYS,
        period,
        *(col("price").alias(name) for name in ("open", "high", "low", "close")),
        lit(1).cast("long").alias("trades"),
        col("quantity").alias("volume"),
        "notional",
        col("price").alias("vwap"),
        sort_key.alias("first_trade"),
        sort_key.alias("last_trade"),
    )


def combine_bars(bars: DataFrame, period_column: str) -> DataFrame:
    """Merge bars with the same instrument and period.

    The result retains `first_trade` and `last_trade`, so it can be merged again with late-arriving data.
    """
    first_trade = F.min("first_trade")
    last_trade = F.max("last_trade")
    return bars.groupBy(*INSTRUMENT_KEYS, period_column).agg(
        first_trade["price"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_trade["price"].alias("close"),
        *(F.sum(name).alias(name) for name in ("trades", "volume", "notional")),
        (F.sum("notional") / F.sum("volume")).alias("vwap"),
        first_trade.alias("first_trade"),
        last_trade.alias("last_trade"),
    )
