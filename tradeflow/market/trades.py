"""Trade validation, grouping keys and derived columns shared by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeflow.functions.columns import all_positive, all_not_null
from tradeflow.functions.times import utc_date

# Prices are only comparable within one symbol and currency.
INSTRUMENT_KEYS = ("symbol", "currency")
INSTRUMENT_DAY_KEYS = (*INSTRUMENT_KEYS, "trade_date")


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with non-null instrument keys and timestamp, and a finite, positive price and quantity.

    Adds `trade_date` and `notional`, the trade's value in its currency.
    """
    valid_trades = trades.filter(
        all_not_null(*INSTRUMENT_KEYS, "timestamp") & all_positive("price", "quantity")
    )
    return valid_trades.withColumns(
        {
            "trade_date": utc_date(col("timestamp")),
            "notional": col("price") * col("quantity"),
        }
    )
