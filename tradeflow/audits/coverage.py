"""Audit how well the reference data (listings and exchange rates) covers the trades joined to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_replace, upper

from tradeflow.functions.columns import WHITE_SPACE, all_not_null
from tradeflow.functions.times import DAY, micros_between, utc_date
from tradeflow.market.totals import convert_to_base_currency


def find_unlisted_symbols(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Return traded symbols that have no listing and so cannot be mapped to a sector or issuer.

    `listed_as` is the first listed symbol, in sort order, that matches when case and whitespace are
    ignored. If it is null, the listing itself is missing.
    """
    symbol_stats = (
        trades.filter(all_not_null("symbol"))
        .groupBy("symbol")
        .agg(
            count("*").alias("trades"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    normalised_symbol = _normalise_symbol(col("symbol"))
    symbol_lookup = listings.groupBy(normalised_symbol.alias("folded")).agg(
        F.min("symbol").alias("listed_as")
    )
    unlisted = symbol_stats.join(listings, "symbol", "left_anti").withColumn(
        "folded", normalised_symbol
    )
    return unlisted.join(symbol_lookup, "folded", "left").drop("folded")


def audit_rate_coverage(
    trades: DataFrame, rates: DataFrame, stale_after_micros: int = DAY
) -> DataFrame:
    """Count trades per currency and day whose quote is missing or older than `stale_after_micros`.

    Currency conversion uses the latest quote regardless of age, so a stalled rate feed raises no error.
    Trades with a null currency or timestamp count as unquoted and are grouped under null.
    """
    converted_trades = convert_to_base_currency(trades, rates)
    quote_age = micros_between(col("quoted_at"), col("timestamp"))
    return converted_trades.groupBy(
        "currency", utc_date(col("timestamp")).alias("trade_date")
    ).agg(
        count("*").alias("trades"),
        count_if(quote_age.isNull()).alias("unquoted"),
        count_if(quote_age > stale_after_micros).alias("stale"),
        F.max(quote_age).alias("max_age_micros"),
    )


def _normalise_symbol(symbol: Column) -> Column:
    return upper(regexp_replace(symbol, WHITE_SPACE, ""))
