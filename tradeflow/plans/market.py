"""Plans that compute market analytics from the gold trades."""

from pyspark.sql import DataFrame, SparkSession

from tradeflow.market import (
    bars,
    brokers,
    rankings,
    series,
    totals,
    typical_prices,
    venue_gaps,
)
from tradeflow.operators.sampling import sample_per_group
from tradeflow.sources.tables import read_table
from tradeflow.sources.workspace import new_scratch_path, materialize


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily bars table."""
    bars_df = bars.build_daily_bars(read_table(spark, data_dir, "gold_trades"))
    return materialize(bars_df, new_scratch_path(spark, "bars"))


def trade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by day, exchange and broker, including all subtotals."""
    return totals.build_trade_cube(read_table(spark, data_dir, "gold_trades"))


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of notional value per symbol and currency."""
    return totals.estimate_notional_quantiles(
        read_table(spark, data_dir, "gold_trades")
    )


def trades_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade's value to the base currency using the exchange rate as of the trade time."""
    trades_df = read_table(spark, data_dir, "gold_trades")
    converted_df = totals.convert_to_base_currency(
        trades_df, read_table(spark, data_dir, "fx_rates")
    )
    return converted_df.drop("price", "broker", "quantity", "exchange")


def top_trades_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades per symbol and currency."""
    return rankings.get_largest_trades(read_table(spark, data_dir, "gold_trades"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per day and currency."""
    trades_df = read_table(spark, data_dir, "gold_trades")
    return rankings.get_top_movers(trades_df, read_table(spark, data_dir, "listings"))


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-minute volume-weighted average price (VWAP) at each trade timestamp."""
    return series.compute_rolling_vwap(read_table(spark, data_dir, "gold_trades"))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to hourly intervals, forward-filling hours with no trades."""
    return series.resample_hourly_prices(read_table(spark, data_dir, "gold_trades"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from five-minute returns."""
    return series.compute_realized_volatility(
        read_table(spark, data_dir, "gold_trades")
    )


def smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of the hourly price."""
    return series.compute_price_ema(read_table(spark, data_dir, "gold_trades"))


def cross_venue_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price gaps between exchanges within one second."""
    return venue_gaps.compute_cross_venue_gaps(
        read_table(spark, data_dir, "gold_trades")
    )


def broker_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's weekly share of volume per exchange."""
    return brokers.compute_market_share(read_table(spark, data_dir, "gold_trades"))


def broker_price_vs_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each broker's prices to the daily VWAP."""
    return brokers.compare_price_to_vwap(read_table(spark, data_dir, "gold_trades"))


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the broker and symbol pairs that dominate trading (heavy hitters)."""
    return brokers.find_heavy_hitters(read_table(spark, data_dir, "gold_trades"))


def broker_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table mapping broker name variants to one canonical name per firm."""
    mapping_df = brokers.group_broker_names(read_table(spark, data_dir, "gold_trades"))
    return materialize(mapping_df, new_scratch_path(spark, "brokers"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced far from their symbol's daily median."""
    return typical_prices.find_price_outliers(
        read_table(spark, data_dir, "gold_trades")
    )


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols."""
    return typical_prices.compute_return_correlation(
        read_table(spark, data_dir, "gold_trades")
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of symbols whose prices move together."""
    return typical_prices.find_comovement_groups(
        read_table(spark, data_dir, "gold_trades")
    )


def sample_trades_per_symbol(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of 100 trades per symbol for spot checks."""
    trades_df = read_table(spark, data_dir, "gold_trades")
    return sample_per_group(trades_df, ["symbol"], size=100, seed=seed)
