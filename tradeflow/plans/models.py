"""Plans that train and apply models on the gold trades."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tradeflow.models import anomalies, bad_trades, forecast, segments
from tradeflow.sources.tables import read_table

FORECAST_CUTOFF = datetime(2025, 2, 24, tzinfo=UTC)
SCORING_CUTOFF = datetime(2025, 2, 10, tzinfo=UTC)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual trade counts per exchange for the week starting at `cutoff`."""
    return forecast.forecast_week(read_table(spark, data_dir, "gold_trades"), cutoff)


def broker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brokers into four segments by trading style."""
    return segments.segment_brokers(read_table(spark, data_dir, "gold_trades"))


def bad_trade_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCORING_CUTOFF
) -> DataFrame:
    """Predict the probability of an entry error for each review that is unlabelled or at or after `cutoff`."""
    reviews_df = read_table(spark, data_dir, "trade_reviews")
    return bad_trades.score_reviews(
        reviews_df, read_table(spark, data_dir, "gold_trades"), cutoff
    )


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold trade with its anomaly score and the reason for it."""
    return anomalies.score_anomalies(read_table(spark, data_dir, "gold_trades"))
