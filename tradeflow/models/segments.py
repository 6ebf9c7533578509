"""Cluster brokers by trading style."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from tradeflow.functions.columns import all_positive, all_not_null
from tradeflow.functions.times import utc_hour
from tradeflow.operators.k_means import fit_centres, argmin, squared_distances
from tradeflow.sources.workspace import materialize

NIGHT_END_HOUR = 8

# Digits beyond this precision are noise that depends on floating-point summation order.
_ROUNDING_DIGITS = 9


def segment_brokers(
    trades: DataFrame, num_segments: int = 4, min_trades: int = 20, seed: int = 0
) -> DataFrame:
    """Return the features and k-means `segment` of each broker with at least `min_trades` trades.

    Clustering uses three standardized features: log trade count, mean log quantity and the share of
    trades made at night.
    """
    brokers = materialize(
        trades.filter(all_not_null("broker", "timestamp") & all_positive("quantity"))
        .groupBy("broker")
        .agg(
            count("*").alias("trades"),
            avg(log("quantity")).alias("mean_log_quantity"),
            avg((utc_hour(col("timestamp")) < NIGHT_END_HOUR).cast("int")).alias(
                "night_share"
            ),
        )
        .filter(col("trades") >= min_trades)
    )
    features = _standardize_features(
        brokers, [log("trades"), col("mean_log_quantity"), col("night_share")]
    )
    if not (
        centres := fit_centres(
            brokers.select(features.alias("point")), num_segments, seed=seed
        )
    ):
        return brokers.withColumn("segment", lit(0))
    return brokers.withColumn(
        "segment", argmin(squared_distances(features, lit(centres)))
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(*(struct(avg(x), stddev_pop(x)) for x in features)).first()
    scaled = [
        (
            F.round((feature - mean) / stddev, _ROUNDING_DIGITS)
            if round(stddev or 0.0, _ROUNDING_DIGITS)
            else lit(0.0)
        )
        for feature, (mean, stddev) in zip(features, moments)
    ]
    return array(*scaled)
