"""Classifier for trade entry errors, trained on manual review labels."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    unix_micros,
    when,
)

from tradeflow.functions.columns import all_positive
from tradeflow.functions.times import epoch_micros
from tradeflow.models.market_context import with_price_deviation, with_size_deviation
from tradeflow.sources.workspace import materialize

# Each signal is encoded as piecewise-linear ramps between these knots. This lets a linear model learn
# the threshold at which a deviation becomes abnormal, and keeps outliers from dominating the fit.
PRICE_DEVIATION_KNOTS = (0.02, 0.04, 0.08, 0.16, 0.5)
TURBULENCE_KNOTS = (1.0, 4.0, 8.0)
SIZE_DEVIATION_KNOTS = (1.0, 2.0, 3.0, 4.0)
LOG_QUANTITY_KNOTS = (3.0, 5.0, 7.0, 9.0)


def score_reviews(
    reviews: DataFrame, market_trades: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the labeled reviews of trades before `cutoff` and score the remaining reviews.

    `score` is the error probability from logistic regression. Features measure how far price and
    quantity deviate from typical values in `market_trades`. Ids and later labels are not used.
    """
    label = col("is_error")
    is_training = label.isNotNull() & (unix_micros("timestamp") < epoch_micros(cutoff))
    enriched_reviews = with_size_deviation(
        with_price_deviation(reviews, market_trades), market_trades
    )
    examples = materialize(
        enriched_reviews.select(
            "review_id",
            label,
            coalesce(is_training, lit(False)).alias("is_training"),
            _build_features().alias("features"),
        )
    ).withColumn("features", array_to_vector("features"))
    training = examples.filter("is_training").select(
        "features", label.cast("double").alias("label")
    )
    holdout = examples.filter(~col("is_training"))

    error_count, training_count = training.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    if error_count in (0, training_count):
        # With fewer than two classes in the training set, fall back to the Laplace-smoothed base rate.
        return holdout.select(
            "review_id",
            label,
            lit((error_count + 1) / (training_count + 2)).alias("score"),
        )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(holdout).select("review_id", label, score)


def _build_features() -> Column:
    return array(
        *_ramp_features(F.abs("price_deviation"), PRICE_DEVIATION_KNOTS),
        *_ramp_features(col("turbulence"), TURBULENCE_KNOTS),
        *_ramp_features(F.abs("size_deviation"), SIZE_DEVIATION_KNOTS),
        *_ramp_features(
            when(all_positive("quantity"), log("quantity")), LOG_QUANTITY_KNOTS
        ),
        col("price_deviation").isNull().cast("double"),
        col("size_deviation").isNull().cast("double"),
    )


def _ramp_features(signal: Column, knots: tuple[float, ...]) -> list[Column]:
    """Build one linear ramp per pair of adjacent knots, clipped to [0, 1]. Nulls map to 0."""
    return [
        least(greatest((signal - low) / (high - low), lit(0.0)), lit(1.0))
        for low, high in zip(knots, knots[1:])
    ]
