"""Unsupervised anomaly scoring for trades.

The model covers five features: the broker, the deviation from the market price, and the size, venue
and hour conditioned on the broker. A trade's score is its surprisal (negative log probability) under
that model. It is the sum of the per-feature surprisals, which show what made the trade unusual.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    floor,
    greatest,
    inline,
    lit,
    log,
    log2,
    struct,
    when,
    xxhash64,
)

from tradeflow.functions.columns import all_positive
from tradeflow.functions.times import utc_hour
from tradeflow.models.market_context import with_price_deviation
from tradeflow.sources.workspace import broadcast_if_small, materialize

# Smoothing strength: the trade count at which a broker's own distribution and the market prior weigh equally.
PRIOR_TRADES = 20.0
# Absolute price deviations up to this threshold all fall into the same baseline bin.
ORDINARY_DEVIATION = 0.04


def score_anomalies(trades: DataFrame) -> DataFrame:
    """Add `anomaly_score`, its five per-feature surprisals and `main_reason` to each trade.

    `main_reason` is the feature whose surprisal most exceeds its own mean. Missing or invalid values
    are treated as a regular category, so they score high only if they are rare.
    """
    features = _categorical_features()
    scored = with_price_deviation(trades, trades)
    model = materialize(_fit_surprisal_model(scored, features, trades.count()))
    for name, (context, category) in features.items():
        surprisal_lookup = model.filter(F.col("trait") == name).select(
            "given", "category", F.col("surprise").alias(f"{name}_surprise")
        )
        with_join_keys = scored.withColumns({"given": context, "category": category})
        scored = with_join_keys.join(
            broadcast_if_small(surprisal_lookup), ["given", "category"], "left"
        )

    surprisals = {name: F.col(f"{name}_surprise") for name in features}
    mean_surprisals = dict(
        model.groupBy("trait").agg(F.sum(F.col("surprise") * F.col("share"))).collect()
    )
    top_feature = greatest(
        *(
            struct(
                (col - mean_surprisals.get(name, 0)).alias("by"),
                lit(name).alias("name"),
            )
            for name, col in surprisals.items()
        )
    )
    return scored.select(
        *trades.columns,
        sum(surprisals.values()).alias("anomaly_score"),
        *surprisals.values(),
        top_feature["name"].alias("main_reason"),
    )


def _categorical_features() -> dict[str, tuple[Column, Column]]:
    """Return the hashed (conditioning context, category) columns for each feature.

    Numeric values are binned on a log2 scale. Hashing encodes every category, including null, as an integer.
    """
    broker, no_context = F.col("broker"), lit(0)
    deviation = F.abs("price_deviation") / ORDINARY_DEVIATION
    features = {
        "price": (no_context, when(deviation <= 1, 0).otherwise(ceil(log2(deviation)))),
        "size": (broker, when(all_positive("quantity"), floor(log2("quantity")))),
        "venue": (broker, F.col("exchange")),
        "hour": (broker, utc_hour(F.col("timestamp"))),
        "broker": (no_context, broker),
    }
    return {
        name: (xxhash64(context), xxhash64(category))
        for name, (context, category) in features.items()
    }


def _fit_surprisal_model(
    trades: DataFrame, features: dict[str, tuple[Column, Column]], total_trades: int
) -> DataFrame:
    """Compute the surprisal and share of `total_trades` for each observed (feature, context, category)."""
    feature_structs = [
        struct(
            lit(name).alias("trait"), context.alias("given"), category.alias("category")
        )
        for name, (context, category) in features.items()
    ]
    observations = trades.select(inline(array(*feature_structs)))
    counts = materialize(observations.groupBy("trait", "given", "category").count())
    market_priors = counts.groupBy("trait", "category").agg(
        (F.sum("count") / total_trades).alias("market_share")
    )
    context_totals = counts.groupBy("trait", "given").agg(
        F.sum("count").alias("own_trades")
    )
    probability = (F.col("count") + PRIOR_TRADES * F.col("market_share")) / (
        F.col("own_trades") + PRIOR_TRADES
    )
    return (
        counts.join(market_priors, ["trait", "category"])
        .join(context_totals, ["trait", "given"])
        .withColumns(
            {
                "surprise": F.abs(log(probability)),
                "share": F.col("count") / total_trades,
            }
        )
        .select("trait", "given", "category", "surprise", "share")
    )
