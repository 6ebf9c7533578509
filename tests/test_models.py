import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id, when

from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    rows,
    make_trade,
    create_trades_df,
)
from tradeflow.feeds import TRADE_COLUMNS
from tradeflow.models.anomalies import score_anomalies
from tradeflow.models.bad_trades import score_reviews
from tradeflow.models.forecast import forecast_week
from tradeflow.models.market_context import with_price_deviation
from tradeflow.models.segments import segment_brokers
from tradeflow.plans import models
from tradeflow.sources.tables import read_table


def area_under_curve(scored: pd.DataFrame, score_column: str) -> float:
    labeled = scored.dropna(subset="is_error")
    is_error = labeled["is_error"].astype(bool)
    n_pos, n_neg = is_error.sum(), (~is_error).sum()
    return (labeled[score_column].rank()[is_error].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_forecast_beats_mean_baseline_on_holdout_week(spark, data_dir):
    week = to_pandas(models.hourly_volume_forecast(spark, data_dir))
    assert (week.groupby("exchange").size() == 168).all() and week["forecast"].between(
        0, 1e9
    ).all()
    squared_errors = {
        name: ((week[name] - week["actual"]) ** 2).sum()
        for name in ("forecast", "baseline")
    }
    assert squared_errors["forecast"] <= 0.85 * squared_errors["baseline"]


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark):
    history = [
        make_trade(timestamp=at(weeks=-lag, hours=9))
        for lag in (1, 2, 3)
        for _ in range(4)
    ]
    holdout = [
        make_trade(timestamp=at(hours=5)),
        make_trade(exchange="NEW"),
        make_trade(timestamp=at(weeks=1)),
    ]
    incomplete = [
        make_trade(timestamp=None),
        make_trade(exchange=None, timestamp=at(weeks=-9)),
    ]
    forecast_df = forecast_week(
        create_trades_df(spark, history + holdout + incomplete), at(0)
    )
    assert_same_rows(
        forecast_df,
        [
            ("X", at(hours=h), int(h == 5), 12 / (3 * 168 - 9), 4.0 * (h == 9))
            for h in range(168)
        ],
    )


def test_forecast_is_robust_to_duplicates_and_outlier_timestamp(spark):
    history = [
        make_trade(timestamp=at(weeks=-lag, hours=9))
        for lag in range(1, 9)
        for _ in range(4)
    ]
    noise = [history[0]] * 5000 + [make_trade(timestamp=at(weeks=-2000))]
    (forecast,) = rows(
        forecast_week(create_trades_df(spark, history + noise), at(0)).agg(
            F.max("forecast")
        )
    )[0]
    assert 3 < forecast < 8


def within_cluster_sum_of_squares(points: np.ndarray, segments) -> float:
    clusters = (points[np.asarray(segments) == segment] for segment in set(segments))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def standardise_features(brokers: pd.DataFrame) -> np.ndarray:
    points = np.column_stack(
        [np.log(brokers["trades"]), brokers[["mean_log_quantity", "night_share"]]]
    )
    return (points - points.mean(axis=0)) / points.std(axis=0)


def test_segmentation_matches_brute_force_optimum(spark):
    rng = random.Random(5)
    trades = [make_trade(broker="Too Few"), make_trade(broker=None)] * 19
    for broker in "abcdefg":
        quantity = rng.uniform(1, 900)
        night_share = rng.random()
        for _ in range(rng.randrange(20, 90)):
            hour = 7 if rng.random() < night_share else 8
            trades.append(
                make_trade(broker=broker, quantity=quantity, timestamp=at(hours=hour))
            )
    brokers = to_pandas(segment_brokers(create_trades_df(spark, trades)))
    points = standardise_features(brokers)
    min_wcss = min(
        within_cluster_sum_of_squares(points, (0, *labels))
        for labels in itertools.product(range(4), repeat=6)
    )
    assert set(brokers["broker"]) == set("abcdefg") and set(brokers["segment"]) == {
        0,
        1,
        2,
        3,
    }
    assert within_cluster_sum_of_squares(points, brokers["segment"]) == pytest.approx(
        min_wcss
    )


def test_segmentation_is_deterministic_and_close_to_best_random_restart(
    spark, data_dir
):
    trades_df = read_table(spark, data_dir, "gold_trades")
    brokers = to_pandas(segment_brokers(trades_df).orderBy("broker"))
    assert brokers["segment"].equals(
        to_pandas(segment_brokers(trades_df.repartition(7)).orderBy("broker"))[
            "segment"
        ]
    )

    points = standardise_features(brokers)
    rng = np.random.default_rng(0)

    def run_kmeans_trial() -> float:
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = [
                points[segments == segment].mean(axis=0) for segment in set(segments)
            ]
        return within_cluster_sum_of_squares(points, segments)

    assert within_cluster_sum_of_squares(points, brokers["segment"]) <= 1.1 * min(
        run_kmeans_trial() for _ in range(500)
    )


def test_segmentation_isolates_outlier_and_balances_remaining_brokers(spark):
    broker = col("id") % 5001
    trades_df = spark.range(5001 * 20).select(
        broker.cast("string").alias("broker"),
        when(broker == 0, 1e6).otherwise(100 + broker * 1e-5).alias("quantity"),
        lit(at(hours=12)).alias("timestamp"),
    )
    sizes = sorted(
        count
        for _, count in rows(segment_brokers(trades_df).groupBy("segment").count())
    )
    assert sizes == [1, *[pytest.approx(5000 / 3, rel=0.25)] * 3]


def test_brokers_with_identical_features_share_a_segment(spark):
    trades = [
        make_trade(broker=broker, quantity=0.1) for broker in "abcde" for _ in range(20)
    ]
    assert (
        rows(segment_brokers(create_trades_df(spark, trades)).select("segment"))
        == [(0,)] * 5
    )


def test_classifier_detects_errors_in_holdout_reviews(spark, large_dir):
    scored = to_pandas(models.bad_trade_classifier(spark, large_dir))
    assert scored["score"].between(0, 1).all() and scored["review_id"].is_unique
    assert area_under_curve(scored, "score") >= 0.85


def test_scores_do_not_depend_on_ids_or_holdout_labels(spark, data_dir):
    reviews_df, market_df = (
        read_table(spark, data_dir, name) for name in ("trade_reviews", "gold_trades")
    )
    is_before_cutoff = col("timestamp") < models.SCORING_CUTOFF
    altered_df = reviews_df.repartition(3).withColumns(
        {
            "review_id": -col("review_id"),
            "is_error": when(is_before_cutoff, col("is_error")).otherwise(
                ~col("is_error")
            ),
        }
    )
    scored = to_pandas(
        score_reviews(reviews_df, market_df, models.SCORING_CUTOFF).orderBy("review_id")
    )
    rescored = to_pandas(
        score_reviews(altered_df, market_df, models.SCORING_CUTOFF).orderBy(
            desc("review_id")
        )
    )
    assert (
        len(scored)
        == reviews_df.count()
        - reviews_df.where(is_before_cutoff & col("is_error").isNotNull()).count()
    )
    assert np.allclose(scored["score"], rescored["score"], rtol=0, atol=1e-9)
    assert area_under_curve(scored, "score") >= 0.7


def test_reviews_get_default_score_without_training_data(spark):
    trades_df = create_trades_df(
        spark, [make_trade(), {}, make_trade(price=math.nan, quantity=math.inf)]
    )
    reviews_df = trades_df.withColumns(
        {"review_id": monotonically_increasing_id(), "is_error": lit(True)}
    )
    assert (
        rows(score_reviews(reviews_df, trades_df, at(0)).select("score"))
        == [(0.5,)] * 3
    )


def test_price_deviation_is_lower_under_high_volatility(spark):
    stable_trades = [make_trade(symbol="CALM")] * 9
    volatile_trades = [
        make_trade(symbol="WILD", price=price) for price in (70.0, 100.0, 130.0)
    ] * 3
    trades_df = create_trades_df(
        spark,
        [make_trade(symbol=symbol, price=120.0) for symbol in ("CALM", "WILD", "NEW")],
    )
    enriched_df = with_price_deviation(
        trades_df, create_trades_df(spark, stable_trades + volatile_trades)
    )
    deviation = dict(rows(enriched_df.select("symbol", "price_deviation")))
    assert deviation["CALM"] == pytest.approx(math.log(1.2), abs=0.001)
    assert 0 < deviation["WILD"] < 0.01 and deviation["NEW"] is None


def test_each_anomaly_type_gets_high_score_and_matching_reason(spark):
    day_trades = [make_trade(id=0, timestamp=at(hours=12))] * 500
    night_trades = [
        make_trade(id=0, broker="Night", exchange="Y", quantity=900.0)
    ] * 500
    overrides_by_reason = {
        "price": {"price": 150.0},
        "size": {"quantity": 900.0},
        "venue": {"exchange": "Y"},
        "hour": {"timestamp": at(0)},
        "broker": {"broker": "Unheard Of"},
    }
    anomalies = [
        day_trades[0] | overrides | {"id": n}
        for n, overrides in enumerate(overrides_by_reason.values(), start=1)
    ]
    scored = collect_dicts(
        score_anomalies(
            create_trades_df(spark, [*day_trades, *night_trades, *anomalies, {}])
        ).orderBy("id")
    )
    (null_row,), normal_rows, anomalous_rows = scored[:1], scored[1:-5], scored[-5:]
    assert len(normal_rows) == 1000 and math.isfinite(null_row["anomaly_score"])
    assert [row["main_reason"] for row in anomalous_rows] == list(overrides_by_reason)
    assert min(row["anomaly_score"] for row in anomalous_rows) > 3 * max(
        row["anomaly_score"] for row in normal_rows
    )


def test_unsupervised_anomaly_scores_rank_labeled_errors_high(spark, data_dir):
    scored_df = models.trade_anomaly_scores(spark, data_dir)
    assert (
        scored_df.where("anomaly_score >= 0").count()
        == read_table(spark, data_dir, "gold_trades").count()
    )
    reviewed_df = read_table(spark, data_dir, "trade_reviews").join(
        scored_df.distinct(), list(TRADE_COLUMNS)
    )
    assert area_under_curve(to_pandas(reviewed_df), "anomaly_score") >= 0.75


def test_all_models_return_finite_results_on_edge_case_data(spark, awkward_dir):
    assert (
        to_pandas(models.bad_trade_classifier(spark, awkward_dir, at(days=20)))["score"]
        .between(0, 1)
        .all()
    )
    assert np.isfinite(
        to_pandas(models.trade_anomaly_scores(spark, awkward_dir))["anomaly_score"]
    ).all()
    week = to_pandas(models.hourly_volume_forecast(spark, awkward_dir, at(days=21)))
    assert len(week) and np.isfinite(week["forecast"]).all()
    brokers = to_pandas(models.broker_segments(spark, awkward_dir))
    assert brokers["segment"].nunique() == min(len(brokers), 4) > 1
