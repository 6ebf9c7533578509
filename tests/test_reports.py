"""Tests for approximate reports and for edge cases that the SQL comparison tests do not cover."""

import itertools
import math
import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    make_message,
    create_messages_df,
    physical_plan,
    rows,
    table,
    make_trade,
    create_trades_df,
)
from tradeflow.audits import payloads, resends, tables
from tradeflow.market.trades import filter_valid_trades
from tradeflow.market.venue_gaps import compute_cross_venue_gaps
from tradeflow.plans import audits, market
from tradeflow.sources.tables import read_table


@pytest.mark.parametrize("rows_per_task", [60, 50_000])
def test_venue_gaps_match_brute_force_results(spark, rows_per_task):
    rng = random.Random(3)
    trades = [
        make_trade(
            symbol=rng.choice(["A", "A", "B", "B\0"]),
            exchange=rng.choice(["X", "X\0", "Y", "é", ""]),
            price=rng.choice(
                [99.0, 100.0, 1e-9, 1e12, rng.uniform(99, 101), rng.uniform(99, 101)]
            ),
            timestamp=at(rng.randrange(-8, 40) / 4, microseconds=rng.randrange(2)),
        )
        for _ in range(400)
    ] * 2
    gaps = defaultdict(list)
    for a, b in itertools.permutations(trades, 2):
        within_window = abs((a["timestamp"] - b["timestamp"]).total_seconds()) <= 1
        if (
            within_window
            and a["symbol"] == b["symbol"]
            and a["exchange"] < b["exchange"]
        ):
            signed_gap = (a["price"] - b["price"]) / min(a["price"], b["price"])
            gaps[a["symbol"], "VEL", a["exchange"], b["exchange"]].append(signed_gap)
    expected = []
    for key, signed_gaps in gaps.items():
        abs_gaps = [abs(gap) for gap in signed_gaps]
        expected.append(
            (
                *key,
                len(abs_gaps),
                sum(gap > 0 for gap in signed_gaps),
                fmean(abs_gaps),
                max(abs_gaps),
            )
        )
    assert_same_rows(
        compute_cross_venue_gaps(
            create_trades_df(spark, trades), rows_per_task=rows_per_task
        ),
        expected,
    )


def test_venue_gaps_stay_finite_for_extreme_prices(spark):
    prices_by_symbol = {
        "huge": [9e307, 1e308, 1e308],
        "tiny": [2e-310, 1e-310],
        "apart": [1.0, 1e308, 1e308],
    }
    trades = [
        make_trade(symbol=symbol, exchange="Y" if n else "X", price=price)
        for symbol, prices in prices_by_symbol.items()
        for n, price in enumerate(prices)
    ]
    result = compute_cross_venue_gaps(create_trades_df(spark, trades)).select(
        "symbol", "mean_gap", "max_gap"
    )
    assert_same_rows(
        result, [("huge", 1 / 9, 1 / 9), ("tiny", 1.0, 1.0), ("apart", 1e308, 1e308)]
    )


def test_venue_gaps_scale_to_billions_of_pairs_in_one_window(spark):
    burst = spark.range(100_000).select(
        *(lit(name).alias(name) for name in ("symbol", "currency")),
        (col("id") % 2).cast("string").alias("exchange"),
        (col("id") + 1.0).alias("price"),
        lit(1.0).alias("quantity"),
        timestamp_micros(col("id") * 10).alias("timestamp"),
    )
    (result,) = collect_dicts(compute_cross_venue_gaps(burst))
    assert (result["pairs"], result["a_higher"], result["max_gap"]) == (
        50_000**2,
        math.comb(50_000, 2),
        99_999,
    )


def test_payload_profile_distinguishes_json_types_and_uses_last_duplicate_key(spark):
    # Synthetic payloads that cover JSON parsing edge cases.
    values = [
        '{"id":"1","a":1.0,"b":1e999,"c":'
        + "9" * 45
        + ',"d":{"x":1,"x":2},"e":[],"f":false}',
        '{"id":1,"\\u0069d":null,"a\\"\\\\":"{","":"' + '\\"' * 30_000 + '"}',
        '{"lost":1} and more',
        '[{"lost":1}]',
        "{}",
    ]
    messages = [
        make_message(offset, value.encode()) for offset, value in enumerate(values)
    ]
    profile = payloads.profile_payload_fields(create_messages_df(spark, messages * 2))
    undeclared = {
        "a": "float",
        "b": "float",
        "c": "integer",
        "d": "object",
        "e": "array",
        "f": "boolean",
    }
    undeclared |= {'a"\\': "string", "": "string"}
    assert_same_rows(
        profile.select("field", "json_type", "declared", "messages"),
        [
            ("id", "string", True, 1),
            ("id", "null", True, 1),
            *((*f, False, 1) for f in undeclared.items()),
        ],
    )


def test_profile_columns_handles_empty_table(spark):
    assert rows(
        tables.profile_columns(table(spark, [], "`a.b` string, n decimal(9,2)"))
    ) == [
        ("a.b", 0, 0, 0, 0, 0, None, None, None),
        ("n", 0, 0, 0, None, None, None, None, None),
    ]


def test_distinct_payload_estimates_are_within_five_percent(spark, any_dir):
    values = defaultdict(list)
    for row in collect_dicts(
        read_table(spark, any_dir, "raw_messages").filter("value IS NOT NULL")
    ):
        for day in (row["timestamp"].date(), None):
            values[row["topic"], day].append(row["value"])
    estimates = rows(audits.approx_distinct_payloads(spark, any_dir))
    assert len(estimates) == len(values)
    for topic, day, count, estimate in estimates:
        assert count == len(values[topic, day])
        assert estimate == pytest.approx(len(set(values[topic, day])), rel=0.05)


def test_distinct_payloads_include_empty_values_and_deduplicate_across_days(spark):
    messages = [
        make_message(0, b""),
        make_message(1, b"", timestamp=at(days=1)),
        make_message(2, None),
    ]
    estimates = resends.distinct_payloads(
        resends.build_daily_sketches(create_messages_df(spark, messages))
    )
    assert rows(estimates.select("row_count", "distinct_payloads")) == [
        (1, 1),
        (1, 1),
        (2, 1),
    ]


@pytest.mark.parametrize("any_dir", ["large_dir", "awkward_dir"], indirect=True)
def test_notional_quantiles_are_within_rank_tolerance(spark, any_dir):
    notionals = defaultdict(list)
    trades = filter_valid_trades(read_table(spark, any_dir, "gold_trades"))
    for row in collect_dicts(
        trades.select("symbol", "currency", "notional").orderBy("notional")
    ):
        notionals[row["symbol"], row["currency"]].append(row["notional"])
    estimates = rows(market.approx_notional_quantiles(spark, any_dir))
    assert len(estimates) == len(notionals)
    for symbol, currency, count, *quantiles in estimates:
        sorted_notionals = notionals[symbol, currency]
        assert count == len(sorted_notionals)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            assert (
                estimate
                in sorted_notionals[
                    min_rank - 1 : math.ceil((probability + 0.005) * count)
                ]
            )


def test_high_volume_symbols_are_sampled_uniformly_over_time(spark, any_dir):
    times_by_symbol = defaultdict(list)
    for row in collect_dicts(read_table(spark, any_dir, "gold_trades")):
        times_by_symbol[row["symbol"]].append(row["timestamp"] or at(days=-9999))
    sample = collect_dicts(market.sample_trades_per_symbol(spark, any_dir))
    assert len(sample) == sum(
        min(len(times), 100) for times in times_by_symbol.values()
    )
    percentile_ranks = []
    for row in sample:
        if row["group_rows"] > 100:
            trade_time, times = (
                row["timestamp"] or at(days=-9999),
                times_by_symbol[row["symbol"]],
            )
            percentile_ranks.append(
                sum((time < trade_time) + (time == trade_time) / 2 for time in times)
                / len(times)
            )
    assert sum(percentile_ranks) / len(percentile_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(percentile_ranks))
    )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = physical_plan(market.realized_volatility(spark, data_dir))
    assert "GreaterThan(price,0.0)" in plan and "broker" not in plan


def test_top_trades_apply_partial_group_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        market.top_trades_per_symbol(spark, data_dir)
    )
