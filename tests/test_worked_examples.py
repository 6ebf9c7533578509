"""Tests for audits and reports on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date

from tests.support import (
    assert_same_rows,
    at,
    make_message,
    create_messages_df,
    make_payload,
    table,
    make_trade,
    create_trades_df,
)
from tradeflow.audits import coverage, loads, resends, tables, topic
from tradeflow.functions.times import DAY, HOUR
from tradeflow.market import brokers, rankings, series, totals
from tradeflow.plans import audits, market

MON, TUE, WED = (date(2025, 3, day) for day in (3, 4, 5))
LISTING_SCHEMA = "symbol string, issuer string, sector string"


def test_detects_duplicated_batches_at_any_start_time_and_across_midnight(spark):
    trades = [make_trade(id=n, timestamp=at(n / 10)) for n in range(-600, 3600)]
    starts = (-15, 45, 119, 180)
    duplicates = [
        row for start in starts for row in trades if 0 <= row["id"] - 10 * start < 300
    ]
    resent = [row for row in trades if row["id"] in (2500, 3000)]
    ranges = tables.find_duplicated_time_ranges(
        create_trades_df(spark, trades + duplicates + resent)
    )
    assert_same_rows(
        ranges, [(at(start), at(start + 29.9), 300, 300, 300, 0.0) for start in starts]
    )


def test_short_duplicated_range_reports_likelihood_of_occurring_by_chance(spark):
    trades = [make_trade(id=n, timestamp=at(days=n)) for n in range(10)]
    ranges = tables.find_duplicated_time_ranges(
        create_trades_df(spark, [*trades, trades[1], trades[2], trades[2], trades[7]])
    )
    assert_same_rows(ranges, [(at(days=1), at(days=2), 2, 2, 3, 10 * 0.3**2)])


def test_loads_are_superseded_only_by_later_supersets(spark):
    symbols_by_load = {
        1: "a",
        2: "ab",
        3: "ba",
        4: "cc",
        5: "abcd",
        6: "-",
        7: "e-",
        8: "e-",
        9: "-",
        10: "de",
    }
    records = [
        (load, at(load), None if s == "-" else s)
        for load, symbols in symbols_by_load.items()
        for s in symbols
    ]
    loaded_rows = table(
        spark, records, "load_id long, loaded_at timestamp, symbol string"
    )
    assert_same_rows(
        loads.find_superseded_loads(loaded_rows, ["symbol"]),
        [(1, at(1), 1, 5), (2, at(2), 2, 5), (3, at(3), 2, 5), (7, at(7), 2, 8)],
    )


def test_resends_are_grouped_by_delay_bucket_and_parseability(spark):
    copies = [
        make_message(n, make_payload(), timestamp=at(second))
        for n, second in enumerate([0, 0, 9, 10, 99, 5000])
    ]
    others = [
        make_message(7, make_payload(id=2)),
        make_message(8, b"{}"),
        make_message(9, b"{}", timestamp=at(days=2)),
    ]
    assert_same_rows(
        resends.measure_resend_delays(
            create_messages_df(spark, copies + others * 2)
        ).drop("topic"),
        [
            (True, 1, 1, 1),
            (True, 10, 1, 1),
            (True, 100, 1, 2),
            (True, 10**4, 1, 1),
            (False, 10**6, 1, 1),
        ],
    )


def test_rate_coverage_counts_trades_with_null_currency_or_timestamp(spark):
    quotes = [("VEL", at(hours=1), 1.0), ("VEL", at(days=1), 0.0)]
    trades = [make_trade(timestamp=at(hours=hour)) for hour in (0, 2, 25, 26)]
    trades += [make_trade(currency=None), make_trade(timestamp=None)]
    rates = table(spark, quotes, "currency string, quoted_at timestamp, rate double")
    assert_same_rows(
        coverage.audit_rate_coverage(create_trades_df(spark, trades), rates),
        [
            ("VEL", MON, 2, 1, 0, HOUR),
            ("VEL", TUE, 2, 0, 1, DAY + HOUR),
            (None, MON, 1, 1, 0, None),
            ("VEL", None, 1, 1, 0, None),
        ],
    )


def test_unquoted_count_matches_trades_with_null_rate(spark, any_dir):
    unquoted_count = (
        audits.fx_rate_coverage(spark, any_dir).groupBy().sum("unquoted").first()[0]
    )
    assert (
        unquoted_count
        == market.trades_in_base_currency(spark, any_dir).filter("rate IS NULL").count()
    )


def test_late_arrivals(spark):
    messages = [
        make_message(n, make_payload(), timestamp=at(days=days))
        for n, days in enumerate([0, 0, 0.9, 2])
    ]
    messages += [
        messages[3],
        make_message(9, make_payload(timestamp=None)),
        make_message(10, make_payload(timestamp=at(days=1))),
    ]
    assert_same_rows(
        topic.summarise_late_arrivals(create_messages_df(spark, messages)).drop(
            "topic"
        ),
        [(MON, 0, 3, 0.75), (MON, 2, 1, 1.0), (TUE, -1, 1, 1.0)],
    )


def test_unlisted_symbols(spark):
    trades = [
        make_trade(symbol=symbol, timestamp=at(n))
        for n, symbol in enumerate(["AAA", "aaa\t", "NEW", None, "NEW"])
    ]
    assert_same_rows(
        coverage.find_unlisted_symbols(
            create_trades_df(spark, trades), table(spark, [("AAA",)], LISTING_SCHEMA)
        ),
        [("aaa\t", 1, at(1), at(1), "AAA"), ("NEW", 2, at(2), at(4), None)],
    )


def test_partition_skew(spark):
    messages = [make_message(0, b"abc", key=b"b")] * 3 + [
        make_message(1, None, key=b"B"),
        make_message(2, b"x", key=None),
    ]
    assert_same_rows(
        topic.measure_partition_skew(
            create_messages_df(
                spark, [*messages, make_message(0, b"xy", key=None, partition=4)]
            )
        ),
        [
            ("trades", 0, 3, 2, 4, 2, "B", 1, 0.75),
            ("trades", 4, 1, 0, 2, 0, None, 0, 0.25),
        ],
    )


def test_key_routing(spark):
    routes = [(b" AAA ", 5), (b"aaa", 5), (None, 2), (b"AAA", 2), (b"AAA", 7)]
    messages = [
        make_message(n, make_payload(), key=key, partition=partition)
        for n, (key, partition) in enumerate(routes)
    ]
    messages += [
        messages[0],
        make_message(8, make_payload(symbol=" "), key=b""),
        make_message(9, b"[]"),
    ]
    assert_same_rows(
        topic.audit_key_routing(create_messages_df(spark, messages)),
        [("trades", "AAA", 5, 3, 2, 3, 1, 1), ("trades", "", 1, 1, 0, 0, 0, 0)],
    )


def test_reconciles_silver_and_gold(spark):
    silver = [
        make_trade(id=1),
        make_trade(id=2),
        make_trade(id=2),
        make_trade(id=3),
        {},
    ]
    gold = [make_trade(id=1)] * 3 + [
        make_trade(id=2),
        make_trade(id=3, quantity=11.0),
        {},
        {},
    ]
    assert_same_rows(
        tables.reconcile(
            create_trades_df(spark, silver), create_trades_df(spark, gold)
        ),
        [(MON, 4, 5, 2, 2, 2, 1), (None, 1, 2, 1, 0, 1, 0)],
    )


def test_cube_distinguishes_null_broker_from_subtotal(spark):
    trades = [
        make_trade(),
        make_trade(symbol="BBB", broker=None, price=2.0, quantity=1.0),
        make_trade(price=0.0),
    ]
    named_broker = (1, 1, 10.0, 1000.0)
    null_broker = (1, 1, 1.0, 2.0)
    subtotal = (2, 2, 11.0, 1002.0)
    assert_same_rows(
        totals.build_trade_cube(create_trades_df(spark, trades)),
        [
            ("VEL", grouping_id + broker_bit, day, exchange, broker, *metrics)
            for grouping_id, day, exchange in [
                (0, MON, "X"),
                (2, MON, None),
                (4, None, "X"),
                (6, None, None),
            ]
            for broker_bit, broker, metrics in [
                (0, "Firm", named_broker),
                (0, None, null_broker),
                (1, None, subtotal),
            ]
        ],
    )


def test_top_movers(spark):
    closes = dict(A=150.0, B=150.0, C=200.0, D=110.0, E=120.0, F=105.0, G=100.0, H=50.0)
    trades = [make_trade(symbol=symbol) for symbol in closes] + [
        make_trade(symbol="NEW", timestamp=at(days=2))
    ]
    trades += [
        make_trade(symbol=symbol, price=close, timestamp=at(days=2))
        for symbol, close in closes.items()
    ]
    trades += [make_trade(symbol="H", id=None, price=999.0, timestamp=at(days=2))]
    movers = rankings.get_top_movers(
        create_trades_df(spark, trades),
        table(spark, [("C", "Cee", "Ore")], LISTING_SCHEMA),
    )
    assert_same_rows(
        movers.drop("currency", "close", "previous_close"),
        [
            (WED, "up", 1, "C", "Cee", "Ore", 2.0),
            (WED, "up", 2, "A", None, None, 1.5),
            (WED, "up", 3, "B", None, None, 1.5),
            (WED, "up", 4, "E", None, None, 1.2),
            (WED, "up", 5, "D", None, None, 1.1),
            (WED, "down", 1, "H", None, None, 0.5),
        ],
    )


def test_hourly_resampling_forward_fills_at_most_one_day(spark):
    trades = [
        make_trade(),
        make_trade(price=7.0, timestamp=at(3599)),
        make_trade(price=9.0, timestamp=at(hours=30)),
    ]
    filled_rows = [(at(hours=hour), 0, 0.0, 7.0, at(3599)) for hour in range(1, 25)]
    assert_same_rows(
        series.resample_hourly_prices(create_trades_df(spark, trades)).drop(
            "symbol", "currency"
        ),
        [
            (at(0), 2, 20.0, 7.0, at(3599)),
            *filled_rows,
            (at(hours=30), 1, 10.0, 9.0, at(hours=30)),
        ],
    )


def test_realized_volatility_skips_empty_intervals_and_overnight_returns(spark):
    prices = {
        0: 1.0,
        299: 100.0,
        300: 200.0,
        9000: 50.0,
        86_400: 70.0,
        90_000: 70.0,
        180_000: 5.0,
    }
    trades = [
        make_trade(price=price, timestamp=at(second))
        for second, price in prices.items()
    ]
    assert_same_rows(
        series.compute_realized_volatility(create_trades_df(spark, trades)).drop(
            "symbol", "currency"
        ),
        [(MON, 2, math.sqrt(5) * math.log(2)), (TUE, 1, 0.0)],
    )


def test_market_share_ranks_ties_equally_and_looks_back_exactly_one_week(spark):
    volumes = [
        ("A", 0, 4.0),
        ("B", 6, 3.0),
        ("B", 6, 1.0),
        ("", 1, 2.0),
        ("A", 7, 5.0),
        ("B", 14, 5.0),
    ]
    trades = [
        make_trade(broker=broker, timestamp=at(days=day), quantity=quantity)
        for broker, day, quantity in volumes
    ]
    assert_same_rows(
        brokers.compute_market_share(create_trades_df(spark, trades)).drop("exchange"),
        [
            (MON, "A", 1, 4.0, 0.4, 1, None),
            (MON, "B", 2, 4.0, 0.4, 1, None),
            (MON, "", 1, 2.0, 0.2, 3, None),
            (date(2025, 3, 10), "A", 1, 5.0, 1.0, 1, 0.4),
            (date(2025, 3, 17), "B", 1, 5.0, 1.0, 1, None),
        ],
    )
