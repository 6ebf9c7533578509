"""Tests for stateful streaming jobs. Each input batch restarts the query, and the last batch is replayed once."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_file,
    assert_same_rows,
    at,
    delete_last_commit,
    make_message,
    make_payload,
    rows,
    table,
    make_trade,
)
from tradeflow.feeds import MESSAGE_SCHEMA, TRADE_SCHEMA
from tradeflow.functions.times import HOUR
from tradeflow.plans.layers import gold_star_schema
from tradeflow.plans.streams import stream_drop_resends
from tradeflow.sources.folders import read_folder_stream
from tradeflow.sources.live_table import LiveTable
from tradeflow.streaming import (
    activity,
    deduplication,
    live_views,
    price_jumps,
    quarantine,
    sectors,
)
from tradeflow.streaming.jobs import UNTIL_CAUGHT_UP, await_jobs
from tradeflow.streaming.star_schema import StarSchema, start_star_schema


@pytest.fixture
def live(tmp_path):
    return LiveTable(f"{tmp_path}/table")


@pytest.fixture
def job(spark, tmp_path):
    """Return a factory for functions that append input rows and run a streaming job until it catches up."""

    def make_runner(start_job, schema, *sinks, checkpoint=f"{tmp_path}/checkpoint"):
        def run_job():
            stream = read_folder_stream(spark, f"{tmp_path}/input", schema)
            await_jobs(start_job(stream, *sinks, checkpoint, trigger=UNTIL_CAUGHT_UP))

        def run_batch(*records, replay=False):
            append_file(table(spark, records, schema), f"{tmp_path}/input")
            run_job()
            if replay:
                delete_last_commit(checkpoint)
                run_job()

        return run_batch

    return make_runner


def test_late_trade_updates_minute_bar(spark, job, live):
    run_batch = job(live_views.start_minute_bars, TRADE_SCHEMA, live)
    run_batch(make_trade(timestamp=at(30)), make_trade(timestamp=at(days=9), price=5.0))
    run_batch(
        make_trade(timestamp=at(30), id=None, price=130.0, quantity=5.0),
        make_trade(price=-1.0),
        replay=True,
    )
    assert_same_rows(
        live.read(spark).select(
            "minute_start", "open", "high", "low", "close", "trades", "vwap"
        ),
        [
            (at(0), 130.0, 130.0, 100.0, 100.0, 2, 110.0),
            (at(days=9), 5.0, 5.0, 5.0, 5.0, 1, 5.0),
        ],
    )


@pytest.mark.parametrize(
    "start", [live_views.start_minute_bars, activity.start_broker_sessions]
)
def test_late_trade_rewrites_one_hourly_partition_and_outlier_timestamps_share_a_partition(
    spark, job, live, start
):
    trades = [
        make_trade(symbol=str(n), timestamp=at(minutes=2 * step))
        for n in range(140)
        for step in range(720)
    ]
    outliers = [make_trade(timestamp=at(days=-77 * n)) for n in range(1, 500)]
    run_batch = job(start, TRADE_SCHEMA, live)
    run_batch(*trades, *outliers)
    original_files = set(live.read(spark).inputFiles())
    run_batch(make_trade(timestamp=at(hours=5.5)))
    rewritten_files = set(live.read(spark).inputFiles()) - original_files
    assert spark.read.parquet(*rewritten_files).count() == len(trades) // 24 + 1
    assert (
        len(live.parts(spark)) == 25
        and live.read(spark).count() == len(trades + outliers) + 1
    )


def test_late_trade_does_not_overwrite_newer_trade(spark, job, live):
    run_batch = job(live_views.start_latest_trades, TRADE_SCHEMA, live)
    run_batch(make_trade(timestamp=at(5), id=1), make_trade(exchange="Y", id=2))
    run_batch(
        make_trade(timestamp=at(4), id=3), make_trade(exchange="Y", id=4), replay=True
    )
    assert rows(live.read(spark).select("exchange", "id")) == [("X", 1), ("Y", 4)]


def test_table_rejects_new_checkpoint_to_prevent_double_counting(
    spark, job, live, tmp_path
):
    job(live_views.start_minute_bars, TRADE_SCHEMA, live)(make_trade())
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job(
            live_views.start_minute_bars,
            TRADE_SCHEMA,
            live,
            checkpoint=f"{tmp_path}/fresh",
        )()
    assert rows(live.read(spark).select("trades")) == [(1,)]


def test_feed_health_accumulates_across_batches(spark, job, live):
    run_batch = job(live_views.start_feed_health, MESSAGE_SCHEMA, live)
    run_batch(
        make_message(0, make_payload(timestamp=at(-60))),
        make_message(1, None, key=None),
    )
    run_batch(
        make_message(2, make_payload(timestamp=at(-60.000001), id=None)), replay=True
    )
    assert rows(live.read(spark).drop("value_bytes")) == [
        ("trades", at(0), 3, 1, 1, 1, 1)
    ]


def test_late_trade_merges_sessions_across_midnight(spark, job, live):
    run_batch = job(activity.start_broker_sessions, TRADE_SCHEMA, live)

    def read_sessions():
        return rows(live.read(spark).select("first_time", "last_time", "trades"))

    run_batch(*(make_trade(timestamp=at(second)) for second in (-50, 55, 115)))
    assert read_sessions() == [
        (at(-50), at(-50), 1),
        (at(55), at(55), 1),
        (at(115), at(115), 1),
    ]
    run_batch(make_trade(timestamp=at(0)))
    assert read_sessions() == [(at(-50), at(55), 3), (at(115), at(115), 1)]
    run_batch(make_trade(timestamp=at(100)), replay=True)
    assert read_sessions() == [(at(-50), at(115), 5)]


def test_late_trades_split_and_retract_inactivity_gaps(spark, job, live):
    run_batch = job(activity.start_venue_silences, TRADE_SCHEMA, live)
    run_batch(
        make_trade(),
        make_trade(timestamp=at(hours=7)),
        make_trade(exchange="Y", timestamp=at(hours=4)),
    )
    assert rows(live.read(spark)) == [
        ("X", at(0), at(hours=7), 7 * HOUR),
        ("Y", at(hours=4), None, 3 * HOUR),
    ]
    run_batch(
        make_trade(timestamp=at(hours=2)),
        make_trade(exchange="Y", timestamp=at(hours=5)),
        replay=True,
    )
    assert rows(live.read(spark)) == [("X", at(hours=2), at(hours=7), 5 * HOUR)]


def test_sector_volume_recovers_from_crash_between_writes(
    spark, job, live, monkeypatch
):
    listings = table(
        spark, [("AAA", "Mining"), ("BBB", None)], "symbol string, sector string"
    )
    run_batch = job(
        partial(sectors.start_sector_volume, listings=listings), TRADE_SCHEMA, live
    )
    run_batch(make_trade(), make_trade(symbol="BBB"))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(live, "replace_parts", None)
        run_batch(make_trade(timestamp=at(899)), make_trade(symbol="aaa"))
    run_batch()
    assert_same_rows(
        live.read(spark),
        [
            (sector, at(minutes=minute), 2, 20.0, symbol_count)
            for sector, symbol_count in (("Mining", 1), (None, 2))
            for minute in (-45, -30, -15, 0)
        ],
    )


def test_price_jumps_persist_last_price_and_ignore_redeliveries(spark, job, tmp_path):
    alerts_path = f"{tmp_path}/alerts"
    run_batch = job(price_jumps.start_price_jumps, MESSAGE_SCHEMA, alerts_path)
    prices = {1: 100.0, 2: 105.0, 3: 200.0, 4: -1.0, 70_000: 100.0, 200_000: 94.99}
    messages = [
        make_message(offset, make_payload(price=price))
        for offset, price in prices.items()
    ]
    run_batch(*messages[:4], messages[2])
    run_batch(
        *messages[1:],
        make_message(5, make_payload(price=1.0), partition=1),
        replay=True,
    )
    assert_same_rows(
        spark.read.parquet(alerts_path).select("offset", "previous_offset", "ratio"),
        [(3, 2, 200 / 105), (70_000, 3, 0.5), (200_000, 70_000, 0.9499)],
    )


def test_deduplicates_resends_by_exact_content_across_restarts(spark, job, tmp_path):
    output_path = f"{tmp_path}/passed"
    run_batch = job(deduplication.start_drop_resends, MESSAGE_SCHEMA, output_path)
    # Synthetic key/value pairs that would collide under naive concatenation or decoding.
    contents = [(None, None), (b"", None), (None, b""), (b"a:", b"b"), (b"a", b":b")]
    contents += [(b"k", b"\xff"), (b"k", b"\xfe")]
    messages = [
        make_message(n, value, key=key) for n, (key, value) in enumerate(contents * 3)
    ]
    run_batch(*messages[:4], messages[0])
    run_batch(*messages, replay=True)
    assert_same_rows(spark.read.parquet(output_path).select("key", "value"), contents)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_duplicates_are_partially_aggregated_in_jvm_before_shuffle(spark, tmp_path):
    append_file(
        table(spark, [make_message(offset) for offset in range(5000)], MESSAGE_SCHEMA),
        f"{tmp_path}/input",
    )
    stream = read_folder_stream(spark, f"{tmp_path}/input", MESSAGE_SCHEMA)
    output_path = f"{tmp_path}/passed"
    query = deduplication.start_drop_resends(
        stream, output_path, f"{tmp_path}/checkpoint", trigger=UNTIL_CAUGHT_UP
    )
    await_jobs(query)
    plan = query._jsq.explainInternal(False)
    assert (
        "partial_min" in plan
        and "Arrow" not in plan
        and spark.read.parquet(output_path).count() == 1
    )


def test_surrogate_keys_are_stable_across_restarts_and_crash_before_fact_write(
    spark, job, tmp_path, monkeypatch
):
    listings = table(
        spark,
        [("AAA", "Triple A", "Mining")],
        "symbol string, issuer string, sector string",
    )
    model = StarSchema(f"{tmp_path}/model")
    run_batch = job(partial(start_star_schema, listings=listings), TRADE_SCHEMA, model)
    run_batch(make_trade(), make_trade(), {})
    initial_facts = set(rows(model.read(spark)))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(model.facts, "append", None)
        run_batch(
            make_trade(symbol="aaa"), make_trade(symbol=""), make_trade(symbol=None)
        )
    run_batch(replay=True)
    assert initial_facts < set(rows(model.read(spark)))
    assert [
        dimension.read(spark).count() for dimension in model.dimensions.values()
    ] == [4, 2, 2]
    assert_same_rows(
        model.read(spark).select("symbol", "sector"),
        [("AAA", "Mining"), (None, None)] * 2 + [("aaa", None), ("", None)],
    )


def test_star_schema_contains_all_silver_trades_with_one_key_per_dimension_value(
    spark, any_dir, many_tasks
):
    facts = gold_star_schema(spark, any_dir)
    silver = spark.read.parquet(f"{any_dir}/silver_trades.parquet")
    assert_same_rows(facts.select(*TRADE_SCHEMA.names), silver.drop("key"))
    for name in ("symbol", "broker", "exchange"):
        surrogate_keys, natural_keys = zip(
            *set(rows(facts.select(f"{name}_key", name)))
        )
        assert (
            len(set(surrogate_keys) - {None})
            == len(set(natural_keys))
            == len(surrogate_keys)
        )


def test_merge_is_idempotent_with_new_checkpoint(spark, job, tmp_path):
    gold_path = f"{tmp_path}/gold"
    run_batch = job(deduplication.start_merge, MESSAGE_SCHEMA, gold_path)
    first = make_message(5, make_payload())
    resent = make_message(9, make_payload(), timestamp=at(days=2))
    run_batch(first, first, resent)
    run_batch(
        first,
        make_message(5, make_payload(), partition=32),
        make_message(7, None),
        make_message(5, topic="other"),
    )
    job(
        deduplication.start_merge,
        MESSAGE_SCHEMA,
        gold_path,
        checkpoint=f"{tmp_path}/fresh",
    )(resent)
    merged = (
        deduplication.merged_table(gold_path)
        .read(spark)
        .select("topic", "partition", "offset", "id")
    )
    trades_topic_rows = [
        ("trades", 0, 5, 1),
        ("trades", 0, 7, None),
        ("trades", 0, 9, 1),
        ("trades", 32, 5, 1),
    ]
    assert_same_rows(merged, [*trades_topic_rows, ("other", 0, 5, None)])


def test_each_message_is_written_once_to_silver_or_quarantine(spark, job, tmp_path):
    silver_path = f"{tmp_path}/silver"
    quarantine_path = f"{tmp_path}/rejects"
    # Synthetic invalid payloads that cover every rejection reason.
    reason_by_payload = {
        None: ("empty", None),
        b"": ("empty", None),
        make_payload().replace(b"Firm", b"F\xefrm"): ("not_utf8", None),
        b" ": ("not_object", None),
        make_payload() + b"{}": ("not_object", None),
        make_payload(price="1", exchange=None): ("bad_field", "price"),
        make_payload(timestamp="soon"): ("bad_field", "timestamp"),
    }
    valid = make_message(99, make_payload(price=-1.005, broker=" "), key=None)
    run_batch = job(
        quarantine.start_validated_silver, MESSAGE_SCHEMA, silver_path, quarantine_path
    )
    run_batch(
        valid,
        valid,
        *(make_message(n, value) for n, value in enumerate(reason_by_payload)),
        replay=True,
    )
    assert (
        rows(spark.read.parquet(silver_path).select("offset", "price", "broker"))
        == [(99, -1.01, "")] * 2
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("value", "status", "field"),
        [(value, *reason) for value, reason in reason_by_payload.items()],
    )


def test_deduplication_keeps_one_input_row_per_distinct_content(spark, any_dir):
    deduplicated = stream_drop_resends(spark, any_dir)
    input_rows = rows(
        spark.read.parquet(f"{any_dir}/raw_messages.parquet").select(
            *deduplicated.columns
        )
    )
    assert set(rows(deduplicated)) <= set(input_rows)
    assert_same_rows(
        deduplicated.select("topic", "key", "value"),
        list({row[:3] for row in input_rows}),
    )
