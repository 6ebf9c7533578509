import shlex

import pytest

from tests.support import (
    append_file,
    assert_same_rows,
    at,
    make_message,
    create_messages_df,
    rows,
    table,
    make_trade,
    create_trades_df,
)
from tradeflow import cli
from tradeflow.sources.live_table import LiveTable
from tradeflow.sources.topics import KafkaTopic

RAW_TRADES = [
    make_trade(price=64.085, broker=" Firm "),
    make_trade(price=90.0, timestamp=at(days=1)),
]
CLEANED_TRADES = [make_trade(price=64.09), RAW_TRADES[1]]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("deployment")


@pytest.fixture(scope="module")
def run(spark, root):
    """Publish trades, load bronze and silver, and return a CLI runner that expands @ to the root directory."""

    def run_command(command: str) -> None:
        args = cli.parse_arguments(shlex.split(command.replace("@", f"{root}/")))
        args.run(spark, args)

    append_file(create_trades_df(spark, RAW_TRADES), root / "sent")
    run_command("publish --input @sent --topic @topic --partitions 3")
    run_command(
        "bronze --topic @topic --bronze @bronze --starting earliest --checkpoint @c/bronze --trigger catch-up"
    )
    run_command(
        "silver --bronze @bronze --silver @silver --checkpoint @c/silver --trigger catch-up"
    )
    return run_command


def test_medallion_and_single_layer_commands_share_checkpoints(spark, run, root):
    run(
        "medallion --topic @topic --bronze @bronze --silver @silver --table @gold --by-day "
        "--checkpoint @c --progress @log --trigger catch-up"
    )
    run(
        "gold --silver @silver --table @gold --by-day --checkpoint @c/gold --trigger catch-up"
    )
    assert_same_rows(
        spark.read.parquet(f"{root}/gold").drop("trade_date"), CLEANED_TRADES
    )
    run("progress --log @log --save @batches")
    assert rows(
        spark.read.parquet(f"{root}/batches").select("layer", "input_rows")
    ) == [("gold", 2)]


@pytest.mark.parametrize(
    "line, count",
    [
        ("backfill --bronze @bronze --silver", 1),
        ("repair --silver @silver --table", 1),
        ("compact --bronze @archive --output", 2),
    ],
)
def test_day_option_reprocesses_only_selected_dates(
    spark, run, root, tmp_path, line, count
):
    archived = [
        make_message(n, timestamp=at(hours=hours))
        for n, hours in enumerate((-1, 0, 23, 24))
    ]
    create_messages_df(spark, archived).write.mode("ignore").parquet(f"{root}/archive")
    run(f"{line} {tmp_path}/out --day 2025-03-03 --day 2020-01-01")
    assert spark.read.parquet(f"{tmp_path}/out").count() == count


def test_silver_accepts_custom_schema_options(spark, run, root):
    run(
        "silver --bronze @bronze --silver @narrow --checkpoint @c/narrow --trigger catch-up "
        "--schema 'price double, timestamp timestamp' --round price=0 --strict-time"
    )
    assert rows(spark.read.parquet(f"{root}/narrow")) == [
        ("AAA", 64.0, None),
        ("AAA", 90.0, None),
    ]


def test_rebuilds_all_layers_from_compacted_archive(spark, run, root):
    run("compact --bronze @bronze --output @compacted")
    run("refill --bronze @compacted --topic @refilled")
    run("backfill --bronze @refilled --silver @rebuilt")
    run("repair --silver @rebuilt --table @data/gold_trades.parquet")
    assert_same_rows(
        spark.read.parquet(f"{root}/data/gold_trades.parquet").drop("trade_date"),
        CLEANED_TRADES,
    )
    run("plan sample_trades_per_symbol --data @data --save @sample")
    assert_same_rows(
        spark.read.parquet(f"{root}/sample").drop("group_rows"), CLEANED_TRADES
    )


@pytest.mark.parametrize(
    "line, count",
    [
        ("forward --silver @silver --time-form text --topic", 2),
        ("quarantine --bronze @bronze --output @rejects --silver", 2),
        ("merge --bronze @bronze --table", 2),
        ("drop-resends --bronze @bronze --output", 2),
        ("jump-alerts --bronze @bronze --output", 1),
    ],
)
def test_file_sink_jobs_write_expected_row_count(spark, run, tmp_path, line, count):
    run(f"{line} {tmp_path}/out --checkpoint {tmp_path}/checkpoint --trigger catch-up")
    assert spark.read.parquet(f"{tmp_path}/out").count() == count


@pytest.mark.parametrize(
    "line, count",
    [
        ("live latest-trades --silver @silver", 1),
        ("feed-health --bronze @bronze", 1),
        ("sector-volume --silver @silver --listings @listings", 8),
    ],
)
def test_live_table_jobs_write_expected_row_count(
    spark, run, root, tmp_path, line, count
):
    append_file(table(spark, [], "symbol string, sector string"), root / "listings")
    run(
        f"{line} --table {tmp_path}/out --checkpoint {tmp_path}/checkpoint --trigger catch-up"
    )
    assert LiveTable(f"{tmp_path}/out").read(spark).count() == count


def test_parses_kafka_url_into_servers_and_topic(run, monkeypatch):
    topics = []
    monkeypatch.setattr(KafkaTopic, "send", lambda topic, *_: topics.append(topic))
    run(
        "publish --input @sent --topic kafka://a.invalid:1,b.invalid:2/trades --topic-option kafka.acks=all"
    )
    assert topics == [
        KafkaTopic("a.invalid:1,b.invalid:2", "trades", options={"kafka.acks": "all"})
    ]
    with pytest.raises(ValueError, match="SERVERS/NAME"):
        run("publish --input @sent --topic kafka://a.invalid:1")
