import json
import math
import random
import time
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tests.support import (
    append_file,
    assert_same_rows,
    at,
    collect_dicts,
    delete_last_commit,
    make_message,
    create_messages_df,
    table,
    make_trade,
    create_trades_df,
    nullify_non_finite,
)
from tradeflow.feeds import TRADE_COLUMNS, TRADE_SCHEMA, Feed
from tradeflow.maintenance.archive import replay_to_topic
from tradeflow.operators.messages import (
    TIME_FORMAT_TEXT,
    decode_messages,
    encode_messages,
)
from tradeflow.plans.publishing import (
    carry_to_warehouse,
    publish_trades,
    stream_publish_silver,
)
from tradeflow.sources.folders import read_folder_stream
from tradeflow.sources.topics import FolderTopic, KafkaTopic
from tradeflow.streaming.jobs import UNTIL_CAUGHT_UP, await_jobs
from tradeflow.streaming.publishing import publish, start_publisher

SORT_COLUMNS = [
    "timestamp",
    "id",
    "price",
    "broker",
    "quantity",
    "currency",
    "exchange",
]


def nulls_first(row: dict) -> list:
    return [(row[name] is not None, row[name]) for name in SORT_COLUMNS]


def assert_one_partition_per_key(messages: list[dict]) -> None:
    key_partitions = {(row["key"], row["partition"]) for row in messages}
    assert len(key_partitions) == len({key for key, _ in key_partitions})
    assert {partition for _, partition in key_partitions} <= set(range(9))


def read_json_safe_rows(path: str) -> list[dict]:
    return [nullify_non_finite(row) for row in collect_dicts(pq.read_table(path))]


def shuffled_trades(count: int) -> list[dict]:
    """Return trades in random order. IDs follow timestamp order, and half the trades share one symbol."""
    symbols = ["HOT", "B", "HOT", None]
    trades = [
        make_trade(id=n, symbol=symbols[n % 4], timestamp=at(n // 8))
        for n in range(count)
    ]
    return random.Random(1).sample(trades, count)


def test_encoded_message_includes_all_fields(spark):
    trades_df = create_trades_df(
        spark,
        [
            make_trade(
                symbol=" é ", price=math.nan, broker=None, timestamp=at(59.999999)
            )
        ],
    )
    (epoch_message,), (text_message,) = (
        collect_dicts(encode_messages(trades_df, "symbol", time_form=f))
        for f in ("epoch", TIME_FORMAT_TEXT)
    )
    assert epoch_message["key"] == " é ".encode()
    assert json.loads(epoch_message["value"], parse_float=Decimal) == make_trade(
        symbol=" é ", price=None, broker=None, timestamp=Decimal("1740960059.999999")
    )
    assert json.loads(text_message["value"])["timestamp"] == "2025-03-03 00:00:59"


def test_invalid_utf8_replacement_matches_python(spark):
    # Synthetic invalid UTF-8: a truncated sequence, a surrogate, an overlong encoding and an invalid start byte.
    values = [b"a\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf", b"\xffA", " é�".encode(), b""]
    messages_df = create_messages_df(
        spark, [make_message(n, value) for n, value in enumerate([*values, None])]
    )
    expected = [
        (v.decode(errors="replace"), len(v), n >= 4) for n, v in enumerate(values)
    ]
    decoded_df = decode_messages(messages_df).select(
        "value_text", "value_bytes", "value_is_utf8"
    )
    assert_same_rows(decoded_df, [*expected, (None, None, None)])


def test_custom_feed_loads_to_warehouse_end_to_end(spark):
    schema = "`site.id` long, sent {}, value double, note string"
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    timestamps += [
        datetime(2025, 3, 9, 2, 30),
        datetime(5000, 12, 31, 23, 59, 59, 999_999),
    ]
    note = '\t"{x}" \\ \x00 証𝄞'
    records = [
        (2**62 + n, sent, 0.25, f" {note} ") for n, sent in enumerate(timestamps)
    ]
    feed = Feed(
        StructType.fromDDL(schema.format("timestamp")), "site.id", "sent", {"value": 1}
    )
    source_df = table(
        spark, [*records, (None, None, math.inf, None)], schema.format("timestamp_ntz")
    )
    expected = [
        (key, sent.replace(tzinfo=UTC), 0.3, note) for key, sent, _, _ in records
    ]
    assert_same_rows(carry_to_warehouse(source_df, feed), [*expected, (None,) * 4])


def test_field_names_are_trimmed_in_warehouse(spark):
    feed = Feed(
        StructType.fromDDL("site string, sent timestamp, ` level ` double"),
        "site",
        "sent",
    )
    source_df = table(spark, [("a", at(0), 1.5)], feed.gold_schema)
    assert collect_dicts(carry_to_warehouse(source_df, feed)) == [
        {"site": "a", "sent": at(0), "level": 1.5}
    ]


def test_nested_and_exact_types_pass_through_unchanged(spark):
    schema = StructType.fromDDL(
        "site string, sent timestamp, day date, amount decimal(20,4), blob binary, "
        "labels map<string,int>, parts array<struct<name:string,ok:boolean>>"
    )
    record = (
        "a",
        at(0),
        at(0).date(),
        Decimal("1234567890123456.7891"),
        b"\xff",
        [(" k ", 1)],
        [],
    )
    source_df = table(
        spark, [record, (*record[:-1], [{"name": " n ", "ok": True}, None])], schema
    )
    assert_same_rows(
        carry_to_warehouse(source_df, Feed(schema, "site", "sent")), source_df
    )


@pytest.mark.usefixtures("many_tasks")
def test_hot_key_is_written_in_parallel_and_in_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    publish(create_trades_df(spark, shuffled_trades(2000)), topic)
    messages = collect_dicts(topic.read(spark).orderBy("offset"))
    assert_one_partition_per_key(messages)
    for partition in {row["partition"] for row in messages}:
        partition_log = [row for row in messages if row["partition"] == partition]
        ids = [json.loads(row["value"])["id"] for row in partition_log]
        assert [row["offset"] for row in partition_log] == list(
            range(len(partition_log))
        ) and ids == sorted(ids)

    files = [pq.read_table(path).to_pylist() for path in tmp_path.glob("part-*")]
    hot_offsets = [
        [row["offset"] for row in file if row["key"] == b"HOT"] for file in files
    ]
    assert all(
        offsets == sorted(offsets) and len(offsets) < 500 for offsets in hot_offsets
    )


def test_restarted_publisher_resumes_from_topic_end_offset(spark, tmp_path):
    silver_path = f"{tmp_path}/silver"
    checkpoint_path = f"{tmp_path}/checkpoint"

    def run_publisher():
        topic = FolderTopic(f"{tmp_path}/a topic")
        trades_df = read_folder_stream(spark, silver_path, TRADE_SCHEMA, 1)
        await_jobs(
            start_publisher(trades_df, topic, checkpoint_path, trigger=UNTIL_CAUGHT_UP)
        )
        return sorted(
            (row["offset"], json.loads(row["value"])["id"])
            for row in collect_dicts(topic.read(spark))
        )

    for ids in ([4, 3], [2], []):
        append_file(
            create_trades_df(spark, [make_trade(id=n) for n in ids]), silver_path
        )
    append_file(create_trades_df(spark, [make_trade(id=9)]), silver_path)
    assert run_publisher() == [(0, 3), (1, 4), (2, 2), (3, 9)]
    delete_last_commit(checkpoint_path)
    append_file(create_trades_df(spark, [make_trade(id=1)]), silver_path)
    assert run_publisher() == [(0, 3), (1, 4), (2, 2), (3, 9), (4, 1)]


def test_published_trades_round_trip_in_order(spark, any_dir):
    result_df = publish_trades(spark, any_dir)
    assert_same_rows(
        result_df.select(*TRADE_COLUMNS),
        read_json_safe_rows(f"{any_dir}/outbound_trades.parquet"),
    )
    messages = collect_dicts(result_df.orderBy("key_position"))
    assert_one_partition_per_key(messages)
    for key in {row["key"] for row in messages}:
        key_messages = [row for row in messages if row["symbol"] == key]
        assert [row["key_position"] for row in key_messages] == list(
            range(1, len(key_messages) + 1)
        )
        assert key_messages == sorted(key_messages, key=nulls_first)


def test_published_silver_round_trips_with_string_timestamps(spark, any_dir):
    result_df = stream_publish_silver(spark, any_dir)
    assert_one_partition_per_key(collect_dicts(result_df))
    expected = [
        row
        | {
            "key": row["symbol"],
            "timestamp": row["timestamp"] and f"{row['timestamp']:%F %T}",
        }
        for row in read_json_safe_rows(f"{any_dir}/silver_trades.parquet")
    ]
    assert_same_rows(result_df.drop("partition", "value"), expected)


@pytest.fixture
def kafka(spark, tmp_path):
    """Return a KafkaTopic with a fake connector that exposes options as columns and records each task's writes."""

    class RecordingWriter(DataSourceWriter):
        def write(self, messages):
            sent = [
                (m.topic, m.partition, m.key and m.key.decode(), m.value.decode())
                for m in messages
            ]
            (tmp_path / f"{time.time_ns()}-{random.random()}.json").write_text(
                json.dumps(sent)
            )
            return WriterCommitMessage()

    class StubReader(DataSourceReader):
        def __init__(self, schema):
            self.columns = len(schema)

        def read(self, partition):
            return iter([(0,) * self.columns for _ in tmp_path.glob("*.json")])

    class NotingConnector(DataSource):
        def schema(self):
            return ", ".join(
                f"`{name.lower()}={value}` int" for name, value in self.options.items()
            )

        def reader(self, schema):
            return StubReader(schema)

        def writer(self, schema, overwrite):
            return RecordingWriter()

    spark.dataSource.register(NotingConnector)
    options = {"maxOffsetsPerTrigger": "5"}
    return KafkaTopic(
        "broker.invalid:9092",
        "trades",
        3,
        options,
        25,
        lanes=4,
        format="NotingConnector",
    )


def read_sent_by_task(folder: Path) -> list[list]:
    return [json.loads(path.read_text()) for path in sorted(folder.glob("*.json"))]


def test_kafka_subscription_starts_from_latest_offsets(spark, kafka, tmp_path):
    assert set(kafka.subscribe(spark, str(tmp_path)).columns) == {
        "kafka.bootstrap.servers=broker.invalid:9092",
        "subscribe=trades",
        "startingoffsets=latest",
        "maxoffsetspertrigger=5",
    }


def test_kafka_publish_preserves_per_key_order_with_bounded_task_size(
    spark, kafka, tmp_path
):
    publish(create_trades_df(spark, shuffled_trades(80)), kafka)
    tasks = read_sent_by_task(tmp_path)
    sent = [message for task in tasks for message in task]
    assert all(
        sum(key == "HOT" for _, _, key, _ in task) <= kafka.wave_size for task in tasks
    )
    assert {topic for topic, *_ in sent} == {"trades"}
    assert all((partition is None) != (key is None) for _, partition, key, _ in sent)
    for expected_key, ids in (
        ("HOT", range(0, 80, 2)),
        ("B", range(1, 80, 4)),
        (None, range(3, 80, 4)),
    ):
        assert [
            json.loads(value)["id"] for _, _, key, value in sent if key == expected_key
        ] == list(ids)


def test_kafka_replay_preserves_original_partitions(spark, kafka, tmp_path):
    archived = [
        make_message(offset, b"%d" % offset, partition=7)
        for offset in (900_000, 5, 70_000, 5)
    ]
    replay_to_topic(create_messages_df(spark, archived), kafka)
    sent = [message for task in read_sent_by_task(tmp_path) for message in task]
    assert sent == [["trades", 7, "AAA", value] for value in ("5", "70000", "900000")]


def test_kafka_publish_parallelism_exceeds_partition_count_for_many_keys(
    spark, kafka, tmp_path
):
    trades = [
        make_trade(id=n, symbol=f"S{n % 60}", timestamp=at(n)) for n in range(120)
    ]
    publish(create_trades_df(spark, trades[::-1]), kafka)
    ids_by_task = [
        [json.loads(message[3])["id"] for message in task]
        for task in read_sent_by_task(tmp_path)
        if task
    ]
    assert len(ids_by_task) > 9 and sum(map(len, ids_by_task)) == 120
    assert all(
        ids.index(n) < ids.index(n + 60) for ids in ids_by_task for n in ids if n < 60
    )


def test_replay_rejects_non_empty_or_mismatched_topic(spark, kafka, tmp_path):
    archived_df = create_messages_df(spark, [make_message(n) for n in range(5)])
    folder = f"{tmp_path}/folder"
    with pytest.raises(ValueError, match="messages of 'trades'"):
        replay_to_topic(archived_df, replace(kafka, name="new"))
    for topic_factory in (lambda: kafka, lambda: FolderTopic(folder)):
        replay_to_topic(archived_df, topic_factory())
        with pytest.raises(ValueError, match="not empty"):
            replay_to_topic(archived_df, topic_factory())
    assert (
        sum(map(len, read_sent_by_task(tmp_path)))
        == FolderTopic(folder).read(spark).count()
        == 5
    )
