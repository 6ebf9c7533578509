"""Test the medallion layers across stops, restarts and failures. Malformed payloads are synthetic."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.support import (
    append_file,
    assert_same_rows,
    at,
    committed_batches,
    collect_dicts,
    delete_last_commit,
    make_message,
    create_messages_df,
    make_payload,
    rows,
    table,
    make_trade,
    create_trades_df,
    work_done,
)
from tradeflow.feeds import MESSAGE_SCHEMA, TRADE_EXTRAS, TRADE_SCHEMA, TRADES
from tradeflow.operators.cleaning import clean_table
from tradeflow.operators.payloads import refine
from tradeflow.plans.layers import stream_progress_report
from tradeflow.plans.rehearsals import CrashAfterWrite
from tradeflow.session import settings
from tradeflow.sources.folders import read_folder_stream, read_folder
from tradeflow.sources.topics import EARLIEST, LATEST, FolderTopic
from tradeflow.sources.warehouse import BY_TRADE_DATE, FileTable
from tradeflow.streaming.jobs import UNTIL_CAUGHT_UP, append_files, await_jobs
from tradeflow.streaming.layers import (
    BRONZE,
    GOLD,
    LAYERS,
    SILVER,
    start_bronze,
    start_gold,
)
from tradeflow.streaming.medallion import Medallion
from tradeflow.streaming.progress import (
    ProgressLog,
    build_progress_report,
    unread_offsets,
)

MESSAGES = [
    make_message(0, make_payload(id=7)),
    make_message(0, make_payload(id=7)),
    make_message(1, make_payload(id=7, price=64.085, broker=" Other ")),
    make_message(2, b"\xffA", key=None),
    make_message(3, None, key=b""),
    make_message(4, b"", partition=1),
]


@pytest.fixture
def medallion(tmp_path):
    return Medallion.under(
        str(tmp_path), FolderTopic(f"{tmp_path}/topic", files_per_batch=1)
    )


def distinct_row_counts(spark, medallion) -> set[int]:
    return {count for _, count in rows(medallion.row_counts(spark))}


def test_streaming_output_matches_batch_across_cold_start_restarts_and_replays(
    spark, medallion
):
    medallion.catch_up(spark)
    assert distinct_row_counts(spark, medallion) == {0}

    for messages in (MESSAGES[:2], MESSAGES[2:4]):
        append_file(create_messages_df(spark, messages), medallion.topic.path)
    medallion.catch_up(spark)
    medallion.catch_up(spark)
    assert distinct_row_counts(spark, medallion) == {4}
    assert len(committed_batches(f"{medallion.checkpoints}/bronze")) == 2

    for layer in LAYERS:
        delete_last_commit(f"{medallion.checkpoints}/{layer}")
    append_file(create_messages_df(spark, MESSAGES[4:]), medallion.topic.path)
    medallion.catch_up(spark)
    messages_df = create_messages_df(spark, MESSAGES)
    assert_same_rows(spark.read.parquet(medallion.bronze), messages_df)
    assert_same_rows(spark.read.parquet(medallion.silver), refine(messages_df))
    assert_same_rows(
        spark.read.parquet(medallion.warehouse.path), refine(messages_df).drop("key")
    )


def test_uncommitted_bronze_files_are_ignored(spark, medallion):
    append_file(create_messages_df(spark, MESSAGES), medallion.topic.path)
    medallion.catch_up(spark)
    append_file(create_messages_df(spark, [make_message(99)]), medallion.bronze)
    medallion.catch_up(spark)
    assert distinct_row_counts(spark, medallion) == {len(MESSAGES)}
    with pytest.raises(ValueError, match="stream's output"):
        FileTable(medallion.bronze, MESSAGE_SCHEMA).append(
            create_messages_df(spark, MESSAGES)
        )


def test_row_counts_avoid_full_scan(spark, medallion):
    append_file(create_messages_df(spark, MESSAGES * 100), medallion.topic.path)
    medallion.catch_up(spark)
    original_conf = spark.conf.getAll
    with work_done(spark) as metrics:
        assert distinct_row_counts(spark, medallion) == {600}
    assert 0 < metrics["rows_read"] < 20
    assert spark.conf.getAll == original_conf


def test_row_counts_are_snapshots_and_zero_for_empty_files(spark, medallion):
    snapshots = []
    for messages in ([], MESSAGES):
        append_file(create_messages_df(spark, messages), medallion.topic.path)
        medallion.catch_up(spark)
        snapshots.append(medallion.row_counts(spark))
    for counts_df, total in zip(snapshots, (0, len(MESSAGES))):
        assert_same_rows(counts_df, [(layer, total) for layer in LAYERS])


@pytest.mark.parametrize(
    "by_day, format", [(None, "parquet"), (BY_TRADE_DATE, "parquet"), (None, "orc")]
)
def test_warehouse_row_count_is_independent_of_partitioning_and_format(
    spark, medallion, by_day, format
):
    small_row_groups = {"parquet.block.size": "1024"}
    gold = FileTable(
        medallion.warehouse.path, TRADE_SCHEMA, by_day, format, small_row_groups
    )
    trades = [make_trade(id=n // 2, timestamp=at(days=n % 2)) for n in range(3000)]
    gold.append(create_trades_df(spark, [*trades, {}, {}]).coalesce(1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        counts_df = replace(medallion, warehouse=gold).row_counts(spark)
        assert_same_rows(counts_df, [(BRONZE, 0), (SILVER, 0), (GOLD, 3002)])


def test_bronze_ingests_files_regardless_of_modification_time(
    spark, medallion, tmp_path
):
    append_file(create_messages_df(spark, MESSAGES), medallion.topic.path)
    await_jobs(medallion.start(spark, BRONZE, UNTIL_CAUGHT_UP))
    (recent_file,) = (tmp_path / "topic").glob("part-*")
    restored_file = shutil.copy(recent_file, tmp_path / "topic" / "restored.parquet")
    os.utime(restored_file, (1, 1))
    await_jobs(medallion.start(spark, BRONZE, UNTIL_CAUGHT_UP))
    assert spark.read.parquet(medallion.bronze).count() == 2 * len(MESSAGES)


def test_gold_resumes_from_plain_spark_job_checkpoint(spark, tmp_path):
    silver, gold, checkpoint = (
        f"{tmp_path}/{name}" for name in ("silver", "gold", "checkpoint")
    )
    append_file(create_trades_df(spark, [make_trade(id=1)]), silver)
    writer = (
        spark.readStream.schema(TRADE_SCHEMA)
        .parquet(silver)
        .writeStream.trigger(availableNow=True)
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_df.write.parquet(gold, mode="append")
    )
    await_jobs(writer.start(checkpointLocation=checkpoint))
    append_file(create_trades_df(spark, [make_trade(id=2)]), silver)
    await_jobs(
        start_gold(
            spark,
            silver,
            FileTable(gold, TRADE_SCHEMA),
            checkpoint,
            trigger=UNTIL_CAUGHT_UP,
        )
    )
    assert rows(spark.read.parquet(gold).select("id")) == [(1,), (2,)]


def test_rejects_new_checkpoint_for_existing_sink(spark, medallion, tmp_path):
    append_file(create_messages_df(spark, MESSAGES), medallion.topic.path)
    await_jobs(medallion.start(spark, BRONZE, UNTIL_CAUGHT_UP))
    with pytest.raises(ValueError, match="another checkpoint"):
        replace(medallion, checkpoints=f"{tmp_path}/fresh").catch_up(spark)


def test_running_layers_process_new_messages_until_stopped(spark, medallion):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(medallion.run, spark, "100 milliseconds")
        append_file(create_messages_df(spark, MESSAGES), medallion.topic.path)
        deadline = time.monotonic() + 120
        while (
            medallion.warehouse.read(spark).count() < len(MESSAGES)
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        active_queries = spark.streams.active
        for query in active_queries:
            query.stop()
        future.result(timeout=60)
    assert len(active_queries) == 3 and distinct_row_counts(spark, medallion) == {
        len(MESSAGES)
    }


def test_failed_layer_stops_pipeline_and_restarts_independently(spark, medallion):
    append_file(create_messages_df(spark, MESSAGES), medallion.topic.path)
    with pytest.raises(StreamingQueryException, match="rehearsed crash"):
        replace(medallion, warehouse=CrashAfterWrite(medallion.warehouse)).run(
            spark, "100 milliseconds"
        )
    assert not spark.streams.active
    await_jobs(medallion.start(spark, GOLD, UNTIL_CAUGHT_UP))
    assert distinct_row_counts(spark, medallion) == {len(MESSAGES)}


def test_stream_can_be_cleaned_and_partitioned_by_column(spark, tmp_path):
    padded_df = table(
        spark, [(" a ", 0.125), ("b", None)], "` site` string, `level.max\t` double"
    )
    append_file(padded_df, tmp_path / "in")
    cleaned_df = clean_table(
        read_folder_stream(spark, f"{tmp_path}/in", padded_df.schema), {"level.max": 2}
    )
    await_jobs(
        append_files(
            cleaned_df,
            f"{tmp_path}/out",
            f"{tmp_path}/progress",
            UNTIL_CAUGHT_UP,
            ["site"],
        )
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/site=a")) == [(0.13,)]


def test_gold_jobs_with_separate_checkpoints_append_to_same_table(spark, tmp_path):
    warehouse = FileTable(f"{tmp_path}/gold", TRADE_SCHEMA)
    for name in ("east", "west"):
        silver = f"{tmp_path}/{name}"
        checkpoint = f"{tmp_path}/{name}-checkpoint"
        append_file(
            table(
                spark,
                [make_trade(exchange=name)],
                TRADES.widened(TRADE_EXTRAS).silver_schema,
            ),
            silver,
        )
        await_jobs(
            start_gold(spark, silver, warehouse, checkpoint, trigger=UNTIL_CAUGHT_UP)
        )
    expected_df = create_trades_df(
        spark, [make_trade(exchange="east"), make_trade(exchange="west")]
    )
    assert_same_rows(warehouse.read(spark), expected_df)


@pytest.mark.parametrize(
    "first, later, expected",
    [
        (LATEST, LATEST, [1, 6]),
        (LATEST, EARLIEST, [1, 6]),
        (EARLIEST, LATEST, [1, 4, 5, 5, 6]),
    ],
)
def test_starting_offsets_apply_only_on_first_start(
    spark, tmp_path, first, later, expected
):
    topic = FolderTopic(f"{tmp_path}/topic")
    bronze = f"{tmp_path}/bronze"
    checkpoint = f"{tmp_path}/progress"
    before = [make_message(4), make_message(5)]
    after = [make_message(5), make_message(6), make_message(1, partition=3)]
    for messages, starting in ((before, first), (after, later)):
        append_file(create_messages_df(spark, messages), topic.path)
        await_jobs(
            start_bronze(
                spark,
                topic,
                bronze,
                checkpoint,
                starting=starting,
                trigger=UNTIL_CAUGHT_UP,
            )
        )
    assert rows(read_folder(spark, bronze, MESSAGE_SCHEMA).select("offset")) == [
        (n,) for n in expected
    ]


def test_progress_report_includes_every_micro_batch_of_every_layer(spark, any_dir):
    total = spark.read.parquet(f"{any_dir}/raw_messages.parquet").count()
    report = collect_dicts(
        stream_progress_report(spark, any_dir, together=False).orderBy("batch_id")
    )
    for layer in LAYERS:
        batches = [row for row in report if row["layer"] == layer]
        assert [row["batch_id"] for row in batches] == [0, 1, 2]
        assert sum(row["input_rows"] for row in batches) == total
        assert all(row["backlog_rows"] == total - row["total_rows"] for row in batches)
        assert all(
            row["end_to_end_ms"] >= row["duration_ms"] >= row["write_ms"] > 0
            for row in batches
        )


def test_concurrent_layer_backlog_counts_unprocessed_upstream_rows(spark, any_dir):
    total = spark.read.parquet(f"{any_dir}/raw_messages.parquet").count()
    report = collect_dicts(stream_progress_report(spark, any_dir).orderBy("batch_id"))
    bronze, silver, gold = (
        [row for row in report if row["layer"] == layer] for layer in LAYERS
    )

    def get_end_time(batch):
        return batch["started_at"] + timedelta(milliseconds=batch["duration_ms"])

    assert silver[0]["started_at"] < get_end_time(bronze[-1])
    assert {
        (history[-1]["total_rows"], history[-1]["backlog_rows"])
        for history in (bronze, silver, gold)
    } == {(total, 0)}
    for upstream, batches in [(bronze, silver), (silver, gold)]:
        assert [row["batch_id"] for row in batches] == list(range(len(batches)))
        for row in batches:
            available_rows = sum(
                batch["input_rows"]
                for batch in upstream
                if get_end_time(batch) <= get_end_time(row)
            )
            assert row["backlog_rows"] == max(available_rows - row["total_rows"], 0)
            assert row["end_to_end_ms"] >= row["duration_ms"] >= row["write_ms"] > 0


def test_concurrent_catch_up_stops_all_layers_on_failure_and_resumes(spark, medallion):
    append_file(create_messages_df(spark, MESSAGES), medallion.topic.path)
    with pytest.raises(StreamingQueryException, match="rehearsed crash"):
        replace(
            medallion, warehouse=CrashAfterWrite(medallion.warehouse)
        ).catch_up_together(spark)
    assert not spark.streams.active
    medallion.catch_up_together(spark)
    assert distinct_row_counts(spark, medallion) == {6} and not spark.streams.active


def test_progress_report_counts_rows_of_batch_replayed_after_crash(
    spark, medallion, tmp_path
):
    pipeline = replace(medallion, progress=ProgressLog(f"{tmp_path}/progress"))
    append_file(create_messages_df(spark, MESSAGES), medallion.topic.path)
    with pytest.raises(StreamingQueryException, match="rehearsed crash"):
        replace(pipeline, warehouse=CrashAfterWrite(pipeline.warehouse)).catch_up(spark)
    pipeline.catch_up(spark)
    report_df = build_progress_report(pipeline.progress.read(spark), topic_rows=6)
    assert_same_rows(
        report_df.select("layer", "total_rows", "backlog_rows"),
        [(layer, 6, 0) for layer in LAYERS],
    )


def test_silver_and_gold_split_backlog_into_multiple_batches(
    spark, medallion, monkeypatch
):
    monkeypatch.setattr("tradeflow.streaming.layers.FILES_PER_CORE", 1)
    file_count = 2 * spark.sparkContext.defaultParallelism + 1
    backlog_df = create_messages_df(
        spark, [make_message(offset) for offset in range(file_count)]
    )
    backlog_df.write.option("maxRecordsPerFile", 1).parquet(medallion.bronze)
    for layer in (SILVER, GOLD):
        await_jobs(medallion.start(spark, layer, UNTIL_CAUGHT_UP))
        assert len(committed_batches(f"{medallion.checkpoints}/{layer}")) > 1
    assert medallion.warehouse.read(spark).count() == file_count


def test_reports_backlog_and_latency_for_interleaved_layers(spark):
    batches_df = table(
        spark,
        [
            ("bronze", 0, at(0), 10, 1000),
            ("silver", 0, at(2), 6, 1000),
            ("bronze", 1, at(4), 20, 1000),
            ("silver", 1, at(6), 9, 1000),
            ("silver", 2, at(8), 15, 1000),
        ],
        "layer string, batch_id long, started_at timestamp, input_rows long, duration_ms long",
    )
    batches_df = batches_df.withColumns(
        {"write_ms": lit(1), "unread_offsets": lit(None)}
    )
    report_df = build_progress_report(batches_df, topic_rows=35)
    assert rows(
        report_df.select("layer", "batch_id", "backlog_rows", "end_to_end_ms")
    ) == [
        ("bronze", 0, 25, 1000),
        ("bronze", 1, 5, 1000),
        ("silver", 0, 4, 3000),
        ("silver", 1, 15, 7000),
        ("silver", 2, 0, 5000),
    ]


def test_offset_lag_is_reported_only_for_kafka_sources():
    kafka_progress = {
        "endOffset": {"trades": {"0": 10, "1": 5}},
        "latestOffset": {"trades": {"0": 17, "1": 5}},
    }
    assert unread_offsets(kafka_progress) == 7
    assert unread_offsets({"endOffset": {"logOffset": 3}, "latestOffset": None}) is None
