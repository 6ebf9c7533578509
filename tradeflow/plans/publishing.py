"""Plans that publish to a topic, simulated by a directory of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from tradeflow.feeds import TOPIC_PARTITION, TRADE_COLUMNS, TRADE_SCHEMA, TRADES, Feed
from tradeflow.maintenance.archive import replay_to_topic, with_position
from tradeflow.operators.messages import (
    TIME_FORMAT_EPOCH,
    TIME_FORMAT_TEXT,
    parse_encoded_fields,
)
from tradeflow.plans.inputs import table_as_stream
from tradeflow.sources.tables import read_table
from tradeflow.sources.topics import FolderTopic
from tradeflow.sources.workspace import new_scratch_path
from tradeflow.streaming.jobs import UNTIL_CAUGHT_UP, await_jobs
from tradeflow.streaming.medallion import Medallion
from tradeflow.streaming.publishing import publish, start_publisher


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbound trades and return each message with its 1-based position within its key."""
    trades_df = read_table(spark, data_dir, "outbound_trades").select(*TRADE_COLUMNS)
    topic = FolderTopic(new_scratch_path(spark, "topic"), "trades")
    publish(trades_df, topic)
    return (
        with_position(topic.read(spark), keys=["key"])
        .withColumn(
            "trade",
            parse_encoded_fields(col("value"), trades_df.schema, TIME_FORMAT_EPOCH),
        )
        .select(
            col("key").cast("string"),
            (col("position") + 1).alias("key_position"),
            "partition",
            col("value").cast("string"),
            "trade.*",
        )
        .withColumn("timestamp", timestamp_seconds("timestamp"))
    )


def publish_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbound trades, run all three layers and return the warehouse table."""
    return carry_to_warehouse(read_table(spark, data_dir, "outbound_trades"))


def carry_to_warehouse(records_df: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Publish the records of any feed, run all three layers and return the warehouse table."""
    spark = records_df.sparkSession
    root = new_scratch_path(spark, "feed")
    medallion = Medallion.under(root, FolderTopic(f"{root}/topic"), feed)
    publish(records_df, medallion.topic, feed)
    medallion.catch_up(spark)
    return medallion.warehouse.read(spark)


def stream_publish_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver trades in micro-batches, with string timestamps, and return the topic's messages."""
    root = new_scratch_path(spark, "downstream")
    topic = FolderTopic(f"{root}/topic", "clean_trades")
    checkpoint = f"{root}/checkpoint"
    with table_as_stream(spark, data_dir, "silver_trades") as stream:
        await_jobs(
            start_publisher(
                stream,
                topic,
                checkpoint,
                time_form=TIME_FORMAT_TEXT,
                trigger=UNTIL_CAUGHT_UP,
            )
        )
    return (
        topic.read(spark)
        .withColumn(
            "trade", parse_encoded_fields(col("value"), TRADE_SCHEMA, TIME_FORMAT_TEXT)
        )
        .select(
            col("key").cast("string"),
            "partition",
            col("value").cast("string"),
            "trade.*",
        )
        .withColumnRenamed("timestamp", "time_text")
    )


def replay_archive_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw messages into an empty topic and return each with its source and new offsets."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    replay_to_topic(read_table(spark, data_dir, "raw_messages"), topic)
    return topic.read(spark).select(
        *TOPIC_PARTITION,
        "source_offset",
        col("offset").alias("new_offset"),
        "key",
        "value",
        "timestamp",
    )
