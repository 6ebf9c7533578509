"""Plans that run the bronze, silver and gold jobs, individually or end to end."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from tradeflow.feeds import (
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    TRADE_EXTRAS,
    TRADE_SCHEMA,
    TRADES,
    Feed,
)
from tradeflow.functions.columns import decode_utf8
from tradeflow.operators import messages, payloads
from tradeflow.plans.inputs import messages_as_topic, table_as_folder, table_as_stream
from tradeflow.sources.folders import read_folder
from tradeflow.sources.tables import read_table
from tradeflow.sources.topics import EARLIEST
from tradeflow.sources.warehouse import FileTable
from tradeflow.sources.workspace import new_scratch_path
from tradeflow.streaming import deduplication, quarantine
from tradeflow.streaming.jobs import UNTIL_CAUGHT_UP, await_jobs
from tradeflow.streaming.layers import start_bronze, start_gold, start_silver
from tradeflow.streaming.medallion import Medallion
from tradeflow.streaming.progress import ProgressLog, build_progress_report
from tradeflow.streaming.star_schema import StarSchema, start_star_schema


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw messages from the earliest offset and return the bronze table."""
    root = new_scratch_path(spark, "bronze")
    bronze_path = f"{root}/bronze"
    checkpoint = f"{root}/checkpoint"
    with messages_as_topic(spark, data_dir) as topic:
        await_jobs(
            start_bronze(
                spark,
                topic,
                bronze_path,
                checkpoint,
                starting=EARLIEST,
                trigger=UNTIL_CAUGHT_UP,
            )
        )
    return read_folder(spark, bronze_path, MESSAGE_SCHEMA)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw messages to readable text."""
    return messages.decode_messages(read_table(spark, data_dir, "raw_messages"))


def parse_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw messages into uncleaned trades, with lineage columns identifying the source message."""
    messages_df = read_table(spark, data_dir, "raw_messages").withColumns(
        {"record_time": col("timestamp"), "key": decode_utf8(col("key"))}
    )
    return payloads.parse_with_lineage(
        messages_df, TRADE_SCHEMA, [*MESSAGE_ID, "record_time", "key"]
    )


def silver_refine(spark: SparkSession, data_dir: str, feed: Feed = TRADES) -> DataFrame:
    """Run the silver job on the raw messages and return the silver table."""
    root = new_scratch_path(spark, "silver")
    with table_as_folder(spark, data_dir, "raw_messages") as bronze_source:
        job = start_silver(
            spark,
            bronze_source.path,
            f"{root}/silver",
            f"{root}/checkpoint",
            feed=feed,
            trigger=UNTIL_CAUGHT_UP,
            files_per_batch=bronze_source.files_per_batch,
        )
        await_jobs(job)
    return read_folder(spark, f"{root}/silver", feed.silver_schema)


def silver_refine_strict_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with strict timestamp parsing, using epoch microseconds since some exceed year 9999."""
    silver_df = silver_refine(spark, data_dir, replace(TRADES, strict_time=True))
    return silver_df.withColumn("epoch_micros", unix_micros("timestamp")).drop(
        "timestamp"
    )


def silver_refine_wider_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with the schema extended to include trade fields added by producers."""
    return silver_refine(spark, data_dir, TRADES.widened(TRADE_EXTRAS))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw messages into valid trades and quarantined records, and return each message's status."""
    root = new_scratch_path(spark, "quarantine")
    silver_path = f"{root}/silver"
    quarantine_path = f"{root}/quarantine"
    checkpoint = f"{root}/checkpoint"
    with table_as_stream(spark, data_dir, "raw_messages") as stream:
        job = quarantine.start_validated_silver(
            stream, silver_path, quarantine_path, checkpoint, trigger=UNTIL_CAUGHT_UP
        )
        await_jobs(job)
    accepted_df = quarantine.accepted_table(silver_path).read(spark)
    rejected_df = quarantine.quarantine_table(quarantine_path).read(spark)
    return accepted_df.select(
        *MESSAGE_ID, lit(quarantine.STATUS_OK).alias("status")
    ).unionByName(
        rejected_df.select(*MESSAGE_ID, "status", "field"), allowMissingColumns=True
    )


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver trades into an empty warehouse table and return its contents."""
    root = new_scratch_path(spark, "gold")
    warehouse = FileTable(f"{root}/gold", TRADE_SCHEMA)
    with table_as_folder(spark, data_dir, "silver_trades") as silver_source:
        job = start_gold(
            spark,
            silver_source.path,
            warehouse,
            f"{root}/checkpoint",
            trigger=UNTIL_CAUGHT_UP,
            files_per_batch=silver_source.files_per_batch,
        )
        await_jobs(job)
    return warehouse.read(spark)


def gold_merge_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw messages into a warehouse table, deduplicated by message ID, and return its contents."""
    root = new_scratch_path(spark, "merge")
    gold_path = f"{root}/gold"
    checkpoint = f"{root}/checkpoint"
    with table_as_stream(spark, data_dir, "raw_messages") as stream:
        await_jobs(
            deduplication.start_merge(
                stream, gold_path, checkpoint, trigger=UNTIL_CAUGHT_UP
            )
        )
    return (
        deduplication.merged_table(gold_path)
        .read(spark)
        .select(*MESSAGE_ID, *TRADE_SCHEMA.names)
    )


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver trades into a star schema and return the facts joined to all three dimensions."""
    root = new_scratch_path(spark, "star")
    listings_df = read_table(spark, data_dir, "listings")
    star_schema = StarSchema(f"{root}/model")
    checkpoint = f"{root}/checkpoint"
    with table_as_stream(spark, data_dir, "silver_trades") as stream:
        await_jobs(
            start_star_schema(
                stream,
                star_schema,
                checkpoint,
                listings=listings_df,
                trigger=UNTIL_CAUGHT_UP,
            )
        )
    return star_schema.read(spark)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw messages through all three layers and return the warehouse table."""
    with messages_as_topic(spark, data_dir) as topic:
        medallion = Medallion.under(new_scratch_path(spark, "medallion"), topic)
        medallion.catch_up(spark)
    return medallion.warehouse.read(spark)


def stream_progress_report(
    spark: SparkSession, data_dir: str, together: bool = True
) -> DataFrame:
    """Process the raw messages through all three layers and report progress per layer and micro-batch.

    The layers run concurrently if `together` is true, otherwise sequentially as in a scheduled catch-up.
    """
    root = new_scratch_path(spark, "progress")
    log = ProgressLog(f"{root}/progress")
    with messages_as_topic(spark, data_dir) as topic:
        medallion = replace(
            Medallion.under(root, topic),
            files_per_batch=topic.files_per_batch,
            progress=log,
        )
        catch_up = medallion.catch_up_together if together else medallion.catch_up
        catch_up(spark)
        return build_progress_report(
            log.read(spark), topic_rows=topic.read(spark).count()
        )
