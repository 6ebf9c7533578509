"""Plans that append to, rebuild, repair and compact the layers. They operate on copies of the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    input_file_name,
    lit,
    octet_length,
)

from tradeflow.feeds import TOPIC_PARTITION, TRADE_COLUMNS, TRADE_SCHEMA
from tradeflow.maintenance import archive, rebuild, recovery
from tradeflow.plans.inputs import messages_as_topic
from tradeflow.sources.tables import read_table
from tradeflow.sources.topics import EARLIEST
from tradeflow.sources.warehouse import BY_TRADE_DATE, FileTable
from tradeflow.sources.workspace import new_scratch_path, materialize
from tradeflow.streaming.jobs import UNTIL_CAUGHT_UP, await_jobs
from tradeflow.streaming.layers import start_bronze


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the silver trades to the gold trades as one batch and return the updated table."""
    warehouse = FileTable(new_scratch_path(spark, "gold"), TRADE_SCHEMA)
    warehouse.append(read_table(spark, data_dir, "gold_trades"))
    warehouse.append(read_table(spark, data_dir, "silver_trades"))
    return warehouse.read(spark)


def gold_repair_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gold partitions for the trade dates present in silver and return the updated table."""
    warehouse = FileTable(new_scratch_path(spark, "gold"), TRADE_SCHEMA, BY_TRADE_DATE)
    warehouse.append(read_table(spark, data_dir, "gold_trades"))
    rebuild.repair_gold(read_table(spark, data_dir, "silver_trades"), warehouse)
    return warehouse.read(spark).select(*TRADE_COLUMNS)


def silver_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the raw messages and return a summary of each trade date partition."""
    messages_df = read_table(spark, data_dir, "raw_messages")
    silver_df = rebuild.backfill_silver(
        messages_df, new_scratch_path(spark, "silver")
    ).read(spark)
    return silver_df.groupBy("trade_date").agg(
        count("*").alias("trades"),
        count_distinct("symbol").alias("symbols"),
        F.sum("quantity").alias("total_quantity"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def recover_misread_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a corrections table for trades that silver only partially parses."""
    recovered_df = recovery.recover_fields(read_table(spark, data_dir, "raw_messages"))
    return materialize(recovered_df, new_scratch_path(spark, "corrections"))


def latest_message_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of the latest raw message for each key."""
    latest_df = archive.get_latest_per_key(read_table(spark, data_dir, "raw_messages"))
    return materialize(latest_df, new_scratch_path(spark, "snapshot"))


def bronze_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw messages into bronze, compact it and return a summary per day and topic partition."""
    root = new_scratch_path(spark, "compaction")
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
    compacted_df = archive.compact_archive(
        spark, bronze_path, f"{root}/compacted"
    ).read(spark)
    return (
        compacted_df.withColumn("file", input_file_name())
        .groupBy("record_date", *TOPIC_PARTITION)
        .agg(
            count("*").alias("row_count"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            coalesce(F.sum(octet_length("value")), lit(0)).alias("value_bytes"),
            count_distinct("file").alias("files"),
        )
    )
