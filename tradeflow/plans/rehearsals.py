"""Plans that simulate stops, restarts and a crash to verify that no data is lost or duplicated."""

from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, unix_micros, when

from tradeflow.feeds import MESSAGE_SCHEMA, TOPIC_PARTITION, TRADES
from tradeflow.functions.times import epoch_micros
from tradeflow.maintenance.retention import ExpiringArchive
from tradeflow.sources.folders import read_folder
from tradeflow.sources.replay import simulate_deliveries
from tradeflow.sources.tables import read_table
from tradeflow.sources.topics import EARLIEST, LATEST, FolderTopic
from tradeflow.sources.warehouse import Warehouse
from tradeflow.sources.workspace import (
    broadcast_if_small,
    new_scratch_path,
    materialize,
)
from tradeflow.streaming.jobs import UNTIL_CAUGHT_UP, await_jobs
from tradeflow.streaming.layers import GOLD, start_bronze
from tradeflow.streaming.medallion import Medallion

FIRST_START_TIME = datetime(2025, 3, 20, tzinfo=UTC)
PAUSE_TIME = datetime(2025, 3, 24, tzinfo=UTC)
RETENTION_CUTOFF = date(2025, 3, 24)


class CrashAfterWrite:
    """A warehouse wrapper that raises after each write, before the job can commit the batch."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.crashed = False

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Write the rows, then raise to simulate a crash."""
        self.warehouse.append(df, load_id)
        self.crashed = True
        raise RuntimeError("rehearsed crash between write and commit")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the underlying warehouse table."""
        return self.warehouse.read(spark)


def bronze_start_at_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = FIRST_START_TIME
) -> DataFrame:
    """Start bronze from the latest offsets as of `first_start` and return the archived messages.

    Each topic partition is seeded up to its last message before that time. The remaining messages
    arrive in two deliveries, each while the job is stopped.
    """
    messages = read_table(spark, data_dir, "raw_messages")
    offset = col("offset")
    is_before_start = unix_micros("timestamp") < epoch_micros(first_start)
    offset_cutoffs = messages.groupBy(*TOPIC_PARTITION).agg(
        F.max(when(is_before_start, offset)).alias("latest"),
        avg(when(~is_before_start, offset)).alias("halfway"),
    )
    delivery = (
        when(offset <= col("latest"), 1).when(offset <= col("halfway"), 2).otherwise(3)
    )
    scheduled = messages.join(
        broadcast_if_small(offset_cutoffs), list(TOPIC_PARTITION)
    ).select(*messages.columns, delivery.alias("delivery"))

    root = new_scratch_path(spark, "latest")
    topic = FolderTopic(f"{root}/topic")
    bronze_path = f"{root}/bronze"
    checkpoint = f"{root}/checkpoint"
    for _ in simulate_deliveries(scheduled, 3, topic.path):
        await_jobs(
            start_bronze(
                spark,
                topic,
                bronze_path,
                checkpoint,
                starting=LATEST,
                trigger=UNTIL_CAUGHT_UP,
            )
        )
    return read_folder(spark, bronze_path, MESSAGE_SCHEMA)


def medallion_resume_after_stop(
    spark: SparkSession, data_dir: str, pause: datetime = PAUSE_TIME
) -> DataFrame:
    """Run all three layers four times on the same paths and return the row counts per run and layer.

    Run 1 is a cold start on an empty topic. Run 2 processes the messages recorded before `pause`.
    Run 3 has no new input. Run 4 processes the rest, and its gold job crashes once and is restarted.
    """
    delivery = when(unix_micros("timestamp") < epoch_micros(pause), 2).otherwise(4)
    scheduled = read_table(spark, data_dir, "raw_messages").withColumn(
        "delivery", delivery
    )

    root = new_scratch_path(spark, "resume")
    topic = FolderTopic(f"{root}/topic")
    counts_per_run = []
    medallion = Medallion.under(root, topic)
    for run in simulate_deliveries(scheduled, 4, topic.path):
        if run == 4:
            _catch_up_with_crash_recovery(spark, medallion)
        else:
            medallion.catch_up(spark)
        counts_per_run.append(medallion.row_counts(spark).withColumn("run", lit(run)))

    previous_total = lag("total_rows", default=0).over(
        Window.partitionBy("layer").orderBy("run")
    )
    added_rows = (col("total_rows") - previous_total).alias("added_rows")
    return reduce(DataFrame.unionByName, counts_per_run).select(
        "run", "layer", added_rows, "total_rows"
    )


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    keep_from: date = RETENTION_CUTOFF,
    silver_stops: datetime = FIRST_START_TIME,
) -> DataFrame:
    """Expire bronze dates before `keep_from` twice and return each pass's daily kept and expired counts.

    At expiry 1, bronze has archived all messages but silver has only consumed those recorded before
    `silver_stops`. Expiry 2 runs after silver has caught up.
    """
    delivery = when(unix_micros("timestamp") < epoch_micros(silver_stops), 1).otherwise(
        2
    )
    scheduled = read_table(spark, data_dir, "raw_messages").withColumn(
        "delivery", delivery
    )

    root = new_scratch_path(spark, "retention")
    topic = FolderTopic(f"{root}/topic")
    archive = ExpiringArchive(f"{root}/bronze")
    silver_path = f"{root}/silver"
    report_path = f"{root}/expiries"
    bronze_checkpoint = f"{root}/checkpoints/bronze"
    silver_checkpoint = f"{root}/checkpoints/silver"
    for delivery_number in simulate_deliveries(scheduled, 2, topic.path):
        await_jobs(
            archive.start_bronze(
                spark,
                topic,
                bronze_checkpoint,
                starting=EARLIEST,
                trigger=UNTIL_CAUGHT_UP,
            )
        )
        if delivery_number == 1:
            await_jobs(
                archive.start_silver(
                    spark, silver_path, silver_checkpoint, trigger=UNTIL_CAUGHT_UP
                )
            )

    daily_counts = materialize(_count_rows_per_day(archive.read(spark)))
    for expiry in (1, 2):
        if expiry == 2:
            await_jobs(
                archive.start_silver(
                    spark, silver_path, silver_checkpoint, trigger=UNTIL_CAUGHT_UP
                )
            )
        archive.expire(spark, keep_from, silver_checkpoint)
        daily_counts = materialize(
            _with_expired_rows(daily_counts, _count_rows_per_day(archive.read(spark)))
        )
        silver_rows = lit(
            read_folder(spark, silver_path, TRADES.silver_schema).count()
        ).cast("long")
        report = daily_counts.select(
            lit(expiry).alias("expiry"), "*", silver_rows.alias("silver_rows")
        )
        report.write.mode("append").parquet(report_path)
    return spark.read.parquet(report_path)


def _count_rows_per_day(archived: DataFrame) -> DataFrame:
    return archived.groupBy("record_date").agg(count("*").alias("kept_rows"))


def _with_expired_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `kept_rows` and `expired_rows` for every date present before or after an expiry."""
    previous_counts = before.select(
        "record_date", col("kept_rows").alias("earlier_rows")
    )
    combined_counts = previous_counts.unionByName(
        after, allowMissingColumns=True
    ).fillna(0)
    expired_rows = F.sum("earlier_rows") - F.sum("kept_rows")
    return combined_counts.groupBy("record_date").agg(
        F.sum("kept_rows").alias("kept_rows"), expired_rows.alias("expired_rows")
    )


def _catch_up_with_crash_recovery(spark: SparkSession, medallion: Medallion) -> None:
    failing_warehouse = CrashAfterWrite(medallion.warehouse)
    try:
        replace(medallion, warehouse=failing_warehouse).catch_up(spark)
    except StreamingQueryException:
        if not failing_warehouse.crashed:
            raise
        await_jobs(medallion.start(spark, GOLD, UNTIL_CAUGHT_UP))
