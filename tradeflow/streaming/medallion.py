"""The medallion pipeline: bronze, silver and gold chained from a topic to the warehouse."""

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tradeflow.feeds import MESSAGE_SCHEMA, TRADES, Feed
from tradeflow.session import settings
from tradeflow.sources.folders import read_folder, create_literal_df
from tradeflow.sources.topics import EARLIEST, LATEST, Topic
from tradeflow.sources.warehouse import FileTable, Warehouse
from tradeflow.streaming import layers
from tradeflow.streaming.jobs import (
    AS_DATA_ARRIVES,
    EVERY_30_SECONDS,
    UNTIL_CAUGHT_UP,
    await_jobs,
)
from tradeflow.streaming.layers import BRONZE, GOLD, LAYERS, SILVER
from tradeflow.streaming.progress import ProgressLog


@dataclass(frozen=True)
class Medallion:
    """Three streaming jobs coupled only through storage; each reads committed upstream output.

    Attributes:
        bronze: Directory for the raw message archive.
        silver: Directory for the cleaned rows.
        checkpoints: Root directory for the per-layer checkpoints.
        starting: Starting offsets in the topic, used only on the first run.
        files_per_batch: Maximum number of files per micro-batch for silver and gold.
        progress: Optional log that records every micro-batch.
    """

    topic: Topic
    bronze: str
    silver: str
    warehouse: Warehouse
    checkpoints: str
    feed: Feed = TRADES
    starting: str = LATEST
    files_per_batch: int | None = None
    progress: ProgressLog | None = None

    @classmethod
    def under(cls, root: str, topic: Topic, feed: Feed = TRADES) -> "Medallion":
        """Create a pipeline that stores all layers as Parquet under `root` and starts at the earliest offsets."""
        gold = FileTable(f"{root}/{GOLD}", feed.gold_schema)
        bronze = f"{root}/{BRONZE}"
        silver = f"{root}/{SILVER}"
        return cls(
            topic, bronze, silver, gold, f"{root}/checkpoints", feed, starting=EARLIEST
        )

    def run(self, spark: SparkSession, interval: str = EVERY_30_SECONDS) -> None:
        """Start the layers in order and block until they are stopped or one fails."""
        self._supervise(
            spark, {BRONZE: interval, SILVER: interval, GOLD: AS_DATA_ARRIVES}
        )

    def catch_up(self, spark: SparkSession) -> None:
        """Process all available data through each layer in turn, then return. Suitable for scheduled runs."""
        for layer in LAYERS:
            self._supervise(spark, {layer: UNTIL_CAUGHT_UP})

    def catch_up_together(self, spark: SparkSession) -> None:
        """Like `catch_up`, but run the layers concurrently so the first rows reach the warehouse sooner."""
        triggers = {
            BRONZE: UNTIL_CAUGHT_UP,
            SILVER: AS_DATA_ARRIVES,
            GOLD: AS_DATA_ARRIVES,
        }
        self._supervise(spark, triggers, drain=True)

    def start(self, spark: SparkSession, layer: str, trigger: str) -> StreamingQuery:
        """Start the streaming query for a single layer."""
        checkpoint = f"{self.checkpoints}/{layer}"
        downstream_kwargs = {
            "feed": self.feed,
            "trigger": trigger,
            "files_per_batch": self.files_per_batch,
        }
        if layer == BRONZE:
            return layers.start_bronze(
                spark,
                self.topic,
                self.bronze,
                checkpoint,
                starting=self.starting,
                trigger=trigger,
            )
        if layer == SILVER:
            return layers.start_silver(
                spark, self.bronze, self.silver, checkpoint, **downstream_kwargs
            )
        if layer == GOLD:
            return layers.start_gold(
                spark, self.silver, self.warehouse, checkpoint, **downstream_kwargs
            )
        raise ValueError(f"layer must be one of {LAYERS}, not {layer!r}")

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """Return the committed `total_rows` per `layer`. The counts match once all layers have caught up.

        Parquet layers are counted from the footers of their committed files, without scanning the rows.
        """
        with settings(spark, _count_pushdown_conf(spark)):
            layer_dfs = {
                BRONZE: read_folder(spark, self.bronze, MESSAGE_SCHEMA),
                SILVER: read_folder(spark, self.silver, self.feed.silver_schema),
                GOLD: self.warehouse.read(spark),
            }
            count_dfs = [
                df.select(lit(layer).alias("layer"), count("*").alias("total_rows"))
                for layer, df in layer_dfs.items()
            ]
            count_rows = reduce(
                lambda left, right: left.unionByName(right), count_dfs
            ).collect()
        # Spark sums the footer row counts, which yields null for a directory with no rows.
        totals = [
            {"layer": layer, "total_rows": total or 0} for layer, total in count_rows
        ]
        return create_literal_df(spark, totals, "layer string, total_rows long")

    def _supervise(
        self, spark: SparkSession, triggers: Mapping[str, str], drain: bool = False
    ) -> None:
        jobs: dict[str, StreamingQuery] = {}

        def record_progress() -> None:
            if self.progress is not None:
                self.progress.record(spark, jobs)

        with ThreadPoolExecutor(1) as pool, ExitStack() as stack:
            for layer, trigger in triggers.items():
                jobs[layer] = self.start(spark, layer, trigger)
                stack.callback(jobs[layer].stop)
            drain_future = pool.submit(_drain, jobs.values() if drain else ())
            await_jobs(*jobs.values(), on_poll=record_progress)
            drain_future.result()


def _count_pushdown_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for Parquet count pushdown, which only the V2 reader supports."""
    v1_sources_key = "spark.sql.sources.useV1SourceList"
    other_sources = [
        name
        for name in spark.conf.get(v1_sources_key).split(",")
        if name.strip().lower() != "parquet"
    ]
    return {
        v1_sources_key: ",".join(other_sources),
        "spark.sql.parquet.aggregatePushdown": "true",
    }


def _drain(jobs: Collection[StreamingQuery]) -> None:
    """Wait for each job in order to process all available upstream data, then stop them all."""
    try:
        for job in jobs:
            job.processAllAvailable()
    finally:
        for job in jobs:
            job.stop()
