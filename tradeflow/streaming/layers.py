"""Bronze, silver and gold jobs. Each has its own checkpoint and can be stopped and restarted independently.

All three are stateless and emit one output row per input row, with no shuffle.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeflow.feeds import MESSAGE_SCHEMA, TRADES, Feed
from tradeflow.operators.payloads import refine
from tradeflow.sources.folders import read_folder_stream
from tradeflow.sources.topics import LATEST, Topic
from tradeflow.sources.warehouse import Warehouse
from tradeflow.streaming.jobs import (
    AS_DATA_ARRIVES,
    EVERY_30_SECONDS,
    append_files,
    start_foreach_batch,
)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LAYERS = (BRONZE, SILVER, GOLD)
# By default, silver and gold process a backlog in micro-batches of this many files per core.
FILES_PER_CORE = 16


def start_bronze(
    spark: SparkSession,
    topic: Topic,
    bronze: str,
    checkpoint: str,
    *,
    starting: str = LATEST,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Archive a topic's raw messages byte for byte, so that downstream layers can be rebuilt."""
    return append_files(
        topic.subscribe(spark, checkpoint, starting), bronze, checkpoint, trigger
    )


def start_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    checkpoint: str,
    *,
    feed: Feed = TRADES,
    trigger: str = EVERY_30_SECONDS,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream from bronze and parse every message, including malformed ones, into a typed, cleaned row."""
    messages = read_folder_stream(
        spark, bronze, MESSAGE_SCHEMA, files_per_batch or default_files_per_batch(spark)
    )
    return append_files(refine(messages, feed), silver, checkpoint, trigger)


def start_gold(
    spark: SparkSession,
    silver: str,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    feed: Feed = TRADES,
    trigger: str = AS_DATA_ARRIVES,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream from silver and append its rows, without the message key, to the warehouse.

    Writes are exactly-once for file tables and at-least-once for connector tables.
    """
    records = read_folder_stream(
        spark,
        silver,
        feed.gold_schema,
        files_per_batch or default_files_per_batch(spark),
    )
    return start_foreach_batch(records, warehouse.append, checkpoint, trigger)


def default_files_per_batch(spark: SparkSession) -> int:
    """Return a file limit that uses all cores while keeping micro-batches short."""
    return FILES_PER_CORE * spark.sparkContext.defaultParallelism
