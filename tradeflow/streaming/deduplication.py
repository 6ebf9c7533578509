"""Streaming deduplication, either by message ID or by message content.

Neither uses a trade's `id`, because it is not unique across trades.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    current_timestamp,
    first,
    lit,
    pmod,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from tradeflow.feeds import MESSAGE_ID, MESSAGE_SCHEMA, TRADES, Feed
from tradeflow.functions.columns import any_of
from tradeflow.functions.times import utc_date
from tradeflow.operators.messages import content_digest
from tradeflow.operators.payloads import refine
from tradeflow.session import settings
from tradeflow.sources.warehouse import ByDay, FileTable
from tradeflow.sources.workspace import cached
from tradeflow.streaming.jobs import (
    AS_DATA_ARRIVES,
    EVERY_30_SECONDS,
    start_foreach_batch,
)

# Keep state on executor disks, since it grows by one digest for every distinct message.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MAX_OFFSET_RANGES = 32


def merged_table(path: str, feed: Feed = TRADES) -> FileTable:
    """Return the merge target: a table with one row per message, partitioned by record date."""
    id_fields = [MESSAGE_SCHEMA[name] for name in MESSAGE_ID]
    schema = StructType(
        [*id_fields, StructField("record_time", TimestampType()), *feed.gold_schema]
    )
    return FileTable(path, schema, ByDay("record_date", "record_time"))


def start_merge(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    *,
    feed: Feed = TRADES,
    trigger: str = AS_DATA_ARRIVES,
) -> StreamingQuery:
    """Parse and clean a message stream, then run an insert-only merge on topic, partition and offset.

    Rows are checked against the target table itself, so redeliveries, partial writes and restarts
    with a new checkpoint do not create duplicates.
    """
    table = merged_table(path, feed)
    timestamped_df = messages.withColumnRenamed("timestamp", "record_time")
    records = refine(timestamped_df, feed, keep=[*MESSAGE_ID, "record_time"]).drop(
        "key"
    )

    def insert_new_records(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df.distinct()) as deduped_df:
            table.append(
                deduped_df.join(
                    _read_candidate_ids(table, deduped_df),
                    list(MESSAGE_ID),
                    "left_anti",
                )
            )

    return start_foreach_batch(records, insert_new_records, checkpoint, trigger)


def start_drop_resends(
    messages: DataFrame, path: str, checkpoint: str, *, trigger: str = EVERY_30_SECONDS
) -> StreamingQuery:
    """Deduplicate a stream by topic, key and value, and append the result to a Parquet directory.

    Messages are compared byte for byte, and duplicates are dropped however late they arrive.

    Streaming `dropDuplicates` would shuffle all copies of a hot message to one task. Two aggregations
    avoid that skew through map-side partial aggregation: a stateful one over digests alone flags those
    that are new in a batch, and a second pairs each new digest with one of its messages.
    """
    hashed_df = messages.select(
        content_digest().alias("digest"), struct("*").alias("message")
    )
    # In a streaming query this is the micro-batch timestamp, which is preserved on replay.
    timestamped_df = hashed_df.withColumn("batch_time", current_timestamp())
    digest_flags = timestamped_df.groupBy("digest").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    output_table = FileTable(path, messages.schema)

    def append_new_messages(batch_df: DataFrame, load_id: str) -> None:
        deduped_df = batch_df.groupBy("digest").agg(
            first("message", ignorenulls=True).alias("message"),
            F.max("is_new").alias("is_new"),
        )
        output_table.append(deduped_df.filter("is_new").select("message.*"), load_id)

    with settings(messages.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        combined_df = hashed_df.unionByName(digest_flags, allowMissingColumns=True)
        return start_foreach_batch(
            combined_df, append_new_messages, checkpoint, trigger, output_mode="update"
        )


def _read_candidate_ids(table: FileTable, records: DataFrame) -> DataFrame:
    """Read the existing message IDs within the batch's record dates and offset ranges.

    A redelivered message keeps its record time, so other date partitions can be pruned. The range
    filters are pushed down to the Parquet scan, so merge cost scales with batch size, not table size.
    """
    offset_ranges = (
        records.groupBy(pmod("partition", lit(_MAX_OFFSET_RANGES)))
        .agg(
            array(F.min("partition"), F.max("partition")).alias("partitions"),
            array(F.min("offset"), F.max("offset")).alias("offsets"),
            collect_set(utc_date(col("record_time")))
            .cast("array<string>")
            .alias("days"),
        )
        .collect()
    )
    range_filter = any_of(
        col("partition").between(*row.partitions) & col("offset").between(*row.offsets)
        for row in offset_ranges
    )
    days = {day for row in offset_ranges for day in row.days}
    return (
        table.read_days(records.sparkSession, days)
        .filter(range_filter)
        .select(*MESSAGE_ID)
    )
