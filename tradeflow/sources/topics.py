"""Topics: partitioned logs of keyed messages, backed by Kafka or a directory that emulates it.

Outgoing messages have `key`, `value`, `partition` and `position` columns, where `position` is the
zero-based index among the messages sent to that partition.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from tradeflow.feeds import MESSAGE_ID, MESSAGE_SCHEMA, TOPIC_PARTITION
from tradeflow.functions.columns import floor_div
from tradeflow.operators.ordering import with_running_aggregates, row_count
from tradeflow.sources.checkpoints import get_or_create_checkpoint_value
from tradeflow.sources.files import Location
from tradeflow.sources.folders import read_folder_stream, read_folder, create_literal_df
from tradeflow.sources.warehouse import FileTable
from tradeflow.sources.workspace import scratch_folder

EARLIEST = "earliest"
LATEST = "latest"
DEFAULT_PARTITIONS = 9
MAX_FOLDER_PARTITIONS = 100_000

# Kafka's timestamp type for record timestamps set by the producer.
_TIMESTAMP_TYPE_CREATE_TIME = 0
_FOLDER_SCHEMA = StructType([*MESSAGE_SCHEMA]).add("source_offset", "long")


class Topic(Protocol):
    """A message log that jobs subscribe and publish to."""

    partitions: int

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting: str = LATEST
    ) -> DataFrame:
        """Return a stream of messages. `starting` only applies to a new checkpoint."""

    def send(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append new messages in order. `load_id` identifies a batch that may be retried."""

    def restore(self, messages: DataFrame) -> None:
        """Restore archived messages, in order, to their original partitions. The topic must be empty."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector.

    Attributes:
        options: Connector options, such as `maxOffsetsPerTrigger` or security settings.
        wave_size: Maximum number of messages sent by one task.
        lanes: Number of key hash buckets per partition, each written by its own task.
    """

    servers: str
    name: str
    partitions: int = DEFAULT_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    wave_size: int = 1_000_000
    lanes: int = 16
    format: str = "kafka"

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting: str = LATEST
    ) -> DataFrame:
        """Return a stream of messages. The connector stores the starting offsets in the checkpoint."""
        reader = spark.readStream.format(self.format).options(**self._connection())
        return reader.load(subscribe=self.name, startingOffsets=starting)

    def send(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append new messages in order.

        Keyed messages use Kafka's partitioner, for consistency with other producers. Null-key messages
        get an explicit partition, since the partitioner would scatter them. Ordering is guaranteed
        per key, so keys are hashed into buckets (`lane`) that are sent in parallel.
        """
        key, partition = col("key"), col("partition")
        bucket = partition * self.lanes + pmod(F.hash(key, partition), lit(self.lanes))
        target_partition = when(key.isNull(), partition)
        bucketed = messages.withColumns(
            {"topic": lit(self.name), "target": target_partition, "lane": bucket}
        )
        numbered = with_running_aggregates(
            bucketed.withColumnRenamed("position", "offset"),
            ["lane"],
            position=row_count(),
        )
        self._send_in_waves(
            numbered.fillna({"position": 0}), self.partitions * self.lanes
        )

    def restore(self, messages: DataFrame) -> None:
        """Restore archived messages to an empty topic of the same name. Timestamps cannot be preserved."""
        if (
            mismatched := messages.filter(col("topic") != self.name)
            .select("topic")
            .take(1)
        ):
            raise ValueError(
                f"the archive holds messages of {mismatched[0].topic!r}, not only of {self.name!r}"
            )
        reader = messages.sparkSession.read.format(self.format).options(
            **self._connection()
        )
        if not reader.load(subscribe=self.name).isEmpty():
            raise ValueError(f"the topic {self.name!r} is not empty")
        partition = col("partition")
        self._send_in_waves(
            messages.withColumns({"target": partition, "lane": partition}),
            self.partitions,
        )

    def _send_in_waves(self, messages: DataFrame, num_buckets: int) -> None:
        """Send messages in sequential, bounded chunks (`wave`), with one task per bucket (`lane`).

        Preserving order requires a single writer per bucket. Chunking avoids long-running tasks and
        limits the duplicates produced by a task retry.
        """
        spark = messages.sparkSession
        chunked = messages.withColumn(
            "wave", floor_div(col("position"), self.wave_size)
        )
        with scratch_folder(spark) as staging_dir:
            chunked.write.partitionBy("wave").parquet(staging_dir)
            for chunk_id in range(len(Location(spark, staging_dir).names())):
                ordered = (
                    read_folder(
                        spark, f"{staging_dir}/wave={chunk_id}", messages.schema
                    )
                    .repartitionById(num_buckets, col("lane").cast("int"))
                    .sortWithinPartitions("position")
                    .select("topic", col("target").alias("partition"), "key", "value")
                )
                ordered.write.save(
                    format=self.format, mode="append", **self._connection()
                )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


class FolderTopic:
    """A topic backed by a Parquet directory. Supports one producer at a time.

    Offsets define the order, so a high-volume partition can be written by many tasks into many
    files, each sorted by offset. Appends are idempotent per `load_id`.
    """

    def __init__(
        self,
        path: str,
        name: str = "messages",
        partitions: int = DEFAULT_PARTITIONS,
        files_per_batch: int | None = None,
    ):
        self.path = path
        self.name = name
        self.partitions = partitions
        self.files_per_batch = files_per_batch
        self._table = FileTable(path, _FOLDER_SCHEMA)
        self._known_bytes = 0
        self._last_offsets: dict[tuple[str, int], int] = {}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages. Restored messages have their original offset in `source_offset`."""
        return self._table.read(spark)

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting: str = LATEST
    ) -> DataFrame:
        """Return a stream of messages. The offsets to skip are resolved on first start and checkpointed."""
        if starting not in (EARLIEST, LATEST):
            raise ValueError(
                f"starting must be {EARLIEST!r} or {LATEST!r}, not {starting!r}"
            )
        skipped_offsets_json = get_or_create_checkpoint_value(
            spark,
            checkpoint,
            "skipped_offsets.json",
            lambda: json.dumps(self._ends(spark) if starting == LATEST else []),
        )
        messages = read_folder_stream(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        is_new = col("last_offset").isNull() | (col("offset") > col("last_offset"))
        messages = _with_last_offset(messages, json.loads(skipped_offsets_json)).filter(
            is_new
        )
        return messages.select(*MESSAGE_SCHEMA.names)

    def send(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append new messages in order, with the current timestamp."""
        metadata_columns = {
            "topic": lit(self.name),
            "timestamp": current_timestamp(),
            "source_offset": lit(None).cast("long"),
        }
        self._append(messages.withColumns(metadata_columns), load_id)

    def restore(self, messages: DataFrame) -> None:
        """Restore archived messages to an empty directory, preserving order, topics and timestamps."""
        if self._ends(messages.sparkSession):
            raise ValueError(f"the topic in {self.path} is not empty")
        self._append(messages, None)

    def _append(self, messages: DataFrame, load_id: str | None) -> None:
        offset = coalesce(col("last_offset") + 1, lit(0)) + col("position")
        with_offsets = _with_last_offset(
            messages, self._ends(messages.sparkSession)
        ).withColumns(
            {"offset": offset, "timestampType": lit(_TIMESTAMP_TYPE_CREATE_TIME)}
        )
        is_new = self._table.append(
            with_offsets.sortWithinPartitions(*MESSAGE_ID), load_id
        )
        # Cache offsets only for streaming writes, which need them for the next batch.
        if is_new and load_id is not None:
            self._note_ends(with_offsets)

    def _note_ends(self, messages: DataFrame) -> None:
        """Cache the last offset per partition in `messages`, and the directory size to detect staleness."""
        last_offsets = (
            messages.groupBy(*TOPIC_PARTITION)
            .max("offset")
            .take(MAX_FOLDER_PARTITIONS + 1)
        )
        self._last_offsets |= {
            (topic, partition): offset for topic, partition, offset in last_offsets
        }
        if len(self._last_offsets) > MAX_FOLDER_PARTITIONS:
            raise ValueError(
                f"{self.path} has more than {MAX_FOLDER_PARTITIONS} partitions"
            )
        self._known_bytes = self._bytes(messages.sparkSession)

    def _bytes(self, spark: SparkSession) -> int:
        folder = Location(spark, self.path)
        return folder.size() if folder.exists() else 0

    def _ends(self, spark: SparkSession) -> list[dict]:
        """Return each partition's last offset, rescanning only if the directory size changed since caching."""
        if self._bytes(spark) != self._known_bytes:
            self._note_ends(self.read(spark))
        return [
            {"topic": topic, "partition": partition, "last_offset": offset}
            for (topic, partition), offset in self._last_offsets.items()
        ]


def _with_last_offset(messages: DataFrame, last_offsets: list[dict]) -> DataFrame:
    """Add the `last_offset` of each message's partition, or null if it is not in `last_offsets`."""
    if not last_offsets:
        return messages.withColumn("last_offset", lit(None).cast("long"))
    schema_ddl = "topic string, partition int, last_offset long"
    offset_lookup = create_literal_df(messages.sparkSession, last_offsets, schema_ddl)
    return messages.join(broadcast(offset_lookup), list(TOPIC_PARTITION), "left")
