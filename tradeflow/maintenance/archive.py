"""Bronze archive maintenance: compaction, snapshots and topic replay."""

import math
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    pmod,
    spark_partition_id,
    struct,
)

from tradeflow.feeds import MESSAGE_ID, MESSAGE_SCHEMA, TOPIC_PARTITION
from tradeflow.functions.times import is_on_days, utc_date
from tradeflow.operators.ordering import with_running_aggregates, row_count
from tradeflow.sources.files import Location
from tradeflow.sources.folders import read_folder, create_literal_df
from tradeflow.sources.topics import Topic
from tradeflow.sources.warehouse import ByDay, FileTable

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

_DATE_COLUMN = "record_date"


def compact_archive(
    spark: SparkSession,
    bronze: str,
    target: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
    days: Collection[date] | None = None,
) -> FileTable:
    """Copy the committed archive, or only `days`, into files of about `file_bytes`, partitioned by record date.

    The archive is not modified, so its ingestion job can keep running. Rerunning overwrites the affected
    partitions. Raises if any day's row count differs between the copy and the archive.
    """
    if Location(spark, bronze).overlaps(Location(spark, target)):
        raise ValueError("the compacted copy needs a folder apart from the archive")
    archive = read_folder(spark, bronze, MESSAGE_SCHEMA)
    record_time = col("timestamp")
    messages = archive.filter(is_on_days(record_time, days)).withColumn(
        _DATE_COLUMN, utc_date(record_time)
    )
    compacted = FileTable(target, MESSAGE_SCHEMA, ByDay(_DATE_COLUMN, "timestamp"))
    if not (expected_counts := _count_rows_per_day(messages)):
        return compacted

    rows_per_file = max(
        file_bytes * archive.count() // Location(spark, bronze).size(), 1
    )
    compacted.replace_days(
        messages, lambda df: _one_task_per_file(df, expected_counts, rows_per_file)
    )

    actual_counts = _count_rows_per_day(compacted.read_days(spark, expected_counts))
    if mismatched_days := sorted(
        day for day in expected_counts if actual_counts.get(day) != expected_counts[day]
    ):
        raise RuntimeError(
            f"row counts in {target} differ from the archive on {mismatched_days}"
        )
    return compacted


def get_latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the latest message per key and partition, unless it is a tombstone (null value)."""
    latest_message = max_by(struct(*MESSAGE_SCHEMA.names), "offset").alias("last")
    latest_per_key = (
        messages.filter(col("key").isNotNull())
        .groupBy("key", *TOPIC_PARTITION)
        .agg(latest_message)
    )
    return latest_per_key.select("last.*").filter(col("value").isNotNull())


def replay_to_topic(messages: DataFrame, topic: Topic) -> None:
    """Publish each archived message once, in its original partition and order, without offset gaps."""
    deduped = messages.select(*MESSAGE_ID, "key", "value", "timestamp").distinct()
    topic.restore(with_position(deduped).withColumnRenamed("offset", "source_offset"))


def with_position(
    messages: DataFrame, keys: Sequence[str] = TOPIC_PARTITION
) -> DataFrame:
    """Add each distinct message's zero-based `position` within its `keys` group, ordered by offset."""
    return with_running_aggregates(messages, keys, position=row_count()).fillna(
        {"position": 0}
    )


def _count_rows_per_day(messages: DataFrame) -> dict[str, int]:
    """Return row counts by date. With one entry per day, the result is safe to collect and broadcast."""
    return dict(
        messages.groupBy(_DATE_COLUMN)
        .count()
        .select(col(_DATE_COLUMN).cast("string"), "count")
        .collect()
    )


def _one_task_per_file(
    messages: DataFrame, days: dict[str, int], rows_per_file: int
) -> DataFrame:
    """Repartition each day's rows evenly, with one task per output file."""
    allocations, n_tasks = [], 0
    for day, n_rows in days.items():
        n_files = math.ceil(n_rows / rows_per_file)
        allocations.append({_DATE_COLUMN: day, "first_task": n_tasks, "files": n_files})
        n_tasks += n_files
    task_ranges = create_literal_df(
        messages.sparkSession,
        allocations,
        f"{_DATE_COLUMN} date, first_task int, files int",
    )

    # Salt the hash with the source partition id so that duplicate messages are spread out too.
    file_idx = pmod(F.hash(*MESSAGE_ID, spark_partition_id()), col("files"))
    assigned = messages.join(broadcast(task_ranges), _DATE_COLUMN).withColumn(
        "task", col("first_task") + file_idx
    )
    repartitioned = assigned.repartitionById(n_tasks, "task").sortWithinPartitions(
        _DATE_COLUMN, *MESSAGE_ID
    )
    return repartitioned.select(*messages.columns)
