"""Incremental maintenance of aggregate tables over streams with arbitrarily late data.

A streaming aggregation without a watermark would keep every group in the state store indefinitely.
Here the target table is the only state: each micro-batch is merged with the partitions it affects,
and the result overwrites them.

A partition holds one high-volume hour or a range of low-volume hours with few rows in total, and is
named after its first and last hour. A late row therefore rewrites at most its own hour or a few
thousand rows, and outlier timestamps do not each create a directory.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, split
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.columns import floor_div
from tradeflow.functions.times import HOUR, period_number
from tradeflow.sources.live_table import LiveTable
from tradeflow.sources.workspace import cached
from tradeflow.streaming.jobs import EVERY_30_SECONDS, start_foreach_batch

ROWS_PER_PART = 4_000

# Reduces partial aggregates to one row per group. Must accept its own output and preserve column types.
Combine = Callable[[DataFrame], DataFrame]


def start_incremental_merge(
    stream: DataFrame,
    table: LiveTable,
    combine: Combine,
    checkpoint: str,
    *,
    time: str | None = None,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Run `merge_batch` on each micro-batch of a stream that already matches the table's schema."""
    table.create(stream.sparkSession, stream.schema)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        merge_batch(table, batch, combine, load_id, time)

    return start_foreach_batch(stream, process_batch, checkpoint, trigger)


def merge_batch(
    table: LiveTable,
    batch: DataFrame,
    combine: Combine,
    load_id: str,
    time: str | None = None,
) -> None:
    """Merge a batch into the table. Idempotent per `load_id`, so retrying after a failure is safe.

    The table is partitioned by hour ranges of the `time` column. If `time` is None, the whole table
    is overwritten, which suits aggregates that stay small.
    """
    spark = batch.sparkSession
    if table.has_loaded(spark, load_id):
        return
    if time is None:
        table.replace_all(combine(batch.unionByName(table.read(spark))), load_id)
        return
    hour = epoch_hour(col(time))
    with cached(combine(batch)) as updates:
        affected_parts = find_overlapping_partitions(table, updates, hour)
        unioned = updates.unionByName(table.read(spark, affected_parts))
        replace_partitions(
            table,
            affected_parts,
            combine(unioned),
            hour,
            plan_partitions(unioned, hour, hour),
            load_id,
        )


def epoch_hour(time: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return period_number(time, HOUR)


def find_overlapping_partitions(
    table: LiveTable, df: DataFrame, hour: Column
) -> list[str]:
    """Return the partitions covering any `hour` in `df`. Collects at most two indices per partition."""
    hour_ranges = {
        part: _parse_hour_range(part) for part in table.parts(df.sparkSession)
    }
    boundaries = sorted(
        {
            bound
            for span in filter(None, hour_ranges.values())
            for bound in (span[0], span[1] + 1)
        }
    )
    if not boundaries:
        return list(hour_ranges)
    buckets = (
        _with_bucket_index(df, hour, boundaries)
        .select("_slot")
        .distinct()
        .filter("_slot >= 0")
    )
    bucket_starts = sorted(boundaries[index] for (index,) in buckets.collect())
    return [
        part
        for part, span in hour_ranges.items()
        if span is None
        or bisect_left(bucket_starts, span[0]) < bisect_right(bucket_starts, span[1])
    ]


def plan_partitions(df: DataFrame, first_hour: Column, last_hour: Column) -> list[str]:
    """Return the target partition names for `df`. Rows with the same `first_hour` share a partition."""
    row_count = col("size")
    by_hour = df.groupBy(first_hour.alias("first"))
    hourly_stats = by_hour.agg(count("*").alias("size"), F.max(last_hour).alias("last"))
    group_id = floor_div(
        F.sum(row_count).over(Window.orderBy("first")) - row_count, ROWS_PER_PART
    )
    groups = hourly_stats.withColumn("run", group_id).groupBy(
        "run", row_count >= ROWS_PER_PART
    )
    return [
        f"hours_{first}_{last}"
        for *_, first, last in groups.agg(F.min("first"), F.max("last")).collect()
    ]


def replace_partitions(
    table: LiveTable,
    old_parts: Sequence[str],
    df: DataFrame,
    hour: Column,
    new_parts: Sequence[str],
    load_id: str,
) -> None:
    """Replace `old_parts`, writing each row to the last of `new_parts` starting at or before its `hour`."""
    new_parts = sorted(new_parts, key=_parse_hour_range)
    bucketed = _with_bucket_index(
        df, hour, [_parse_hour_range(part)[0] for part in new_parts] or [0]
    )
    table.replace_parts(
        old_parts, bucketed, split(lit(" ".join(new_parts)), " ")[col("_slot")], load_id
    )


def _parse_hour_range(part: str) -> tuple[int, int] | None:
    """Parse the first and last hour from a partition name, or return None if it does not match.

    A partition with an unrecognized name may contain any hour and is repartitioned on the next merge.
    """
    match = re.fullmatch(r"hours_(-?\d+)_(-?\d+)", part)
    return match and (int(match[1]), int(match[2]))


def _with_bucket_index(
    df: DataFrame, hour: Column, boundaries: Sequence[int]
) -> DataFrame:
    """Add `_slot`, the index of the last boundary at or below `hour` (-1 if none), using binary search."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_hour", outputCol="_slot"
    )
    bucketed = bucketizer.transform(df.withColumn("_hour", hour))
    return bucketed.withColumn("_slot", col("_slot").cast("int") - 1)
