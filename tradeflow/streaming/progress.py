"""A persistent log of each layer's micro-batch progress, with backlog and latency reporting."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    try_divide,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tradeflow.functions.times import add_micros
from tradeflow.sources.files import Location
from tradeflow.streaming.layers import BRONZE, GOLD, LAYERS, SILVER

_LOG_SCHEMA = (
    "layer string, batch_id long, started_at timestamp, input_rows long, duration_ms long, "
    "write_ms long, unread_offsets long"
)


class ProgressLog:
    """A log directory with one JSON line per micro-batch. Spark itself retains only the last 100."""

    def __init__(self, path: str):
        self.path = path
        self._last_batch: dict[str, int] = {}

    def record(self, spark: SparkSession, jobs: Mapping[str, StreamingQuery]) -> None:
        """Log the micro-batches completed since the last call. `jobs` maps each layer to its query."""
        lines = []
        for layer, job in jobs.items():
            for progress in job.recentProgress:
                batch_executed = "addBatch" in progress.durationMs
                if batch_executed and progress.batchId > self._last_batch.get(
                    layer, -1
                ):
                    self._last_batch[layer] = progress.batchId
                    lines.append(json.dumps(_build_log_entry(layer, progress)))
        if lines:
            Location(spark, f"{self.path}/{uuid.uuid4().hex}.json").write_text(
                "\n".join(lines)
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the log as one row per micro-batch."""
        Location(spark, self.path).make_folder()
        return spark.read.json(self.path, _LOG_SCHEMA)


def build_progress_report(
    batches: DataFrame, topic_rows: int | None = None
) -> DataFrame:
    """Compute throughput, backlog and end-to-end latency for each logged batch.

    `backlog_rows` counts the rows committed upstream but not yet consumed by this layer when the batch
    finished. For bronze it is the Kafka offset lag, falling back to the unread remainder of
    `topic_rows`. `end_to_end_ms` runs from the start of the bronze batch that ingested this batch's
    oldest row until this batch finished. Both are derived from cumulative row counts, since every layer
    emits each row once, in batch order. The log must therefore go back to the first run.
    """
    cumulative_window = Window.partitionBy("layer").orderBy("batch_id")
    batches = batches.withColumns(
        {
            "finished_at": add_micros(col("started_at"), col("duration_ms") * 1000),
            "total_rows": F.sum("input_rows").over(cumulative_window),
        }
    ).withColumn("first_row", col("total_rows") - col("input_rows"))
    topic_backlog = coalesce("unread_offsets", lit(topic_rows) - col("total_rows"))
    upstream_backlog = greatest(col("ready_rows") - col("total_rows"), lit(0))
    return _with_entry_time(_with_ready_rows(batches), batches).select(
        "layer",
        "batch_id",
        "started_at",
        "input_rows",
        "total_rows",
        "duration_ms",
        "write_ms",
        try_divide(col("input_rows") * 1000, "duration_ms").alias("rows_per_second"),
        when(col("layer") == BRONZE, topic_backlog)
        .otherwise(upstream_backlog)
        .alias("backlog_rows"),
        (unix_millis("finished_at") - unix_millis("entered_at")).alias("end_to_end_ms"),
    )


def unread_offsets(source_progress: dict) -> int | None:
    """Return the total offset lag from a Kafka source's progress, or None for any other source."""
    positions = [
        source_progress.get(name) or {} for name in ("latestOffset", "endOffset")
    ]
    if not positions[0] or not all(
        isinstance(partitions, dict) for partitions in positions[0].values()
    ):
        return None
    latest, consumed = (
        sum(sum(offsets.values()) for offsets in topics.values())
        for topics in positions
    )
    return latest - consumed


def _build_log_entry(layer: str, progress: StreamingQueryProgress) -> dict:
    (source_progress,) = json.loads(progress.json)["sources"]
    return {
        "layer": layer,
        "batch_id": progress.batchId,
        "started_at": progress.timestamp,
        "input_rows": progress.numInputRows,
        "duration_ms": progress.durationMs["triggerExecution"],
        "write_ms": progress.durationMs["addBatch"],
        "unread_offsets": unread_offsets(source_progress),
    }


def _with_ready_rows(batches: DataFrame) -> DataFrame:
    """Add `ready_rows`: the upstream layer's cumulative row count when the batch finished."""
    next_layer = when(col("layer") == BRONZE, SILVER).when(col("layer") == SILVER, GOLD)
    upstream_totals = batches.select(
        next_layer.alias("layer"), "finished_at", col("total_rows").alias("ready_rows")
    )
    return _with_running_max(
        batches, upstream_totals, "ready_rows", along="finished_at"
    )


def _with_entry_time(batches: DataFrame, all_batches: DataFrame) -> DataFrame:
    """Add `entered_at`: the start time of the bronze batch that ingested this batch's first row."""
    ingest_times = all_batches.filter(col("layer") == BRONZE).select(
        explode(lit(list(LAYERS))).alias("layer"),
        "first_row",
        when(col("input_rows") > 0, col("started_at")).alias("entered_at"),
    )
    enriched_df = _with_running_max(
        batches, ingest_times, "entered_at", along="first_row"
    )
    return enriched_df.withColumn(
        "entered_at", when(col("input_rows") > 0, col("entered_at"))
    )


def _with_running_max(
    batches: DataFrame, lookup_df: DataFrame, column: str, along: str
) -> DataFrame:
    """Add the per-layer running maximum of `column` from `lookup_df`, as of each batch's `along` value."""
    running_max = F.max(column).over(Window.partitionBy("layer").orderBy(along))
    combined_df = batches.unionByName(lookup_df, allowMissingColumns=True).withColumn(
        column, running_max
    )
    return combined_df.filter(col("batch_id").isNotNull())
