"""Helpers for starting and supervising streaming queries.

A `trigger` is an interval such as `"30 seconds"`, or one of the constants below.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradeflow.sources.checkpoints import get_or_create_checkpoint_value
from tradeflow.sources.files import Location

EVERY_30_SECONDS = "30 seconds"
AS_DATA_ARRIVES = "0 seconds"
# Process all data available at startup, in as many micro-batches as needed, then stop.
UNTIL_CAUGHT_UP = "catch-up"

_POLL_SECONDS = 0.5


def append_files(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet directory exactly once. Readers see only committed batches.

    Raises if a new checkpoint is used with existing output, as Spark would silently skip the first batches.
    """
    spark = stream_df.sparkSession
    has_batches = Location(spark, f"{path}/_spark_metadata").any_name() is not None
    if has_batches and Location(spark, f"{checkpoint}/offsets").any_name() is None:
        raise ValueError(
            f"{path} was written with another checkpoint than {checkpoint}"
        )
    writer = _writer(stream_df, checkpoint, trigger)
    return writer.format("parquet").partitionBy(*partition_by).start(path)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: str = AS_DATA_ARRIVES,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, load_id)` for each micro-batch.

    `load_id` is `{job_id}-{batch_id}` and stays the same when a batch is replayed after a failure. The
    job ID is unique per checkpoint, so a sink never mistakes another job's batch for a replay.
    """
    job_id = get_or_create_checkpoint_value(
        stream_df.sparkSession, checkpoint, "job_id", lambda: uuid.uuid4().hex
    )
    writer = _writer(stream_df, checkpoint, trigger).outputMode(output_mode)
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{job_id}-{batch_id}")
    ).start()


def await_jobs(
    *jobs: StreamingQuery, on_poll: Callable[[], None] = lambda: None
) -> None:
    """Block until all jobs terminate. On the first failure, stop the others and raise the error.

    `on_poll` is called every second or two, and once more at the end.
    """
    try:
        while not all([job.awaitTermination(_POLL_SECONDS) for job in jobs]):
            on_poll()
    finally:
        for job in jobs:
            job.stop()
        on_poll()


def _writer(stream_df: DataFrame, checkpoint: str, trigger: str) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    if trigger == UNTIL_CAUGHT_UP:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)
