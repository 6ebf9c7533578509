"""Replay stored data through streaming jobs, for backfills and recovery tests."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, width_bucket
from pyspark.sql.types import StructType

from tradeflow.feeds import TOPIC_PARTITION
from tradeflow.sources.files import Location
from tradeflow.sources.workspace import broadcast_if_small, scratch_folder

DEFAULT_BATCHES = 3
_MIN_ROWS_PER_FILE = 10_000
_FILES_PER_CORE = 3
_MAX_FILES_PER_CORE = 16


class Replay(NamedTuple):
    """A streaming source directory and the number of files to read per micro-batch."""

    path: str
    files_per_batch: int


@contextmanager
def replay_table(
    spark: SparkSession, path: str, schema: StructType, batches: int = DEFAULT_BATCHES
) -> Iterator[Replay]:
    """Expose a Parquet table as a directory to be streamed in at least `batches` micro-batches.

    A table with enough files is read in place. Otherwise, it is copied into smaller temporary
    files for the duration of the block.
    """
    df = spark.read.schema(schema).parquet(path)
    # Count the input files in the JVM to avoid transferring their paths to Python.
    if (file_count := len(df._jdf.inputFiles())) >= batches:
        yield Replay(path, _files_per_batch(spark, file_count, batches))
        return
    with scratch_folder(spark) as staging_dir:
        df.write.option("maxRecordsPerFile", _rows_per_file(df, batches)).parquet(
            staging_dir
        )
        yield Replay(
            staging_dir,
            _files_per_batch(spark, len(Location(spark, staging_dir).names()), batches),
        )


def assign_deliveries_by_offset(messages: DataFrame, num_deliveries: int) -> DataFrame:
    """Add a `delivery` from 1 to `num_deliveries` by bucketing each partition's offsets in order."""
    offset = col("offset").cast("double")
    offset_ranges = messages.groupBy(*TOPIC_PARTITION).agg(
        F.min(offset).alias("low"), F.max(offset).alias("high")
    )
    delivery = least(
        width_bucket(offset, "low", "high", num_deliveries), lit(num_deliveries)
    )
    with_ranges = messages.join(
        broadcast_if_small(offset_ranges), list(TOPIC_PARTITION)
    )
    return with_ranges.select(*messages.columns, delivery.alias("delivery"))


def simulate_deliveries(df: DataFrame, num_deliveries: int, path: str) -> Iterator[int]:
    """Deliver rows to a directory incrementally, yielding each delivery's number once it completes.

    The 1-based `delivery` column assigns each row to a delivery. The rows are written once to a
    staging directory, and each delivery only moves its files into `path`.
    """
    spark = df.sparkSession
    with scratch_folder(spark) as staging_dir:
        writer = df.write.option(
            "maxRecordsPerFile", _rows_per_file(df, num_deliveries)
        )
        writer.partitionBy("delivery").parquet(staging_dir)
        for delivery in range(1, num_deliveries + 1):
            delivery_dir = Location(spark, f"{staging_dir}/delivery={delivery}")
            delivery_dir.move_data_into(
                Location(spark, path), prefix=f"delivery-{delivery}-"
            )
            yield delivery


def _rows_per_file(df: DataFrame, batches: int) -> int:
    """Return a row count per file that spreads each batch evenly across cores while avoiding tiny files."""
    rows_per_batch = max(math.ceil(df.count() / batches), 1)
    max_files = _FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        rows_per_batch / min(math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE), max_files)
    )


def _files_per_batch(spark: SparkSession, file_count: int, batches: int) -> int:
    """Return a balanced file count per batch that keeps the last batch non-empty, capped by cluster size."""
    batch_size = math.ceil(file_count / batches)
    if batch_size * (batches - 1) >= file_count:
        batch_size -= 1
    return min(
        max(batch_size, 1), _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
