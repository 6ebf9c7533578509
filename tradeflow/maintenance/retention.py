"""Bronze archive with retention: old messages are deleted once the silver stream has committed them."""

from datetime import UTC, date, datetime, timedelta
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradeflow.feeds import MESSAGE_SCHEMA, TRADES, Feed
from tradeflow.functions.times import utc_date
from tradeflow.operators.payloads import refine
from tradeflow.sources.checkpoints import read_committed_files
from tradeflow.sources.files import Location, ScratchFolder
from tradeflow.sources.folders import read_folder_stream, read_folder
from tradeflow.sources.topics import LATEST, Topic
from tradeflow.streaming.jobs import (
    EVERY_30_SECONDS,
    UNTIL_CAUGHT_UP,
    append_files,
    start_foreach_batch,
    await_jobs,
)
from tradeflow.streaming.layers import BRONZE, SILVER, default_files_per_batch

_DATE_COLUMN = "record_date"
_STORED_SCHEMA = (
    StructType(list(MESSAGE_SCHEMA)).add("load", "string").add(_DATE_COLUMN, "date")
)


class ExpiringArchive:
    """Store raw messages as plain Parquet in `load=ID/record_date=DAY` partitions under `path`.

    Spark's file sink would keep expired files in its metadata log and break readers. Instead, each
    micro-batch is committed by a single directory rename, and the file listing is the source of truth.

    Like every job, an archive only deletes files it wrote in the same run, so reuse one instance
    across stream restarts. `due_files` also lists files left by earlier runs.
    """

    def __init__(self, path: str):
        self.path = path
        self._own_loads: list[ScratchFolder] = []

    def run(
        self,
        spark: SparkSession,
        topic: Topic,
        silver: str,
        checkpoints: str,
        keep_days: int,
        *,
        feed: Feed = TRADES,
        starting: str = LATEST,
        trigger: str = EVERY_30_SECONDS,
        files_per_batch: int | None = None,
    ) -> None:
        """Run the bronze and silver streams, expiring partitions older than `keep_days` once per UTC day.

        With the `UNTIL_CAUGHT_UP` trigger, bronze, silver and expiry each run once, in that order.
        """
        bronze_checkpoint = f"{checkpoints}/{BRONZE}"
        silver_checkpoint = f"{checkpoints}/{SILVER}"
        silver_options = {
            "feed": feed,
            "trigger": trigger,
            "files_per_batch": files_per_batch,
        }
        expire_once = lru_cache(1)(
            partial(self.expire, spark, silver_checkpoint=silver_checkpoint)
        )

        def expire_daily() -> None:
            expire_once(datetime.now(UTC).date() - timedelta(days=keep_days))

        bronze_query = self.start_bronze(
            spark, topic, bronze_checkpoint, starting=starting, trigger=trigger
        )
        try:
            if trigger == UNTIL_CAUGHT_UP:
                await_jobs(bronze_query)
                await_jobs(
                    self.start_silver(
                        spark, silver, silver_checkpoint, **silver_options
                    )
                )
                expire_daily()
            else:
                silver_query = self.start_silver(
                    spark, silver, silver_checkpoint, **silver_options
                )
                await_jobs(bronze_query, silver_query, on_poll=expire_daily)
        finally:
            bronze_query.stop()

    def start_bronze(
        self,
        spark: SparkSession,
        topic: Topic,
        checkpoint: str,
        *,
        starting: str = LATEST,
        trigger: str = EVERY_30_SECONDS,
    ) -> StreamingQuery:
        """Start a stream that archives each message in the topic exactly once.

        Rejects a directory written by Spark's file sink, whose metadata log would hide new messages
        from readers.
        """
        if (Location(spark, self.path) / "_spark_metadata").exists():
            raise ValueError(
                f"{self.path} is an archive that cannot expire; choose a new folder"
            )
        return start_foreach_batch(
            topic.subscribe(spark, checkpoint, starting),
            self.append,
            checkpoint,
            trigger,
        )

    def start_silver(
        self,
        spark: SparkSession,
        silver: str,
        checkpoint: str,
        *,
        feed: Feed = TRADES,
        trigger: str = EVERY_30_SECONDS,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a stream that parses each archived message into a typed, cleaned row."""
        messages = read_folder_stream(
            spark,
            self.path,
            _STORED_SCHEMA,
            files_per_batch or default_files_per_batch(spark),
        )
        return append_files(
            refine(messages.select(MESSAGE_SCHEMA.names), feed),
            silver,
            checkpoint,
            trigger,
        )

    def append(self, messages: DataFrame, load_id: str) -> None:
        """Append a batch idempotently, skipping it if `load_id` is already committed."""
        spark = messages.sparkSession
        if (target := Location(spark, self.path) / f"load={load_id}").exists():
            return
        load_dir = ScratchFolder(spark, f"{self.path}/_staging", "load")
        with_date = messages.select(
            *MESSAGE_SCHEMA.names, utc_date(col("timestamp")).alias(_DATE_COLUMN)
        )
        with_date.write.partitionBy(_DATE_COLUMN).parquet(load_dir.path)
        load_dir.move_to(target)
        self._own_loads.append(load_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the retained messages, with the UTC date of each record timestamp as `record_date`."""
        return read_folder(spark, self.path, _STORED_SCHEMA).drop("load")

    def due_files(
        self, spark: SparkSession, cutoff_date: date, silver_checkpoint: str
    ) -> DataFrame:
        """List the files in partitions before `cutoff_date` that the silver stream has committed.

        The `file` column is relative to `path`. File contents are not read. Messages without a record
        timestamp never expire.
        """
        Location(spark, self.path).make_folder()
        all_files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        partition_date = regexp_extract(
            "file", f"/{_DATE_COLUMN}=([^/]+)/", 1
        ).try_cast("date")
        old_files = all_files.select(_relative_file_path(col("path"))).filter(
            partition_date < lit(cutoff_date)
        )
        committed_files = read_committed_files(spark, silver_checkpoint).select(
            _relative_file_path(col("path"))
        )
        return old_files.join(committed_files, "file", "left_semi")

    def expire(
        self, spark: SparkSession, cutoff_date: date, silver_checkpoint: str
    ) -> int:
        """Delete the `due_files` written by this instance and return the number deleted.

        No files are rewritten, so an interrupted expiry is safe to retry. The streams can stay running;
        one that lists a directory as it is deleted may fail, but can be restarted without data loss.
        """
        expired_files = {
            file
            for (file,) in self.due_files(
                spark, cutoff_date, silver_checkpoint
            ).toLocalIterator()
        }
        load_dirs = list(self._own_loads)
        removed_count = sum(
            _remove_files(load_dir, expired_files) for load_dir in load_dirs
        )
        # Keep the latest load directory even when empty: `append` uses it to detect a replay of that batch.
        for load_dir in load_dirs[:-1]:
            if load_dir.any_name() is None:
                load_dir.remove()
                self._own_loads.remove(load_dir)
        return removed_count


def _relative_file_path(path: Column) -> Column:
    return substring_index(path, "/", -3).alias("file")


def _remove_files(load_dir: ScratchFolder, expired_files: set[str]) -> int:
    removed_count = 0
    for partition in load_dir.names():
        for file_name in (load_dir / partition).names():
            if f"{load_dir.name}/{partition}/{file_name}" in expired_files:
                load_dir.remove_entry(f"{partition}/{file_name}")
                removed_count += 1
        if (load_dir / partition).any_name() is None:
            load_dir.remove_entry(partition)
    return removed_count
