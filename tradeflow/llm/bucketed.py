"""Bucketed Parquet datasets that can be joined on the bucket key without being shuffled."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeflow.sources.files import Location


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet folder bucketed by `key`, with each file sorted by that key.

    Spark stores bucketing metadata in its catalog. The folder is registered there only while a read
    or write is planned, so no persistent metastore is needed and any session can open it.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    buckets: int

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later appends are not visible in it."""
        with self._table() as table_name:
            return self.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append rows. Each task writes one file per bucket for which it has rows."""
        with self._table() as table_name:
            df.select(self.spark.table(table_name).columns).write.insertInto(table_name)

    @contextmanager
    def _table(self) -> Iterator[str]:
        table_name = f"bucketed_{uuid.uuid4().hex}"
        Location(self.spark, self.path).make_folder()
        escaped_path = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        try:
            yield table_name
        finally:
            # The table is external, so dropping it removes the catalog entry but keeps the files.
            self.spark.sql(f"DROP TABLE {table_name}")
