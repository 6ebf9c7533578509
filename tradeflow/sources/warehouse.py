"""Sink tables for batch loads: file-based tables and connector-backed warehouse tables."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from tradeflow.functions.columns import named
from tradeflow.functions.times import utc_date
from tradeflow.operators.cleaning import project_to, require_columns
from tradeflow.sources.files import Location, ScratchFolder, RotatingFileWriter
from tradeflow.sources.folders import create_empty_df

FILE_FORMATS = ("parquet", "orc")

# Distributes rows across write tasks. Applied after the date partition column is added.
LayoutTransform = Callable[[DataFrame], DataFrame]


class Warehouse(Protocol):
    """A table that supports batch appends."""

    def append(self, df: DataFrame, load_id: str | None = None) -> bool | None:
        """Append `df`, projected to the table schema. `load_id` identifies the batch across retries."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table."""


class ByDay(NamedTuple):
    """Partition a table by `date_column`, derived as the UTC date of `time_column`."""

    date_column: str
    time_column: str


BY_TRADE_DATE = ByDay("trade_date", "timestamp")


@dataclass
class FileTable:
    """A plain file-based table that any tool can read. Appends are exactly-once per recent `load_id`."""

    path: str
    schema: StructType
    by_day: ByDay | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    _loads: RotatingFileWriter = field(
        default_factory=RotatingFileWriter, init=False, repr=False, compare=False
    )
    _content_checked: bool = field(default=False, init=False, repr=False, compare=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. The date partition column, if any, comes last."""
        return self._load(
            spark, [self.path] if Location(spark, self.path).exists() else []
        )

    def read_days(self, spark: SparkSession, days: Iterable[str]) -> DataFrame:
        """Read the given `yyyy-MM-dd` partitions without listing the files in any others."""
        self._require_days()
        requested_partitions = {f"{self.by_day.date_column}={day}" for day in days}
        existing_partitions = requested_partitions.intersection(
            Location(spark, self.path).names()
        )
        return self._load(
            spark, [f"{self.path}/{name}" for name in sorted(existing_partitions)]
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append `df` without modifying existing rows. Return False if the batch is a replay.

        Files are written to a new hidden staging directory and then moved into place, because Spark's
        append mode would also commit files left by a killed writer. A marker file maps `load_id` to that
        directory, so a replay only moves the remaining staged files. A replayed batch is still fully
        evaluated, since a streaming query only counts rows and commits state as they are consumed.
        """
        spark = df.sparkSession
        table_dir = Location(spark, self.path)
        load_marker = None if load_id is None else table_dir / f"_loads/{load_id}"
        if load_marker and load_marker.exists():
            (table_dir / f"_staging/{load_marker.read_text()}").move_data_into(
                table_dir
            )
            df.count()
            return False
        staging = ScratchFolder(spark, f"{self.path}/_staging", "load")
        self._writer(df).save(staging.path)
        if load_marker:
            self._loads.write(load_marker, staging.name)
        staging.move_data_into(table_dir)
        staging.remove()
        return True

    def replace_days(
        self, df: DataFrame, layout_fn: LayoutTransform | None = None
    ) -> None:
        """Overwrite the date partitions present in `df`, leaving all others untouched."""
        self._require_days()
        self._writer(df, layout_fn).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def _require_days(self) -> None:
        if self.by_day is None:
            raise ValueError(f"{self.path} is not stored by day")

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        partition_fields = (
            [StructField(self.by_day.date_column, DateType())] if self.by_day else []
        )
        schema = StructType([*self.schema, *partition_fields])
        if not paths:
            return create_empty_df(spark, schema)
        return spark.read.load(
            paths, self.format, schema, basePath=self.path, **self.options
        )

    def _require_matching_content(self, spark: SparkSession) -> None:
        """Raise if new files would be invisible to readers or incompatible with the existing data."""
        table_dir = Location(spark, self.path)
        if (table_dir / "_spark_metadata").exists():
            raise ValueError(
                f"{self.path} is a stream's output; readers would not see added rows"
            )
        if (entry := table_dir.any_name()) is None:
            return
        if self.by_day and not entry.startswith(f"{self.by_day.date_column}="):
            raise ValueError(f"{self.path} is not stored by {self.by_day.date_column}")
        if not self.by_day and "=" in entry:
            raise ValueError(f"{self.path} is stored by {entry.partition('=')[0]}")
        if (sample := table_dir / entry).size() > 0:
            require_columns(
                self.schema, spark.read.load(sample.path, self.format).schema
            )

    def _writer(
        self, df: DataFrame, layout_fn: LayoutTransform | None = None
    ) -> DataFrameWriter:
        if not self._content_checked:
            self._require_matching_content(df.sparkSession)
            self._content_checked = True
        df = project_to(df, self.schema)
        if self.by_day is None:
            return df.write.format(self.format).options(**self.options)
        date_column, time_column = self.by_day
        dated_df = df.withColumn(date_column, utc_date(named(time_column)))
        # Rebalancing writes a small date partition as one file and splits a large one across tasks.
        output_df = (
            layout_fn(dated_df)
            if layout_fn
            else dated_df.hint("rebalance", date_column)
        )
        return (
            output_df.write.partitionBy(date_column)
            .format(self.format)
            .options(**self.options)
        )


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed through a Spark connector, such as `bigquery` or `jdbc`.

    Loads are at-least-once: a batch replayed after a failure is appended again.
    """

    format: str
    schema: StructType
    options: Mapping[str, str] = field(repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table."""
        return spark.read.format(self.format).options(**self.options).load()

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df` to the table. `load_id` is ignored."""
        writer = project_to(df, self.schema).write.format(self.format)
        writer.options(**self.options).mode("append").save()


def create_warehouse_table(
    format: str,
    table: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
    by_day: ByDay | None = None,
) -> Warehouse:
    """Return the `Warehouse` implementation for `format`. `table` is a path or a warehouse table name."""
    options = dict(options or {})
    if format in FILE_FORMATS:
        return FileTable(table, schema, by_day, format, options)
    if by_day is not None:
        raise ValueError(f"a {format} table is partitioned through its own options")
    if format == "bigquery":
        return ConnectorTable(
            format, schema, {"table": table, "writeMethod": "direct"} | options
        )
    table_option = "dbtable" if format == "jdbc" else "path"
    return ConnectorTable(format, schema, {table_option: table} | options)
