"""Batch and streaming readers for Parquet directories with an explicit schema."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from tradeflow.sources.files import Location


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a folder; none if it is missing. Of a stream's output, the committed rows."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream that yields the rows of each file once. Of a stream's output, committed files only.

    A missing folder is created, so a job may start before the one that feeds it.
    `files_per_batch` keeps a backlog from arriving as one huge micro-batch.
    """
    folder = Location(spark, path)
    if not folder.exists():
        folder.make_folder()
    # By default, Spark ignores new files that are over a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from rows embedded in the query plan, avoiding Python workers."""
    rows_array = from_json(lit(json.dumps(rows)), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))
