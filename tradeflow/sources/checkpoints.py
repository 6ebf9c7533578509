"""Access to streaming checkpoint metadata: values saved on first start and committed source files."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tradeflow.sources.files import Location
from tradeflow.sources.folders import create_empty_df

_SOURCE_LOG_SCHEMA = StructType().add("path", "string").add("batchId", "long")


def get_or_create_checkpoint_value(
    spark: SparkSession, checkpoint: str, name: str, factory: Callable[[], str]
) -> str:
    """Return the text stored under `name` in a checkpoint, calling `factory` to create it if missing."""
    value_file = Location(spark, f"{checkpoint}/first_start/{name}")
    if not value_file.exists():
        value_file.write_text(factory())
    return value_file.read_text()


def read_committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the `path` of each input file in the committed batches of a job with one file source."""
    batch_ids = [
        int(name)
        for name in Location(spark, f"{checkpoint}/commits").names()
        if name.isdigit()
    ]
    if not batch_ids:
        return create_empty_df(spark, _SOURCE_LOG_SCHEMA).select("path")
    offset_json = (
        Location(spark, f"{checkpoint}/offsets/{max(batch_ids)}")
        .read_text()
        .splitlines()[-1]
    )
    # A running job removes log files once their entries have been compacted into a later one.
    entries = spark.read.option("ignoreMissingFiles", True).json(
        f"{checkpoint}/sources/0", _SOURCE_LOG_SCHEMA
    )
    return entries.filter(
        col("batchId") <= json.loads(offset_json)["logOffset"]
    ).select("path")
