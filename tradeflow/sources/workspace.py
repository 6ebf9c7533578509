"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tradeflow.session import settings
from tradeflow.sources.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
# With these options, a Parquet table's size on disk approximates its size in memory.
UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

# Without this, a cached result keeps the full number of shuffle partitions however small it is.
_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for files that back a returned DataFrame."""
    return ScratchFolder(spark, get_shared_folder(spark), label).path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it when the block exits."""
    folder = ScratchFolder(spark, get_shared_folder(spark), "scratch")
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows as a new Parquet table and read them back.

    This evaluates the DataFrame once and truncates its lineage. If `path` is omitted, the files are
    written to the shared directory and retained until the application exits.
    """
    if path is None:
        path = _write_intermediate(rows).path
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it fits in `limit_bytes`.

    Above the limit, the join shuffles and adaptive query execution handles skewed keys.
    """
    folder = _write_intermediate(rows, **UNCOMPRESSED_WRITE_OPTIONS)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    return (
        broadcast(materialized_df) if folder.size() <= limit_bytes else materialized_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    with settings(rows.sparkSession, _CACHED_PLAN_AQE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="tradeflow-")).as_uri()


def _write_intermediate(rows: DataFrame, **options: str) -> ScratchFolder:
    folder = ScratchFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "step"
    )
    rows.write.options(**options).parquet(folder.path)
    folder.remove_at_exit()
    return folder
