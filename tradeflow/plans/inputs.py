"""Adapters that expose the tables in a data directory as sources for streaming plans."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradeflow.sources.folders import read_folder_stream
from tradeflow.sources.replay import Replay, replay_table
from tradeflow.sources.tables import LAYER_SCHEMAS, table_path
from tradeflow.sources.topics import FolderTopic


def table_as_folder(
    spark: SparkSession, data_dir: str, name: str
) -> AbstractContextManager[Replay]:
    """Expose a layer's table as a source directory that a job reads in several micro-batches."""
    return replay_table(spark, table_path(data_dir, name), LAYER_SCHEMAS[name])


@contextmanager
def table_as_stream(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[DataFrame]:
    """Yield a streaming DataFrame that replays a layer's table in several micro-batches."""
    with table_as_folder(spark, data_dir, name) as source:
        yield read_folder_stream(
            spark, source.path, LAYER_SCHEMAS[name], source.files_per_batch
        )


@contextmanager
def messages_as_topic(spark: SparkSession, data_dir: str) -> Iterator[FolderTopic]:
    """Yield a file-backed topic containing the raw messages."""
    with table_as_folder(spark, data_dir, "raw_messages") as source:
        yield FolderTopic(source.path, files_per_batch=source.files_per_batch)
