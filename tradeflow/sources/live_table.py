"""A Parquet table that a single streaming job maintains by overwriting each batch's affected partitions."""

import json
from collections import deque
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeflow.functions.columns import named
from tradeflow.sources.files import Location, ScratchFolder, RotatingFileWriter
from tradeflow.sources.folders import create_empty_df

_PART = "part"
_DEFAULT_PART = "all"


class _Version(NamedTuple):
    """The manifest of one table version: each partition's directory and the partitions just written."""

    number: int
    load_id: str | None
    schema: dict
    parts: dict[str, str]
    written: list[str]


class LiveTable:
    """A table of named partitions, such as hours, with a manifest mapping each to its directory.

    An update writes new data directories before committing the next manifest, so readers always see
    a consistent snapshot as of a complete batch, and failed updates are never visible.

    Args:
        path: The table's root directory.
        kept_versions: Number of updates for which replaced data is retained for slow readers. The
            writer then deletes it, but only if it was written during the current run. Use
            `unused_folders` to list data left by earlier runs.
    """

    def __init__(self, path: str, kept_versions: int = 20):
        self.path = path
        self._known: _Version | None = None
        self._notes = RotatingFileWriter()
        self._own_parts: dict[ScratchFolder, set[str]] = {}
        self._recently_listed: deque[dict[str, str]] = deque(maxlen=kept_versions + 1)

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Create an empty table if one does not exist."""
        if self._versions(spark).any_name() is None:
            self._commit(
                spark, _Version(0, None, schema.jsonValue(), parts={}, written=[])
            )

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        version = self._current(spark)
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self.path}/{folder}/{_PART}={partition}"
            for partition, folder in version.parts.items()
            if partitions is None or partition in partitions
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def parts(self, spark: SparkSession) -> list[str]:
        """Return the names of the partitions in the current snapshot."""
        return list(self._current(spark).parts)

    def last_written_parts(self, spark: SparkSession) -> list[str]:
        """Return the names of the partitions written by the last update."""
        return self._current(spark).written

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """List data directories not in the current manifest. They can be deleted while the job is stopped."""
        referenced = set(self._current(spark).parts.values())
        names = Location(spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("rows-") and name not in referenced
        ]

    def has_loaded(self, spark: SparkSession, load_id: str) -> bool:
        """Return whether `load_id` is the last committed batch. A stream only ever retries its last batch."""
        return self._current(spark).load_id == load_id

    def replace_all(self, df: DataFrame, load_id: str) -> None:
        """Overwrite the entire table with `df`."""
        spark = df.sparkSession
        folder = ScratchFolder(spark, self.path, "rows")
        df.write.parquet(f"{folder.path}/{_PART}={_DEFAULT_PART}")
        self._switch_to(spark, folder, self.parts(spark), load_id)

    def replace_parts(
        self,
        replaced: Collection[str],
        df: DataFrame,
        partition_expr: Column,
        load_id: str,
    ) -> None:
        """Overwrite the `replaced` partitions with `df`, partitioned by `partition_expr`."""
        spark = df.sparkSession
        folder = ScratchFolder(spark, self.path, "rows")
        columns = StructType.fromJson(self._current(spark).schema).names
        rebalanced = df.select(*map(named, columns), partition_expr.alias(_PART)).hint(
            "rebalance", _PART
        )
        rebalanced.write.partitionBy(_PART).parquet(folder.path)
        self._switch_to(spark, folder, replaced, load_id)

    def _switch_to(
        self,
        spark: SparkSession,
        folder: ScratchFolder,
        replaced: Collection[str],
        load_id: str,
    ) -> None:
        version = self._current(spark)
        if version.load_id is not None and _parse_job_id(
            version.load_id
        ) != _parse_job_id(load_id):
            raise ValueError(f"{self.path} is kept by a job with another checkpoint")
        retained = {
            partition: name
            for partition, name in version.parts.items()
            if partition not in replaced
        }
        written = {
            name.removeprefix(f"{_PART}="): folder.name for name in folder.names()
        }
        if overlap := retained.keys() & written.keys():
            raise ValueError(
                f"new rows fall into parts that are not replaced: {sorted(overlap)}"
            )
        partitions = retained | written
        self._commit(
            spark,
            _Version(
                version.number + 1, load_id, version.schema, partitions, list(written)
            ),
        )
        self._own_parts[folder] = set(written)
        self._recently_listed.append(partitions)
        self._remove_own_unlisted_parts()

    def _remove_own_unlisted_parts(self) -> None:
        for folder, partitions in list(self._own_parts.items()):
            for partition in list(partitions):
                if all(
                    snapshot.get(partition) != folder.name
                    for snapshot in self._recently_listed
                ):
                    folder.remove_entry(f"{_PART}={partition}")
                    partitions.remove(partition)
            if not partitions:
                folder.remove()
                del self._own_parts[folder]

    def _current(self, spark: SparkSession) -> _Version:
        """Return the latest committed version."""
        versions_dir = self._versions(spark)
        if (name := versions_dir.last_name("*.json")) is None:
            raise FileNotFoundError(f"no job has started a table in {self.path}")
        if self._known is None or name != _manifest_name(self._known):
            self._known = _Version(**json.loads((versions_dir / name).read_text()))
        return self._known

    def _commit(self, spark: SparkSession, version: _Version) -> None:
        self._notes.write(
            self._versions(spark) / _manifest_name(version),
            json.dumps(version._asdict()),
        )
        self._known = version

    def _versions(self, spark: SparkSession) -> Location:
        return Location(spark, f"{self.path}/_versions")


def _manifest_name(version: _Version) -> str:
    return f"{version.number:012d}.json"


def _parse_job_id(load_id: str) -> str:
    return load_id.rpartition("-")[0]
