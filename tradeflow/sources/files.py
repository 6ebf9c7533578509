"""File utilities built on the Hadoop FileSystem API, for local, HDFS and object storage paths."""

import uuid
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
# A rename is a slow remote call on an object store, and a large batch has thousands of files.
_PARALLEL_MOVES = 32


class Location:
    """A file or directory. For path operations and small metadata files only; Spark handles data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_uri, other_uri = (
            f"{loc._fs.makeQualified(loc._hadoop_path)}/" for loc in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those Spark treats as hidden."""
        return sorted(name for name, _ in self._visible_entries())

    def any_name(self) -> str | None:
        """Return an arbitrary visible entry name, or None, without fetching the full listing."""
        return next((name for name, _ in self._visible_entries()), None)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, or None, without fetching the others."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_file = Location(
            self._spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def move_data_into(self, target: "Location", prefix: str = "") -> None:
        """Move the visible entries into `target`, prefixing their names and merging subdirectories.

        Safe to retry after an interruption: only the remaining entries are moved.
        """

        def move_if_absent(name: str) -> None:
            if not (destination := target / f"{prefix}{name}").exists():
                (self / name).move_to(destination)

        target.make_folder()
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move_if_absent, self.names()))
        for name, is_dir in list(self._visible_entries()):
            if is_dir:
                (self / name).move_data_into(target / f"{prefix}{name}")

    def _visible_entries(self) -> Iterator[tuple[str, bool]]:
        """Yield `(name, is_dir)` for each entry that is not hidden."""
        if not self.exists():
            return
        entries = self._fs.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if not (name := entry.getPath().getName()).startswith(_HIDDEN_PREFIXES):
                yield name, entry.isDirectory()


class ScratchFolder(Location):
    """A uniquely named directory. Only these can be deleted, and only through the owning instance."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def move_to(self, target: Location) -> None:
        """Rename the directory to `target`, which must not exist. This instance retains ownership."""
        super().move_to(target)
        self.name = target.path.rpartition("/")[2]
        self.path, self._hadoop_path = target.path, target._hadoop_path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._hadoop_path, True)

    def remove_entry(self, name: str) -> None:
        """Delete the named file or subdirectory."""
        self._fs.delete((self / name)._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._fs.deleteOnExit(self._hadoop_path)


class RotatingFileWriter:
    """Writes small files and retains the latest `count`. Only deletes files that it wrote."""

    def __init__(self, count: int = 20):
        self._count = count
        self._written: deque[Location] = deque()

    def write(self, target: Location, text: str) -> None:
        """Write `text` to `target`, which must not exist, and delete the oldest file if over the limit."""
        target.write_text(text)
        self._written.append(target)
        if len(self._written) > self._count:
            oldest = self._written.popleft()
            oldest._fs.delete(oldest._hadoop_path, False)
