"""Exact deduplication against a persistent index of the texts already in a corpus."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from tradeflow.llm.bucketed import BucketedFolder, shuffle_partitions
from tradeflow.llm.corpus import ascii_lower, fetch_documents, row_key, sanitised_text
from tradeflow.operators.skew import join_skewed_groups
from tradeflow.sources.files import Location, ScratchFolder
from tradeflow.sources.workspace import materialize


class DigestIndex:
    """A persistent index from each text's SHA-256 `digest` to the retained document's id, `keep_id`.

    The index is bucketed and sorted by digest, so joins shuffle only the incoming data. `buckets`
    is fixed when the index is created and defaults to the session's shuffle partition count.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets_file = Location(spark, path) / "_buckets"
        if not buckets_file.exists():
            buckets_file.write_text(str(buckets or shuffle_partitions(spark)))
        self.buckets = int(buckets_file.read_text())
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index in {path} has {self.buckets} buckets, not {buckets}"
            )
        self._folder = BucketedFolder(
            spark, path, "digest binary, keep_id long", "digest", self.buckets
        )

    def join(self, digests_df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join `digests_df`, which must be unique on `digest`, with the current index."""
        index_df = self._folder.read().hint("merge")
        return digests_df.repartition(self.buckets, "digest").join(
            index_df, "digest", how
        )

    def admit(self, digests_df: DataFrame) -> None:
        """Append the rows (unique `digest`, `keep_id`) whose digest is not yet indexed.

        This is idempotent, so an interrupted load can be retried. Files are staged and then moved
        in, because Spark's own append would also commit files left behind by a killed writer.
        """
        spark = self._folder.spark
        path = self._folder.path
        staging = ScratchFolder(spark, f"{path}/_staging", "load")
        replace(self._folder, path=staging.path).append(
            self.join(digests_df, "left_anti")
        )
        staging.move_data_into(Location(spark, path))
        staging.remove()

    def rebuilt(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Return a compacted copy at `path`, with one file per bucket and optionally more `buckets`.

        Every load adds a file per bucket, and the bucket count limits join parallelism, so a growing
        index needs periodic rebuilds. This index is not modified. An interrupted copy can be retried.
        """
        spark = self._folder.spark
        if Location(spark, path).overlaps(Location(spark, self._folder.path)):
            raise ValueError("the copy needs a folder apart from the index")
        new_index = DigestIndex(spark, path, buckets or self.buckets)
        new_index.admit(self._folder.read())
        return new_index


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add documents (`doc_id`, `text`) to the index and flag which rows to keep.

    Texts are duplicates if they are identical after lowercasing A-Z. A text that is already indexed
    retains its original `keep_id`; among new duplicates, the largest `doc_id` is kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size` (the number of rows in `docs`
    with this text), `kept`, `digest` and `row_key`.

    Null text is treated as empty, and long texts are hashed in full. Null ids rank lowest. Duplicate
    rows all count towards `group_size`, but at most one of them is kept. Empty input produces empty
    output.
    """
    digest = unhex(sha2(ascii_lower(sanitised_text()), 256)).alias("digest")
    hashed_df = materialize(
        docs.select(row_key(), digest, monotonically_increasing_id().alias("serial"))
    )
    max_row = F.max(struct("row_key.doc_id", "serial"))
    digests_df = materialize(
        hashed_df.groupBy("digest").agg(
            max_row["doc_id"].alias("keep_id"),
            max_row["serial"].alias("last"),
            count("*").alias("group_size"),
        )
    )
    index.admit(digests_df)
    groups_df = materialize(index.join(digests_df.drop("keep_id"), "inner"))
    is_kept = col("row_key.doc_id").eqNullSafe(col("keep_id")) & (
        col("serial") == col("last")
    )
    return join_skewed_groups(hashed_df, groups_df, "digest", "group_size").select(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    kept_keys = find_exact_duplicates(docs, index).filter("kept").select("row_key")
    return fetch_documents(docs, kept_keys, row_key()).select("document.*")
