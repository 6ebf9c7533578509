"""Exact substring deduplication across documents (Lee et al., 2022) using De Bruijn graph compaction.

All windows in a unitig share the same occurrences, so finding the earliest document that contains
them takes one row per unitig instead of one per window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, monotonically_increasing_id

from tradeflow.llm.batches import strings_from_bytes, slice_text_batches
from tradeflow.llm.bucketed import BucketedFolder, shuffle_partitions
from tradeflow.llm.corpus import doc_id, sanitised_text
from tradeflow.llm.de_bruijn import EDGES_PER_BUCKET, locate_words, find_unitig_visits
from tradeflow.operators.skew import join_skewed_groups
from tradeflow.sources.files import ScratchFolder
from tradeflow.sources.workspace import get_shared_folder, materialize

CHUNK_BYTES = 4 << 20

_CHUNK_SCHEMA = "row long, doc_id long, chunk long, n_words long, text binary"


class SubstringDedupResult(NamedTuple):
    """The deduplicated documents and the spans removed from them.

    `documents` has one row per input row: `doc_id`, `n_words`, `n_removed`, and the remaining words as
    `text`, joined by single spaces. In `spans`, words `start` to `end` (exclusive) of `doc_id` first
    occur at `source_start` in `source_id`. Adjacent spans overlap.
    """

    documents: DataFrame
    spans: DataFrame


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    chunk_bytes: int = CHUNK_BYTES,
    bucket_edges: int = EDGES_PER_BUCKET,
) -> SubstringDedupResult:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Reads `doc_id` and `text`. Words are compared verbatim, and always against the original input.
    `chunk_bytes` and `bucket_edges` limit per-task memory and do not affect the result.

    Null or empty texts have no words, texts shorter than the window keep all their words, and long
    texts are not truncated. Duplicates within a document or between rows with the same id are kept.
    Rows with a null id are excluded from matching. Empty input produces empty output.
    """
    if min(window, chunk_bytes, bucket_edges) < 1:
        raise ValueError("window, chunk_bytes and bucket_edges must be positive")
    chunks = _store_chunks(docs, chunk_bytes)
    visits = materialize(find_unitig_visits(chunks, window, bucket_edges))
    unitigs = visits.groupBy("unitig").agg(
        F.min("doc_id").alias("source_id"),
        min_by("start", "doc_id").alias("source_start"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("visits"),
    )
    duplicates = materialize(
        unitigs.filter(col("last_id") > col("source_id")).drop("last_id")
    )
    spans = join_skewed_groups(visits, duplicates, "unitig", "visits").filter(
        col("doc_id") > col("source_id")
    )

    spans_by_chunk = spans.select("chunk", "row", "start", "end").groupBy("chunk")
    schema = "doc_id long, n_words long, n_removed long, text string"
    return SubstringDedupResult(
        chunks.groupBy("chunk")
        .cogroup(spans_by_chunk)
        .applyInArrow(_remove_spans, schema),
        spans.select("doc_id", "start", "end", "source_id", "source_start"),
    )


def _store_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Write the texts once, bucketed by chunk, so that only junctions and spans need to be shuffled."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, chunk_bytes):
            normalised_texts = [
                b" ".join([*text.split(), b""]) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"],
                    "chunk": pa.repeat(batch["row"][0], len(batch)),
                    "n_words": [text.count(b" ") for text in normalised_texts],
                    "text": normalised_texts,
                }
            )

    spark = docs.sparkSession
    row_id = monotonically_increasing_id().alias("row")
    texts = docs.select(row_id, doc_id(), sanitised_text().cast("binary").alias("text"))
    folder = ScratchFolder(spark, get_shared_folder(spark), "chunks")
    table = BucketedFolder(
        spark, folder.path, _CHUNK_SCHEMA, "chunk", shuffle_partitions(spark)
    )
    table.append(texts.mapInArrow(split_into_chunks, _CHUNK_SCHEMA))
    folder.remove_at_exit()
    return table.read()


def _remove_spans(chunk: pa.Table, spans: pa.Table) -> pa.Table:
    words = locate_words(chunk)
    row_starts = words.row_bounds[
        spans["row"].to_numpy() - words.rows["row"][0].as_py()
    ]
    start_counts, end_counts = (
        np.bincount(
            row_starts + spans[column].to_numpy(), minlength=len(words.word_bounds)
        )
        for column in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    lengths = np.diff(words.word_bounds)

    def row_prefix_sums(per_word: np.ndarray) -> np.ndarray:
        return np.cumulative_sum(per_word, include_initial=True)[words.row_bounds]

    deduped = strings_from_bytes(
        words.data[np.repeat(~is_removed, lengths)],
        row_prefix_sums(lengths * ~is_removed),
    )
    return pa.table(
        {
            "doc_id": words.rows["doc_id"],
            "n_words": words.rows["n_words"],
            "n_removed": np.diff(row_prefix_sums(is_removed)),
            "text": pc.ascii_rtrim(deduped, " ").cast(pa.string()),
        }
    )
