"""The De Bruijn graph of a corpus, compacted to its nonbranching paths (unitigs).

Each word k-gram is an edge from its first k - 1 words to its last k - 1, and each document is a
walk. An edge is a junction if the walks through it do not all share the same predecessor and
successor, counting a document's start and end as edges. A walk that enters the path between two
junctions must follow it to its end. Joining the junctions to the walks therefore splits each walk
into complete unitigs of any length in one pass, without pointer jumping.

The input is chunked, with columns `chunk`, `row`, `doc_id`, `n_words` and `text`, and one space
after every word. Each chunk shuffles each of its distinct edges once, as eight bytes.
"""

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tradeflow.llm.batches import concatenated_ranges, text_bytes
from tradeflow.llm.bucketed import shuffle_partitions

EDGES_PER_BUCKET = 1 << 20

# `name` is the edge's id within its bucket; `context` is a hash of its predecessor and successor.
_EDGE_DTYPE = np.dtype([("name", "<u4"), ("context", "<u4")])
_BRANCHING = 0
_CONTEXT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DIGEST_BYTES = 16


class ChunkWords(NamedTuple):
    """A chunk's sorted rows and text bytes, with each word's byte offsets and each row's word offsets."""

    rows: pa.Table
    data: np.ndarray
    word_bounds: np.ndarray
    row_bounds: np.ndarray


class _Walks(NamedTuple):
    """Per-step arrays for a chunk's walks: first word index, walk start flag, edge id and context hash."""

    words: np.ndarray
    is_first: np.ndarray
    names: np.ndarray
    contexts: np.ndarray


def locate_words(chunk: pa.Table) -> ChunkWords:
    """Compute the word and row offsets of a chunk."""
    rows = chunk.sort_by("row")
    data, _ = text_bytes(rows["text"].combine_chunks())
    word_bounds = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
    return ChunkWords(
        rows,
        data,
        word_bounds,
        np.cumulative_sum(rows["n_words"].to_numpy(), include_initial=True),
    )


def find_unitig_visits(
    chunks: DataFrame, k: int, edges_per_bucket: int = EDGES_PER_BUCKET
) -> DataFrame:
    """Return one row per unitig occurrence: `chunk`, `row`, `doc_id` and word range `start` to `end`.

    `unitig` is a 128-bit digest of the actual words in that range, so equal values mean equal words
    even if the short edge hashes collide. Edges with colliding ids look like a junction, which only
    splits a unitig in two. A true junction is missed with probability 2^-32.
    """
    num_buckets = max(
        1, math.ceil((chunks.agg(F.sum("n_words")).first()[0] or 0) / edges_per_bucket)
    )

    def extract_edges(chunk: pa.Table) -> pa.Table:
        walks = _build_walks(locate_words(chunk), k, num_buckets)
        edge_ids, contexts, _ = _merge_contexts(walks.names, walks.contexts)
        edges = np.empty(len(edge_ids), _EDGE_DTYPE)
        edges["name"], edges["context"] = edge_ids & 0xFFFFFFFF, contexts
        bucket_ids, packed = _pack_runs(edge_ids >> 32, edges)
        chunk_ids = pa.repeat(chunk["chunk"][0], len(bucket_ids))
        return pa.table(
            {"bucket": bucket_ids.cast(pa.int32()), "chunk": chunk_ids, "edges": packed}
        )

    def find_junctions(bucket: pa.Table) -> pa.Table:
        data, offsets = text_bytes(bucket["edges"].combine_chunks())
        edges = data.view(_EDGE_DTYPE)
        chunk_ids = (
            bucket["chunk"].to_numpy().repeat(np.diff(offsets) // _EDGE_DTYPE.itemsize)
        )
        _, contexts, inverse = _merge_contexts(edges["name"], edges["context"])
        is_junction = contexts[inverse] == _BRANCHING
        junction_ids = edges["name"][is_junction].astype(np.int64) | (
            bucket["bucket"][0].as_py() << 32
        )
        return pa.table(
            list(_pack_runs(chunk_ids[is_junction], junction_ids)),
            names=["chunk", "junctions"],
        )

    def split_walks(chunk: pa.Table, chunk_junctions: pa.Table) -> pa.Table:
        words = locate_words(chunk)
        walks = _build_walks(words, k, num_buckets)
        junction_ids = text_bytes(chunk_junctions["junctions"].combine_chunks())[
            0
        ].view(np.int64)
        is_junction = pc.is_in(walks.names, pa.array(junction_ids)).to_numpy(
            zero_copy_only=False
        )
        is_unitig_start = walks.is_first | is_junction | np.roll(is_junction, 1)
        starts = walks.words[is_unitig_start]
        ends = walks.words[np.roll(is_unitig_start, -1)] + k
        row_idx = np.searchsorted(words.row_bounds, starts, side="right") - 1
        digests = [
            sha256(span).digest()[:_DIGEST_BYTES]
            for span in _iter_span_bytes(words, starts, ends)
        ]
        return pa.table(
            {
                name: words.rows[name].take(row_idx)
                for name in ("chunk", "row", "doc_id")
            }
            | {
                "start": starts - words.row_bounds[row_idx],
                "end": ends - words.row_bounds[row_idx],
            }
            | {"unitig": pa.array(digests, pa.binary())}
        )

    edges = chunks.groupBy("chunk").applyInArrow(
        extract_edges, "bucket int, chunk long, edges binary"
    )
    partitioned_edges = edges.repartitionById(
        shuffle_partitions(chunks.sparkSession), "bucket"
    )
    junctions = partitioned_edges.groupBy("bucket").applyInArrow(
        find_junctions, "chunk long, junctions binary"
    )
    schema = "chunk long, row long, doc_id long, start long, end long, unitig binary"
    return (
        chunks.groupBy("chunk")
        .cogroup(junctions.groupBy("chunk"))
        .applyInArrow(split_walks, schema)
    )


def _build_walks(words: ChunkWords, k: int, num_buckets: int) -> _Walks:
    steps_per_row = np.maximum(np.diff(words.row_bounds) - k + 1, 0)
    starts = concatenated_ranges(words.row_bounds[:-1], steps_per_row)
    is_first = starts == words.row_bounds[:-1].repeat(steps_per_row)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, _iter_span_bytes(words, starts, starts + k)),
        np.uint64,
        len(starts),
    )
    prev_hashes = np.where(is_first, 0, np.roll(hashes, 1))
    next_hashes = np.where(np.roll(is_first, -1), 0, np.roll(hashes, -1))
    contexts = np.maximum(
        (prev_hashes * _CONTEXT_MULTIPLIER + next_hashes) >> 32, _BRANCHING + 1
    )
    edge_ids = ((hashes >> 32) % num_buckets << 32) | (hashes & 0xFFFFFFFF)
    return _Walks(
        starts, is_first, edge_ids.astype(np.int64), contexts.astype(np.uint32)
    )


def _iter_span_bytes(
    words: ChunkWords, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Iterate over the bytes of each word span."""
    slices = map(slice, words.word_bounds[starts].data, words.word_bounds[ends].data)
    return map(words.data.tobytes().__getitem__, slices)


def _merge_contexts(
    edge_ids: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique edge ids, their contexts (`_BRANCHING` on conflict) and the inverse indices."""
    unique_ids, inverse = np.unique(edge_ids, return_inverse=True)
    merged = np.empty(len(unique_ids), contexts.dtype)
    merged[inverse] = contexts
    merged[inverse[merged[inverse] != contexts]] = _BRANCHING
    return unique_ids, merged, inverse


def _pack_runs(keys: np.ndarray, values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return the key and the packed value bytes for each run of consecutive equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    packed = [
        values[start:end].tobytes() for start, end in pairwise([*starts, len(keys)])
    ]
    return pa.array(keys[starts]), pa.array(packed, pa.binary())
