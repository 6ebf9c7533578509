"""Best-fit packing of documents into sequences, separating duplicates and mixing sources.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Best fit is sequential, so pieces are hash-partitioned into pools of a fixed target
size, each packed independently. A large source or duplicate cluster is spread across all pools.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tradeflow.llm.corpus import ascii_lower, doc_id, sanitised_text, word_count
from tradeflow.sources.workspace import materialize

_PIECE_KEY_COLUMNS = ("doc_id", "source", "cluster", "doc_size", "copy", "start")
_COPIES_PER_ARRAY = 4096


@dataclass(slots=True)
class _Bin:
    """Bitmaps of the sources that have reached their limit in a bin, and of the clusters it contains."""

    full_sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    per_source: int = 3,
    size: Column | None = None,
    cluster: Column | None = None,
    pool_pieces: int = 2048,
) -> DataFrame:
    """Pack documents (`doc_id`, `source`, `text`) into bins that hold `capacity` units.

    A bin holds at most `per_source` pieces per source and one piece per duplicate `cluster`. By
    default `size` is the word count, and `cluster` groups texts that differ only in ASCII case.

    Returns one row per piece: `doc_id`, `source`, `cluster`, `doc_size`, `copy`, `start` (its offset in
    the document), `size`, `bin_id` and `bin_offset`. The result is deterministic under any partitioning.

    A long document is split into full bins and a remainder. A null or empty one yields a piece of size
    0 with no bin. Null sources count as one source; null clusters never conflict. Duplicate rows are
    all packed, numbered by `copy`; null ids pass through. Equal-sized pieces are packed in id order,
    and ties between bins go to the oldest. Empty input produces empty output.
    """
    if min(capacity, per_source, pool_pieces) < 1:
        raise ValueError("capacity, per_source and pool_pieces must be positive")
    size = word_count(sanitised_text()) if size is None else size
    cluster = xxhash64(ascii_lower(sanitised_text())) if cluster is None else cluster
    doc_sizes = docs.select(
        doc_id(),
        col("source").cast("string"),
        cluster.alias("cluster"),
        greatest(size.cast("long"), lit(0)).alias("doc_size"),
    )
    pieces = _split_into_pieces(
        materialize(doc_sizes.groupBy(*doc_sizes.columns).count()), capacity
    )
    non_empty = pieces.filter("size > 0")
    empty = pieces.filter("size = 0")
    unassigned = empty.withColumns(
        {name: lit(None).cast("long") for name in ("bin_id", "bin_offset")}
    )
    num_pools = max(1, math.ceil(non_empty.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("size", "descending"),
                *((name, "ascending") for name in _PIECE_KEY_COLUMNS),
            ]
        )
        sources = (
            pool["source"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        clusters = pool["cluster"].combine_chunks().dictionary_encode().indices
        items = zip(pool["size"].to_pylist(), sources.to_pylist(), clusters.to_pylist())
        bins, offsets = np.array(
            list(best_fit(items, capacity, per_source)), np.int64
        ).T
        packed = pool.append_column(
            "bin_id", pa.array((pool["pool"][0].as_py() << 32) + bins)
        )
        return packed.append_column("bin_offset", pa.array(offsets)).drop_columns(
            "pool"
        )

    pooled = non_empty.withColumn(
        "pool", pmod(xxhash64(*_PIECE_KEY_COLUMNS), lit(num_pools))
    )
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, unassigned.schema)
        .unionByName(unassigned)
    )


def best_fit(
    items: Iterable[tuple[int, int, int | None]], capacity: int, per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin id, offset) for each (size, source index, cluster index), in input order.

    Open bins are sorted by remaining capacity. The search starts at the first bin that is large
    enough and advances until the bitmaps show no source or cluster conflict.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    source_counts: Counter[tuple[int, int]] = Counter()
    for size, source, cluster in items:
        source_bit = 1 << source
        cluster_bit = 0 if cluster is None else 1 << cluster
        for position in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            candidate = bins[open_bins[position][1]]
            if not (
                candidate.full_sources & source_bit or candidate.clusters & cluster_bit
            ):
                remaining, bin_id = open_bins.pop(position)
                break
        else:
            remaining, bin_id = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_id].clusters |= cluster_bit
        source_counts[bin_id, source] += 1
        if source_counts[bin_id, source] == per_source:
            bins[bin_id].full_sources |= source_bit
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
        yield bin_id, capacity - remaining


def _split_into_pieces(doc_counts: DataFrame, capacity: int) -> DataFrame:
    """Return one row per piece of each copy. Copies are exploded in two steps to limit array size."""
    first = col("first_copy")
    last = col("count") - 1
    starts = sequence(lit(0), greatest(col("doc_size") - 1, lit(0)), lit(capacity))
    return (
        doc_counts.withColumn(
            "first_copy", explode(sequence(lit(0), last, lit(_COPIES_PER_ARRAY)))
        )
        .withColumn(
            "copy", explode(sequence(first, least(first + _COPIES_PER_ARRAY - 1, last)))
        )
        .withColumn("start", explode(starts))
        .select(
            *_PIECE_KEY_COLUMNS,
            least(col("doc_size") - col("start"), lit(capacity)).alias("size")
        )
    )
