"""Approximate nearest neighbours by inner product, over an inverted multi-index.

Each query probes cells, nearest first, until it has enough candidates. Entries are partitioned in cell
order into equal-sized tiles, so a skewed cell spans several tiles. Each tile is cogrouped with blocks
of the queries that probe it, and the probed cells' entries are reranked on their original vectors.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tradeflow.llm.batches import concatenated_ranges
from tradeflow.llm.bucketed import shuffle_partitions
from tradeflow.llm.corpus import bounded_sample
from tradeflow.llm.multi_index import Grid, MultiIndex, select_valid_vectors
from tradeflow.sources.workspace import broadcast_if_small, materialize

SAMPLE_QUERIES = 256
TILE_VECTORS = 8192
BLOCK_QUERIES = 1024

_CANDIDATE_SCHEMA = "query_id long, vec_id long, cell long, score double"


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    candidates: int,
    tile_vectors: int = TILE_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the top `k` of at least `candidates` indexed vectors for each query (`vec_id`, `embedding`).

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the inner product in double precision.

    The entry with the query's own id is excluded; all others are returned if there are `k` or fewer.
    Ties are broken by ascending `vec_id`. See `select_valid_vectors` for how null and duplicate
    queries are handled. The result is empty if there are no queries or no entries.
    """
    if min(k, tile_vectors, block_queries) < 1:
        raise ValueError("k, tile_vectors and block_queries must be positive")
    grid, sizes = index.grid, index.cell_sizes
    cell_offsets = np.cumsum(sizes) - sizes
    total = max(int(sizes.sum()), 1)
    tile_vectors = math.ceil(total / math.ceil(total / tile_vectors))

    @arrow_udf("long")
    def assign_tile(cells: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            (cell_offsets[cells] + salts.to_numpy() % sizes[cells]) // tile_vectors
        )

    def rerank(query_block: pa.Table, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("cell")
        cells = tile["cell"].to_numpy()

        def get_cell_rows(probed_cells: pa.ListScalar) -> np.ndarray:
            starts, ends = (
                np.searchsorted(cells, probed_cells.values, side)
                for side in ("left", "right")
            )
            return concatenated_ranges(starts, ends - starts)

        return _search_top_k(
            grid, query_block, tile, map(get_cell_rows, query_block["cells"]), k
        )

    probes = materialize(
        _build_probes(
            index, select_valid_vectors(queries), max(candidates, k + 1), tile_vectors
        )
    )
    block_counts = broadcast_if_small(
        probes.groupBy("tile").agg(ceil(count("*") / block_queries).alias("blocks"))
    )
    query_blocks = probes.join(block_counts, "tile").withColumn(
        "block", pmod(xxhash64("vec_id"), col("blocks"))
    )
    tiles = index.entries.withColumn(
        "tile", assign_tile("cell", xxhash64("vec_id"))
    ).join(block_counts, "tile")
    tiles = tiles.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    grouped = query_blocks.groupBy("tile", "block").cogroup(
        tiles.drop("blocks").groupBy("tile", "block")
    )
    return _rank_top_k(grouped.applyInArrow(rerank, _CANDIDATE_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def estimate_candidates_for_recall(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_queries: int = SAMPLE_QUERIES,
) -> int:
    """Estimate how many candidates a search needs to reach the target `recall` at `k`.

    Computes the exact neighbours of at most `sample_queries` queries by brute force over all entries,
    then looks up each true neighbour's position in its query's traversal order.
    """
    grid, sizes = index.grid, index.cell_sizes
    sample = bounded_sample(
        select_valid_vectors(queries), "vec_id", sample_queries
    ).toArrow()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_top_k(
                grid, sample, pa.table(batch), [slice(None)] * len(sample), k
            ).to_batches()

    ground_truth = _rank_top_k(
        index.entries.mapInArrow(search_batches, _CANDIDATE_SCHEMA), k
    )
    true_cells = defaultdict(
        list, ground_truth.groupBy("query_id").agg(collect_list("cell")).collect()
    )
    scan_depths = []
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), grid.matrix(sample["embedding"])
    ):
        distances = np.add.outer(*grid.half_distances(query)).ravel()
        scan_depths += [
            sizes[distances <= distances[cell]].sum() - sizes[cell]
            for cell in true_cells[query_id]
        ]
    return (
        int(sorted(scan_depths)[math.ceil(recall * len(scan_depths)) - 1]) + 1
        if scan_depths
        else k + 1
    )


def _build_probes(
    index: MultiIndex, queries: DataFrame, candidates: int, tile_vectors: int
) -> DataFrame:
    """Return one row per query and probed `tile`, with the `cells` to search in that tile."""
    grid, sizes = index.grid, index.cell_sizes
    probes_type = pa.list_(
        pa.struct({"tile": pa.int64(), "cells": pa.list_(pa.int32())})
    )

    @arrow_udf("array<struct<tile: long, cells: array<int>>>")
    def plan_probes(embeddings: pa.Array) -> pa.Array:
        bounds = np.cumulative_sum(sizes, include_initial=True).tolist()

        def select_cells_by_tile(query: np.ndarray) -> pa.Array:
            cells_by_tile = defaultdict(list)
            remaining = candidates
            for cell in grid.traverse(query):
                if (start := bounds[cell]) < (end := bounds[cell + 1]):
                    for tile in range(
                        start // tile_vectors, (end - 1) // tile_vectors + 1
                    ):
                        cells_by_tile[tile].append(cell)
                    if (remaining := remaining - (end - start)) <= 0:
                        break
            return pa.array([list(cells_by_tile.items())], probes_type)

        return pa.concat_arrays(
            [select_cells_by_tile(query) for query in grid.matrix(embeddings)]
        )

    partitioned = queries.repartition(
        shuffle_partitions(queries.sparkSession), "vec_id"
    )
    return partitioned.withColumn("visits", plan_probes("embedding")).select(
        "vec_id", "embedding", inline("visits")
    )


def _search_top_k(
    grid: Grid,
    queries: pa.Table,
    entries: pa.Table,
    candidate_rows: Iterable[np.ndarray | slice],
    k: int,
) -> pa.Table:
    """Return each query's top `k` matches among its `candidate_rows` of `entries`."""
    ids = entries["vec_id"].to_numpy()
    vectors = grid.matrix(entries["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    row_indices = np.arange(len(ids))
    top_rows, top_scores = [], []
    for query_id, query, selection in zip(
        query_ids, grid.matrix(queries["embedding"]), candidate_rows
    ):
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
        rows = row_indices[selection]
        scores = np.einsum("ij,j->i", vectors[selection], query)
        threshold = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
        shortlist = np.flatnonzero((scores >= threshold) & (ids[rows] != query_id))
        top_k = shortlist[np.lexsort((ids[rows[shortlist]], -scores[shortlist]))[:k]]
        top_rows.append(rows[top_k])
        top_scores.append(scores[top_k])
    matches = entries.select(["vec_id", "cell"]).take(
        np.concatenate([row_indices[:0], *top_rows])
    )
    repeated_ids = query_ids.repeat(np.fromiter(map(len, top_rows), np.int64))
    return matches.add_column(0, "query_id", [repeated_ids]).append_column(
        "score", [np.concatenate([[], *top_scores])]
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
