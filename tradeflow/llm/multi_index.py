"""The inverted multi-index of Babenko and Lempitsky (2012).

Each half of a vector is quantised with its own codebook, and each pair of centroids defines a cell.
Two small codebooks thus give a fine grid, whose cells are traversed nearest-first using a heap.
"""

import heapq
import json
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, exists, forall, size

from tradeflow.functions.columns import is_finite
from tradeflow.llm.corpus import bounded_sample
from tradeflow.sources.files import Location
from tradeflow.sources.workspace import materialize

SAMPLE_VECTORS = 20_000

_VECTORS_PER_CELL = 24
_MAX_CENTROIDS = 1024
_LLOYD_STEPS = 12
_CODEBOOKS_FILE = "_codebooks.json"


class Grid(NamedTuple):
    """The codebooks for the two vector halves. Centroid pair (i, j) maps to cell i * len(`back`) + j."""

    front: np.ndarray
    back: np.ndarray

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a float64 matrix, padded or truncated to the grid's dimensionality."""
        return _as_matrix(vectors, self.front.shape[1] + self.back.shape[1])

    def cells_of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the cell id of each row."""
        front, back = np.hsplit(matrix, [self.front.shape[1]])
        return _nearest_centroids(front, self.front) * len(
            self.back
        ) + _nearest_centroids(back, self.back)

    def half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances (negative inner products) from each half of a query to its centroids."""
        front, back = np.split(query, [self.front.shape[1]])
        return -(self.front @ front), -(self.back @ back)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of the sum of their two half distances.

        A pair is pushed only after its predecessor is popped, so stopping early skips the remaining work.
        """
        distances = self.half_distances(query)
        front_ids, back_ids = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        front_dists, back_dists = (np.sort(half).tolist() for half in distances)
        heap = [(front_dists[0] + back_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield front_ids[i] * len(back_ids) + back_ids[j]
            if j + 1 < len(back_ids):
                heapq.heappush(heap, (front_dists[i] + back_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(front_ids):
                heapq.heappush(heap, (front_dists[i + 1] + back_dists[0], i + 1, 0))


class MultiIndex(NamedTuple):
    """A grid, the number of vectors in each cell, and the stored `vec_id`, `embedding` and `cell`."""

    grid: Grid
    cell_sizes: np.ndarray
    entries: DataFrame

    def save(self, path: str) -> None:
        """Save the index to a new folder. The codebooks are written last, as a completion marker."""
        self.entries.write.parquet(path)
        codebooks = {
            half: centroids.tolist() for half, centroids in self.grid._asdict().items()
        }
        (Location(self.entries.sparkSession, path) / _CODEBOOKS_FILE).write_text(
            json.dumps(codebooks)
        )


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid `embedding` per `vec_id`, keeping the minimum for duplicate ids.

    Drops null ids and vectors that are null, empty, all zero, or contain a null, NaN or infinite
    component.
    """
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    valid_df = (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(is_valid)
        .dropna()
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame, sample_vectors: int = SAMPLE_VECTORS, seed: int = 0
) -> MultiIndex:
    """Index all valid vectors, fitting the codebooks by k-means on at most `sample_vectors` of them.

    Vectors are filtered by `select_valid_vectors` and treated as zero-padded to the longest length.
    """
    valid_df = materialize(select_valid_vectors(vectors))
    num_vectors, dimensions = valid_df.agg(count("*"), F.max(size("embedding"))).first()
    sample_df = bounded_sample(valid_df, "vec_id", sample_vectors)
    sample = (
        _as_matrix(sample_df.toArrow()["embedding"], dimensions)
        if num_vectors
        else np.zeros((1, 2))
    )
    num_centroids = min(
        math.ceil(math.sqrt((num_vectors + 1) / _VECTORS_PER_CELL)),
        _MAX_CENTROIDS,
        len(sample),
    )
    rng = np.random.default_rng(seed)
    grid = Grid(
        *(
            _fit_k_means(half, num_centroids, rng)
            for half in np.array_split(sample, 2, axis=1)
        )
    )

    @arrow_udf("long")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(grid.cells_of(grid.matrix(embeddings)))

    return _with_cell_sizes(
        grid, materialize(valid_df.withColumn("cell", assign_cells("embedding")))
    )


def open_index(spark: SparkSession, path: str) -> MultiIndex:
    """Load an index written by `MultiIndex.save`."""
    codebooks = json.loads((Location(spark, path) / _CODEBOOKS_FILE).read_text())
    grid = Grid(**{half: np.array(centroids) for half, centroids in codebooks.items()})
    return _with_cell_sizes(grid, spark.read.parquet(path))


def _with_cell_sizes(grid: Grid, entries: DataFrame) -> MultiIndex:
    """Build a `MultiIndex`, collecting per-cell counts to the driver. `_MAX_CENTROIDS` bounds the cells."""
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(grid.front) * len(grid.back), np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(grid, cell_sizes, entries)


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    width = max(dimensions, lengths.max(initial=0))
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.ascontiguousarray(matrix[:, :dimensions])


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit k-means on deduplicated points, so that repeated vectors do not bias the centroids."""
    points = np.unique(points, axis=0)
    centroids = rng.choice(points, num_centroids, replace=len(points) < num_centroids)
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=num_centroids)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
