"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints differ in at most r bits if and only if some variant is within ceil(r/2) bit flips
of one and floor(r/2) of the other. Each fingerprint therefore emits all the variants in its Hamming
ball, and matching variants identify the pairs.

At radius 3 a ball has 2,081 variants, too many to shuffle individually. The shuffle key, called the
cell, is a subset of a variant's bits, and one row represents all of a fingerprint's variants in that
cell. Variants are enumerated after the shuffle. Oversized cells are repeatedly split on more bits.

The key bits come from one of r + 1 disjoint bands. Flipping r bits leaves at least one band
unchanged, so a variant is only needed for the bands in which it equals its fingerprint. This gives
r + 1 rows per fingerprint, regardless of the number of cells.
"""

import math
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit

from tradeflow.sources.folders import create_literal_df
from tradeflow.sources.workspace import broadcast_if_small

BITS = 64
MAX_CELL_VARIANTS = 1 << 21

# Cells are sized to be 25% full on average. Oversized cells are split on at least 8 more bits.
_HEADROOM_BITS = 2
_MIN_SPLIT_BITS = 8
# One small row expands to hundreds of variants, so size tasks by variant count rather than bytes.
_TASK_VARIANTS = 16 * MAX_CELL_VARIANTS
_CELL_KEYS = ["band", "cell"]
_POINT_TYPE = "struct<id: long, fingerprint: long>"


class _Band(NamedTuple):
    """A band's starting bit and the XOR masks of the variants compared in its cells."""

    start: int
    masks: np.ndarray

    def key(self, depth: int) -> np.uint64:
        """Return the `depth`-bit cell key mask: the band's bits, plus subsequent bits after a split."""
        return np.uint64(
            sum(1 << (self.start + offset) % BITS for offset in range(depth))
        )


def find_hamming_edges(
    points: DataFrame, radius: int, max_cell_variants: int = MAX_CELL_VARIANTS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `radius`.

    Each point is a distinct `fingerprint` with an `id`, both non-null; `a` and `b` are structs of
    the two. Each cell reduces its matching pairs to at most one edge per point, so the edge count
    of a dense cluster is not quadratic. No task enumerates more than `max_cell_variants` at once.
    """

    def get_split_bits(num_variants: int) -> int:
        return math.ceil(math.log2(num_variants / max_cell_variants)) + _HEADROOM_BITS

    total_variants = max(points.count(), 1) * _ball_size(BITS, radius - radius // 2)
    prev_depth = 0
    depth = min(BITS // (radius + 1), max(get_split_bits(total_variants), 1))
    bands, edge_dfs = _build_bands(radius, depth), []
    df = points.select("id", "fingerprint").withColumns(
        {"band": explode(lit(list(range(len(bands))))), "flipped": lit(0).cast("long")}
    )
    while True:
        df = _expand_to_cells(df, bands, prev_depth, depth)
        cell_loads = df.groupBy(*_CELL_KEYS).agg(F.sum("stands_for").alias("load"))
        oversized_cells = broadcast_if_small(
            cell_loads.filter((col("load") > max_cell_variants) & lit(depth < BITS))
        )
        partitioned_df = df.join(oversized_cells, _CELL_KEYS, "left_anti").repartition(
            math.ceil(total_variants / _TASK_VARIANTS), *_CELL_KEYS
        )
        edge_dfs.append(_link_cells(partitioned_df, bands, depth, radius))
        max_load, total_variants = oversized_cells.agg(
            F.max("load"), F.sum("load")
        ).first()
        if not max_load:
            return reduce(DataFrame.unionByName, edge_dfs)
        df = df.join(oversized_cells, _CELL_KEYS, "left_semi")
        prev_depth = depth
        depth = min(BITS, depth + max(get_split_bits(max_load), _MIN_SPLIT_BITS))


def _build_bands(radius: int, width: int) -> list[_Band]:
    """Distribute the Hamming ball's masks across `radius` + 1 bands of `width` bits.

    A pair is matched in the first band where its fingerprints agree. They differ in every earlier
    band, so the side with more flips can be required to flip a bit in each, up to its flip limit.
    """
    inner_radius = radius // 2
    outer_radius = radius - radius // 2
    # Sorting the masks keeps a fingerprint's variants close together, which speeds up lookups.
    masks = np.sort(_flip_masks(range(BITS), outer_radius))
    bands = []
    is_inner = np.bitwise_count(masks) <= inner_radius
    flips_earlier_bands = np.full(len(masks), True)
    for band_idx in range(radius + 1):
        flips_band = (masks >> band_idx * width) & ((1 << width) - 1) != 0
        bands.append(
            _Band(
                band_idx * width, masks[~flips_band & (is_inner | flips_earlier_bands)]
            )
        )
        if band_idx < outer_radius:
            flips_earlier_bands &= flips_band
    return bands


def _expand_to_cells(
    df: DataFrame, bands: list[_Band], prev_depth: int, depth: int
) -> DataFrame:
    """Expand rows from `prev_depth`-bit cells to the `depth`-bit cells containing their variants.

    `flipped` holds the bits in which a row's cell differs from its fingerprint. The transition
    table is broadcast because it has at most one row per mask, regardless of the number of points.
    """
    transitions = []
    for band_idx, band in enumerate(bands):
        prev_key_mask, key_mask = (
            band.key(bits).view(np.int64).item() for bits in (prev_depth, depth)
        )
        key_flips, counts = np.unique(
            band.masks.view(np.int64) & key_mask, return_counts=True
        )
        transitions += [
            {
                "band": band_idx,
                "flipped": flips & prev_key_mask,
                "flips": flips,
                "key": key_mask,
                "stands_for": count,
            }
            for flips, count in zip(key_flips.tolist(), counts.tolist())
        ]
    schema = "band int, flipped long, flips long, key long, stands_for long"
    expanded_df = df.select("id", "fingerprint", "band", "flipped").join(
        broadcast(create_literal_df(df.sparkSession, transitions, schema)),
        ["band", "flipped"],
    )
    cell = (
        col("fingerprint").bitwiseXOR(col("flips")).bitwiseAND(col("key")).alias("cell")
    )
    return expanded_df.select(
        "id", "fingerprint", "band", cell, col("flips").alias("flipped"), "stands_for"
    )


def _link_cells(
    df: DataFrame, bands: list[_Band], depth: int, radius: int
) -> DataFrame:
    inner_radius = radius // 2
    outer_radius = radius - radius // 2

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("id", "ascending"), ("fingerprint", "ascending")])
        fingerprints, key_bits = (
            cell[name].to_numpy().view(np.uint64) for name in ("fingerprint", "cell")
        )
        band = bands[cell["band"][0].as_py()]
        key_mask = band.key(depth)
        point_flips = (fingerprints & key_mask) ^ key_bits
        mask_flips = band.masks & key_mask
        # Points with the same flipped key bits share the same set of masks.
        flip_groups = [
            (np.flatnonzero(point_flips == flips), band.masks[mask_flips == flips])
            for flips in np.unique(point_flips)
        ]

        def enumerate_variants(max_flips: int) -> tuple[np.ndarray, np.ndarray]:
            groups = [
                (rows, masks[np.bitwise_count(masks) <= max_flips])
                for rows, masks in flip_groups
            ]
            variants = [
                (fingerprints[rows, None] ^ masks).ravel() for rows, masks in groups
            ]
            return np.concatenate(variants), np.concatenate(
                [rows.repeat(len(masks)) for rows, masks in groups]
            )

        # A point within `inner_radius` of a variant matches every point that emits it, so one is enough.
        inner_variants, inner_rows = enumerate_variants(inner_radius)
        unique_variants, first_idx = np.unique(inner_variants, return_index=True)
        outer_variants, outer_rows = (
            enumerate_variants(outer_radius)
            if len(unique_variants)
            else (inner_variants, inner_rows)
        )
        match_idx = np.searchsorted(unique_variants, outer_variants).clip(
            max=len(unique_variants) - 1
        )
        is_match = unique_variants[match_idx] == outer_variants
        a = outer_rows[is_match]
        b = inner_rows[first_idx][match_idx[is_match]]
        is_edge = (a != b) & (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= radius
        )

        labels = _label_components(len(fingerprints), a[is_edge], b[is_edge])
        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        points = cell.select(["id", "fingerprint"]).to_struct_array()
        return pa.table(
            {"a": points.take(non_roots), "b": points.take(labels[non_roots])}
        )

    cells = df.select("id", "fingerprint", *_CELL_KEYS).groupBy(*_CELL_KEYS)
    return cells.applyInArrow(find_cell_edges, f"a {_POINT_TYPE}, b {_POINT_TYPE}")


def _label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        a, b = labels[a], labels[b]
    return labels


def _flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most `max_flips` of the given bits."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _ball_size(num_bits: int, max_flips: int) -> int:
    return sum(math.comb(num_bits, count) for count in range(max_flips + 1))
