"""Pairwise Pearson correlation between the series in each group."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tradeflow.functions.columns import as_pandas_key
from tradeflow.sources.workspace import broadcast_if_small, materialize

SERIES_PER_BLOCK = 256


def correlate_series(
    points: DataFrame,
    min_common: int,
    at_least: float | None = None,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Correlate each pair of series in a group over their shared steps, requiring at least `min_common`.

    `points` must have one finite `value` per `group`, `series` name and `step`, with no nulls. Returns
    `group`, the series names `a` and `b` (`a` < `b`), the shared step count `common` and `correlation`,
    which is null if either series is constant over the shared steps. If `at_least` is set, each task
    emits only correlations at or above that threshold.

    Series with enough steps are hashed into blocks, with the block count scaled to the group size. Each
    pair of blocks (a tile) is one small matrix computation. This avoids a self-join on step, which would
    produce every pair of series once per step.
    """
    step_count = count("*").over(Window.partitionBy("group", "series"))
    eligible_points = (
        points.withColumn("_steps", step_count)
        .where(col("_steps") >= min_common)
        .drop("_steps")
    )
    points = materialize(eligible_points.withColumn("series", as_pandas_key("series")))
    blocks_per_group = ceil(count_distinct("series") / block_size).alias("_blocks")
    points = points.join(
        broadcast_if_small(points.groupBy("group").agg(blocks_per_group)), "group"
    )

    block = col("_block")
    other_block = col("_other")
    num_blocks = col("_blocks")
    tiled = points.withColumns(
        {
            "_block": pmod(xxhash64("series"), num_blocks),
            "_other": explode(sequence(lit(0), num_blocks - 1)),
        }
    ).withColumns(
        {"_left": least(block, other_block), "_right": greatest(block, other_block)}
    )

    schema = f"group {dict(points.dtypes)['group']}, a binary, b binary, common long, correlation double"
    pairs = tiled.groupBy("group", "_left", "_right").applyInPandas(
        lambda key, tile: _correlate_tile(tile, *key, min_common, at_least), schema
    )
    a = col("a").cast("string")
    b = col("b").cast("string")
    return pairs.withColumns({"a": least(a, b), "b": greatest(a, b)})


def _correlate_tile(
    tile: pd.DataFrame,
    group: object,
    left: int,
    right: int,
    min_common: int,
    at_least: float | None,
) -> pd.DataFrame:
    """Correlate the series in block `left` with those in block `right`."""
    matrix = tile.pivot(index=["_block", "series"], columns="step", values="value")
    matrix = matrix[matrix.count(axis=1) >= min_common].sort_index()
    values = matrix.to_numpy()
    present = matrix.notna().to_numpy()
    block, series = (
        matrix.index.get_level_values(level).to_numpy() for level in (0, 1)
    )

    overlap_counts = present.astype(np.int64) @ present.T
    pair_mask = np.triu(overlap_counts >= min_common, k=1) & np.outer(
        block == left, block == right
    )
    correlation = np.full(pair_mask.shape, np.nan)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        series_mask = pair_mask[row]
        overlap_mask = present[row] & present[series_mask]
        correlation[row, series_mask] = _pearson(
            values[row], values[series_mask], overlap_mask
        )

    a, b = np.nonzero(pair_mask if at_least is None else correlation >= at_least)
    result = {
        "a": series[a],
        "b": series[b],
        "common": overlap_counts[a, b],
        "correlation": correlation[a, b],
    }
    return pd.DataFrame(result).assign(group=group)


def _pearson(
    series: np.ndarray, other_series: np.ndarray, overlap_mask: np.ndarray
) -> np.ndarray:
    """Correlate `series` with each row of `other_series` over `overlap_mask`, returning NaN where undefined."""

    def normalize(values: np.ndarray) -> np.ndarray:
        values = np.where(overlap_mask, values, np.nan)
        has_variance = np.nanmax(values, axis=1) > np.nanmin(values, axis=1)
        centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
        return (
            centred
            / np.where(has_variance, np.linalg.norm(centred, axis=1), np.nan)[:, None]
        )

    return np.clip((normalize(series) * normalize(other_series)).sum(axis=1), -1.0, 1.0)
