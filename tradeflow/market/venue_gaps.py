"""Price gaps between near-simultaneous trades of the same instrument on different exchanges.

A single second can contain too many trade pairs to enumerate. Pair statistics are instead aggregated
from sorted runs of prices, so the cost scales with the number of trades rather than pairs.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    unix_micros,
    when,
    xxhash64,
)

from tradeflow.functions.columns import all_not_null, as_pandas_key, floor_div
from tradeflow.functions.times import SECOND
from tradeflow.market.trades import INSTRUMENT_KEYS, filter_valid_trades
from tradeflow.sources.workspace import broadcast_if_small, materialize

ROWS_PER_TASK = 250_000

_WINDOWS_PER_CELL = 8
# Gaps are scaled down by this factor so their sum does not overflow when their mean is finite.
_GAP_UNIT = 2.0**64
_VENUE_PAIR_KEYS = [*INSTRUMENT_KEYS, "exchange_a", "exchange_b"]
_CELL_KEYS = [*INSTRUMENT_KEYS, "cell"]
_TILE_KEYS = [*_CELL_KEYS, "tile"]
_SUMS_SCHEMA = (
    "symbol binary, currency binary, exchange_a binary, exchange_b binary, "
    "pairs long, a_higher long, gap_sum double, max_gap double"
)


def compute_cross_venue_gaps(
    trades: DataFrame, window_micros: int = SECOND, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute price gap statistics per instrument and exchange pair.

    Covers all trade pairs at most `window_micros` apart. A pair's gap is its absolute price difference
    divided by the lower price. `a_higher` counts the pairs with a higher price on `exchange_a`, the
    exchange that sorts first.
    """
    key_columns = [as_pandas_key(name) for name in (*INSTRUMENT_KEYS, "exchange")]
    ticks = materialize(
        filter_valid_trades(trades.where(all_not_null("exchange")))
        .groupBy(*key_columns, unix_micros("timestamp").alias("time"), "price")
        .agg(F.count("*").alias("weight"))
    )
    buckets = _assign_buckets(ticks, window_micros, rows_per_task).groupBy("bucket")
    partial_stats = buckets.applyInPandas(
        lambda bucket: _aggregate_bucket(bucket, window_micros), _SUMS_SCHEMA
    )
    return partial_stats.groupBy(
        *(col(name).cast("string") for name in _VENUE_PAIR_KEYS)
    ).agg(
        F.sum("pairs").alias("pairs"),
        F.sum("a_higher").alias("a_higher"),
        (F.sum("gap_sum") / F.sum("pairs") * _GAP_UNIT).alias("mean_gap"),
        F.max("max_gap").alias("max_gap"),
    )


def _assign_buckets(
    ticks: DataFrame, window_micros: int, rows_per_task: int
) -> DataFrame:
    """Repartition ticks to co-locate every candidate pair while limiting partition size.

    Ticks are binned into time cells, and those within one window of a boundary are replicated to the
    adjacent cell. Skewed cells are sharded by time, then by hash if a single window is still too large.
    Each pair of shards in the same or adjacent windows forms a tile. Tiles are hashed into buckets of
    about `rows_per_task` rows, one bucket per task.
    """
    cell_bounds = [
        floor_div(col("time") + offset, _WINDOWS_PER_CELL * window_micros)
        for offset in (-window_micros, window_micros)
    ]
    # Number each cell's windows from 1, leaving an empty padding slot at each end.
    slot = (
        floor_div(col("time"), window_micros) - col("cell") * _WINDOWS_PER_CELL + 2
    ).cast("int")
    binned_ticks = ticks.withColumn("cell", explode(sequence(*cell_bounds))).withColumn(
        "slot", slot
    )
    slot, offsets = col("slot"), col("shards_before")
    num_shards = ceil(col("count") / rows_per_task)
    cumulative_shards = [
        F.sum(when(slot < end, num_shards).otherwise(0))
        for end in range(_WINDOWS_PER_CELL + 5)
    ]
    skewed_cells = broadcast_if_small(
        binned_ticks.groupBy(*_CELL_KEYS, "slot")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(
            array(*cumulative_shards).alias("shards_before"),
            F.sum("count").alias("rows"),
        )
        .where(col("rows") > rows_per_task)
        .drop("rows")
    )
    num_skewed_tiles = (
        skewed_cells.agg(F.sum(array_max(offsets) * array_max(offsets))).first()[0] or 0
    )
    parallelism = ticks.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        math.ceil(binned_ticks.count() / rows_per_task) + num_skewed_tiles, parallelism
    )

    shard = offsets[slot] + pmod(
        xxhash64("exchange", "time", "price"), offsets[slot + 1] - offsets[slot]
    )
    candidate_shards = sequence(offsets[slot - 1], offsets[slot + 2] - 1)
    return (
        binned_ticks.join(skewed_cells, _CELL_KEYS, "left")
        .withColumns({"shard": shard, "meets": explode_outer(candidate_shards)})
        .fillna(0, ["shard", "meets"])
        .withColumn(
            "tile", shiftleft(least("shard", "meets"), 32) + greatest("shard", "meets")
        )
        .withColumn("bucket", pmod(xxhash64(*_TILE_KEYS), lit(num_buckets)).cast("int"))
        .drop("shards_before", "slot")
        .repartitionById(num_buckets, "bucket")
    )


def _aggregate_bucket(ticks: pd.DataFrame, window_micros: int) -> pd.DataFrame:
    """Aggregate pair statistics for all tiles in a bucket.

    Each shard of a tile is mapped to a disjoint segment of one time axis, so a trade's matches on an
    exchange form a contiguous row range. To avoid double counting, a pair is counted only from its
    `exchange_a` trade, in that trade's original cell.
    """
    cell_length = _WINDOWS_PER_CELL * window_micros
    segment_length = cell_length + 2 * window_micros
    time_offset = ticks["time"] - ticks["cell"] * cell_length
    first_segment = 2 * ticks.groupby(_TILE_KEYS).ngroup()
    ticks = ticks.assign(
        place=(first_segment + (ticks["shard"] > ticks["meets"])) * segment_length
        + time_offset,
        facing=(first_segment + (ticks["shard"] < ticks["meets"])) * segment_length
        + time_offset,
        is_at_home=time_offset.between(0, cell_length - 1),
        venue=ticks.groupby("exchange").ngroup(),
    ).sort_values("place")
    in_cell_ticks = ticks[ticks["is_at_home"]]
    return pd.concat(
        _aggregate_exchange_pairs(in_cell_ticks, side_b, window_micros)
        for _, side_b in ticks.groupby("venue")
    )


def _aggregate_exchange_pairs(
    ticks: pd.DataFrame, side_b: pd.DataFrame, window_micros: int
) -> pd.DataFrame:
    """Aggregate trade pairs between the exchange in `side_b` and each exchange that sorts before it."""
    start = side_b["place"].searchsorted(ticks["facing"] - window_micros, side="left")
    end = side_b["place"].searchsorted(ticks["facing"] + window_micros, side="right")
    has_match = (start < end) & (ticks["venue"].to_numpy() < side_b["venue"].iloc[0])
    side_a = ticks[has_match]
    prices = side_b["price"].to_numpy()
    weights = side_b["weight"].to_numpy()
    total_weight, weight_below, gap_sum, max_gap = _sum_ranges(
        prices, weights, side_a["price"].to_numpy(), start[has_match], end[has_match]
    )
    tick_stats = side_a[list(INSTRUMENT_KEYS)].assign(
        exchange_a=side_a["exchange"],
        exchange_b=side_b["exchange"].iloc[0],
        pairs=side_a["weight"] * total_weight,
        a_higher=side_a["weight"] * weight_below,
        gap_sum=side_a["weight"] * gap_sum,
        max_gap=max_gap,
    )
    aggregations = {
        "pairs": "sum",
        "a_higher": "sum",
        "gap_sum": "sum",
        "max_gap": "max",
    }
    return tick_stats.groupby(_VENUE_PAIR_KEYS, as_index=False).agg(aggregations)


def _sum_ranges(
    prices: np.ndarray,
    weights: np.ndarray,
    probes: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compare each probe price with the rows in its half-open range [`start`, `end`).

    Returns, per probe, the total weight, the weight of lower-priced rows, the weighted gap sum and
    the maximum gap. As in a bottom-up segment tree query, each range is decomposed from both ends
    into aligned runs of 1, 2, 4, ... rows.
    """
    total_weight, weight_below = np.zeros((2, len(probes)), dtype=np.int64)
    gap_sum, max_gap = np.zeros((2, len(probes)))
    run_length = 1
    while (is_active := start < end).any():
        for has_boundary_run, run_ids in (
            (start % 2 == 1, start),
            (end % 2 == 1, end - 1),
        ):
            probe_idx = np.flatnonzero(is_active & has_boundary_run)
            run_stats = _sum_runs(
                prices, weights, run_length, run_ids[probe_idx], probes[probe_idx]
            )
            total_weight[probe_idx] += run_stats[0]
            weight_below[probe_idx] += run_stats[1]
            gap_sum[probe_idx] += run_stats[2]
            max_gap[probe_idx] = np.maximum(max_gap[probe_idx], run_stats[3])
        start = (start + 1) // 2
        end = end // 2
        run_length = run_length * 2
    return total_weight, weight_below, gap_sum, max_gap


def _sum_runs(
    prices: np.ndarray,
    weights: np.ndarray,
    run_length: int,
    run_ids: np.ndarray,
    probes: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute the `_sum_ranges` statistics for each probe against a single run of `run_length` rows."""
    unique_runs, run_idx = np.unique(run_ids, return_inverse=True)
    row_idx = unique_runs[:, None] * run_length + np.arange(run_length)
    row_idx = np.take_along_axis(row_idx, np.argsort(prices[row_idx], axis=1), axis=1)
    run_prices = prices[row_idx]
    run_weights = weights[row_idx]

    # Complex numbers sort by real part first, so one search finds every probe within its own run.
    search_keys = (np.arange(len(unique_runs))[:, None] + 1j * run_prices).ravel()
    num_below = (
        np.searchsorted(search_keys, run_idx + 1j * probes, side="left")
        - run_idx * run_length
    )
    num_above = (run_idx + 1) * run_length - np.searchsorted(
        search_keys, run_idx + 1j * probes, side="right"
    )

    def sum_prefix(count: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return np.pad(terms.cumsum(axis=1), ((0, 0), (1, 0)))[run_idx, count]

    weight_below = sum_prefix(num_below, run_weights)
    weight_above = sum_prefix(num_above, run_weights[:, ::-1])
    min_price = run_prices[run_idx, 0]
    max_price = run_prices[run_idx, -1]
    # Sum only ratios of at most 1 to avoid overflow with very large or very small prices.
    sum_below = (
        sum_prefix(num_below, run_weights * (run_prices[:, :1] / run_prices))
        / _GAP_UNIT
    )
    sum_above = (
        sum_prefix(
            num_above, (run_weights * (run_prices / run_prices[:, -1:]))[:, ::-1]
        )
        / _GAP_UNIT
    )
    gap_sum = (
        sum_below * (probes / min_price)
        + sum_above * (max_price / probes)
        - (weight_below + weight_above) / _GAP_UNIT
    )
    max_gap = np.maximum(
        (probes - min_price) / min_price, (max_price - probes) / probes
    )
    return run_weights.sum(axis=1)[run_idx], weight_below, gap_sum, max_gap
