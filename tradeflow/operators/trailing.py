"""Sums over a trailing time window.

A sliding range frame would send all of a key's rows to one task and re-sum the frame for every row.
Instead, time is bucketed into cells. A window consists of a prefix of the cell it ends in, a suffix of
the cell it starts in, and any full cells in between. This needs only running sums within a cell and
avoids subtraction, which could lose precision.

Adjacent cells are shuffled together as a block, so a row is shuffled twice only if a window in
the next block includes it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tradeflow.functions.columns import floor_div
from tradeflow.operators.ordering import MAX_ROWS_PER_WINDOW
from tradeflow.sources.workspace import materialize

_MAX_CELLS_PER_WINDOW = 3000
_WINDOWS_PER_BLOCK = 16
# Larger blocks would cause task skew, so above this limit each cell is shuffled as its own block.
_MAX_TIMESTAMPS_PER_BLOCK = MAX_ROWS_PER_WINDOW // 10


def compute_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_size: int,
    terms: dict[str, Column],
    max_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Sum `terms` over the trailing window for each distinct key and timestamp, which must be non-null.

    The window spans `window_size` microseconds, start-exclusive and end-inclusive. A cell is one window
    long unless it would then hold more than `max_rows` distinct timestamps. The input is read once.
    """
    timestamped_df = df.withColumn("_at", unix_micros(time_col))
    totals_df = materialize(
        _sum_by_timestamp(timestamped_df.withColumns(terms), keys, list(terms))
    )
    block_size = _WINDOWS_PER_BLOCK * window_size
    split_blocks = _has_oversized_cell(
        totals_df, keys, block_size, min(max_rows, _MAX_TIMESTAMPS_PER_BLOCK)
    )
    split_cells = split_blocks and _has_oversized_cell(
        totals_df, keys, window_size, max_rows
    )
    cell_size = (
        window_size // math.gcd(window_size, _MAX_CELLS_PER_WINDOW)
        if split_cells
        else window_size
    )

    sums_df = _sum_partial_cells(
        totals_df,
        keys,
        list(terms),
        window_size,
        cell_size,
        cell_size if split_blocks else block_size,
    )
    if cell_size < window_size:
        # Each block is one cell here, and joining on the block avoids reshuffling the sums.
        full_cells_df = _sum_full_cells(
            totals_df, keys, list(terms), window_size, cell_size
        ).withColumnRenamed("_cell", "_block")
        sums_df = sums_df.join(full_cells_df, [*keys, "_block"]).withColumns(
            {name: col(name) + col("_between")[name] for name in terms}
        )
    return sums_df.select(*keys, timestamp_micros("_at").alias(time_col), *terms)


def _has_oversized_cell(
    totals_df: DataFrame, keys: Sequence[str], cell_size: int, max_rows: int
) -> bool:
    def exceeds_limit(*group_cols: str) -> bool:
        cell_counts_df = totals_df.groupBy(
            *group_cols, floor_div(col("_at"), cell_size)
        ).count()
        return not cell_counts_df.filter(col("count") > max_rows).isEmpty()

    # Check the count across all keys first: it bounds the per-key counts and shuffles far fewer rows.
    return exceeds_limit() and exceeds_limit(*keys)


def _sum_by_timestamp(
    df: DataFrame, keys: Sequence[str], sum_cols: list[str]
) -> DataFrame:
    return df.groupBy(*keys, "_at").agg(*(F.sum(name).alias(name) for name in sum_cols))


def _sum_partial_cells(
    totals_df: DataFrame,
    keys: Sequence[str],
    sum_cols: list[str],
    window_size: int,
    cell_size: int,
    block_size: int,
) -> DataFrame:
    """For each timestamp, sum over the two cells that its window partially covers.

    `block_size` must be a multiple of `cell_size`.
    """
    # Each row appears in its own cell and as a delayed copy one window later, at the same cell offset (`_phase`).
    delays = [0, window_size]
    delayed_time = col("_at") + col("_delay")
    is_delayed = col("_delay") > 0
    block_ids = array_distinct(
        array(*(floor_div(col("_at") + delay, block_size) for delay in delays))
    )
    # The row count doubles after the shuffle, so size-based partition coalescing would overload the tasks.
    num_partitions = int(
        totals_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    exploded_df = (
        totals_df.withColumn("_block", explode(block_ids))
        .repartition(num_partitions, *keys, "_block")
        .withColumn("_delay", explode(lit(delays)))
        .filter(floor_div(delayed_time, block_size).eqNullSafe(col("_block")))
        .withColumns(
            {
                "_cell": floor_div(delayed_time, cell_size),
                "_phase": pmod("_at", lit(cell_size)),
            }
        )
    )
    running_window = Window.partitionBy("_cell", *keys, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = running_window.orderBy("_phase")
    # Sort each row before the delayed copy at the same offset, which is exactly one window old and so excluded.
    suffix_window = running_window.orderBy(desc("_phase"), "_delay")
    suffix_sums = {
        f"_tail_{name}": F.sum(when(is_delayed, col(name))).over(suffix_window)
        for name in sum_cols
    }

    def sum_prefix_and_suffix(name: str) -> Column:
        return F.sum(name).over(prefix_window) + coalesce(f"_tail_{name}", lit(0))

    return (
        exploded_df.withColumns(suffix_sums)
        .filter(~is_delayed)
        .withColumns({name: sum_prefix_and_suffix(name) for name in sum_cols})
    )


def _sum_full_cells(
    totals_df: DataFrame,
    keys: Sequence[str],
    sum_cols: list[str],
    window_size: int,
    cell_size: int,
) -> DataFrame:
    """For each `_cell`, sum the cells fully covered by the windows ending in it, as `_between`.

    These are themselves trailing sums, computed over cell totals shifted forward by one cell.
    """
    cell_totals_df = _sum_by_timestamp(
        totals_df.withColumn("_at", floor_div(col("_at"), cell_size)), keys, sum_cols
    )
    step = col("_step")
    shifted_df = cell_totals_df.withColumn("_step", explode(lit([0, 1]))).withColumns(
        {"_at": col("_at") + step}
        | {name: when(step == 1, col(name)).otherwise(0) for name in sum_cols}
    )
    num_cells = window_size // cell_size - 1
    block_size = _MAX_TIMESTAMPS_PER_BLOCK // num_cells * num_cells
    sums_df = _sum_partial_cells(
        _sum_by_timestamp(shifted_df, keys, sum_cols),
        keys,
        sum_cols,
        num_cells,
        num_cells,
        block_size,
    )
    return sums_df.select(
        *keys, col("_at").alias("_cell"), struct(*sum_cols).alias("_between")
    )
