"""Exact medians and percentiles per group, for groups of any size.

Spark's built-in exact percentile holds all distinct values of a group in one task's memory. These
functions use value counts instead: one row per group and distinct value, with its `weight`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tradeflow.functions.columns import any_of, floor_div
from tradeflow.operators.ordering import (
    MAX_ROWS_PER_WINDOW,
    SLICE_COLUMN,
    sort_into_slices,
)
from tradeflow.sources.workspace import broadcast_if_small, materialize

# Maps the number of values in a group to a 1-based rank within that group.
Rank = Callable[[Column], Column]

WEIGHT_COLUMN = "weight"


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per group, including null, and materialize the result."""
    return materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias(WEIGHT_COLUMN))
    )


def percentile_rank(percent: int) -> Rank:
    """Return a function giving the lowest rank that covers at least `percent` percent of the values."""
    return lambda count: floor_div(count * percent + 99, 100)


def compute_medians(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Return each group's total weight and median (`output_col`), averaging the middle pair for even counts."""
    ranks = {
        "lower": percentile_rank(50),
        "upper": lambda count: floor_div(count, 2) + 1,
    }
    middle_values_df = get_values_at_ranks(counts_df, keys, value_col, ranks, max_rows)
    lower, upper = col("lower"), col("upper")
    median = when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
    return middle_values_df.select(*keys, WEIGHT_COLUMN, median.alias(output_col))


def get_values_at_ranks(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: dict[str, Rank],
    max_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Return the total weight of each group's non-null values and the value at each rank.

    If any group has more than `max_rows` distinct values, the value counts are compacted first.
    """
    counts_df = counts_df.filter(col(value_col).isNotNull()).select(
        *keys, value_col, WEIGHT_COLUMN
    )
    if not counts_df.groupBy(*keys).count().filter(col("count") > max_rows).isEmpty():
        counts_df = _compact_value_counts(
            counts_df, keys, value_col, list(ranks.values())
        )
    rank_aggs = [
        F.min(when(col("_through") >= rank(col("_total")), col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    cumulative_df = _with_cumulative_weight(counts_df, keys, value_col)
    return cumulative_df.groupBy(*keys).agg(
        F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN), *rank_aggs
    )


def _compact_value_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, ranks: list[Rank]
) -> DataFrame:
    """Compact the value counts so each group keeps at most one full sorted slice per rank.

    A slice containing none of the requested ranks only contributes its weight, so it collapses to one row.
    """
    sliced_df = sort_into_slices(counts_df, [*keys, value_col])
    # Use a struct as the join key to make the join null-safe.
    sliced_df = sliced_df.withColumn("_run", struct(*keys, SLICE_COLUMN))
    runs_df = sliced_df.groupBy(*keys, "_run").agg(
        F.min(value_col).alias(value_col), F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN)
    )
    first_rank = col("_through") - col(WEIGHT_COLUMN) + 1
    last_rank = col("_through")
    contains_rank = any_of(
        rank(col("_total")).between(first_rank, last_rank) for rank in ranks
    )
    runs_df = materialize(
        _with_cumulative_weight(runs_df, keys, value_col).withColumn(
            "_wanted", contains_rank
        )
    )
    detail_df = sliced_df.join(
        broadcast_if_small(runs_df.filter("_wanted").select("_run")),
        "_run",
        "left_semi",
    )
    collapsed_df = runs_df.filter(~col("_wanted"))
    return detail_df.select(*counts_df.columns).unionByName(
        collapsed_df.select(*counts_df.columns)
    )


def _with_cumulative_weight(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "_through": F.sum(WEIGHT_COLUMN).over(running_window),
            "_total": F.sum(WEIGHT_COLUMN).over(full_window),
        }
    )
