"""Sorting and running aggregates that avoid shuffling all rows for a key into a single window task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tradeflow.functions.columns import named
from tradeflow.sources.workspace import materialize

SLICE_COLUMN = "_slice"
SERIAL_COLUMN = "_serial"
OFFSET_BLOCK_BITS = 16
MAX_ROWS_PER_WINDOW = 200_000

_BLOCK_COLUMN = "_block"


class RunningAggregate(NamedTuple):
    """A per-row expression and an aggregate function that can also merge its own partial results."""

    value: Column
    combine: Callable[[str], Column]


def row_count() -> RunningAggregate:
    """Return an aggregate that counts the preceding rows."""
    return RunningAggregate(lit(1).cast("long"), F.sum)


def running_max(column: str) -> RunningAggregate:
    """Return an aggregate for the maximum of `column` over the preceding rows."""
    return RunningAggregate(col(column), F.max)


def previous_value(column: str) -> RunningAggregate:
    """Return an aggregate for the value of `column` in the previous row, like `lag`."""
    return RunningAggregate(col(column), lambda name: max_by(name, "offset"))


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over rows with the same keys and a lower `offset`.

    Offsets must be unique per key. The first row for each key gets nulls. The input is scanned twice.

    Offsets are bucketed into blocks of 65,536 to bound the window partition size. A temporary row at the
    start of each block holds the aggregates of all preceding blocks for that key.
    """
    bucketed = df.withColumns(
        {name: aggregate.value for name, aggregate in aggregates.items()}
        | {_BLOCK_COLUMN: shiftright("offset", OFFSET_BLOCK_BITS), "_is_row": lit(True)}
    )
    agg_exprs = {
        name: aggregate.combine(name) for name, aggregate in aggregates.items()
    }
    block_agg_exprs = {"offset": F.max("offset"), **agg_exprs}

    def apply_preceding_window(
        exprs: dict[str, Column], *partition_by: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy("offset")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: expr.over(preceding_window) for name, expr in exprs.items()}

    prefix_aggregates = (
        bucketed.groupBy(*keys, _BLOCK_COLUMN)
        .agg(*(expr.alias(name) for name, expr in block_agg_exprs.items()))
        .withColumns(apply_preceding_window(block_agg_exprs, *keys))
    )
    return (
        bucketed.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(apply_preceding_window(agg_exprs, *keys, _BLOCK_COLUMN))
        .filter("_is_row")
        .drop(_BLOCK_COLUMN, "_is_row")
    )


def sort_into_slices(
    df: DataFrame, order_by: Sequence[str], path: str | None = None
) -> DataFrame:
    """Globally sort rows into range partitions (slices) of roughly equal size, even with skewed sort keys.

    Adds `SLICE_COLUMN`, which increases with the sort order, and `SERIAL_COLUMN`, which is consecutive
    within a slice. Range boundaries are sampled, so the result is materialized, under `path` if given,
    to keep it consistent across reads.
    """
    sort_keys = [named(name) for name in order_by]
    # Use the source partition ID as a tiebreaker for rows with identical sort keys.
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "_origin"
    )
    index_columns = {
        SLICE_COLUMN: spark_partition_id(),
        SERIAL_COLUMN: monotonically_increasing_id(),
    }
    return materialize(
        partitioned.drop("_origin")
        .sortWithinPartitions(*sort_keys)
        .withColumns(index_columns),
        path,
    )
