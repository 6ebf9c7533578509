"""Merge nearby time spans (gaps and islands), e.g. for sessionization and outage detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tradeflow.functions.times import micros_between, period_number


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    gap_micros: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans (`first_time` to `last_time`) that are less than `gap_micros` apart.

    A single event is a zero-length span. The columns in `sum_cols` are summed. The output has the
    same structure as the input, so it can be merged incrementally with new data, in any order.

    Spans that start in the same period of length `gap_micros` always merge, so they are pre-aggregated
    before the shuffle. The window then processes one row per period, however many events a key has.
    """
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    per_period_df = spans_df.groupBy(
        *keys, period_number(col("first_time"), gap_micros)
    ).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_id = count_if("_breaks").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        per_period_df.withColumn(
            "_breaks", micros_between(max_previous_end, col("first_time")) >= gap_micros
        )
        .withColumn("_span", span_id)
        .groupBy(*keys, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )
