"""As-of (point-in-time) join of events to quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lead, max_by, struct

from tradeflow.functions.columns import all_not_null
from tradeflow.functions.times import HOUR, period_number
from tradeflow.sources.workspace import broadcast_if_small


def as_of_join(
    events: DataFrame,
    quotes: DataFrame,
    join_key: str,
    event_time: str,
    quote_time: str,
    period: int = HOUR,
) -> DataFrame:
    """Left join each event to the latest quote for its key at or before the event time.

    `quotes` must have one row per key and timestamp. To avoid sorting or grouping events by key, they
    are joined on key and time bucket to a lookup table of each bucket's quotes plus the latest earlier
    quote, with no lookback limit. `period` is the bucket width and should span only a few quotes.
    """
    events = events.withColumn("_period", period_number(col(event_time), period))
    bucketed_quotes = quotes.filter(all_not_null(join_key, quote_time)).select(
        join_key,
        period_number(col(quote_time), period).alias("_period"),
        col(quote_time).alias("_from"),
        struct(*quotes.drop(join_key).columns).alias("_quote"),
    )
    intervals = _build_validity_intervals(
        bucketed_quotes, events.select(join_key, "_period").distinct(), join_key
    )
    lookup = broadcast_if_small(
        intervals.withColumnsRenamed(
            {join_key: "_quote_key", "_period": "_quote_period"}
        )
    )

    event_ts = col(event_time)
    valid_from = col("_from")
    valid_until = col("_until")
    join_conditions = [
        col(join_key) == col("_quote_key"),
        col("_period") == col("_quote_period"),
        valid_from.isNull() | (valid_from <= event_ts),
        valid_until.isNull() | (event_ts < valid_until),
    ]
    return (
        events.join(lookup, join_conditions, "left")
        .select(*events.columns, "_quote.*")
        .drop("_period")
    )


def _build_validity_intervals(
    quotes: DataFrame, event_periods: DataFrame, join_key: str
) -> DataFrame:
    """Return each `_quote` with its `_from` and `_until` bounds per key and period, null at period boundaries."""
    preceding_window = (
        Window.partitionBy(join_key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        event_periods.unionByName(quotes, allowMissingColumns=True)
        .groupBy(join_key, "_period")
        .agg(max_by("_quote", "_from").alias("_closing"))
        .select(
            join_key,
            "_period",
            last("_closing", ignorenulls=True).over(preceding_window).alias("_quote"),
        )
    )
    next_start = lead("_from").over(
        Window.partitionBy(join_key, "_period").orderBy("_from")
    )
    return quotes.unionByName(forward_filled, allowMissingColumns=True).withColumn(
        "_until", next_start
    )
