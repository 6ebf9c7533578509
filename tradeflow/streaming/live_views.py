"""Incrementally maintained dashboard tables: minute bars, latest trades and feed health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct
from pyspark.sql.streaming import StreamingQuery

from tradeflow.feeds import TRADES, Feed
from tradeflow.functions.columns import all_positive, all_not_null, count_true
from tradeflow.functions.times import MINUTE, SECOND, micros_between, period_start
from tradeflow.market.bars import combine_bars, trades_to_bars
from tradeflow.market.trades import INSTRUMENT_KEYS
from tradeflow.operators.payloads import parse_payloads
from tradeflow.sources.live_table import LiveTable
from tradeflow.streaming.jobs import EVERY_30_SECONDS
from tradeflow.streaming.upkeep import start_incremental_merge


def start_minute_bars(
    trades: DataFrame,
    table: LiveTable,
    checkpoint: str,
    *,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Maintain one bar per instrument and minute, updating it when late trades arrive."""

    def merge_bars(bars: DataFrame) -> DataFrame:
        return combine_bars(bars, "minute_start")

    bars = trades_to_bars(
        trades, period_start(col("timestamp"), MINUTE).alias("minute_start")
    )
    return start_incremental_merge(
        bars, table, merge_bars, checkpoint, time="minute_start", trigger=trigger
    )


def start_latest_trades(
    trades: DataFrame,
    table: LiveTable,
    checkpoint: str,
    *,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Upsert the latest trade per instrument and exchange. A late trade never overwrites a newer one."""
    keys = [*INSTRUMENT_KEYS, "exchange"]
    order_columns = ["timestamp", "id", "price", "quantity", "broker"]

    def get_latest_trades(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.max(struct(*order_columns)).alias("last"))
            .select(*keys, "last.*")
        )

    valid_df = trades.filter(all_not_null(*keys, "timestamp") & all_positive("price"))
    return start_incremental_merge(
        valid_df.select(*keys, *order_columns),
        table,
        get_latest_trades,
        checkpoint,
        trigger=trigger,
    )


def start_feed_health(
    messages: DataFrame,
    table: LiveTable,
    checkpoint: str,
    *,
    feed: Feed = TRADES,
    interval: int = 30 * SECOND,
    late_after: int = MINUTE,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Maintain volume and data quality metrics per topic and `interval` of record time.

    A message is `unreadable` if all parsed fields are null, `incomplete` if only some are, and `late`
    if its record time is more than `late_after` microseconds after the event time in its payload.
    """
    payload = col("payload")
    record_time = col("timestamp")
    non_null_count = col("filled")
    metrics = {
        "row_count": lit(1),
        "value_bytes": octet_length("value"),
        "null_keys": col("key").isNull(),
        "unreadable": non_null_count == 0,
        "incomplete": non_null_count.between(1, len(feed.schema) - 1),
        "late": micros_between(payload[feed.time_column], record_time) > late_after,
    }
    message_metrics = (
        parse_payloads(messages, feed.schema, feed.strict_time)
        .withColumn(
            "filled",
            count_true(payload[name].isNotNull() for name in feed.schema.names),
        )
        .select(
            "topic",
            period_start(record_time, interval).alias("interval_start"),
            *(_as_count(metric).alias(name) for name, metric in metrics.items()),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in metrics]

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "interval_start").agg(*sum_exprs)

    return start_incremental_merge(
        message_metrics,
        table,
        sum_metrics,
        checkpoint,
        time="interval_start",
        trigger=trigger,
    )


def _as_count(metric: Column) -> Column:
    return coalesce(metric.cast("long"), lit(0))
