"""Plans that run a stateful streaming job over all available input and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeflow.feeds import MESSAGE_SCHEMA
from tradeflow.operators.payloads import refine
from tradeflow.plans.inputs import table_as_stream
from tradeflow.sources.folders import read_folder_stream, read_folder
from tradeflow.sources.live_table import LiveTable
from tradeflow.sources.replay import (
    DEFAULT_BATCHES,
    simulate_deliveries,
    assign_deliveries_by_offset,
)
from tradeflow.sources.tables import read_table
from tradeflow.sources.workspace import new_scratch_path
from tradeflow.streaming import (
    activity,
    deduplication,
    live_views,
    price_jumps,
    sectors,
)
from tradeflow.streaming.jobs import UNTIL_CAUGHT_UP, await_jobs


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw messages by topic, key and value."""
    root = new_scratch_path(spark, "distinct")
    output_path = f"{root}/messages"
    checkpoint = f"{root}/checkpoint"
    with table_as_stream(spark, data_dir, "raw_messages") as messages:
        await_jobs(
            deduplication.start_drop_resends(
                messages, output_path, checkpoint, trigger=UNTIL_CAUGHT_UP
            )
        )
    columns = ["topic", "key", "value", "partition", "offset", "timestamp"]
    return read_folder(spark, output_path, MESSAGE_SCHEMA).select(*columns)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute price bars directly from the raw messages."""
    with table_as_stream(spark, data_dir, "raw_messages") as messages:
        bars = _run_and_read_table(live_views.start_minute_bars, refine(messages))
    return bars.drop("notional", "first_trade", "last_trade")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and error metrics for the raw messages per 30-second window."""
    with table_as_stream(spark, data_dir, "raw_messages") as messages:
        return _run_and_read_table(live_views.start_feed_health, messages)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver trade per symbol, currency and exchange."""
    with table_as_stream(spark, data_dir, "silver_trades") as trades:
        return _run_and_read_table(live_views.start_latest_trades, trades)


def stream_sector_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver trades per sector over one-hour windows that slide every 15 minutes."""
    start = partial(
        sectors.start_sector_volume, listings=read_table(spark, data_dir, "listings")
    )
    with table_as_stream(spark, data_dir, "silver_trades") as trades:
        return _run_and_read_table(start, trades)


def stream_broker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize silver trades by broker and symbol."""
    with table_as_stream(spark, data_dir, "silver_trades") as trades:
        return _run_and_read_table(activity.start_broker_sessions, trades)


def stream_venue_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than two hours in each exchange's silver trades."""
    with table_as_stream(spark, data_dir, "silver_trades") as trades:
        return _run_and_read_table(activity.start_venue_silences, trades)


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price jumps of more than 5% in the raw messages.

    The messages arrive in offset order, and the job is restarted for each delivery.
    """
    root = new_scratch_path(spark, "jumps")
    topic_path = f"{root}/topic"
    alerts_path = f"{root}/alerts"
    checkpoint = f"{root}/checkpoint"
    scheduled = assign_deliveries_by_offset(
        read_table(spark, data_dir, "raw_messages"), DEFAULT_BATCHES
    )
    messages = read_folder_stream(spark, topic_path, MESSAGE_SCHEMA)
    for _ in simulate_deliveries(scheduled, DEFAULT_BATCHES, topic_path):
        await_jobs(
            price_jumps.start_price_jumps(
                messages, alerts_path, checkpoint, trigger=UNTIL_CAUGHT_UP
            )
        )
    return read_folder(spark, alerts_path, price_jumps.ALERT_SCHEMA)


def _run_and_read_table(
    start: Callable[..., StreamingQuery], stream: DataFrame
) -> DataFrame:
    """Run a job that maintains a `LiveTable` until it has caught up, then read the table."""
    spark = stream.sparkSession
    root = new_scratch_path(spark, "live")
    table = LiveTable(f"{root}/table")
    await_jobs(start(stream, table, f"{root}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    return table.read(spark)
