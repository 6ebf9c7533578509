"""Idempotent jobs that rebuild a layer's daily partitions from the upstream layer.

They overwrite every day present in their input, or only the given `days`.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tradeflow.feeds import TRADES, Feed
from tradeflow.functions.columns import named
from tradeflow.functions.times import is_on_days
from tradeflow.operators.payloads import refine
from tradeflow.sources.warehouse import ByDay, FileTable


def backfill_silver(
    messages: DataFrame,
    path: str,
    feed: Feed = TRADES,
    date_column: str = "trade_date",
    days: Collection[date] | None = None,
) -> FileTable:
    """Refine archived messages in one batch and write them partitioned by event date.

    Each partition is fully overwritten, so the messages must include its late-arriving data. Rows
    without an event time go to the null partition.
    """
    silver = FileTable(path, feed.silver_schema, ByDay(date_column, feed.time_column))
    silver.replace_days(
        refine(messages, feed).filter(is_on_days(named(feed.time_column), days))
    )
    return silver


def repair_gold(
    silver: DataFrame,
    gold: FileTable,
    feed: Feed = TRADES,
    days: Collection[date] | None = None,
) -> None:
    """Overwrite the gold partition for each day present in silver. Rows without an event time are skipped."""
    event_time = named(feed.time_column)
    gold.replace_days(
        silver.filter(event_time.isNotNull() & is_on_days(event_time, days))
    )
