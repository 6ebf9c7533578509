"""Sliding-window trade aggregates per sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.columns import all_positive, all_not_null
from tradeflow.functions.times import HOUR, MINUTE, period_start, add_micros
from tradeflow.sources.live_table import LiveTable
from tradeflow.streaming.jobs import EVERY_30_SECONDS, start_foreach_batch
from tradeflow.streaming.upkeep import merge_batch, epoch_hour, replace_partitions


def start_sector_volume(
    trades: DataFrame,
    table: LiveTable,
    checkpoint: str,
    *,
    listings: DataFrame,
    length: int = HOUR,
    slide: int = 15 * MINUTE,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Incrementally update the trade count, volume and distinct symbol count per sector and window.

    Unlisted symbols are grouped under a null sector. Distinct counts are not additive across batches,
    so the job stores per-symbol totals under its checkpoint and recomputes affected hours from them.
    """
    if length % slide:
        raise ValueError("a window's length must be a multiple of its slide")
    spark = trades.sparkSession
    per_trade = trades.filter(
        all_not_null("symbol", "timestamp") & all_positive("quantity")
    ).select(
        "symbol",
        period_start(col("timestamp"), slide).alias("window_start"),
        lit(1).cast("long").alias("trades"),
        col("quantity").alias("volume"),
    )
    symbol_totals = LiveTable(f"{checkpoint}/symbol_totals", kept_versions=0)
    symbol_totals.create(spark, per_trade.schema)
    table.create(
        spark, _aggregate_by_sector(symbol_totals.read(spark), listings).schema
    )
    start = col("window_start")
    window_starts = array(
        *(add_micros(start, -offset) for offset in range(0, length, slide))
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        # Pre-aggregate so that totals, rather than individual trades, are exploded into windows.
        window_totals = _aggregate_by_symbol(batch).withColumn(
            "window_start", explode(window_starts)
        )
        merge_batch(
            symbol_totals,
            window_totals,
            _aggregate_by_symbol,
            load_id,
            time="window_start",
        )
        written_parts = symbol_totals.last_written_parts(spark)
        unchanged_parts = set(symbol_totals.parts(spark)) - set(written_parts)
        stale_parts = [
            part for part in table.parts(spark) if part not in unchanged_parts
        ]
        sector_totals = _aggregate_by_sector(
            symbol_totals.read(spark, written_parts), listings
        )
        replace_partitions(
            table, stale_parts, sector_totals, epoch_hour(start), written_parts, load_id
        )

    return start_foreach_batch(per_trade, process_batch, checkpoint, trigger)


def _aggregate_by_symbol(rows: DataFrame) -> DataFrame:
    return rows.groupBy("symbol", "window_start").agg(
        F.sum("trades").alias("trades"), F.sum("volume").alias("volume")
    )


def _aggregate_by_sector(symbol_totals: DataFrame, listings: DataFrame) -> DataFrame:
    return (
        symbol_totals.join(listings.select("symbol", "sector"), "symbol", "left")
        .groupBy("sector", "window_start")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            count("*").alias("symbols"),
        )
    )
