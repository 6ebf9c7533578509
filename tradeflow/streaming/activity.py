"""Trading sessions and inactivity gaps. A late trade may extend, merge, split or retract them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.columns import all_positive, all_not_null
from tradeflow.functions.times import HOUR, MINUTE, micros_between, add_micros
from tradeflow.operators.spans import merge_spans
from tradeflow.sources.live_table import LiveTable
from tradeflow.sources.workspace import cached
from tradeflow.streaming.jobs import EVERY_30_SECONDS, start_foreach_batch
from tradeflow.streaming.upkeep import (
    merge_batch,
    epoch_hour,
    plan_partitions,
    find_overlapping_partitions,
    replace_partitions,
)


def start_broker_sessions(
    trades: DataFrame,
    table: LiveTable,
    checkpoint: str,
    *,
    gap: int = MINUTE,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Sessionize trades by broker and symbol. A session ends after `gap` microseconds of inactivity.

    Each table partition is named after the first and last hour of its sessions, so only partitions
    that a new trade could affect are read and rewritten.
    """
    keys = ["broker", "symbol"]
    spans = trades.filter(
        all_not_null(*keys, "timestamp") & all_positive("quantity")
    ).select(
        *keys,
        *_zero_length_span(),
        lit(1).cast("long").alias("trades"),
        col("quantity").alias("volume"),
    )
    first_time = col("first_time")
    last_time = col("last_time")
    affected_hours = sequence(
        epoch_hour(add_micros(first_time, -gap)), epoch_hour(add_micros(last_time, gap))
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        spark = batch_df.sparkSession
        if table.has_loaded(spark, load_id):
            return
        affected_partitions = find_overlapping_partitions(
            table, batch_df, explode(affected_hours)
        )
        merged_df = merge_spans(
            batch_df.unionByName(table.read(spark, affected_partitions)),
            keys,
            gap,
            ["trades", "volume"],
        )
        with cached(merged_df) as sessions:
            new_partitions = plan_partitions(
                sessions, epoch_hour(first_time), epoch_hour(last_time)
            )
            replace_partitions(
                table,
                affected_partitions,
                sessions,
                epoch_hour(first_time),
                new_partitions,
                load_id,
            )

    table.create(trades.sparkSession, spans.schema)
    return start_foreach_batch(spans, process_batch, checkpoint, trigger)


def start_venue_silences(
    trades: DataFrame,
    table: LiveTable,
    checkpoint: str,
    *,
    longer_than: int = 2 * HOUR,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Maintain a table of per-exchange inactivity gaps that exceed `longer_than` microseconds.

    An ongoing gap has a null `silent_until` and is measured up to the latest trade on any exchange.
    The only state is each exchange's activity spans, at most a few rows per day, stored under the
    checkpoint directory.
    """

    def merge_activity_spans(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["exchange"], longer_than + 1)

    spark = trades.sparkSession
    spans = trades.filter(all_not_null("exchange", "timestamp")).select(
        "exchange", *_zero_length_span()
    )
    activity_table = LiveTable(f"{checkpoint}/activity", kept_versions=0)
    activity_table.create(spark, spans.schema)
    table.create(
        spark, _find_inactivity_gaps(activity_table.read(spark), longer_than).schema
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        merge_batch(activity_table, batch_df, merge_activity_spans, load_id)
        table.replace_all(
            _find_inactivity_gaps(activity_table.read(spark), longer_than), load_id
        )

    return start_foreach_batch(spans, process_batch, checkpoint, trigger)


def _find_inactivity_gaps(spans: DataFrame, longer_than: int) -> DataFrame:
    next_start = lead("first_time").over(
        Window.partitionBy("exchange").orderBy("first_time")
    )
    latest_trade_time = spans.agg(F.max("last_time")).scalar()
    gap_micros = micros_between(
        col("silent_from"), coalesce("silent_until", latest_trade_time)
    )
    return (
        spans.select(
            "exchange",
            col("last_time").alias("silent_from"),
            next_start.alias("silent_until"),
        )
        .withColumn("silent_micros", gap_micros)
        .filter(col("silent_micros") > longer_than)
    )


def _zero_length_span() -> list[Column]:
    return [col("timestamp").alias("first_time"), col("timestamp").alias("last_time")]
