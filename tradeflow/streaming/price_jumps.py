"""Alerts on price jumps between consecutive messages for the same instrument."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradeflow.feeds import MESSAGE_ID, TOPIC_PARTITION, TRADES
from tradeflow.functions.columns import all_positive, all_not_null
from tradeflow.market.trades import INSTRUMENT_KEYS
from tradeflow.operators.ordering import with_running_aggregates, previous_value
from tradeflow.operators.payloads import refine
from tradeflow.sources.live_table import LiveTable
from tradeflow.sources.warehouse import FileTable
from tradeflow.sources.workspace import cached
from tradeflow.streaming.jobs import EVERY_30_SECONDS, start_foreach_batch
from tradeflow.streaming.upkeep import merge_batch

ALERT_SCHEMA = (
    StructType()
    .add("topic", "string")
    .add("partition", "integer")
    .add("offset", "long")
    .add("symbol", "string")
    .add("currency", "string")
    .add("price", "double")
    .add("previous_offset", "long")
    .add("previous_price", "double")
    .add("ratio", "double")
)

_SEQUENCE_KEYS = [*INSTRUMENT_KEYS, *TOPIC_PARTITION]


def start_price_jumps(
    messages: DataFrame,
    alerts: str,
    checkpoint: str,
    *,
    calm_ratios: tuple[float, float] = (0.95, 1.05),
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Append trades whose ratio to the previous price is outside `calm_ratios` to the `alerts` directory.

    The previous price comes from the instrument's trade at the next lower offset in the same partition.
    Each partition must arrive in offset order, as it does from a topic; redelivered offsets are
    ignored. The last price of each instrument is stored under the checkpoint directory.
    """
    trades = (
        refine(messages, TRADES.narrowed(*INSTRUMENT_KEYS, "price"), keep=MESSAGE_ID)
        .filter(all_not_null(*INSTRUMENT_KEYS) & all_positive("price"))
        .drop("key")
    )
    alerts_table = FileTable(alerts, ALERT_SCHEMA)
    last_prices = LiveTable(f"{checkpoint}/last_prices", kept_versions=0)
    last_prices.create(messages.sparkSession, trades.schema)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        spark = batch_df.sparkSession
        if last_prices.has_loaded(spark, load_id):
            return
        with cached(batch_df.distinct()) as deduped_df:
            price_changes = _with_previous_trade(deduped_df, last_prices.read(spark))
            jumps = price_changes.filter(~col("ratio").between(*calm_ratios))
            # Write alerts first: until the last prices are updated, a replay produces the same alerts.
            alerts_table.append(jumps, load_id)
            merge_batch(last_prices, deduped_df, _get_latest_trades, load_id)

    return start_foreach_batch(trades, process_batch, checkpoint, trigger)


def _get_latest_trades(trades: DataFrame) -> DataFrame:
    return trades.groupBy(*_SEQUENCE_KEYS).agg(
        F.max("offset").alias("offset"), max_by("price", "offset").alias("price")
    )


def _with_previous_trade(trades: DataFrame, last_trades: DataFrame) -> DataFrame:
    """Add the previous offset, previous price and price ratio to trades newer than `last_trades`.

    `last_trades` rows seed their sequences and get a null ratio. Only one offset per partition is broadcast.
    """
    max_offsets = last_trades.groupBy(*TOPIC_PARTITION).agg(
        F.max("offset").alias("reached")
    )
    is_new = col("reached").isNull() | (col("offset") > col("reached"))
    new_trades = (
        trades.join(broadcast(max_offsets), list(TOPIC_PARTITION), "left")
        .filter(is_new)
        .drop("reached")
    )
    lag_exprs = {
        "previous_offset": previous_value("offset"),
        "previous_price": previous_value("price"),
    }
    price_changes = with_running_aggregates(
        last_trades.unionByName(new_trades), _SEQUENCE_KEYS, **lag_exprs
    )
    return price_changes.withColumn("ratio", col("price") / col("previous_price"))
