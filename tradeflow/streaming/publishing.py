"""Publish tables and streams as keyed JSON messages, partitioned by key and ordered within each key."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tradeflow.feeds import TRADES, Feed
from tradeflow.functions.columns import named
from tradeflow.operators.messages import (
    TIME_FORMAT_EPOCH,
    ROUTE_COLUMN,
    encode_messages,
    normalize_for_json,
    route_by_key,
)
from tradeflow.sources.topics import Topic
from tradeflow.sources.workspace import scratch_folder
from tradeflow.streaming.jobs import EVERY_30_SECONDS, start_foreach_batch

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def publish(
    records: DataFrame,
    topic: Topic,
    feed: Feed = TRADES,
    time_form: str = TIME_FORMAT_EPOCH,
    load_id: str | None = None,
) -> None:
    """Publish one message per record, serializing the feed's fields with their input types.

    Each key's messages are sorted by the time column, then the other non-nested fields (ascending, nulls first).
    """
    records = normalize_for_json(
        records.select(*map(named, feed.gold_schema.names)).toDF(*feed.schema.names)
    )
    other_fields = [
        field
        for field in records.schema
        if field.name not in (feed.time_column, feed.key_column)
    ]
    order_columns = [
        feed.time_column,
        *(
            field.name
            for field in other_fields
            if not isinstance(field.dataType, _NESTED_TYPES)
        ),
    ]
    with scratch_folder(records.sparkSession) as scratch_path:
        routed_df = route_by_key(
            records, feed.key_column, order_columns, topic.partitions, scratch_path
        )
        messages = encode_messages(
            routed_df, feed.key_column, time_form, keep=[ROUTE_COLUMN]
        )
        topic.send(messages.select("key", "value", f"{ROUTE_COLUMN}.*"), load_id)


def start_publisher(
    records: DataFrame,
    topic: Topic,
    checkpoint: str,
    *,
    feed: Feed = TRADES,
    time_form: str = TIME_FORMAT_EPOCH,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Publish a stream. Ordering holds within each micro-batch; a key always maps to the same partition."""

    def publish_batch(batch_df: DataFrame, load_id: str) -> None:
        publish(batch_df, topic, feed, time_form, load_id)

    return start_foreach_batch(records, publish_batch, checkpoint, trigger)
