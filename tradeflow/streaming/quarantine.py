"""A stricter silver job that accepts only complete records and quarantines the rest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    octet_length,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradeflow.feeds import MESSAGE_ID, MESSAGE_SCHEMA, TRADES, Feed
from tradeflow.operators.payloads import parse_payloads, refine_parsed
from tradeflow.sources.warehouse import FileTable
from tradeflow.sources.workspace import cached
from tradeflow.streaming.jobs import EVERY_30_SECONDS, start_foreach_batch

STATUS_OK = "ok"


def accepted_table(path: str, feed: Feed = TRADES) -> FileTable:
    """Return the table of valid records: the message ID columns followed by the silver columns."""
    id_fields = [MESSAGE_SCHEMA[name] for name in MESSAGE_ID]
    return FileTable(path, StructType([*id_fields, *feed.silver_schema]))


def quarantine_table(path: str) -> FileTable:
    """Return the table of rejected messages, stored unchanged with their `status` and `field`."""
    return FileTable(
        path,
        StructType([*MESSAGE_SCHEMA]).add("status", "string").add("field", "string"),
    )


def validate(messages: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Parse the messages and add a `status`: empty, not_utf8, not_object, bad_field or ok.

    For bad_field, `field` names the first null field. Non-null values are not validated further.
    """
    value = col("value")
    first_null_field = coalesce(
        *(when(col("payload")[n].isNull(), n) for n in feed.schema.names)
    )
    status = (
        when(value.isNull() | (octet_length(value) == 0), "empty")
        .when(~is_valid_utf8(value.cast("string")), "not_utf8")
        .when(~col("is_object"), "not_object")
        .when(first_null_field.isNotNull(), "bad_field")
        .otherwise(STATUS_OK)
    )
    return (
        parse_payloads(messages, feed.schema, feed.strict_time)
        .withColumn("status", status)
        .withColumn("field", when(col("status") == "bad_field", first_null_field))
    )


def start_validated_silver(
    messages: DataFrame,
    silver: str,
    quarantine: str,
    checkpoint: str,
    *,
    feed: Feed = TRADES,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Start a query that appends each message to either the silver or quarantine table, exactly once."""
    silver_sink = accepted_table(silver, feed)
    quarantine_sink = quarantine_table(quarantine)
    # Only the quarantine table needs raw bytes, so avoid caching them for valid messages.
    rejected_message = when(
        col("status") != STATUS_OK, struct(*quarantine_sink.schema.names)
    )
    validated = validate(messages, feed).withColumn("_rejected", rejected_message)
    refined = refine_parsed(validated, feed, keep=[*MESSAGE_ID, "_rejected"])
    is_valid = col("_rejected").isNull()

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            silver_sink.append(batch.filter(is_valid), load_id)
            quarantine_sink.append(
                batch.filter(~is_valid).select("_rejected.*"), load_id
            )

    return start_foreach_batch(refined, process_batch, checkpoint, trigger)
