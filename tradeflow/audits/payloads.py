"""Audit archived payloads for data that the declared schema does not capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    explode,
    get,
    map_keys,
    map_values,
    reverse,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType, VariantType

from tradeflow.feeds import MESSAGE_ID, TRADES, Feed
from tradeflow.functions.columns import decode_utf8
from tradeflow.functions.json_text import (
    is_json_object,
    json_members,
    member_text,
    member_type,
)
from tradeflow.functions.times import lenient_time, strict_time, utc_date
from tradeflow.operators.payloads import parse_payloads


def profile_payload_fields(messages: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Profile the top-level field names and JSON types in the payloads to detect schema drift.

    Each message is counted once. If a payload has duplicate keys, only the last value is used.
    """
    text, members = col("text"), col("members")
    payload_schema = struct(
        map_keys(members).alias("names"),
        transform(map_values(members), member_type).alias("types"),
    )
    messages_with_schema = (
        messages.withColumn("text", decode_utf8(col("value")))
        .withColumn("members", json_members(text))
        .withColumn(
            "shape", when(is_json_object(text, members.isNotNull()), payload_schema)
        )
    )
    # Nearly all payloads share a few schemas, so explode the fields per schema, not per message.
    schema_stats = (
        messages_with_schema.select(*MESSAGE_ID, "timestamp", "shape")
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    names = reverse("shape.names")
    types = reverse("shape.types")
    last_type = get(types, array_position(names, col("name")).cast("int") - 1)
    return (
        schema_stats.withColumn("name", explode(array_distinct(names)))
        .withColumns({"field": member_text(col("name")), "json_type": last_type})
        .groupBy(
            "field", "json_type", col("field").isin(feed.schema.names).alias("declared")
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def audit_event_time_loss(messages: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Count rows per record date by whether their event time parses in lenient and strict mode.

    Consider backfilling days with many `lenient_only` rows if silver was built with strict parsing.
    """
    parsed = parse_payloads(messages, StructType().add(feed.time_column, VariantType()))
    event_time = col("payload")[feed.time_column]
    parse_results = parsed.select(
        utc_date(col("timestamp")).alias("record_date"),
        lenient_time(event_time).isNotNull().alias("lenient"),
        strict_time(event_time).isNotNull().alias("strict"),
    )
    lenient = col("lenient")
    strict = col("strict")
    return parse_results.groupBy("record_date").agg(
        count("*").alias("row_count"),
        count_if(lenient & strict).alias("read_by_both"),
        count_if(lenient & ~strict).alias("lenient_only"),
        count_if(~lenient & strict).alias("strict_only"),
        count_if(~lenient & ~strict).alias("read_by_neither"),
    )
