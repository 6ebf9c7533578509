"""Measure the frequency and delay of producer resends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    struct,
    when,
    xxhash64,
)

from tradeflow.feeds import MESSAGE_ID, TRADES, Feed
from tradeflow.functions.columns import any_of, floor_div
from tradeflow.functions.times import SECOND, micros_between, utc_date
from tradeflow.operators.messages import content_digest
from tradeflow.operators.payloads import parse_payloads
from tradeflow.operators.skew import join_skewed_groups
from tradeflow.sources.workspace import materialize

# 2^14 HyperLogLog registers: about 16 KB per sketch and a standard error of 0.8%.
_LOG_REGISTERS = 14


def build_daily_sketches(messages: DataFrame) -> DataFrame:
    """Return the count and a mergeable HyperLogLog sketch of non-null values per topic and record date."""
    # Hash the values first, because the sketch ignores empty ones.
    sketch = hll_sketch_agg(xxhash64("value"), _LOG_REGISTERS)
    return (
        messages.filter(col("value").isNotNull())
        .groupBy("topic", utc_date(col("timestamp")).alias("record_date"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def distinct_payloads(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payloads per topic and day from the sketches. A null date marks the topic total."""
    grouping_sets = [["topic", "record_date"], ["topic"]]
    return sketches.groupingSets(grouping_sets, "topic", "record_date").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_payloads"),
    )


def measure_resend_delays(messages: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Build a histogram of delays from each original message to its resends, to size a deduplication window.

    A resend has the same content (topic, key and value) at another offset. Returns one row per topic,
    `readable` and `within_seconds`, the smallest power of ten above the delay, with counts of `resends`
    and their distinct `contents`. `readable` is false when no field can be parsed from the value; such
    values usually match by coincidence rather than because they were resent.
    """
    is_parseable = any_of(
        col("payload")[name].isNotNull() for name in feed.schema.names
    ).alias("readable")
    parsed = parse_payloads(messages, feed.schema, feed.strict_time).withColumn(
        "content", content_digest()
    )
    unique_messages = materialize(
        parsed.select(*MESSAGE_ID, "timestamp", "content", is_parseable).distinct()
    )
    sort_key = struct("timestamp", "partition", "offset")
    content_stats = unique_messages.groupBy("content").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    duplicates = join_skewed_groups(
        unique_messages,
        materialize(content_stats.filter("copies > 1")),
        "content",
        "copies",
    )

    delay_seconds = floor_div(
        micros_between(col("first.timestamp"), col("timestamp")), SECOND
    )
    bucket_exponent = when(
        delay_seconds > 0, length(delay_seconds.cast("string"))
    ).otherwise(0)
    return (
        duplicates.filter(sort_key != col("first"))
        .groupBy(
            "topic",
            "readable",
            F.pow(10, bucket_exponent).cast("long").alias("within_seconds"),
        )
        .agg(count_distinct("content").alias("contents"), count("*").alias("resends"))
    )
