"""Topic audits on the bronze archive: offset gaps, partition skew, key routing, ordering and latency.

Every audit counts a redelivered message once. Redeliveries are exact duplicates, so rows are
projected to the columns an audit needs before deduplication.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    greatest,
    inline,
    lag,
    lit,
    min_by,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tradeflow.feeds import MESSAGE_ID, TOPIC_PARTITION, TRADES, Feed
from tradeflow.functions.columns import all_not_null, decode_utf8
from tradeflow.functions.times import HOUR, micros_between, period_start, utc_date
from tradeflow.operators import quantiles
from tradeflow.operators.ordering import (
    OFFSET_BLOCK_BITS,
    running_max,
    with_running_aggregates,
)
from tradeflow.operators.payloads import parse_payloads, refine
from tradeflow.sources.workspace import materialize


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages, which may indicate data loss.

    Offsets are shuffled once into sorted blocks of at most 65,536. The window runs only over each
    block's first and last offsets.
    """
    sorted_offsets = sort_array(collect_set(struct("offset", "timestamp"))).alias(
        "present"
    )
    blocks = messages.groupBy(
        *TOPIC_PARTITION, shiftright("offset", OFFSET_BLOCK_BITS)
    ).agg(sorted_offsets)
    next_offsets = F.slice("present", 2, size("present"))
    pairs = arrays_zip(col("present").alias("before"), next_offsets.alias("after"))
    intra_block_pairs = blocks.select(*TOPIC_PARTITION, inline(pairs))
    block_bounds = blocks.select(
        *TOPIC_PARTITION,
        array_max("present").alias("before"),
        array_min("present").alias("after"),
    )
    offset_window = Window.partitionBy(*TOPIC_PARTITION).orderBy("after")
    all_pairs = intra_block_pairs.unionByName(
        block_bounds.withColumn("before", lag("before").over(offset_window))
    )

    first_missing = col("before.offset") + 1
    next_offset = col("after.offset")
    return all_pairs.filter(next_offset - 1 > col("before.offset")).select(
        *TOPIC_PARTITION,
        first_missing.alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - first_missing).alias("missing"),
        col("before.timestamp").alias("time_before"),
        col("after.timestamp").alias("time_after"),
    )


def measure_partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's size, share of the topic's messages and most frequent key."""
    value_bytes = coalesce(octet_length("value"), lit(0)).alias("value_bytes")
    per_key = (
        messages.groupBy(*MESSAGE_ID, "key", value_bytes)
        .count()
        .groupBy(*TOPIC_PARTITION, "key")
        .agg(
            count("*").alias("messages"),
            F.sum(col("count") - 1).alias("redelivered"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
    keyed_message_count = when(col("key").isNotNull(), col("messages"))
    top_key_order = when(col("key").isNotNull(), struct(-col("messages"), "key"))
    per_partition = per_key.groupBy(*TOPIC_PARTITION).agg(
        *(
            F.sum(name).alias(name)
            for name in ("messages", "redelivered", "value_bytes")
        ),
        count("key").alias("distinct_keys"),
        decode_utf8(min_by("key", top_key_order)).alias("top_key"),
        coalesce(F.max(keyed_message_count), lit(0)).alias("top_key_messages"),
    )
    topic_message_count = F.sum("messages").over(Window.partitionBy("topic"))
    return per_partition.withColumn(
        "topic_share", col("messages") / topic_message_count
    )


def audit_key_routing(messages: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Check that each value of the feed's key column matches the message key and maps to one partition."""
    key_column = feed.key_column
    keyed_records = refine(messages, feed.narrowed(key_column), keep=MESSAGE_ID).filter(
        all_not_null(key_column)
    )
    per_partition = (
        keyed_records.distinct()
        .groupBy(key_column, *TOPIC_PARTITION)
        .agg(
            count("*").alias("here"),
            count_if(col("key").isNull()).alias("null_keys"),
            count_if(col("key") != col(key_column).cast("string")).alias("wrong_keys"),
        )
    )
    return per_partition.groupBy("topic", key_column).agg(
        F.sum("here").alias("messages"),
        count("*").alias("partitions_used"),
        min_by("partition", struct(-col("here"), "partition")).alias("home_partition"),
        (F.sum("here") - F.max("here")).alias("stray_messages"),
        F.sum("null_keys").alias("null_keys"),
        F.sum("wrong_keys").alias("wrong_keys"),
    )


def audit_key_order(messages: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Return the out-of-order record count and maximum event-time lag per key and partition."""
    time_column = feed.time_column
    keys = [*TOPIC_PARTITION, "key"]
    records = refine(messages, feed.narrowed(time_column), keep=MESSAGE_ID).filter(
        all_not_null("key", time_column)
    )
    lag_micros = micros_between(col(time_column), col("newest_before"))
    return (
        with_running_aggregates(
            materialize(records.distinct()),
            keys,
            newest_before=running_max(time_column),
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("messages"),
            count_if(lag_micros > 0).alias("out_of_order"),
            greatest(F.max(lag_micros), lit(0)).alias("max_behind_micros"),
        )
    )


def measure_ingest_delay(messages: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum ingestion delay per topic and hour.

    The delay is the Kafka record timestamp minus the event time in the payload.
    """
    delays = _extract_record_and_payload_times(messages, feed).select(
        *MESSAGE_ID,
        period_start(col("record_time"), HOUR).alias("record_hour"),
        micros_between(col("payload_time"), col("record_time")).alias("delay"),
    )
    keys = ["topic", "record_hour"]
    delay_counts = quantiles.count_values(delays.distinct(), keys, "delay")

    delay = col("delay")
    weight = col(quantiles.WEIGHT_COLUMN)
    message_counts = delay_counts.groupBy(*keys).agg(
        F.sum(weight).alias("messages"),
        F.sum(when(delay.isNotNull(), weight).otherwise(0)).alias("timed"),
        F.sum(when(delay < 0, weight).otherwise(0)).alias("ahead"),
    )
    percentile_levels = {"p50_micros": 50, "p99_micros": 99, "max_micros": 100}
    ranks = {
        name: quantiles.percentile_rank(level)
        for name, level in percentile_levels.items()
    }
    percentiles = quantiles.get_values_at_ranks(delay_counts, keys, "delay", ranks)
    return message_counts.join(percentiles.select(*keys, *ranks), keys, "left")


def summarise_late_arrivals(messages: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Summarise late-arriving data to show when a date is safe to finalise or rebuild.

    Returns one row per topic, event date and `days_late` (record date minus event date).
    `complete_share` is the cumulative fraction of that date's messages received by then.
    """
    trade_date = utc_date(col("payload_time"))
    days_late = date_diff(utc_date(col("record_time")), trade_date)
    arrival_counts = (
        _extract_record_and_payload_times(messages, feed)
        .filter(all_not_null("payload_time"))
        .select(
            *MESSAGE_ID, trade_date.alias("trade_date"), days_late.alias("days_late")
        )
        .distinct()
        .groupBy("topic", "trade_date", "days_late")
        .agg(count("*").alias("messages"))
    )
    date_window = Window.partitionBy("topic", "trade_date")
    cumulative_count = F.sum("messages").over(date_window.orderBy("days_late"))
    return arrival_counts.withColumn(
        "complete_share", cumulative_count / F.sum("messages").over(date_window)
    )


def _extract_record_and_payload_times(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the message ID columns, `record_time` and `payload_time` for each row."""
    parsed = parse_payloads(
        messages, feed.narrowed(feed.time_column).schema, feed.strict_time
    )
    payload_time = col("payload")[feed.time_column].alias("payload_time")
    return parsed.select(
        *MESSAGE_ID, col("timestamp").alias("record_time"), payload_time
    )
