"""Encode records as keyed messages, route them to partitions and decode message bytes as text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    from_json,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tradeflow.feeds import MESSAGE_ID
from tradeflow.functions import times
from tradeflow.functions.columns import is_finite, named, decode_utf8
from tradeflow.operators.ordering import SERIAL_COLUMN, SLICE_COLUMN, sort_into_slices

ROUTE_COLUMN = "_route"

# Supported message timestamp formats: epoch seconds with six decimal places, or `yyyy-MM-dd HH:mm:ss`.
TIME_FORMAT_EPOCH = "epoch"
TIME_FORMAT_TEXT = "text"
_TIME_ENCODERS = {
    TIME_FORMAT_EPOCH: times.epoch_seconds,
    TIME_FORMAT_TEXT: times.utc_text,
}


def encode_messages(
    records: DataFrame,
    key_column: str,
    time_form: str = TIME_FORMAT_EPOCH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each record as a message with a `key` and a JSON object `value`, both UTF-8 bytes.

    Columns in `keep` remain separate columns. All others are serialized after `normalize_for_json`.
    """
    if time_form not in _TIME_ENCODERS:
        raise ValueError(
            f"time_form must be {TIME_FORMAT_EPOCH!r} or {TIME_FORMAT_TEXT!r}, not {time_form!r}"
        )
    records, encode_time = normalize_for_json(records), _TIME_ENCODERS[time_form]
    fields = [
        (
            encode_time(named(name)).alias(name)
            if data_type == "timestamp"
            else named(name)
        )
        for name, data_type in records.dtypes
        if name not in keep
    ]
    return records.select(
        _key_bytes(key_column).alias("key"),
        to_json(struct(*fields), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("value"),
        *map(named, keep),
    )


def normalize_for_json(records: DataFrame) -> DataFrame:
    """Replace non-finite numbers with null and interpret timezone-naive timestamps as UTC."""

    def normalize_field(field: StructField) -> Column:
        column = named(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            return when(is_finite(column), column).alias(field.name)
        if isinstance(field.dataType, TimestampNTZType):
            return times.ntz_to_utc(column).alias(field.name)
        return column

    return records.select(*map(normalize_field, records.schema))


def parse_encoded_fields(
    value: Column, schema: StructType, time_form: str = TIME_FORMAT_EPOCH
) -> Column:
    """Parse a value from `encode_messages` into a struct, leaving timestamps as epoch seconds or strings."""
    time_type = DecimalType(19, 6) if time_form == TIME_FORMAT_EPOCH else StringType()
    fields = [
        (
            StructField(field.name, time_type)
            if field.dataType == TimestampType()
            else field
        )
        for field in schema
    ]
    return from_json(value.cast("string"), StructType(fields))


def route_by_key(
    records: DataFrame,
    key_column: str,
    order_by: Sequence[str],
    num_partitions: int,
    path: str | None = None,
) -> DataFrame:
    """Add the `ROUTE_COLUMN` struct: the key's hash `partition` and a zero-based `position` in it by `order_by`.

    Keys may be heavily skewed, so this avoids processing a whole partition in one task. Records are
    globally sorted and materialized, under `path` if given. Each sorted slice is then offset by the
    number of records that preceding slices hold for the same partition.
    """
    partition = pmod(xxhash64(_key_bytes(key_column)), lit(num_partitions)).cast("int")
    with_partition = records.withColumn("_partition", partition)
    sliced = sort_into_slices(with_partition, ["_partition", *order_by], path)

    slice_keys = ["_partition", SLICE_COLUMN]
    preceding_window = (
        Window.partitionBy("_partition")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum(count("*")).over(preceding_window), lit(0))
    # Slices are contiguous ranges of the sort order, so this table has fewer rows than partitions plus tasks.
    offsets = sliced.groupBy(*slice_keys).agg(
        (preceding_count - F.min(SERIAL_COLUMN)).alias("_shift")
    )
    position = col(SERIAL_COLUMN) + col("_shift")
    route = struct(col("_partition").alias("partition"), position.alias("position"))
    return sliced.join(broadcast(offsets), slice_keys).select(
        *map(named, records.columns), route.alias(ROUTE_COLUMN)
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return each message's ID columns, decoded key and value, and the value's byte length and UTF-8 validity."""
    value = col("value")
    return messages.select(
        *MESSAGE_ID,
        decode_utf8(col("key")).alias("key_text"),
        decode_utf8(value).alias("value_text"),
        octet_length(value).alias("value_bytes"),
        is_valid_utf8(value.cast("string")).alias("value_is_utf8"),
    )


def content_digest() -> Column:
    """Return the SHA-256 digest of a message's topic, key and value, for use in content comparisons."""
    parts = [col(name).cast("string") for name in ("topic", "key", "value")]
    # Length prefixes make field boundaries unambiguous and distinguish null from empty.
    lengths = [coalesce(octet_length(part), lit(-1)) for part in parts]
    return unhex(sha2(concat_ws(":", *lengths, *parts), 256))


def _key_bytes(key_column: str) -> Column:
    return named(key_column).cast("string").cast("binary")
