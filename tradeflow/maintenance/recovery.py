"""Reparse archived messages to recover fields missing from silver due to minor producer errors."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_entries,
    struct,
    timestamp_micros,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

from tradeflow.feeds import MESSAGE_ID, TRADES, Feed
from tradeflow.functions.columns import any_of, count_true, named, decode_utf8
from tradeflow.functions.json_text import json_members, member_text, member_type
from tradeflow.functions.times import NUMBER_PATTERN, parse_timestamp
from tradeflow.operators.payloads import parse_payloads, refine_parsed

_PLAIN_INTEGER = r"^-?\d+\z"
_PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"
# Numbers in this range are too large for epoch seconds and are interpreted as milliseconds.
_MILLIS_FROM, _MILLIS_UNTIL = 10**11, 10**14


def recover_fields(messages: DataFrame, feed: Feed = TRADES) -> DataFrame:
    """Return the distinct messages for which lenient parsing recovers fields missing from silver.

    Accepts quoted numbers, epoch-millisecond timestamps, and padded or differently cased field names
    when there is no exact match. Fields that silver already parses are unchanged. The result has the
    message id columns, all fields cleaned as in silver, and the number of `recovered_fields`.
    """
    names = feed.schema.names
    strict_payload = col("known")
    payload = col("payload")
    members = json_members(decode_utf8(col("value")))
    incomplete = (
        parse_payloads(messages, feed.schema)
        .withColumnRenamed("payload", "known")
        .filter(
            col("is_object") & any_of(strict_payload[name].isNull() for name in names)
        )
        .withColumn("members", transform(map_entries(members), _with_normalised_name))
    )
    matched_values = struct(
        *(_lookup_member(name, col("members")).alias(name) for name in names)
    )
    fields = [
        coalesce(
            strict_payload[f.name], _cast_leniently(col("chosen")[f.name], f.dataType)
        ).alias(f.name)
        for f in feed.schema
    ]
    n_recovered = count_true(
        strict_payload[name].isNull() & payload[name].isNotNull() for name in names
    )
    reparsed = (
        incomplete.withColumn("chosen", matched_values)
        # The explode blocks pushdown of the filter below, which would duplicate the whole parsing expression.
        .withColumn("payload", explode(array(struct(*fields))))
        .withColumn("recovered_fields", n_recovered)
        .filter(col("recovered_fields") > 0)
    )
    recovered = refine_parsed(reparsed, feed, keep=[*MESSAGE_ID, "recovered_fields"])
    return recovered.select(
        *MESSAGE_ID, *map(named, feed.gold_schema.names), "recovered_fields"
    ).distinct()


def _lookup_member(name: str, members: Column) -> Column:
    """Return the last value whose key is exactly `name`, falling back to a trimmed, case-insensitive match."""
    exact_matches = F.filter(members, lambda member: member["name"] == name)
    normalised_matches = F.filter(
        members, lambda member: member["folded"] == _normalise_name(lit(name))
    )
    return try_element_at(concat(normalised_matches, exact_matches), lit(-1))["value"]


def _with_normalised_name(entry: Column) -> Column:
    name = member_text(entry["key"])
    return struct(
        name.alias("name"),
        _normalise_name(name).alias("folded"),
        entry["value"].alias("value"),
    )


def _normalise_name(name: Column) -> Column:
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def _cast_leniently(value: Column, data_type: DataType) -> Column:
    text = member_text(value)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_PLAIN_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        is_number = (member_type(value) == "float") | text.rlike(_PLAIN_DECIMAL)
        return when(is_number, text.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        millis = when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(18,3)"))
        in_range = (millis >= _MILLIS_FROM) & (millis < _MILLIS_UNTIL)
        from_millis = timestamp_micros((millis * 1000).cast("long"))
        return when(in_range, from_millis).otherwise(parse_timestamp(text))
    return lit(None).cast(data_type)
