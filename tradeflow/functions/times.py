"""Timestamp parsing, formatting and bucketing. Always uses UTC, regardless of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    regexp_replace,
    schema_of_variant,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_multiply,
    try_variant_get,
    unix_micros,
    weekday,
    when,
)

from tradeflow.functions.columns import any_of, floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

NUMBER_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d{1,3})?\z"
_ISO_TO_MINUTE = r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)"
_ISO_LOCAL = _ISO_TO_MINUTE + r"(:\d\d(\.\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"

# Limited to 11 integer digits so that epoch milliseconds overflow to null instead of parsing as
# a timestamp 50,000 years in the future.
_EPOCH_SECONDS_TYPE = "decimal(17,6)"


def lenient_time(value: Column) -> Column:
    """Parse a timestamp from a JSON variant, accepting any format that producers use.

    Quoted or unquoted numbers are read as epoch seconds, rounded to the nearest microsecond;
    magnitudes of 1e11 or more return null. Other strings are parsed by `parse_iso_timestamp`.
    All other values return null.
    """
    value_type = _scalar_type(value)
    is_number = value_type.startswith("DECIMAL") | value_type.isin("BIGINT", "DOUBLE")
    return when(is_number, timestamp_seconds(value.try_cast(_EPOCH_SECONDS_TYPE))).when(
        value_type == "STRING", parse_timestamp(value.cast("string"))
    )


def strict_time(value: Column) -> Column:
    """Parse a timestamp from a JSON variant, accepting only unquoted integers and ISO strings.

    Integers are read as epoch seconds regardless of magnitude. Fractional and quoted numbers return null.
    """
    value_type = _scalar_type(value)
    micros = try_multiply(value.cast("long"), lit(SECOND))
    return when(value_type == "BIGINT", timestamp_micros(micros)).when(
        value_type == "STRING", parse_iso_timestamp(value.cast("string"))
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a string containing either epoch seconds or an ISO timestamp."""
    epoch_timestamp = timestamp_seconds(text.try_cast(_EPOCH_SECONDS_TYPE))
    return when(text.rlike(NUMBER_PATTERN), epoch_timestamp).otherwise(
        parse_iso_timestamp(text)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with a T or space separator, returning null if it is invalid.

    Timestamps without an offset are interpreted as UTC.
    """
    with_seconds = regexp_replace(text, _ISO_TO_MINUTE + "(?!:)", "$1:00")
    with_offset = when(
        text.rlike(_ISO_LOCAL + r"\z"), concat(with_seconds, lit("Z"))
    ).when(text.rlike(_ISO_LOCAL + _ISO_OFFSET + r"\z"), with_seconds)
    return with_offset.try_cast("timestamp")


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to decimal epoch seconds, since a double can lose microsecond precision."""
    return unix_micros(time).cast("decimal(19,0)") * lit(Decimal("0.000001"))


def utc_text(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    timestamp_ntz = timestamp_add("MICROSECOND", unix_micros(time), _ntz_epoch())
    return substring_index(timestamp_ntz.cast("string"), ".", 1)


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ value to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - _ntz_epoch()).cast("decimal(19,6)"))


def period_number(time: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(time), period_micros)


def period_start(time: Column, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def add_micros(time: Column, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return timestamp_micros(unix_micros(time) + micros)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(time, HOUR), lit(24))


def week_start(time: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    day = utc_date(time)
    return date_sub(day, weekday(day))


def is_on_days(time: Column, days: Collection[date] | None) -> Column:
    """Check whether a timestamp falls on one of `days`. None matches all rows.

    Uses range filters to allow predicate pushdown.
    """
    if days is None:
        return lit(True)
    day_starts = (datetime(day.year, day.month, day.day, tzinfo=UTC) for day in days)
    return any_of(
        (time >= start) & (time < start + timedelta(days=1)) for start in day_starts
    )


def epoch_micros(dt: datetime) -> int:
    """Convert a Python datetime to epoch microseconds. The datetime must be timezone-aware."""
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def _ntz_epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _scalar_type(value: Column) -> Column:
    """Return a variant's type, or null if nested, since inferring a deep schema would overflow the stack."""
    is_scalar = (
        value.try_cast("struct<_:int>").isNull()
        & try_variant_get(value, "$[0]", "variant").isNull()
    )
    return when(is_scalar, schema_of_variant(value))
