"""Helpers for column references, predicates, arithmetic and binary data."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, make_valid_utf8, pmod

# Regex matching one space, tab, line feed, carriage return or non-breaking space.
WHITE_SPACE = r"[ \t\n\r\xA0]"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row. Conditions must not be null."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def all_not_null(*names: str) -> Column:
    """Return true if none of the named columns is null."""
    return all_of(named(name).isNotNull() for name in names)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above positive infinity."""
    return (number > -math.inf) & (number < math.inf)


def all_positive(*names: str) -> Column:
    """Return true if all named columns are finite and positive. Supports Parquet predicate pushdown."""
    return all_of((named(name) > 0) & (named(name) < math.inf) for name in names)


def floor_div(number: Column, divisor: int) -> Column:
    """Perform integer floor division, exact even beyond double precision."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD instead of failing the job."""
    return make_valid_utf8(data.cast("string"))


def as_pandas_key(name: str) -> Column:
    """Cast a string key to binary, preserving sort order. pandas truncates string group keys at the first NUL."""
    return named(name).cast("binary").alias(name)
