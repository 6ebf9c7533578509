"""Parse raw JSON messages into typed rows, one per input row. Supports batch and streaming.

If a value is not exactly one JSON object, every field is null. Field names must match exactly, unknown
fields are ignored and duplicate keys use the last value. A missing or mistyped field becomes null without
affecting the others. String fields accept any JSON value as text; string arrays accept only strings.
"""

from collections.abc import Callable, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    concat,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tradeflow.feeds import TRADES, Feed
from tradeflow.functions import times
from tradeflow.functions.columns import any_of, named, decode_utf8
from tradeflow.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    is_member_of_type,
    is_string_array,
    json_members,
    last_member,
    member_text,
)
from tradeflow.operators.cleaning import clean_table, require_distinct_names

_CORRUPT_RECORD_COLUMN = "_unparsed_payload"
_STRING_ARRAY_TYPE = ArrayType(StringType())


def refine(
    messages: DataFrame, feed: Feed = TRADES, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert messages to silver rows containing the key and payload fields, typed and cleaned.

    The message columns named in `keep` come first, unchanged.
    """
    return refine_parsed(
        parse_payloads(messages, feed.schema, feed.strict_time), feed, keep
    )


def refine_parsed(
    parsed: DataFrame, feed: Feed = TRADES, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert the output of `parse_payloads` to silver rows. See `refine`."""
    with_text_key = parsed.withColumn("key", decode_utf8(col("key")))
    if not keep:
        return clean_table(flatten_payload(with_text_key), feed.rounding)
    require_distinct_names([*keep, *feed.silver_schema.names])
    # Cleaning skips nested values, so wrap the passthrough columns in a struct to preserve them.
    wrapped = with_text_key.withColumn("_kept", struct(*map(named, keep)))
    cleaned = clean_table(flatten_payload(wrapped, ["_kept", "key"]), feed.rounding)
    return cleaned.select("_kept.*", *map(named, cleaned.columns[1:]))


def parse_payloads(
    messages: DataFrame, schema: StructType, strict_time: bool = False
) -> DataFrame:
    """Parse `value` against a schema, adding three columns.

    `payload` is a struct matching the schema. `is_object` is true if the value is a single JSON object.
    `is_corrupt` is true if it is neither an object nor blank, or if it has a mistyped non-timestamp field.
    """
    text, parsed, is_object, mistyped_paths = map(
        col, ("_text", "_parsed", "_is_object", "_mistyped")
    )
    has_parse_error = parsed[_CORRUPT_RECORD_COLUMN].isNotNull()

    # Read timestamps as variants because Spark's built-in parsing drops fractional seconds.
    wire_schema = StructType(
        [_as_variant(f) if _is_timestamp(f) else f for f in schema]
    ).add(_CORRUPT_RECORD_COLUMN, "string")
    options = STRICT_JSON_OPTIONS | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parse_time = times.strict_time if strict_time else times.lenient_time

    def extract_field(index: int, field: StructField) -> Column:
        value = (
            parse_time(parsed[field.name])
            if _is_timestamp(field)
            else parsed[field.name]
        )
        return when(
            is_object,
            _nullify_mistyped_fields(value, field, f"/{index}", mistyped_paths),
        ).alias(field.name)

    # The typed parse coerces any element to a string, so string arrays also need a second validation pass.
    has_string_list = any_of(
        parsed[field.name].isNotNull()
        for field in schema
        if field.dataType == _STRING_ARRAY_TYPE
    )
    type_mismatches = _find_mistyped_paths(text, parsed, schema)
    validation_columns = {
        "_is_object": is_json_object(text, ~has_parse_error),
        "_mistyped": when(has_parse_error | has_string_list, type_mismatches).otherwise(
            array()
        ),
    }
    non_timestamp_paths = lit(
        [f"/{index}" for index, field in enumerate(schema) if not _is_timestamp(field)]
    )
    result = struct(
        struct(*starmap(extract_field, enumerate(schema))).alias("payload"),
        is_object.alias("is_object"),
        (
            parsed.isNotNull()
            & (~is_object | arrays_overlap(mistyped_paths, non_timestamp_paths))
        ).alias("is_corrupt"),
    )
    return (
        messages.withColumn("_text", decode_utf8(col("value")))
        .withColumn("_parsed", from_json(text, wire_schema, options))
        .withColumns(validation_columns)
        # The generator blocks predicate pushdown, so downstream filters cannot repeat the parse.
        .select(*map(named, messages.columns), inline(array(result)))
    )


def flatten_payload(parsed: DataFrame, keep: Sequence[str] = ("key",)) -> DataFrame:
    """Select the `keep` columns followed by the payload fields. Raise ValueError on a name collision."""
    require_distinct_names([*keep, *parsed.schema["payload"].dataType.names])
    return parsed.select(*map(named, keep), "payload.*")


def parse_with_lineage(
    messages: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Parse messages and return the `keep` columns, the uncleaned payload fields and `corrupt_record`.

    `corrupt_record` holds the full text of a corrupt value and is null otherwise.
    """
    require_distinct_names([*keep, *schema.names, "corrupt_record"])
    corrupt_record = when(col("is_corrupt"), decode_utf8(col("value")))
    return parse_payloads(messages, schema).select(
        *map(named, keep), "payload.*", corrupt_record.alias("corrupt_record")
    )


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)


def _as_variant(field: StructField) -> StructField:
    return StructField(field.name, VariantType())


def _needs_type_check(field: StructField) -> bool:
    """Return whether the parser can reject a JSON value for this field's type."""
    return not isinstance(field.dataType, (StringType, VariantType))


def _nullify_mistyped_fields(
    value: Column, field: StructField, path: str, mistyped_paths: Column
) -> Column:
    """Set the value, or any nested field, to null if its path is in `mistyped_paths`."""
    if not _needs_type_check(field):
        return value
    result = value
    if isinstance(field.dataType, StructType):
        nested_fields = (
            _nullify_mistyped_fields(
                value[child.name], child, f"{path}/{index}", mistyped_paths
            ).alias(child.name)
            for index, child in enumerate(field.dataType)
        )
        result = when(value.isNotNull(), struct(*nested_fields))
    return when(~array_contains(mistyped_paths, path), result)


def _find_mistyped_paths(
    text: Column, parsed: Column, schema: StructType, parent_path: str = ""
) -> Column:
    """Return the index paths, such as `/3/0`, of fields whose last JSON value has the wrong type.

    This needs a second, untyped parse. The typed parse does not report which field failed, and for
    duplicate keys it keeps an earlier value when the last one has the wrong type.
    """

    def check_field(members: Column, index: int, field: StructField) -> Column:
        path = f"{parent_path}/{index}"
        typed_value = parsed[field.name]
        last_value = last_member(members, field.name)
        nested_paths = array()
        if isinstance(field.dataType, StructType):
            nested_paths = _find_mistyped_paths(
                member_text(last_value), typed_value, field.dataType, path
            )
        is_mismatch = _evaluate_once(
            last_value,
            lambda member: _is_type_mismatch(member, typed_value, field.dataType),
        )
        return when(is_mismatch, array(lit(path))).otherwise(nested_paths)

    def check_all_fields(members: Column) -> Column:
        paths = (
            check_field(members, index, field)
            for index, field in enumerate(schema)
            if _needs_type_check(field)
        )
        return concat(array().cast("array<string>"), *paths)

    return _evaluate_once(json_members(text), check_all_fields)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return transform(array(value), func)[0]


def _is_type_mismatch(
    member: Column, typed_value: Column, data_type: DataType
) -> Column:
    is_valid = typed_value.isNotNull() & is_member_of_type(
        member, *_accepted_types(data_type)
    )
    if isinstance(data_type, IntegralType):
        is_valid &= member.try_cast(data_type).isNotNull()
    if data_type == _STRING_ARRAY_TYPE:
        is_valid &= is_string_array(member)
    return member.isNotNull() & ~is_valid


def _accepted_types(data_type: DataType) -> list[str]:
    """Return the JSON types accepted for a Spark data type."""
    match data_type:
        case IntegralType():
            return ["integer"]
        case FloatType() | DoubleType():
            return ["number"]
        case BooleanType():
            return ["boolean"]
        case ArrayType():
            return ["array"]
        case StructType() | MapType():
            return ["object"]
    return ["number", "string"]
