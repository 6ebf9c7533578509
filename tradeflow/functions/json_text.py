"""Validation and inspection of raw JSON for details that schema-based parsing does not expose."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    md5,
    octet_length,
    regexp_replace,
    substr,
    substring_index,
    try_element_at,
    when,
)

# Reader options that disable Spark's non-standard JSON extensions.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON string after its opening quote. Possessive quantifiers avoid stack overflow on long strings.
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+")'
_STRING_MARKER = "s"
# Prefix pattern for each value type in `json_members`. Numbers that overflow a double appear as Infinity.
_MEMBER_TYPE_PATTERNS = {
    "integer": r"-?\d+\z",
    "number": r"[-\dI]",
    "boolean": "true|false",
    "string": _STRING_MARKER,
    "array": r"\[",
    "object": r"\{",
}


def is_json_object(text: Column, parsed_cleanly: Column) -> Column:
    """Check whether the text is exactly one JSON object. Never returns null.

    `from_json` ignores trailing content and reports type mismatches the same way as syntax errors.
    As a fast path, text is accepted if it `parsed_cleanly` and ends at its only closing brace.
    Otherwise it is reparsed inside an array, where the next element must be a sentinel. The
    sentinel is the text's own MD5 hash, so trailing content cannot forge it.
    """
    ends_at_first_brace = octet_length(
        substring_index(text, "}", 1)
    ) + 1 == octet_length(text)
    sentinel = md5(text)
    wrapped_json = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    elements = from_json(
        wrapped_json, "array<struct<_seal:string>>", STRICT_JSON_OPTIONS
    )
    return (
        when(parsed_cleanly & ends_at_first_brace, True)
        .when(text.rlike(r"^\s*\{"), get(elements, 1)["_seal"].eqNullSafe(sentinel))
        .otherwise(False)
    )


def json_members(text: Column) -> Column:
    """Parse a JSON object's top-level members into a map, preserving order and duplicate keys.

    Every JSON string is prefixed with a marker to distinguish 7 from "7". Read keys and values with
    `member_text` and `member_type`. Returns null unless the text starts with an object.
    """
    marked = regexp_replace(text, '"' + _STRING_TAIL_PATTERN, f'"{_STRING_MARKER}$1')
    return from_json(marked, "map<string,string>", STRICT_JSON_OPTIONS)


def last_member(members: Column, key: str) -> Column:
    """Return the last value for a key in `json_members`, or null if it is absent or JSON null."""
    matching_entries = F.filter(
        map_entries(members), lambda entry: entry["key"] == _STRING_MARKER + key
    )
    return try_element_at(matching_entries, lit(-1))["value"]


def member_text(marked: Column) -> Column:
    """Strip the string markers from a `json_members` key or value."""
    unmarked_json = regexp_replace(
        marked, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1'
    )
    return when(marked.startswith(_STRING_MARKER), substr(marked, lit(2))).otherwise(
        unmarked_json
    )


def is_member_of_type(marked: Column, *json_types: str) -> Column:
    """Check whether a `json_members` value has one of the given types.

    Supported types are integer, number, boolean, string, array and object.
    """
    return marked.rlike(
        "^(?:"
        + "|".join(_MEMBER_TYPE_PATTERNS[json_type] for json_type in json_types)
        + ")"
    )


def is_string_array(marked: Column) -> Column:
    """Check whether a `json_members` value is an array containing only strings and nulls."""
    return regexp_replace(marked, rf'"{_STRING_TAIL_PATTERN}|null|[\s,]', "") == "[]"


def member_type(marked: Column) -> Column:
    """Return the type of a `json_members` value: string, integer, float, boolean, null, object or array.

    An integer is a number written without a decimal point or exponent.
    """
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith(_STRING_MARKER), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.contains(".") | marked.contains("Infinity"), "float")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("integer")
    )
