"""Tests for payload parsing. All malformed and mistyped payloads are synthetic."""

import json
from dataclasses import replace
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import StructType

from tests.support import collect_dicts, make_message, create_messages_df, physical_plan
from tradeflow.feeds import TRADE_EXTRAS, TRADE_SCHEMA, TRADES, Feed
from tradeflow.operators.payloads import parse_with_lineage, refine

FIELD_CASES = [
    ('{"id":1,"quantity":350}', {"id": 1, "quantity": 350.0}, False),
    ('{"price":64.085}', {"price": 64.09}, False),
    ('{"price":-2.675}', {"price": -2.68}, False),
    ('{"price":299.995}', {"price": 300.0}, False),
    ('{"price":1e2,"quantity":-0.5}', {"price": 100.0, "quantity": -0.5}, False),
    ('{"broker":"  Two  Words "}', {"broker": "Two  Words"}, False),
    (
        '{"symbol":"\\tV\\n","broker":"\\u00a0a"}',
        {"symbol": "\tV\n", "broker": "\xa0a"},
        False,
    ),
    ('{"symbol":"   "}', {"symbol": ""}, False),
    ('{"symbol":"a}b"}', {"symbol": "a}b"}, False),
    (' {"id":1,\n "other":{"id":2}}\n', {"id": 1}, False),
    ('{"id":null,"timestamp":"junk"}', {}, False),
    ('{"ID":1," symbol ":"V","side":"buy"}', {}, False),
    ('{"id":2147483647}', {"id": 2147483647}, False),
    ('{"id":2147483648,"price":2}', {"price": 2.0}, True),
    ('{"id":7.0,"price":2}', {"price": 2.0}, True),
    ('{"id":"7","price":"1.5","symbol":5}', {"symbol": "5"}, True),
    ('{"price":"Infinity","quantity":""}', {}, True),
    ('{"price":{"id":3},"quantity":[1],"symbol":"V"}', {"symbol": "V"}, True),
    ('{"id":1,"id":2}', {"id": 2}, False),
    ('{"id":1,"id":null}', {}, False),
    ('{"id":"x","id":2}', {"id": 2}, False),
    ('{"id":1,"id":"x","price":1,"price":true}', {}, True),
    ('{"id":1,"id":3000000000}', {}, True),
    ('{"id":5,"price":{"a":1,"a":2}}', {"id": 5}, True),
    ('{"price":7,"price":{"a":1,"a":2}}', {}, True),
    ('{"timestamp":7,"timestamp":{"a":1,"a":2}}', {}, False),
    ('{"id":1,"symbol":"V"', {}, True),
    ('{"id":1,"symbol":"a\\q,"price":2}', {}, True),
    ('{"id":1} trailing', {}, True),
    ('{"id":1}{"id":2}', {}, True),
    ('{"id":1},{"id":2}', {}, True),
    ('{"id":1}]', {}, True),
    ('{"id":1},null]', {}, True),
    ('[{"id":1}]', {}, True),
    ("oops", {}, True),
    ("null", {}, True),
    ("{}", {}, False),
    (" \n", {}, False),
    ("", {}, False),
    (None, {}, False),
]

EPOCH_SECONDS = 1_778_757_787
EPOCH_MICROS = EPOCH_SECONDS * 1_000_000
# Each case is (JSON value, lenient parse result, strict parse result), with results in epoch microseconds.
TIME_CASES = [
    (f"{EPOCH_SECONDS}.123456", EPOCH_MICROS + 123_456, None),
    (f"{EPOCH_SECONDS}.1234565", EPOCH_MICROS + 123_457, None),
    (f"{EPOCH_SECONDS}.0", EPOCH_MICROS, None),
    ("1.778757787e9", EPOCH_MICROS, None),
    (f"{EPOCH_SECONDS}", EPOCH_MICROS, EPOCH_MICROS),
    (f'"{EPOCH_SECONDS}"', EPOCH_MICROS, None),
    (f'"{EPOCH_SECONDS}.5"', EPOCH_MICROS + 500_000, None),
    ("0", 0, 0),
    ("-0.000001", -1, None),
    ("95617583999.999999", 95_617_583_999_999_999, None),
    ("100000000000", None, 10**17),
    (f"{EPOCH_SECONDS}123", None, (EPOCH_SECONDS * 1000 + 123) * 1_000_000),
    ("9223372036854775807", None, None),
    ('"2026-05-14 11:23:07"', EPOCH_MICROS, EPOCH_MICROS),
    ('"2026-05-14T11:23:07.25Z"', EPOCH_MICROS + 250_000, EPOCH_MICROS + 250_000),
    ('"2026-05-14T08:23:07-03:00"', EPOCH_MICROS, EPOCH_MICROS),
    ('"2026-05-14T16:53+0530"', EPOCH_MICROS - 7_000_000, EPOCH_MICROS - 7_000_000),
    ('"2026-02-30 11:23:07"', None, None),
    ('"11:23:07"', None, None),
    ('"now"', None, None),
    ('""', None, None),
    ("true", None, None),
    ("[1]", None, None),
    ("1e999", None, None),
]


def messages_from_payloads(spark, payloads):
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return create_messages_df(
        spark, [make_message(offset, payload) for offset, payload in enumerate(encoded)]
    )


def parse_non_null_fields(spark, payloads, feed=TRADES):
    refined_df = (
        refine(messages_from_payloads(spark, payloads), feed, keep=["offset"])
        .orderBy("offset")
        .drop("offset", "key")
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in collect_dicts(refined_df)
    ]


def test_fields_are_typed_and_cleaned(spark):
    payloads = [payload for payload, _, _ in FIELD_CASES]
    assert dict(zip(payloads, parse_non_null_fields(spark, payloads))) == {
        payload: row for payload, row, _ in FIELD_CASES
    }


def test_corrupt_records_preserve_raw_payload(spark):
    parsed_df = parse_with_lineage(
        messages_from_payloads(spark, [case[0] for case in FIELD_CASES]),
        TRADE_SCHEMA,
        ["offset"],
    )
    actual = [
        row["corrupt_record"]
        for row in collect_dicts(parsed_df.orderBy("offset").select("corrupt_record"))
    ]
    assert actual == [
        payload if is_corrupt else None for payload, _, is_corrupt in FIELD_CASES
    ]


@pytest.mark.parametrize("strict", [False, True])
def test_parses_timestamp_formats(spark, strict):
    messages_df = messages_from_payloads(
        spark, [f'{{"id":1,"timestamp":{value}}}' for value, _, _ in TIME_CASES]
    )
    refined_df = refine(
        messages_df, replace(TRADES, strict_time=strict), keep=["offset"]
    ).orderBy("offset")
    actual = collect_dicts(
        refined_df.select("id", unix_micros("timestamp").alias("micros"))
    )
    assert {case[0]: row["micros"] for case, row in zip(TIME_CASES, actual)} == {
        case[0]: case[2 if strict else 1] for case in TIME_CASES
    }
    assert {row["id"] for row in actual} == {1}


def test_invalid_utf8_is_replaced(spark):
    assert parse_non_null_fields(spark, [b'{"broker":"C\xe2mbio"}', b"\xffA"]) == [
        {"broker": "C�mbio"},
        {},
    ]


def test_pathological_payloads_do_not_fail_the_job(spark):
    bad_values = ["[" * depth + "]" * depth for depth in (900, 50_000)]
    bad_values += [
        '{"a":' * 900 + "1" + "}" * 900,
        "9" * 5000,
        "0." + "0" * 900 + "1",
        "1e-999999999",
    ]
    bad_values += [
        '"1e-999"',
        '"' + "9" * 50_000 + '"',
        '"0000-00-00 00:00+99:99"',
        '{"a":1,"a":2}',
    ]
    names = ("id", "symbol", "price", "timestamp", "fee", "tags")
    messages_df = messages_from_payloads(
        spark, [f'{{"{name}":{value}}}' for name in names for value in bad_values]
    )
    for feed in (TRADES.widened(TRADE_EXTRAS), replace(TRADES, strict_time=True)):
        assert len(collect_dicts(refine(messages_df, feed))) == len(names) * len(
            bad_values
        )


def test_extended_schema_reads_nested_fields_unchanged(spark):
    payloads = [
        '{"id":1,"desk":" d ","odd_lot":true,"fee":{"price":1.234},"tags":[" a ",null]}',
        '{"odd_lot":1,"fee":[1],"tags":"a","id":2}',
        '{"fee":{},"tags":[],"id":"3"}',
        '{"fee":{"id":"x","price":1},"tags":["a",1]}',
        '{"tags":[1]}',
        '{"fee":{"id":1,"id":"x"},"tags":[{"a":1,"a":2}]}',
    ]
    assert parse_non_null_fields(spark, payloads, TRADES.widened(TRADE_EXTRAS)) == [
        {
            "id": 1,
            "desk": "d",
            "odd_lot": True,
            "fee": {"id": None, "price": 1.234},
            "tags": [" a ", None],
        },
        {"id": 2},
        {"fee": {"id": None, "price": None}, "tags": []},
        {"fee": {"id": None, "price": 1.0}},
        {},
        {"fee": {"id": None, "price": None}},
    ]


def test_payload_fields_can_reuse_message_column_names(spark):
    schema = StructType.fromDDL("value double, `a.b` string, offset timestamp")
    feed = Feed(schema, key_column="a.b", time_column="offset", rounding={"value": 1})
    refined_df = refine(
        messages_from_payloads(spark, ['{"value":0.25,"a.b":" x "}']), feed
    )
    assert collect_dicts(refined_df) == [
        {"key": "AAA", "value": 0.3, "a.b": "x", "offset": None}
    ]


def test_key_is_cleaned_but_passthrough_columns_are_unchanged(spark):
    messages_df = create_messages_df(
        spark, [make_message(0, key=b" \xffK ", topic=" padded ")]
    )
    assert collect_dicts(
        refine(messages_df, keep=["topic"]).select("topic", "key")
    ) == [{"topic": " padded ", "key": "�K"}]


def test_rejects_passthrough_column_that_collides_with_payload_field(spark):
    with pytest.raises(ValueError, match="timestamp"):
        parse_with_lineage(
            messages_from_payloads(spark, []), TRADE_SCHEMA, ["timestamp"]
        )
    with pytest.raises(ValueError, match="timestamp"):
        refine(messages_from_payloads(spark, []), keep=["timestamp"])


def test_refine_avoids_shuffle_and_does_not_reparse_when_filtered(spark, data_dir):
    refined_df = refine(spark.read.parquet(f"{data_dir}/raw_messages.parquet"))
    base_plan = physical_plan(refined_df)
    filtered_plan = physical_plan(refined_df.filter("price > 0 AND id > 0"))
    assert "Exchange" not in base_plan and "Python" not in base_plan
    assert "ReadSchema: struct<key:binary,value:binary>" in base_plan
    assert filtered_plan.count("from_json") == base_plan.count("from_json")


JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**33), 2**33),
    st.floats(-1e6, 1e6),
    st.text(max_size=4),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.sampled_from(["id", "price"]), st.integers()),
)
MEMBERS = st.lists(
    st.tuples(st.sampled_from(["id", "price", "Price", "other"]), JSON_VALUES)
    | st.tuples(st.just("symbol"), st.text(max_size=6)),
    max_size=6,
)


def reference_parse(payload: str) -> dict:
    try:
        members = json.loads(payload)
    except ValueError:
        return {}
    fields = {}
    if type(members.get("id")) is int and -(2**31) <= members["id"] < 2**31:
        fields["id"] = members["id"]
    if "symbol" in members:
        fields["symbol"] = members["symbol"].strip(" ")
    if type(members.get("price")) in (int, float):
        price = Decimal(repr(members["price"]))
        fields["price"] = float(
            price.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=50))
        )
    return fields


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(MEMBERS, st.sampled_from([0, 0, 0, 1, 3, 8])),
        min_size=60,
        max_size=60,
    )
)
def test_parsing_matches_reference_json_parser(spark, objects):
    payloads = []
    for members, chars_to_drop in objects:
        payload = (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{json.dumps(value)}" for name, value in members
            )
            + "}"
        )
        payloads.append(payload[: max(len(payload) - chars_to_drop, 0)])
    assert parse_non_null_fields(spark, payloads) == [
        reference_parse(payload) for payload in payloads
    ]
