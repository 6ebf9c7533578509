"""Synthetic tables with ties, nulls, non-finite numbers, boundary timestamps and malformed payloads."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import at, make_message, make_trade, nullify_non_finite
from tradeflow.feeds import MESSAGE_SCHEMA, TRADE_SCHEMA, TRADES

EDGE_CASE_VALUES = {
    "id": [None, -1, 2**31 - 1],
    "symbol": [None, "", "aaa", "AAA\t", "AAA\0", "Ａ", "𝄞"],
    "price": [None, 0.0, -2.675, math.nan, math.inf, -math.inf, 1e-6, 1e9],
    "broker": [
        None,
        "",
        "\xa0",
        "FIRM\n",
        "Fïrm",
        "Fïrm",
        "Fir",
        "Fi",
        "F  i",
        "Other" * 300,
    ],
    "quantity": [None, 0.0, -5.0, 0.5, math.nan, math.inf],
    "currency": [None, "", "vel"],
    "exchange": [None, "", "x", "Ｘ", "𝄞"],
    "timestamp": [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        at(days=5000),
    ],
}
# Offsets from midnight, in seconds, that fall on, just before and just after time window boundaries.
BOUNDARY_SECONDS = [
    -0.000001,
    0,
    1,
    1.000001,
    30,
    60,
    119.999999,
    300,
    301,
    900,
    3600,
    10_800,
    18_000.000001,
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(11)
    trades = _generate_trades(rng)
    outbound = [row | {"quantity": rng.choice([None, 3, 100])} for row in trades[::5]]
    trade_schema = to_arrow_schema(TRADE_SCHEMA)
    rates = [None, 0.0, -1.0, math.nan, math.inf, 0.9, 1.1, 1.2]
    error_labels = [None, True, False]
    listings = {
        "symbol": ["AAA", "BBB"],
        "issuer": [None, "Maker"],
        "sector": ["Mining", None],
    }
    tables = {
        "gold_trades": pa.Table.from_pylist(trades, trade_schema),
        "silver_trades": pa.Table.from_pylist(
            [row | {"key": row["symbol"]} for row in rng.choices(trades[:400], k=400)],
            to_arrow_schema(TRADES.silver_schema),
        ),
        "outbound_trades": pa.Table.from_pylist(
            outbound, trade_schema.set(4, pa.field("quantity", "int32"))
        ),
        "raw_messages": pa.Table.from_pylist(
            _generate_messages(rng, trades[:500]), to_arrow_schema(MESSAGE_SCHEMA)
        ),
        "trade_reviews": pa.Table.from_pylist(
            [
                {"review_id": n, **row, "is_error": rng.choice(error_labels)}
                for n, row in enumerate(trades)
            ],
            trade_schema.insert(0, pa.field("review_id", "int64")).append(
                pa.field("is_error", "bool")
            ),
        ),
        "loaded_trades": pa.Table.from_pylist(
            [
                row | {"load_id": 2**40 + load_index, "loaded_at": at(load_index)}
                for load_index in range(150)
                for row in trades[10 * rng.randrange(40) :][
                    : rng.choice([1, 3, 10, 30])
                ]
            ],
            pa.schema(
                [
                    ("load_id", pa.int64()),
                    ("loaded_at", pa.timestamp("us", "UTC")),
                    *trade_schema,
                ]
            ),
        ),
        "listings": pa.table(listings),
        "fx_rates": pa.Table.from_pylist(
            [
                {
                    "currency": rng.choice(["VEL", "ORU"]),
                    "quoted_at": _random_boundary_time(rng, day),
                    "rate": rate,
                }
                for day in (1, 1, 1, 2, 2, 9)
                for rate in rates
            ]
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


def _random_boundary_time(rng: random.Random, day: int) -> datetime:
    return at(rng.choice(BOUNDARY_SECONDS), days=day)


def _generate_trades(rng: random.Random) -> list[dict]:
    """Generate 30 days of trades for three correlated symbols, one independent and one with a constant price."""
    trades = []
    for day in range(30):
        base = rng.uniform(80, 120)
        prices = {
            "AAA": base,
            "BBB": 2 * base,
            "CCC": base / 2,
            "DDD": rng.uniform(80, 120),
            "EEE": 50.0,
        }
        for _ in range(70):
            symbol = rng.choice(["AAA", *prices])
            row = make_trade(
                id=rng.randrange(40),
                symbol=symbol,
                price=(
                    prices[symbol]
                    if symbol == "EEE"
                    else round(prices[symbol] + rng.randrange(4) / 8, 3)
                ),
                broker=rng.choice(["Firm", "Rival", " Padded "]),
                quantity=rng.choice([10.0, 20.0]),
                currency=rng.choice(["VEL", "VEL", "VEL", "ORU"]),
                exchange=rng.choice("XYZ"),
                timestamp=_random_boundary_time(rng, day),
            )
            row |= {
                name: rng.choice(values)
                for name, values in EDGE_CASE_VALUES.items()
                if rng.random() < 0.05
            }
            trades += [row] * rng.choice([1, 1, 1, 2])
    return trades


def _generate_messages(rng: random.Random, trades: list[dict]) -> list[dict]:
    messages, offset = [], 0
    for row in trades:
        sanitized = nullify_non_finite(row)
        serialize_time = rng.choice(
            [datetime.timestamp] * 5 + [datetime.isoformat, _epoch_millis]
        )
        value = json.dumps(
            sanitized, default=serialize_time, ensure_ascii=rng.random() < 0.5
        ).encode()
        if rng.random() < 0.2:
            value = rng.choice(_malformed_payloads(value))
        key = rng.choice(
            [row["symbol"] and row["symbol"].encode() or None] * 9
            + [b" AAA", b"", b"\xff"]
        )
        offset += rng.choice([1] * 8 + [2, 65_536, 2**33])
        topic, partition = rng.choice(
            [("trades", 0)] * 6 + [("trades", 8), (" other", 0)]
        )
        timestamp = _random_boundary_time(rng, rng.choice([16, 17, 21])) + timedelta(
            hours=rng.randrange(2)
        )
        message = make_message(
            offset,
            value,
            key=key,
            topic=topic,
            partition=partition,
            timestamp=timestamp,
        )
        messages += [message] * rng.choice([1] * 9 + [3])
    messages.append(make_message(0, None, key=None, partition=5))
    rng.shuffle(messages)
    return messages


def _epoch_millis(time: datetime) -> int:
    return int(time.timestamp() * 1000)


def _malformed_payloads(payload: bytes) -> list[bytes | None]:
    return [
        None,
        b"",
        b" ",
        payload[:-9],
        payload + b"!",
        b"[" + payload + b"]",
        payload.replace(b"i", b"\xe2\x82", 4),
        payload.replace(b'"price"', b'" PRICE "'),
        payload[:-1] + b', "id": "12", "symbol": 5}',
        payload[:-1]
        + b', "desk": " d ", "odd_lot": 1, "fee": {"id": 1}, "tags": [null, " t "]}',
    ]
