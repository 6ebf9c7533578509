"""Helpers for building test data and comparing results. All symbols, firms and venues are fictional."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeflow.feeds import MESSAGE_SCHEMA, TRADE_SCHEMA

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def at(seconds=0.0, **timedelta_kwargs) -> datetime:
    """Return BASE_TIME (midnight UTC on a Monday) plus the given offset."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_trade(**overrides) -> dict:
    defaults = dict(id=1, symbol="AAA", price=100.0, broker="Firm", quantity=10.0)
    return (
        defaults | dict(currency="VEL", exchange="X", timestamp=BASE_TIME) | overrides
    )


def nullify_non_finite(row: dict) -> dict:
    return row | {
        name: None
        for name in ("price", "quantity")
        if not math.isfinite(row[name] or 0)
    }


def make_payload(**overrides) -> bytes:
    """Serialize a trade in the producers' JSON format, with the timestamp in fractional epoch seconds."""
    return json.dumps(make_trade(**overrides), default=datetime.timestamp).encode()


def make_message(offset: int, value: bytes | None = b"{}", **overrides) -> dict:
    defaults = dict(key=b"AAA", value=value, topic="trades", partition=0, offset=offset)
    return defaults | dict(timestamp=BASE_TIME, timestampType=0) | overrides


def table(spark, records, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_trades_df(spark, records) -> DataFrame:
    return table(spark, records, TRADE_SCHEMA)


def create_messages_df(spark, records) -> DataFrame:
    return table(spark, records, MESSAGE_SCHEMA)


def append_file(df: DataFrame, output_dir) -> None:
    """Append the DataFrame to a directory as a single Parquet file."""
    df.coalesce(1).write.mode("append").parquet(str(output_dir))


def committed_batches(checkpoint) -> list[Path]:
    return sorted(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )


def delete_last_commit(checkpoint) -> None:
    """Delete the latest commit file to simulate a crash between a batch's write and its commit."""
    last_commit = committed_batches(checkpoint)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamp columns to UTC."""
    result = result if isinstance(result, pa.Table) else result.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    utc_fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in result.schema
    ]
    return result.cast(pa.schema(utc_fields)).to_pylist()


def rows(result) -> list[tuple]:
    """Return rows as tuples in a deterministic order."""
    records = result if isinstance(result, list) else collect_dicts(result)
    return sorted(
        (tuple(row.values()) if isinstance(row, dict) else row for row in records),
        key=_sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, tolerating float error caused by summation order."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark) -> Iterator[Counter]:
    """Yield `rows_read` and `rows_shuffled` metrics for this thread's jobs in the block, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    metrics = Counter()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    # In a long session, Spark evicts skipped stages from the status store, even recent ones.
    for stage_id in {
        sid
        for job in jobs
        for sid in job.stageIds()
        if tracker.getStageInfo(sid).isDefined()
    }:
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        v.isoformat() if isinstance(v, datetime) else repr(v)
        for v in row
        if not isinstance(v, float)
    ]
    return (
        exact_values,
        [f"{value + 0.0:.8e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12) or repr(
            mine
        ) == repr(theirs)
    return mine == theirs
