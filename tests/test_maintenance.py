import pytest
from pyspark.sql.functions import col

from tests.support import (
    append_file,
    assert_same_rows,
    at,
    collect_dicts,
    make_message,
    create_messages_df,
    make_payload,
    rows,
    make_trade,
    create_trades_df,
)
from tradeflow.feeds import MESSAGE_SCHEMA, TRADE_SCHEMA
from tradeflow.maintenance import archive
from tradeflow.maintenance.rebuild import backfill_silver, repair_gold
from tradeflow.maintenance.recovery import recover_fields
from tradeflow.plans.maintenance import bronze_compact_files
from tradeflow.sources.warehouse import BY_TRADE_DATE, FileTable


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    def backfill(*trades):
        messages_df = create_messages_df(
            spark,
            [make_message(0, make_payload(id=n, timestamp=ts)) for n, ts in trades],
        )
        silver_df = backfill_silver(messages_df, str(tmp_path)).read(spark)
        return rows(silver_df.select("id", col("trade_date").cast("string")))

    backfill((1, at(0)), (2, at(-0.000001)), (3, None))
    assert backfill((4, at(0)), (5, None)) == [
        (2, "2025-03-02"),
        (4, "2025-03-03"),
        (5, None),
    ]


def test_repair_is_idempotent_and_preserves_older_partitions(spark, tmp_path):
    gold = FileTable(str(tmp_path), TRADE_SCHEMA, BY_TRADE_DATE)
    retained_trades = [
        make_trade(id=1, timestamp=at(days=-1)),
        make_trade(id=2, timestamp=None),
    ]
    gold.append(create_trades_df(spark, [*retained_trades, make_trade(id=3)]))
    older_files = gold.read_days(spark, ["2025-03-02"]).inputFiles()
    new_trades = [
        make_trade(id=4),
        make_trade(id=4),
        make_trade(id=5, timestamp=at(days=1)),
    ]
    for _ in range(2):
        repair_gold(
            create_trades_df(spark, [*new_trades, make_trade(id=6, timestamp=None)]),
            gold,
        )
        assert_same_rows(
            gold.read(spark).drop("trade_date"), retained_trades + new_trades
        )
    assert (
        older_files
        and gold.read_days(spark, ["2025-03-02"]).inputFiles() == older_files
    )


def test_repair_rejects_table_not_partitioned_by_date(spark, tmp_path):
    trades_df = create_trades_df(spark, [make_trade()])
    FileTable(str(tmp_path), TRADE_SCHEMA).append(trades_df)
    for partitioning in (None, BY_TRADE_DATE):
        with pytest.raises(ValueError, match="not stored by"):
            repair_gold(trades_df, FileTable(str(tmp_path), TRADE_SCHEMA, partitioning))


def test_compaction_scales_file_count_with_partition_size(spark, tmp_path):
    bronze = tmp_path / "bronze"
    target = tmp_path / "compacted"
    records = [
        make_message(n, make_payload(id=n), timestamp=at(days=int(n % 50 == 0)))
        for n in range(1000)
    ]
    records += [make_message(-1, None, key=None)] * 2
    for start in range(4):
        append_file(create_messages_df(spark, records[start::4]), bronze)
    target_file_bytes = sum(path.stat().st_size for path in bronze.glob("part-*")) // 3
    for _ in range(2):
        compacted = archive.compact_archive(
            spark, str(bronze), str(target), target_file_bytes
        )
        assert_same_rows(compacted.read(spark).select(*MESSAGE_SCHEMA.names), records)
    file_counts = {
        partition.name: len(list(partition.glob("part-*")))
        for partition in target.glob("record_date=*")
    }
    assert file_counts == {"record_date=2025-03-03": 3, "record_date=2025-03-04": 1}


def test_compaction_detects_data_loss(spark, tmp_path, monkeypatch):
    append_file(
        create_messages_df(spark, [make_message(0), make_message(1)]),
        tmp_path / "bronze",
    )
    monkeypatch.setattr(
        archive,
        "_one_task_per_file",
        lambda messages_df, *_: messages_df.filter("offset = 0"),
    )
    with pytest.raises(RuntimeError, match="2025-03-03"):
        archive.compact_archive(spark, f"{tmp_path}/bronze", f"{tmp_path}/compacted")


def test_compaction_rejects_target_with_incompatible_schema(spark, tmp_path):
    append_file(create_messages_df(spark, [make_message(0)]), tmp_path / "bronze")
    append_file(
        create_trades_df(spark, [make_trade()]),
        tmp_path / "other" / "record_date=2025-03-03",
    )
    with pytest.raises(ValueError, match="do not fit"):
        archive.compact_archive(spark, f"{tmp_path}/bronze", f"{tmp_path}/other")


@pytest.mark.parametrize("target", ["bronze/", "bronze/compacted", ""])
def test_compaction_rejects_target_overlapping_source(spark, tmp_path, target):
    with pytest.raises(ValueError, match="apart"):
        archive.compact_archive(
            spark, f"{tmp_path}/bronze", f"file:{tmp_path}/{target}"
        )


def test_compaction_preserves_all_messages(spark, any_dir):
    messages_by_group = {}
    for row in collect_dicts(spark.read.parquet(f"{any_dir}/raw_messages.parquet")):
        messages_by_group.setdefault(
            (row["timestamp"].date(), row["topic"], row["partition"]), []
        ).append(row)
    expected = []
    for group_key, messages in messages_by_group.items():
        offsets = [row["offset"] for row in messages]
        payload_bytes = sum(len(row["value"] or b"") for row in messages)
        expected.append(
            (*group_key, len(messages), min(offsets), max(offsets), payload_bytes, 1)
        )
    assert_same_rows(bronze_compact_files(spark, any_dir), expected)


def test_recovery_accepts_only_field_name_variants_numeric_strings_and_epoch_millis(
    spark,
):
    # Synthetic malformed payloads, mapped to the expected recovered fields (None if nothing is recovered).
    cases = {
        '{" Symbol ":"a","SYMBOL":" b\\"s ","id":1}': {
            "id": 1,
            "symbol": 'b"s',
            "recovered_fields": 1,
        },
        '{"id":"-007","price":"64.085"}': {
            "id": -7,
            "price": 64.09,
            "recovered_fields": 2,
        },
        '{"timestamp":1740960000123.5}': {
            "timestamp": at(0.1235),
            "recovered_fields": 1,
        },
        '{"timestamp":"1740960000123"}': {
            "timestamp": at(0.123),
            "recovered_fields": 1,
        },
        '{"TIMESTAMP":1740960000.000001,"PRICE":1e2}': {
            "price": 100.0,
            "timestamp": at(0.000001),
            "recovered_fields": 2,
        },
        '{"id":null,"ID":1}': None,
        '{"id":1,"ID":2}': None,
        '{"\\tid":1,"\\u0130D":2}': None,
        '{"id":"1.0","price":"1e2","quantity":" 1"}': None,
        '{"id":"2147483648","price":"1,5","quantity":true}': None,
        '{"timestamp":100000000000000}': None,
        '{"timestamp":-1740960000123}': None,
        '{"ID":1} and more': None,
    }
    messages = [
        make_message(offset, payload.encode()) for offset, payload in enumerate(cases)
    ]
    recovered = collect_dicts(
        recover_fields(create_messages_df(spark, messages * 2)).drop(
            "topic", "partition"
        )
    )
    actual = dict.fromkeys(cases)
    for row in recovered:
        payload = list(cases)[row.pop("offset")]
        assert actual[payload] is None
        actual[payload] = {
            name: value for name, value in row.items() if value is not None
        }
    assert actual == cases
