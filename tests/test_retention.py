import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import (
    append_file,
    at,
    delete_last_commit,
    make_message,
    create_messages_df,
    make_payload,
    rows,
)
from tradeflow import cli
from tradeflow.maintenance.retention import ExpiringArchive
from tradeflow.session import settings
from tradeflow.sources.files import ScratchFolder
from tradeflow.sources.topics import EARLIEST, FolderTopic
from tradeflow.streaming.jobs import AS_DATA_ARRIVES, UNTIL_CAUGHT_UP, await_jobs

RETENTION_CUTOFF = at(days=2).date()


class Lake:
    """Test harness for a folder topic -> bronze archive -> silver pipeline. Offsets are reused as trade IDs."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.archive = ExpiringArchive(f"{root}/my bronze")
        self.bronze_checkpoint = f"{root}/jobs/bronze"
        self.silver_checkpoint = f"{root}/jobs/silver"

    def receive(self, days_by_offset):
        messages = [
            make_message(n, make_payload(id=n), timestamp=at(days=day))
            for n, day in days_by_offset.items()
        ]
        append_file(create_messages_df(self.spark, messages), self.root / "topic")
        self.run_bronze()
        return messages

    def run_bronze(self):
        topic = FolderTopic(f"{self.root}/topic")
        options = {"starting": EARLIEST, "trigger": UNTIL_CAUGHT_UP}
        await_jobs(
            self.archive.start_bronze(
                self.spark, topic, self.bronze_checkpoint, **options
            )
        )

    def start_silver(self, trigger=UNTIL_CAUGHT_UP):
        silver_path = f"{self.root}/silver"
        checkpoint = self.silver_checkpoint
        return self.archive.start_silver(
            self.spark, silver_path, checkpoint, trigger=trigger, files_per_batch=1
        )

    def expire(self):
        return self.archive.expire(self.spark, RETENTION_CUTOFF, self.silver_checkpoint)

    def archived(self):
        return rows(self.archive.read(self.spark).drop("record_date"))

    def silver_ids(self):
        return sorted(
            row.id
            for row in self.spark.read.parquet(f"{self.root}/silver")
            .select("id")
            .collect()
        )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


def test_expires_only_old_messages_committed_by_silver(spark, lake):
    assert lake.expire() == 0
    _, _, recent = lake.receive({1: 0, 2: 1.99, 3: 2})
    assert lake.expire() == 0
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        await_jobs(lake.start_silver())
    (unprocessed,) = lake.receive({4: 0})
    assert [lake.expire(), lake.expire()] == [2, 0]
    assert lake.archived() == rows([recent, unprocessed])

    await_jobs(lake.start_silver())
    delete_last_commit(lake.silver_checkpoint)
    assert lake.expire() == 0
    await_jobs(lake.start_silver())
    assert lake.expire() == 1
    assert lake.archived() == rows([recent]) and lake.silver_ids() == [1, 2, 3, 4]
    assert len(list(lake.root.glob("my bronze/*/*/*.parquet"))) == 1


def test_batch_replay_does_not_restore_expired_messages(lake):
    silver_query = lake.start_silver(AS_DATA_ARRIVES)
    try:
        lake.receive({1: 0})
        silver_query.processAllAvailable()
    finally:
        silver_query.stop()
    delete_last_commit(lake.bronze_checkpoint)
    assert lake.expire() == 1
    lake.run_bronze()
    await_jobs(lake.start_silver())
    assert lake.archived() == [] and lake.silver_ids() == [1]


def test_interrupted_expiry_completes_on_retry(lake, monkeypatch):
    lake.receive({1: 0, 2: 1})
    await_jobs(lake.start_silver())
    remove_entry = ScratchFolder.remove_entry

    def remove_and_fail(folder, name):
        remove_entry(folder, name)
        raise OSError("connection lost")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(ScratchFolder, "remove_entry", remove_and_fail)
        lake.expire()
    assert len(lake.archived()) == 1
    assert lake.expire() == 1 and lake.archived() == []


def test_files_from_previous_run_are_listed_but_not_deleted(spark, lake):
    messages = lake.receive({1: 0})
    await_jobs(lake.start_silver())
    restarted_lake = Lake(spark, lake.root)
    assert restarted_lake.expire() == 0 and restarted_lake.archived() == rows(messages)
    ((file,),) = restarted_lake.archive.due_files(
        spark, RETENTION_CUTOFF, lake.silver_checkpoint
    ).collect()
    assert (lake.root / "my bronze" / file).is_file()


def test_running_jobs_expire_files_automatically(spark, lake):
    lake.receive({1: 0})
    await_jobs(lake.start_silver())
    (file,) = lake.root.glob("my bronze/*/*/*.parquet")
    run_args = (
        FolderTopic(f"{lake.root}/topic"),
        f"{lake.root}/silver",
        f"{lake.root}/jobs",
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lake.archive.run, spark, *run_args, keep_days=7)
        deadline = time.monotonic() + 60
        while file.exists() and not future.done() and time.monotonic() < deadline:
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert not file.exists()


def test_retain_command_keeps_messages_within_retention_period(spark, tmp_path):
    messages = [
        make_message(age, timestamp=datetime.now(UTC) - timedelta(days=age))
        for age in (1, 9)
    ]
    append_file(create_messages_df(spark, messages), tmp_path / "topic")
    path_args = [
        f"--{name}={tmp_path}/{name}"
        for name in ("topic", "bronze", "silver", "checkpoint")
    ]
    options = ["--keep-days=7", "--starting=earliest", "--trigger=catch-up"]
    args = cli.parse_arguments(["retain", *path_args, *options])
    args.run(spark, args)
    assert rows(spark.read.parquet(f"{tmp_path}/bronze").select("offset")) == [(1,)]
    assert spark.read.parquet(f"{tmp_path}/silver").count() == 2


def test_rejects_file_sink_directory(lake):
    (lake.root / "my bronze/_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="cannot expire"):
        lake.run_bronze()
