"""Command-line interface with one subcommand per job, so each can be deployed and restarted independently."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeflow.feeds import MESSAGE_SCHEMA, TRADE_SCHEMA, TRADES, Feed
from tradeflow.maintenance import archive, rebuild
from tradeflow.maintenance.retention import ExpiringArchive
from tradeflow.operators.messages import TIME_FORMAT_EPOCH, TIME_FORMAT_TEXT
from tradeflow.plans.catalog import PLANS
from tradeflow.session import create_job_session
from tradeflow.sources.folders import read_folder_stream
from tradeflow.sources.live_table import LiveTable
from tradeflow.sources.topics import (
    DEFAULT_PARTITIONS,
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from tradeflow.sources.warehouse import (
    ByDay,
    FileTable,
    Warehouse,
    create_warehouse_table,
)
from tradeflow.streaming import (
    activity,
    deduplication,
    layers,
    live_views,
    price_jumps,
    publishing,
    sectors,
)
from tradeflow.streaming.jobs import (
    AS_DATA_ARRIVES,
    EVERY_30_SECONDS,
    UNTIL_CAUGHT_UP,
    await_jobs,
)
from tradeflow.streaming.medallion import Medallion
from tradeflow.streaming.progress import ProgressLog, build_progress_report
from tradeflow.streaming.quarantine import start_validated_silver
from tradeflow.streaming.star_schema import StarSchema, start_star_schema

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_KAFKA_SCHEME = "kafka://"
_LIVE_VIEWS = {
    "minute-bars": live_views.start_minute_bars,
    "latest-trades": live_views.start_latest_trades,
    "broker-sessions": activity.start_broker_sessions,
    "venue-silences": activity.start_venue_silences,
}


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


_KEY_VALUE_KWARGS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "--topic": {
        "required": True,
        "help": f"{_KAFKA_SCHEME}SERVERS/NAME, or a folder of messages",
    },
    "--topic-option": {**_KEY_VALUE_KWARGS, "help": "an option of the Kafka connector"},
    "--partitions": {
        "type": int,
        "default": DEFAULT_PARTITIONS,
        "help": "the topic's partitions",
    },
    "--starting": {
        "choices": [LATEST, EARLIEST],
        "default": LATEST,
        "help": "where a first start begins",
    },
    "--bronze": {"required": True, "help": "the folder of the raw archive"},
    "--silver": {"required": True, "help": "the folder of the cleaned rows"},
    "--table": {
        "required": True,
        "help": "the table's folder, or its name in the warehouse",
    },
    "--format": {
        "default": "parquet",
        "help": "parquet, orc, bigquery, jdbc or another connector",
    },
    "--table-option": {**_KEY_VALUE_KWARGS, "help": "an option of the table's format"},
    "--by-day": {
        "action": "store_true",
        "help": "store a file table in one folder per day",
    },
    "--date-column": {
        "default": "trade_date",
        "help": "the name of the date in a table stored by day",
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder in which the job keeps its progress",
    },
    "--trigger": {
        "help": f"an interval such as '30 seconds', or {UNTIL_CAUGHT_UP} to end when done"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most input files in one micro-batch",
    },
    "--schema": {
        "help": "the payload's fields, such as 'id int, sent timestamp'; trades by default"
    },
    "--key-column": {
        "default": TRADES.key_column,
        "help": "the field that keys a message",
    },
    "--time-column": {
        "default": TRADES.time_column,
        "help": "the field that holds a record's time",
    },
    "--round": {
        **_KEY_VALUE_KWARGS,
        "help": "a field and its decimal places; price=2 for trades",
    },
    "--strict-time": {
        "action": "store_true",
        "help": "read fractional epoch times as null",
    },
    "--time-form": {
        "choices": [TIME_FORMAT_EPOCH, TIME_FORMAT_TEXT],
        "default": TIME_FORMAT_EPOCH,
        "help": "how messages state times",
    },
    "--progress": {"help": "a folder in which to record every micro-batch"},
    "--input": {"required": True, "help": "a Parquet table"},
    "--output": {"required": True, "help": "the folder to write"},
    "--listings": {"required": True, "help": "a Parquet table of each symbol's sector"},
    "--file-bytes": {
        "type": int,
        "default": archive.DEFAULT_FILE_BYTES,
        "help": "the file size to aim at",
    },
    "--day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "a date to redo; all by default",
    },
    "--keep-days": {
        "type": int,
        "required": True,
        "help": "the days before today that stay in bronze",
    },
    "--log": {"required": True, "help": "the folder that was given as --progress"},
    "--data": {"required": True, "help": "a folder with one NAME.parquet per table"},
    "--save": {
        "help": "a new folder for the whole result; without it the first rows are shown"
    },
    "view": {"choices": list(_LIVE_VIEWS)},
    "name": {"choices": list(PLANS), "metavar": "NAME", "help": "one of: %(choices)s"},
}
_TOPIC_OPTIONS = ("--topic", "--topic-option", "--partitions")
_WAREHOUSE_OPTIONS = (
    "--table",
    "--format",
    "--table-option",
    "--by-day",
    "--date-column",
)
_STREAM_OPTIONS = ("--checkpoint", "--trigger", "--files-per-batch")
_FEED_OPTIONS = (
    "--schema",
    "--key-column",
    "--time-column",
    "--round",
    "--strict-time",
)

_COMMANDS: dict[Command, tuple[str, ...]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named on the command line."""
    args = parse_arguments(argv)
    with create_job_session(f"tradeflow {args.command}") as spark:
        args.run(spark, args)


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments, storing the subcommand's handler in `run`."""
    parser = argparse.ArgumentParser(prog="tradeflow")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler, files_per_batch=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def _command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@_command(*_TOPIC_OPTIONS, "--starting", "--bronze", *_STREAM_OPTIONS)
def bronze(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw messages from a topic into bronze."""
    job = layers.start_bronze(
        spark,
        _build_topic(args),
        args.bronze,
        args.checkpoint,
        starting=args.starting,
        trigger=_get_trigger(args),
    )
    await_jobs(job)


@_command("--bronze", "--silver", *_STREAM_OPTIONS, *_FEED_OPTIONS)
def silver(spark: SparkSession, args: Arguments) -> None:
    """Stream bronze messages into silver as typed, cleaned rows."""
    options = {
        "feed": _build_feed(args),
        "trigger": _get_trigger(args),
        "files_per_batch": args.files_per_batch,
    }
    await_jobs(
        layers.start_silver(spark, args.bronze, args.silver, args.checkpoint, **options)
    )


@_command("--silver", *_WAREHOUSE_OPTIONS, *_STREAM_OPTIONS, *_FEED_OPTIONS)
def gold(spark: SparkSession, args: Arguments) -> None:
    """Stream silver rows into the warehouse."""
    trigger = args.trigger or AS_DATA_ARRIVES
    options = {
        "feed": _build_feed(args),
        "trigger": trigger,
        "files_per_batch": args.files_per_batch,
    }
    await_jobs(
        layers.start_gold(
            spark, args.silver, _build_warehouse(args), args.checkpoint, **options
        )
    )


@_command(
    *_TOPIC_OPTIONS,
    "--starting",
    "--bronze",
    "--silver",
    *_WAREHOUSE_OPTIONS,
    *_STREAM_OPTIONS,
    *_FEED_OPTIONS,
    "--progress",
)
def medallion(spark: SparkSession, args: Arguments) -> None:
    """Run bronze, silver and gold together."""
    pipeline = Medallion(
        _build_topic(args),
        args.bronze,
        args.silver,
        _build_warehouse(args),
        args.checkpoint,
        feed=_build_feed(args),
        starting=args.starting,
        files_per_batch=args.files_per_batch,
        progress=ProgressLog(args.progress) if args.progress else None,
    )
    if args.trigger == UNTIL_CAUGHT_UP:
        pipeline.catch_up(spark)
    else:
        pipeline.run(spark, _get_trigger(args))


@_command(
    *_TOPIC_OPTIONS,
    "--starting",
    "--bronze",
    "--silver",
    "--keep-days",
    *_STREAM_OPTIONS,
    *_FEED_OPTIONS,
)
def retain(spark: SparkSession, args: Arguments) -> None:
    """Run bronze and silver, and expire this run's old messages once silver has committed them."""
    options = {
        "feed": _build_feed(args),
        "trigger": _get_trigger(args),
        "files_per_batch": args.files_per_batch,
    }
    ExpiringArchive(args.bronze).run(
        spark,
        _build_topic(args),
        args.silver,
        args.checkpoint,
        args.keep_days,
        starting=args.starting,
        **options,
    )


@_command("--input", *_TOPIC_OPTIONS, "--time-form", *_FEED_OPTIONS)
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a table as keyed JSON messages."""
    publishing.publish(
        spark.read.parquet(args.input),
        _build_topic(args),
        _build_feed(args),
        args.time_form,
    )


@_command("--silver", *_TOPIC_OPTIONS, "--time-form", *_STREAM_OPTIONS, *_FEED_OPTIONS)
def forward(spark: SparkSession, args: Arguments) -> None:
    """Stream silver rows to a downstream topic."""
    feed = _build_feed(args)
    records = read_folder_stream(
        spark, args.silver, feed.gold_schema, args.files_per_batch
    )
    options = {"feed": feed, "time_form": args.time_form, "trigger": _get_trigger(args)}
    await_jobs(
        publishing.start_publisher(
            records, _build_topic(args), args.checkpoint, **options
        )
    )


@_command("--bronze", "--silver", "--output", *_STREAM_OPTIONS, *_FEED_OPTIONS)
def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Stream valid bronze records into silver and quarantine the rest in the output folder."""
    paths = (args.silver, args.output, args.checkpoint)
    messages = _read_bronze_stream(spark, args)
    await_jobs(
        start_validated_silver(
            messages, *paths, feed=_build_feed(args), trigger=_get_trigger(args)
        )
    )


@_command("--bronze", "--table", *_STREAM_OPTIONS, *_FEED_OPTIONS)
def merge(spark: SparkSession, args: Arguments) -> None:
    """Stream from bronze and merge each message into a table exactly once."""
    messages = _read_bronze_stream(spark, args)
    options = {"feed": _build_feed(args), "trigger": _get_trigger(args)}
    await_jobs(
        deduplication.start_merge(messages, args.table, args.checkpoint, **options)
    )


@_command("--bronze", "--output", *_STREAM_OPTIONS)
def drop_resends(spark: SparkSession, args: Arguments) -> None:
    """Stream from bronze and deduplicate messages by topic, key and value."""
    messages = _read_bronze_stream(spark, args)
    await_jobs(
        deduplication.start_drop_resends(
            messages, args.output, args.checkpoint, trigger=_get_trigger(args)
        )
    )


@_command("--bronze", "--output", *_STREAM_OPTIONS)
def jump_alerts(spark: SparkSession, args: Arguments) -> None:
    """Stream from bronze and append an alert for every price jump."""
    messages = _read_bronze_stream(spark, args)
    await_jobs(
        price_jumps.start_price_jumps(
            messages, args.output, args.checkpoint, trigger=_get_trigger(args)
        )
    )


@_command("--bronze", "--table", *_STREAM_OPTIONS, *_FEED_OPTIONS)
def feed_health(spark: SparkSession, args: Arguments) -> None:
    """Stream from bronze and maintain counts of invalid and late messages."""
    messages = _read_bronze_stream(spark, args)
    options = {"feed": _build_feed(args), "trigger": _get_trigger(args)}
    await_jobs(
        live_views.start_feed_health(
            messages, LiveTable(args.table), args.checkpoint, **options
        )
    )


@_command("view", "--silver", "--table", *_STREAM_OPTIONS)
def live(spark: SparkSession, args: Arguments) -> None:
    """Stream from silver and maintain a live view of the trades."""
    trades = read_folder_stream(spark, args.silver, TRADE_SCHEMA, args.files_per_batch)
    await_jobs(
        _LIVE_VIEWS[args.view](
            trades, LiveTable(args.table), args.checkpoint, trigger=_get_trigger(args)
        )
    )


@_command("--silver", "--listings", "--table", *_STREAM_OPTIONS)
def sector_volume(spark: SparkSession, args: Arguments) -> None:
    """Stream from silver and maintain trading volume per sector over a one-hour sliding window."""
    trades = read_folder_stream(spark, args.silver, TRADE_SCHEMA, args.files_per_batch)
    options = {
        "listings": spark.read.parquet(args.listings),
        "trigger": _get_trigger(args),
    }
    await_jobs(
        sectors.start_sector_volume(
            trades, LiveTable(args.table), args.checkpoint, **options
        )
    )


@_command("--silver", "--listings", "--output", *_STREAM_OPTIONS)
def star_schema(spark: SparkSession, args: Arguments) -> None:
    """Stream silver rows into a fact table with symbol, broker and exchange dimensions."""
    trades = read_folder_stream(spark, args.silver, TRADE_SCHEMA, args.files_per_batch)
    options = {
        "listings": spark.read.parquet(args.listings),
        "trigger": _get_trigger(args),
    }
    await_jobs(
        start_star_schema(trades, StarSchema(args.output), args.checkpoint, **options)
    )


@_command("--bronze", "--output", "--file-bytes", "--day")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Write a compacted copy of the bronze archive, partitioned by date."""
    archive.compact_archive(spark, args.bronze, args.output, args.file_bytes, args.day)


@_command("--bronze", *_TOPIC_OPTIONS)
def refill(spark: SparkSession, args: Arguments) -> None:
    """Replay deduplicated bronze messages to an empty topic in their original order."""
    archive.replay_to_topic(
        spark.read.schema(MESSAGE_SCHEMA).parquet(args.bronze), _build_topic(args)
    )


@_command("--bronze", "--silver", "--date-column", "--day", *_FEED_OPTIONS)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a date-partitioned silver table from the full bronze archive."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(args.bronze)
    rebuild.backfill_silver(
        messages, args.silver, _build_feed(args), args.date_column, args.day
    )


@_command("--silver", "--table", "--date-column", "--day", *_FEED_OPTIONS)
def repair(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a warehouse table's daily partitions for the dates present in silver."""
    feed = _build_feed(args)
    table = FileTable(
        args.table, feed.gold_schema, ByDay(args.date_column, feed.time_column)
    )
    rebuild.repair_gold(
        spark.read.schema(feed.gold_schema).parquet(args.silver), table, feed, args.day
    )


@_command("name", "--data", "--save")
def plan(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined audit, report, model or simulation on a data folder."""
    _save_or_show(PLANS[args.name](spark, args.data), args)


@_command("--log", "--save")
def progress(spark: SparkSession, args: Arguments) -> None:
    """Report logged micro-batch progress for bronze, silver and gold, newest first."""
    report = build_progress_report(ProgressLog(args.log).read(spark))
    _save_or_show(report.orderBy("started_at", ascending=False), args)


def _save_or_show(result: DataFrame, args: Arguments) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _get_trigger(args: Arguments) -> str:
    return args.trigger or EVERY_30_SECONDS


def _read_bronze_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_folder_stream(spark, args.bronze, MESSAGE_SCHEMA, args.files_per_batch)


def _build_topic(args: Arguments) -> Topic:
    base_uri, _, topic_name = args.topic.rstrip("/").rpartition("/")
    if not args.topic.startswith(_KAFKA_SCHEME):
        return FolderTopic(
            args.topic, topic_name, args.partitions, args.files_per_batch
        )
    if not base_uri.startswith(_KAFKA_SCHEME):
        raise ValueError(f"expected {_KAFKA_SCHEME}SERVERS/NAME, not {args.topic!r}")
    return KafkaTopic(
        base_uri.removeprefix(_KAFKA_SCHEME),
        topic_name,
        args.partitions,
        dict(args.topic_option),
    )


def _build_warehouse(args: Arguments) -> Warehouse:
    partitioning = ByDay(args.date_column, args.time_column) if args.by_day else None
    return create_warehouse_table(
        args.format,
        args.table,
        _build_feed(args).gold_schema,
        dict(args.table_option),
        partitioning,
    )


def _build_feed(args: Arguments) -> Feed:
    rounding = {name: int(scale) for name, scale in args.round}
    return Feed(
        schema=StructType.fromDDL(args.schema) if args.schema else TRADE_SCHEMA,
        key_column=args.key_column,
        time_column=args.time_column,
        rounding=rounding if rounding or args.schema else TRADES.rounding,
        strict_time=args.strict_time,
    )
