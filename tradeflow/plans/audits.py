"""Plans that audit the topic, the payloads and the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from tradeflow.audits import coverage, loads, payloads, resends, tables, topic
from tradeflow.sources.tables import read_table
from tradeflow.sources.workspace import new_scratch_path, materialize


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the raw messages."""
    return topic.find_offset_gaps(read_table(spark, data_dir, "raw_messages"))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of the raw messages across topic partitions."""
    return topic.measure_partition_skew(read_table(spark, data_dir, "raw_messages"))


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol's messages are keyed by that symbol and routed to one partition."""
    return topic.audit_key_routing(read_table(spark, data_dir, "raw_messages"))


def key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much each key's trades arrive out of order."""
    return topic.audit_key_order(read_table(spark, data_dir, "raw_messages"))


def ingest_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between trade time and arrival in the topic, per hour."""
    return topic.measure_ingest_delay(read_table(spark, data_dir, "raw_messages"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types found in the payloads."""
    return payloads.profile_payload_fields(read_table(spark, data_dir, "raw_messages"))


def event_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trade timestamps that strict parsing drops or misparses per day."""
    return payloads.audit_event_time_loss(read_table(spark, data_dir, "raw_messages"))


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily payload sketches and estimate the distinct payload count per day and overall."""
    sketches_df = resends.build_daily_sketches(
        read_table(spark, data_dir, "raw_messages")
    )
    return resends.distinct_payloads(
        materialize(sketches_df, new_scratch_path(spark, "sketches"))
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each silver column for nulls, distinct values, irregular text and min/max values."""
    return tables.profile_columns(read_table(spark, data_dir, "silver_trades"))


def silver_gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold against silver, reporting missing, duplicated and changed rows per day."""
    silver_df = read_table(spark, data_dir, "silver_trades")
    return tables.reconcile(silver_df, read_table(spark, data_dir, "gold_trades"))


def trade_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade IDs shared by multiple gold rows."""
    return tables.find_id_collisions(read_table(spark, data_dir, "gold_trades"))


def gold_doubled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges in the gold trades where a batch appears to have been loaded twice."""
    return tables.find_duplicated_time_ranges(
        read_table(spark, data_dir, "gold_trades")
    )


def superseded_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the warehouse table's load metadata to find loads that a later load repeated in full."""
    return loads.find_superseded_loads(read_table(spark, data_dir, "loaded_trades"))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each trade date as of that day and the following days."""
    return topic.summarise_late_arrivals(read_table(spark, data_dir, "raw_messages"))


def resend_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between the first occurrence of a raw message and its resends."""
    return resends.measure_resend_delays(read_table(spark, data_dir, "raw_messages"))


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold trade symbols that have no listing, each with its most likely listed match."""
    trades_df = read_table(spark, data_dir, "gold_trades")
    return coverage.find_unlisted_symbols(
        trades_df, read_table(spark, data_dir, "listings")
    )


def fx_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gold trades with a missing or stale exchange rate, per currency and day."""
    trades_df = read_table(spark, data_dir, "gold_trades")
    return coverage.audit_rate_coverage(
        trades_df, read_table(spark, data_dir, "fx_rates")
    )
