"""Access to the named Parquet tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeflow.feeds import MESSAGE_SCHEMA, TRADE_SCHEMA, TRADES

# Explicit schemas for the medallion layer tables. Other tables use their stored Parquet schema.
LAYER_SCHEMAS: dict[str, StructType] = {
    "raw_messages": MESSAGE_SCHEMA,
    "silver_trades": TRADES.silver_schema,
    "gold_trades": TRADE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its layer schema if it has one."""
    if (schema := LAYER_SCHEMAS.get(name)) is None:
        return spark.read.parquet(table_path(data_dir, name))
    # The select drops the extra column that partition discovery adds to date-partitioned tables.
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )
