"""A star schema for reporting tools: a trade fact table and dimensions with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tradeflow.feeds import TRADE_SCHEMA
from tradeflow.sources.files import Location
from tradeflow.sources.warehouse import FileTable
from tradeflow.sources.workspace import (
    BROADCAST_LIMIT_BYTES,
    UNCOMPRESSED_WRITE_OPTIONS,
    cached,
)
from tradeflow.streaming.jobs import AS_DATA_ARRIVES, start_foreach_batch

# Maps each dimension's natural key column to its attribute columns.
DIMENSIONS = {"symbol": ["issuer", "sector"], "broker": [], "exchange": []}

_SURROGATE_KEY_FIELDS = {
    name: StructField(f"{name}_key", LongType()) for name in DIMENSIONS
}
_ROW_INDEX_MASK = (1 << 33) - 1


class StarSchema:
    """Four plain Parquet tables under one directory: `facts`, `symbols`, `brokers` and `exchanges`.

    Natural keys must match exactly, and null is a valid key. Concurrent writers are not supported.
    """

    def __init__(self, path: str):
        measures = [field for field in TRADE_SCHEMA if field.name not in DIMENSIONS]
        self.facts = FileTable(
            f"{path}/facts", StructType([*_SURROGATE_KEY_FIELDS.values(), *measures])
        )
        self.dimensions = {}
        for name, attributes in DIMENSIONS.items():
            schema = StructType(
                [
                    _SURROGATE_KEY_FIELDS[name],
                    *(StructField(col, StringType()) for col in (name, *attributes)),
                ]
            )
            self.dimensions[name] = FileTable(
                f"{path}/{name}s", schema, options=UNCOMPRESSED_WRITE_OPTIONS
            )

    def load(self, trades: DataFrame, listings: DataFrame, load_id: str) -> None:
        """Append a batch's new dimension members, then its facts. Idempotent per `load_id`."""
        spark = trades.sparkSession
        with cached(trades) as facts:
            for name, dimension in self.dimensions.items():
                dimension.append(self._new_members(trades, name, listings), load_id)
                members = self._lookup(spark, name).select(
                    _SURROGATE_KEY_FIELDS[name].name, F.col(name).alias("_text")
                )
                facts = facts.join(
                    members, F.col(name).eqNullSafe(F.col("_text"))
                ).drop("_text")
            self.facts.append(facts, load_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all facts joined to their dimensions, including the surrogate keys."""
        facts = self.facts.read(spark)
        for name, key in _SURROGATE_KEY_FIELDS.items():
            facts = facts.join(self._lookup(spark, name), key.name)
        return facts.select(
            *(key.name for key in _SURROGATE_KEY_FIELDS.values()),
            *TRADE_SCHEMA.names,
            *DIMENSIONS["symbol"],
        )

    def _new_members(
        self, trades: DataFrame, name: str, listings: DataFrame
    ) -> DataFrame:
        """Return new members with surrogate keys above the current maximum, interleaved across partitions."""
        spark = trades.sparkSession
        key = _SURROGATE_KEY_FIELDS[name].name
        existing_members = self._lookup(spark, name)
        num_partitions = spark.sparkContext.defaultParallelism
        new_members = trades.select(name).subtract(existing_members.select(name))
        if attributes := DIMENSIONS[name]:
            new_members = new_members.join(
                listings.select(name, *attributes).dropDuplicates([name]), name, "left"
            )
        key_offset = (
            monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) * num_partitions
            + spark_partition_id()
        )
        max_key = existing_members.agg(F.max(key)).first()[0] or 0
        return new_members.coalesce(num_partitions).withColumn(
            key, max_key + 1 + key_offset
        )

    def _lookup(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a dimension table, adding a broadcast hint if it is within the size limit."""
        dimension = self.dimensions[name]
        location = Location(spark, dimension.path)
        members = dimension.read(spark)
        return (
            broadcast(members)
            if location.exists() and location.size() <= BROADCAST_LIMIT_BYTES
            else members
        )


def start_star_schema(
    trades: DataFrame,
    model: StarSchema,
    checkpoint: str,
    *,
    listings: DataFrame,
    trigger: str = AS_DATA_ARRIVES,
) -> StreamingQuery:
    """Load a stream of trades into the model. New symbols get their issuer and sector from `listings`."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        model.load(batch, listings, load_id)

    return start_foreach_batch(trades, process_batch, checkpoint, trigger)
