"""Kafka message schema, payload schemas and feed configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Output schema of Spark's Kafka source, which is also the bronze schema.
MESSAGE_SCHEMA = (
    StructType()
    .add("key", "binary")
    .add("value", "binary")
    .add("topic", "string")
    .add("partition", "integer")
    .add("offset", "long")
    .add("timestamp", "timestamp")
    .add("timestampType", "integer")
)
TOPIC_PARTITION = ("topic", "partition")
# Deduplication key: rows that match on these columns are deliveries of the same message.
MESSAGE_ID = (*TOPIC_PARTITION, "offset")

# Trade payload schema. `id` is randomly generated by the producer and is not a unique key.
TRADE_SCHEMA = (
    StructType()
    .add("id", "integer")
    .add("symbol", "string")
    .add("price", "double")
    .add("broker", "string")
    .add("quantity", "double")
    .add("currency", "string")
    .add("exchange", "string")
    .add("timestamp", "timestamp")
)
TRADE_COLUMNS = tuple(TRADE_SCHEMA.names)

# Optional trade fields added by some producers.
TRADE_EXTRAS = (
    StructType()
    .add("desk", "string")
    .add("odd_lot", "boolean")
    .add("fee", StructType().add("id", "integer").add("price", "double"))
    .add("tags", ArrayType(StringType()))
)


@dataclass(frozen=True)
class Feed:
    """Schema and processing configuration for one record type.

    Attributes:
        schema: The payload schema. It is never inferred.
        key_column: The field used as the message key when publishing.
        time_column: The event-time field that orders messages within a key.
        rounding: Decimal places to keep, by column.
        strict_time: Parse timestamps like a plain timestamp field in a JSON schema, so fractional
            epoch seconds become null. Intended for compatibility with tables built that way.
    """

    schema: StructType
    key_column: str
    time_column: str
    rounding: Mapping[str, int] = field(default_factory=dict)
    strict_time: bool = False

    @property
    def gold_schema(self) -> StructType:
        """The payload schema with leading and trailing whitespace stripped from column names."""
        return StructType(
            [
                StructField(column.name.strip(), column.dataType)
                for column in self.schema
            ]
        )

    @property
    def silver_schema(self) -> StructType:
        """The message key as a string, followed by the gold columns."""
        return StructType([StructField("key", StringType()), *self.gold_schema])

    def widened(self, extra_fields: StructType) -> "Feed":
        """Return a copy of this feed with `extra_fields` appended to the payload schema."""
        return replace(self, schema=StructType([*self.schema, *extra_fields]))

    def narrowed(self, *field_names: str) -> "Feed":
        """Return a copy of this feed with only the given fields, which is cheaper to parse."""
        rounding = {
            name: scale for name, scale in self.rounding.items() if name in field_names
        }
        schema = StructType([self.schema[name] for name in field_names])
        return replace(self, schema=schema, rounding=rounding)


TRADES = Feed(
    TRADE_SCHEMA, key_column="symbol", time_column="timestamp", rounding={"price": 2}
)
