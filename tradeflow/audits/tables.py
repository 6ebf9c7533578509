"""Data quality audits for the silver and gold tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampType,
)

from tradeflow.functions.columns import WHITE_SPACE, all_not_null, is_finite, named
from tradeflow.functions.times import SECOND, period_number, utc_date
from tradeflow.operators.cleaning import project_to
from tradeflow.operators.ordering import running_max, with_running_aggregates
from tradeflow.sources.workspace import materialize

_PADDING_PATTERN = rf"^{WHITE_SPACE}|{WHITE_SPACE}\z"


def reconcile(
    silver: DataFrame, gold: DataFrame, time_column: str = "timestamp"
) -> DataFrame:
    """Reconcile gold against silver, counting matched, missing, duplicated and gold-only rows per date.

    There is no primary key, so the tables are compared as multisets over the gold columns.
    A modified row counts as one missing row and one gold-only row.
    """
    combined = (
        project_to(silver, gold.schema)
        .withColumn("_in_silver", lit(True))
        .unionByName(gold.withColumn("_in_silver", lit(False)))
    )
    row_counts = combined.groupBy(*map(named, gold.columns)).agg(
        count_if("_in_silver").alias("_silver"),
        count_if(~col("_in_silver")).alias("_gold"),
    )
    silver_count = col("_silver")
    gold_count = col("_gold")
    matched_count = least(silver_count, gold_count)
    return row_counts.groupBy(utc_date(named(time_column)).alias("trade_date")).agg(
        F.sum(silver_count).alias("silver_rows"),
        F.sum(gold_count).alias("gold_rows"),
        F.sum(matched_count).alias("matched_rows"),
        F.sum(silver_count - matched_count).alias("missing_rows"),
        F.sum(when(silver_count > 0, gold_count - matched_count).otherwise(0)).alias(
            "doubled_rows"
        ),
        F.sum(when(silver_count == 0, gold_count).otherwise(0)).alias("gold_only_rows"),
    )


def find_id_collisions(trades: DataFrame) -> DataFrame:
    """Find repeated IDs, distinguishing exact duplicates from different trades that share an ID."""
    trade_counts = (
        trades.filter(all_not_null("id")).groupBy(*map(named, trades.columns)).count()
    )
    return (
        trade_counts.groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_trades"),
            (F.sum("count") - count("*")).alias("copies"),
            (count("*") > 1).alias("collides"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .filter(col("row_count") > 1)
    )


def find_duplicated_time_ranges(trades: DataFrame) -> DataFrame:
    """Find time ranges likely duplicated by an at-least-once load, without comparing to silver.

    Producer resends cause isolated duplicates, while a replayed batch duplicates a contiguous range.
    A run is a sequence of consecutive trading seconds, each with at least half of its distinct trades
    duplicated. Every run with two or more duplicated trades is returned. `by_chance` is the expected
    number of runs this long if duplicates were randomly distributed; a value well below 1 indicates
    a replayed batch.
    """
    count_columns = ("distinct_trades", "doubled_trades", "surplus_rows")
    per_second = materialize(
        trades.filter(all_not_null("timestamp"))
        .groupBy(*map(named, trades.columns))
        .count()
        .groupBy(period_number(col("timestamp"), SECOND).alias("offset"))
        .agg(
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            count("*").alias("distinct_trades"),
            count_if(col("count") > 1).alias("doubled_trades"),
            F.sum(col("count") - 1).alias("surplus_rows"),
        )
    )
    total_trades, total_duplicated = map(
        lit, per_second.agg(*map(F.sum, count_columns[:2])).first()
    )
    is_below_threshold = 2 * col("doubled_trades") < col("distinct_trades")
    with_run_boundaries = per_second.withColumn(
        "sound_second", when(is_below_threshold, col("offset"))
    )
    return (
        with_running_aggregates(
            with_run_boundaries, [], run=running_max("sound_second")
        )
        .filter(~is_below_threshold)
        .groupBy("run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .filter(col("doubled_trades") > 1)
        .withColumn(
            "by_chance",
            total_trades * F.pow(total_duplicated / total_trades, "doubled_trades"),
        )
        .drop("run")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, string metrics and min/max.

    String metrics are null for non-string columns. Min and max cover finite numbers and timestamps
    (as epoch microseconds). The table is scanned once and aggregated to value counts per column.
    """
    cells = df.select(inline(array(*map(_to_typed_cell, df.schema))))
    # Zero-count placeholder rows ensure every column is profiled even if the table is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    value_counts = (
        cells.groupBy(*cells.columns)
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
    )

    string_value = col("text")
    long_value = col("whole")
    double_value = col("real")
    is_null = string_value.isNull() & long_value.isNull() & double_value.isNull()
    numeric_value = coalesce(
        long_value.cast("double"), when(is_finite(double_value), double_value)
    )
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def when_string_column(metric: Column) -> Column:
        return when(col("column_name").isin(string_columns), metric)

    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        count_cells_where(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when_string_column(count_cells_where(string_value == "")).alias("empty_count"),
        when_string_column(
            count_cells_where(string_value.rlike(_PADDING_PATTERN))
        ).alias("padded_count"),
        when_string_column(F.max(length(string_value))).alias("max_length"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def _to_typed_cell(field: StructField) -> Column:
    """Build a struct of the column name and its value, stored losslessly as a string, long or double."""
    value = named(field.name)
    field_types = {"text": "string", "whole": "long", "real": "double"}
    if isinstance(field.dataType, TimestampType):
        field_values = {"whole": unix_micros(value)}
    elif isinstance(field.dataType, IntegralType):
        field_values = {"whole": value}
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        field_values = {"real": value}
    elif isinstance(field.dataType, DecimalType):
        field_values = {"text": value, "real": value}
    else:
        field_values = {"text": value}
    return struct(
        lit(field.name).alias("column_name"),
        *(
            field_values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        ),
    )
