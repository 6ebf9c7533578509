"""Schema-driven table cleaning. Each step is a single projection and supports batch and streaming."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trim
from pyspark.sql.types import StringType, StructType

from tradeflow.functions.columns import named


def clean_table(df: DataFrame, rounding: Mapping[str, int] | None = None) -> DataFrame:
    """Strip column names, trim strings and round the columns in `rounding`, which is keyed by stripped name."""
    return round_columns(trim_strings(clean_column_names(df)), rounding or {})


def clean_column_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names. Raise ValueError if the results collide."""
    names = [name.strip() for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only) from every top-level string column."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return _replace_columns(df, {name: trim(named(name)) for name in string_columns})


def round_columns(df: DataFrame, decimal_places: Mapping[str, int]) -> DataFrame:
    """Round half away from zero using each value's shortest decimal representation, so 64.085 becomes 64.09."""
    if missing_columns := sorted(set(decimal_places) - set(df.columns)):
        raise ValueError(f"cannot round columns that do not exist: {missing_columns}")
    return _replace_columns(
        df,
        {name: F.round(named(name), scale) for name, scale in decimal_places.items()},
    )


def project_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name. Raise ValueError on a missing column or type mismatch."""
    require_columns(df.schema, schema)
    return df.select(*map(named, schema.names))


def require_columns(source: StructType, target: StructType) -> None:
    """Raise ValueError if a column in `target` is missing from `source` or has a different type."""
    actual, expected = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (source, target)
    )
    errors = [
        f"{name} must be {data_type} but is {actual.get(name, 'missing')}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if errors:
        raise ValueError("rows do not fit the target: " + "; ".join(errors))


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ValueError on duplicate column names, ignoring case as Spark does."""
    counts = Counter(name.lower() for name in names)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise ValueError(f"column names collide: {duplicates}")


def _replace_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(columns)) if columns else df
