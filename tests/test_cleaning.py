import math

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, collect_dicts, table
from tradeflow.operators.cleaning import (
    clean_column_names,
    clean_table,
    project_to,
    round_columns,
)


def test_clean_table_handles_arbitrary_schema_and_is_idempotent(spark):
    schema = "` a\t` string, `b.c` string, `x``y ` double, nested array<string>"
    df = table(
        spark, [(" p  q ", "\tr ", 64.085, [" s "]), ("  ", None, None, None)], schema
    )
    cleaned_df = clean_table(df, {"x`y": 2})
    assert collect_dicts(cleaned_df) == [
        {"a": "p  q", "b.c": "\tr", "x`y": 64.09, "nested": [" s "]},
        {"a": "", "b.c": None, "x`y": None, "nested": None},
    ]
    assert collect_dicts(clean_table(cleaned_df, {"x`y": 2})) == collect_dicts(
        cleaned_df
    )


def test_rounding_preserves_non_finite_and_very_large_values(spark):
    values = [(math.nan,), (math.inf,), (-math.inf,), (1e300,)]
    assert_same_rows(round_columns(table(spark, values, "x double"), {"x": 2}), values)


def test_rejects_column_names_that_collide_after_stripping(spark):
    with pytest.raises(ValueError, match="collide"):
        clean_column_names(table(spark, [], "a int, ` A` int"))


def test_rounding_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="prize"):
        round_columns(table(spark, [], "price double"), {"prize": 2})


def test_projection_selects_by_name_and_rejects_schema_mismatch(spark):
    df = table(spark, [("k", 2.0, 1)], "key string, b double, a int")
    assert collect_dicts(project_to(df, StructType.fromDDL("a int, b double"))) == [
        {"a": 1, "b": 2.0}
    ]
    with pytest.raises(
        ValueError, match="a must be bigint but is int; c must be int but is missing"
    ):
        project_to(df, StructType.fromDDL("a long, c int"))
