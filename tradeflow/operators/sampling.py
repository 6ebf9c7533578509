"""Reproducible random sampling per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from tradeflow.functions.columns import named


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows from each group without replacement, adding the group's size as `group_rows`.

    Each row gets a sampling key hashed from its content and the seed, and the smallest keys are kept,
    so neither input order nor task retries change the sample. Duplicate rows get independent
    sampling keys. Spark keeps only each task's top rows before shuffling by group.
    """
    columns = [named(name) for name in df.columns]
    distinct_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    sampling_keys = _smallest_sampling_keys(col("_fingerprint"), col("_copies"), size)
    sample_rank = row_number().over(
        Window.partitionBy(*keys).orderBy("_ticket", *columns)
    )
    sampled_df = (
        distinct_df.withColumn("_fingerprint", xxhash64(lit(seed), *columns))
        .select(*columns, explode(sampling_keys).alias("_ticket"))
        .withColumn("_place", sample_rank)
        .filter(col("_place") <= size)
    )
    # Use a struct as the join key to make the join null-safe.
    join_key = struct(*keys).alias("_group")
    group_sizes_df = (
        df.groupBy(*keys).count().select(join_key, col("count").alias("group_rows"))
    )
    return (
        sampled_df.select(*columns, join_key)
        .join(group_sizes_df, "_group")
        .select(*columns, "group_rows")
    )


def _smallest_sampling_keys(row_hash: Column, num_copies: Column, size: int) -> Column:
    """Return the `size` smallest of `num_copies` independent exponential keys without generating them all.

    The spacing between consecutive keys is exponential, with the number of remaining copies as its rate
    (Renyi, "On the theory of order statistics", 1953).
    """

    def compute_spacing(rank: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(row_hash, rank), 11) + 1) / 2.0**53
        return -log(uniform) / (num_copies - rank + 1)

    def compute_key(rank: Column) -> Column:
        return aggregate(
            sequence(lit(1), rank), lit(0.0), lambda acc, n: acc + compute_spacing(n)
        )

    sampling_keys = transform(
        sequence(lit(1), least(num_copies, lit(size)).cast("int")), compute_key
    )
    return when(num_copies == 1, array(compute_spacing(lit(1)))).otherwise(
        sampling_keys
    )
