"""Detect duplicate loads in a warehouse table whose loader tags each row with a `load_id`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    md5,
    min_by,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tradeflow.feeds import TRADE_COLUMNS
from tradeflow.functions.columns import any_of, named
from tradeflow.operators.skew import join_skewed_groups
from tradeflow.sources.workspace import materialize

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def find_superseded_loads(
    df: DataFrame, columns: Sequence[str] = TRADE_COLUMNS
) -> DataFrame:
    """Return loads whose rows all appear at least as many times in a single later load.

    Deleting them removes duplicates left by retries, partial writes and several batches reloaded as one.
    Returns `load_id`, `loaded_at`, `row_count` and `superseded_by`, the latest superseding load. Loads
    with only all-null rows are inconclusive and never reported; a single-row load may just be a resend.

    Identical loads are processed once, and each is compared only with loads that contain its rarest row.
    """
    value_cols = [named(name) for name in columns]
    row_hash = unhex(md5(to_json(struct(*value_cols), _TIMESTAMP_OPTIONS))).alias("row")
    has_non_null = any_of(col.isNotNull() for col in value_cols).alias("telling")
    row_counts = materialize(df.groupBy("load_id", row_hash, has_non_null).count())
    checksums = (
        F.sum(xxhash64(lit(seed), "row", "count").cast("decimal(20,0)"))
        for seed in (0, 1)
    )
    loads = row_counts.groupBy("load_id").agg(
        struct(*checksums).alias("content"), F.max("telling").alias("telling")
    )
    loads = materialize(loads.filter("telling"))
    distinct_loads = materialize(
        loads.groupBy("content").agg(
            F.max("load_id").alias("latest"), count("*").alias("n")
        )
    )

    latest_row_counts = materialize(
        row_counts.join(
            distinct_loads.select(F.col("latest").alias("load_id")), "load_id"
        )
    )
    superseding = _find_latest_superseding_loads(latest_row_counts).withColumnRenamed(
        "load_id", "latest"
    )
    joined = join_skewed_groups(
        loads,
        materialize(distinct_loads.join(superseding, "latest", "left")),
        "content",
        "n",
    )
    candidates = joined.select(
        "load_id", coalesce("holder", "latest").alias("superseded_by")
    )
    load_stats = df.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"), count("*").alias("row_count")
    )
    return load_stats.join(
        candidates.filter(F.col("superseded_by") > F.col("load_id")), "load_id"
    )


def _find_latest_superseding_loads(row_counts: DataFrame) -> DataFrame:
    """For each `load_id` fully contained in a later load, return the latest such load as `holder`."""
    loads_per_row = materialize(
        row_counts.groupBy("row").agg(count("*").alias("loads"))
    )
    rarest_rows = (
        join_skewed_groups(row_counts, loads_per_row, "row", "loads")
        .groupBy("load_id")
        .agg(min_by("row", "loads").alias("row"), count("*").alias("needed"))
    )
    candidate_rows = row_counts.select(
        F.col("load_id").alias("holder"), "row", F.col("count").alias("held")
    )
    candidate_pairs = (
        materialize(rarest_rows)
        .join(candidate_rows, "row")
        .filter(F.col("holder") > F.col("load_id"))
    )
    return (
        candidate_pairs.select("load_id", "holder", "needed")
        .join(row_counts, "load_id")
        .join(candidate_rows, ["holder", "row"])
        .groupBy("load_id", "holder", "needed")
        .agg(count_if(F.col("held") >= F.col("count")).alias("found"))
        .filter(F.col("found") == F.col("needed"))
        .groupBy("load_id")
        .agg(F.max("holder").alias("holder"))
    )
