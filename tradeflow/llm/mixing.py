"""Mix sources by target weight into shards that are each representative of the whole mix.

Each source's documents are randomly ordered, repeated for as many epochs as its word quota requires,
and split into blocks. A splitting tree distributes each source's exact block count across the
shards. Each shard then takes its assigned blocks and shuffles their documents.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tradeflow.functions.columns import floor_div
from tradeflow.llm.bucketed import shuffle_partitions
from tradeflow.llm.corpus import fetch_documents, row_key, sanitised_text, word_count
from tradeflow.llm.quota_tree import split_quotas
from tradeflow.sources.workspace import broadcast_if_small, materialize

# A prime larger than any block count, so multiplying by it modulo that count permutes the blocks.
_BLOCK_STRIDE = 1_609_587_929_392_839_161


class MixPlan(NamedTuple):
    """The sampling plan for a mix. (`source_no`, `serial`) identifies an input row in both tables.

    `documents` has every input row's `row_key`, `source`, `size`, `source_size` and `target`.
    `draws` has one row each time a document is sampled: `row_key`, `size`, `epoch`, the number of
    `words` used, its `shard` and its `position` within the shard.
    """

    documents: DataFrame
    draws: DataFrame


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources in code point order, with null last."""
    return lit([float(weight) for weight in weights])[col("source_no") % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    size_factor: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 4096,
    shard_blocks: int = 128,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of documents (`doc_id`, `text`, `source`) with `size_factor` times their word count.

    Words are allocated to sources by `weight`. Each source is capped at `max_epochs` epochs, and any
    shortfall is redistributed to the others. A source's draws sum to its target, rounded to a whole
    word, so its last draw may use only part of a document. The plan depends on the rows and the seed,
    not on row order or partitioning. Intended for at most a few thousand sources.

    A null source is treated as its own source. Null or empty text has size 0 and is never sampled. A
    long document is assigned entirely to the block where it starts. Duplicate rows and rows with null
    ids are ordinary documents. Null or negative weights count as 0. Empty input produces empty output.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or size_factor < 0:
        raise ValueError(
            "epochs, block and shard sizes must be positive, and size_factor not negative"
        )
    size = word_count(sanitised_text()).alias("size")
    doc_sizes = materialize(
        docs.select(row_key("source"), col("source").cast("string"), size)
    )
    sources = _compute_source_targets(doc_sizes, weight, size_factor, max_epochs)
    sources = broadcast_if_small(
        sources.withColumn("blocks", floor_div(col("quota") - 1, block_words) + 1)
    )
    source_lookup = sources.withColumnRenamed("source", "name")
    joined_df = doc_sizes.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    ).drop("name", "blocks")
    documents = materialize(_shuffle_within_sources(joined_df, seed))

    num_shards = math.ceil(
        (sources.agg(F.sum("blocks")).first()[0] or 0) / shard_blocks
    )
    draws = _expand_epochs(documents, block_words).join(
        _assign_blocks_to_shards(sources, num_shards, seed), ["source_no", "block"]
    )
    key_cols = ["source_no", "serial", "epoch"]
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), *key_cols), *key_cols
    )
    position = (row_number().over(shard_window) - 1).alias("position")
    return MixPlan(
        documents.select(
            "source_no", "serial", "row_key", "source", "size", "source_size", "target"
        ),
        draws.select(*key_cols, "row_key", "size", "words", "shard", position),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row of `docs` per draw, with each shard in a single partition, sorted by position.

    Texts are never truncated: a source's last draw is included if the plan uses at least half of it.
    """
    draws = plan.draws.filter(2 * col("words") >= col("size")).select(
        "row_key", "shard", "position"
    )
    sampled_docs = fetch_documents(docs, draws, row_key("source"))
    partitioned_docs = sampled_docs.repartitionById(
        shuffle_partitions(docs.sparkSession), col("shard").cast("int")
    )
    return partitioned_docs.sortWithinPartitions("shard", "position").select(
        "document.*"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, size_factor: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` word count and rounded `quota` by water-filling.

    Sources are exhausted in order of capacity / weight. For each source, assuming all earlier ones
    are exhausted gives a candidate level in words per unit of weight. The true level is the maximum.
    """
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("lanes"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    capacity = col("source_size") * max_epochs
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "source_no"
    )
    used_words = F.sum(capacity).over(exhaustion_window) - capacity
    remaining_weight = F.sum("weight").over(
        exhaustion_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = try_divide(
        F.sum("source_size").over(global_window) * float(size_factor) - used_words,
        remaining_weight,
    )
    allocation = coalesce(col("weight") * F.max("level").over(global_window), lit(0.0))
    targets = sources.withColumn("level", level).withColumn(
        "target", least(capacity, allocation)
    )
    return targets.withColumn("quota", F.round("target").cast("long")).drop(
        "level", "weight"
    )


def _shuffle_within_sources(df: DataFrame, seed: int) -> DataFrame:
    """Randomly order each source, adding each row's index (`serial`) and word offset (`before`).

    A source of n rows is hashed into sqrt(n) buckets (`lane`), so each window partition holds only
    about sqrt(n) rows.
    """
    row_hash = xxhash64(lit(seed), "row_key")
    bucketed_df = df.withColumn("lane", pmod(row_hash, col("lanes")))
    source_window = Window.partitionBy("source_no").orderBy("lane")
    bucket_stats = bucketed_df.groupBy("source_no", "lane").agg(
        count("*").alias("rows"), F.sum("size").alias("words")
    )
    bucket_stats = bucket_stats.withColumns(
        {
            name: F.sum(name).over(source_window) - col(name)
            for name in ("rows", "words")
        }
    )
    bucket_window = Window.partitionBy("source_no", "lane").orderBy(row_hash, "row_key")
    cumulative_words = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    position_cols = {
        "serial": col("rows") + row_number().over(bucket_window) - 1,
        "before": col("words") + cumulative_words - col("size"),
    }
    return (
        bucketed_df.join(bucket_stats, ["source_no", "lane"])
        .withColumns(position_cols)
        .drop("lane", "lanes", "rows", "words")
    )


def _expand_epochs(documents: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per epoch in which it starts within its source's quota."""
    last_epoch = call_function(
        "div", col("quota") - col("before") - 1, col("source_size")
    )
    start = col("epoch") * col("source_size") + col("before")
    return (
        documents.filter((col("size") > 0) & (col("before") < col("quota")))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("words", least("size", col("quota") - start))
        .withColumn("block", floor_div(start, block_words))
    )


def _assign_blocks_to_shards(
    sources: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Allocate disjoint slots to shards with the quota tree, then map slots to blocks by permutation."""
    slots = split_quotas(sources, num_shards, seed).select(
        "shard",
        "source_no",
        expr("explode(sequence(first, first + blocks - 1))").alias("slot"),
    )
    permuted_slot = col("slot").cast("decimal(18,0)") * _BLOCK_STRIDE + xxhash64(
        lit(seed), "source_no"
    )
    block = pmod(permuted_slot, col("blocks")).cast("long").alias("block")
    return slots.join(sources.select("source_no", "blocks"), "source_no").select(
        "source_no", block, "shard"
    )
