"""Allocate each source's blocks to shards as a full random shuffle would, using only counts.

If all blocks were shuffled and split in two, the first half's counts per source would follow the
multivariate hypergeometric distribution. Sampling those counts directly and recursing into each half
gives every shard's counts without enumerating blocks (Sanders et al., "Efficient Parallel Random
Sampling", 2018). Uses only Spark expressions, with hash-based randomness for deterministic results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
    zip_with,
)

from tradeflow.sources.workspace import materialize

_LEVELS_PER_PASS = 6


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Distribute each `source_no`'s `blocks` across shards so that shard totals differ by at most 1.

    Returns `shard`, `source_no`, `first` and `blocks`. A source's ranges [first, first + blocks) are
    disjoint and cover its quota exactly. Each tree node is one row with an entry per source.
    """
    zero = lit(0).cast("long")
    entry = _block_range(col("source_no"), zero, col("blocks").cast("long"))
    nodes = quotas.filter(col("blocks") > 0).agg(
        sort_array(collect_list(entry)).alias("ranges")
    )
    nodes = nodes.withColumns({"shard": zero, "width": lit(num_shards).cast("long")})
    left_counts = _sample_left_counts(seed)
    children = _split_node()
    for level in range(1, max(num_shards - 1, 0).bit_length() + 1):
        nodes = (
            nodes.withColumn("left", left_counts)
            .select(inline(children))
            .filter("width > 0")
        )
        if level % _LEVELS_PER_PASS == 0:
            nodes = materialize(nodes).repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", inline("ranges"))


def hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of `successes` items appear in `draws` draws from `total` without replacement.

    Computes each outcome's log-probability from the previous one and takes an exact sample with the
    Gumbel-max trick. Outcomes with probability below 1e-21 by Hoeffding's bound are skipped.
    """
    max_successes = least(successes, draws)
    mean = draws * try_divide(successes, total)
    margin = 5 * sqrt(max_successes)
    low = greatest(lit(0), draws + successes - total, floor(mean - margin))
    high = least(max_successes, ceil(mean + margin))

    def make_state(log_prob: Column, best: Column) -> Column:
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def make_candidate(value: Column, outcome: Column) -> Column:
        return struct(value.alias("value"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        candidate = make_candidate(acc["log_chance"] - log(-log(uniform)), k)
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        return make_state(
            acc["log_chance"] + log(ratio), greatest(acc["best"], candidate)
        )

    initial_state = make_state(lit(0.0), make_candidate(lit(float("-inf")), low))
    return aggregate(sequence(low, high), initial_state, update_state)["best"][
        "outcome"
    ]


def _sample_left_counts(seed: int) -> Column:
    """Sample each source's block count for a node's left child, conditional on the preceding sources."""
    total = aggregate(
        "ranges.blocks", lit(0).cast("long"), lambda acc, blocks: acc + blocks
    )
    left_capacity = call_function("div", total * shiftright("width", 1), col("width"))

    def make_state(
        remaining_blocks: Column, free_slots: Column, counts: Column
    ) -> Column:
        return struct(
            remaining_blocks.alias("unseen"),
            free_slots.alias("free"),
            counts.alias("counts"),
        )

    def sample(acc: Column, source: Column) -> Column:
        free_slots = acc["free"] - coalesce(
            try_element_at(acc["counts"], lit(-1)), lit(0)
        )
        node_seed = xxhash64(lit(seed), "shard", "width", source["source_no"])
        count = hypergeometric(source["blocks"], acc["unseen"], free_slots, node_seed)
        return make_state(
            acc["unseen"] - source["blocks"],
            free_slots,
            concat(acc["counts"], array(count)),
        )

    return aggregate(
        "ranges", make_state(total, left_capacity, array().cast("array<long>")), sample
    )["counts"]


def _split_node() -> Column:
    """Split a node into two children: the left gets the start of each source's range, the right the rest."""

    def get_left_range(source: Column, count: Column) -> Column:
        return _block_range(source["source_no"], source["first"], count)

    def get_right_range(source: Column, count: Column) -> Column:
        return _block_range(
            source["source_no"], source["first"] + count, source["blocks"] - count
        )

    half = shiftright("width", 1)
    children = [
        (get_left_range, col("shard"), half),
        (get_right_range, col("shard") + half, col("width") - half),
    ]
    return array(
        *(
            struct(
                F.filter(
                    zip_with("ranges", "left", range_fn),
                    lambda entry: entry["blocks"] > 0,
                ).alias("ranges"),
                shard.alias("shard"),
                width.alias("width"),
            )
            for range_fn, shard, width in children
        )
    )


def _block_range(source_no: Column, first: Column, blocks: Column) -> Column:
    return struct(
        source_no.alias("source_no"), first.alias("first"), blocks.alias("blocks")
    )
