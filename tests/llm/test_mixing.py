import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, count, lit

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_dicts, rows, table
from tradeflow.llm.mixing import apply_mix, plan_mix, weights_by_name
from tradeflow.llm.plans import source_mix, plan_default_mix
from tradeflow.llm.quota_tree import hypergeometric, split_quotas


def reference_targets(records) -> dict:
    """Compute word targets by repeatedly capping over-allocated sources and redistributing the remaining budget."""
    word_counts = Counter()
    for _, text, source in records:
        word_counts[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda name: (name is None, name)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        scale = (1.5 * word_counts.total() - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * word_counts[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * word_counts[source]
            del weights[source]


def test_plan_meets_per_source_word_targets(spark, data_dir):
    records = read_sample_rows(data_dir, "documents", "doc_id", "text", "source")
    targets = reference_targets(records)
    sampled_words = Counter()
    rows_by_id = {
        row["doc_id"]: row for row in collect_dicts(source_mix(spark, data_dir))
    }
    assert len(rows_by_id) == len(records)
    for doc_id, text, source in records:
        row = rows_by_id[doc_id]
        assert (
            row["size"] == len(split_words(text))
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[source])
        sampled_words[source] += row["taken"]
    assert dict(sampled_words) == pytest.approx(targets, abs=0.51)


def test_mixing_edge_cases_is_independent_of_partitioning(spark, many_tasks):
    mix = plan_default_mix(documents(spark, EDGE_CASE_DOCUMENTS))
    targets = reference_targets(EDGE_CASE_DOCUMENTS)
    assert mix.documents.count() == len(EDGE_CASE_DOCUMENTS)
    assert dict(rows(mix.documents.select("source", "target"))) == pytest.approx(
        targets
    )
    draws = collect_dicts(mix.draws)
    assert sum(draw["words"] for draw in draws) == sum(
        math.floor(target + 0.5) for target in targets.values()
    )
    assert rows(
        plan_default_mix(documents(spark, EDGE_CASE_DOCUMENTS[::-1]).coalesce(1)).draws
    ) == rows(draws)


def test_shards_are_balanced_and_approximate_source_weights(spark):
    records = [
        (n, random_text(n, 10), "big" if n % 4 else "small") for n in range(4000)
    ] + [(-1, "x", "unwanted")]
    docs = documents(spark, records)
    weights = weights_by_name({"big": 1, "small": 1})
    mix = plan_mix(docs, weights, max_epochs=3, block_words=10, shard_blocks=401)
    shards = defaultdict(list)
    for draw in collect_dicts(mix.draws):
        shards[draw["shard"]].append(draw)
    assert sorted(shards) == list(range(10))
    for draws in shards.values():
        assert sorted(draw["position"] for draw in draws) == list(range(len(draws)))
        assert (
            len(draws) in (400, 401)
            and 160 < sum(draw["source_no"] for draw in draws) < 240
        )

    mixed = apply_mix(docs, mix)
    copy_counts = Counter(rows(mixed.select("doc_id", "text", "source")))
    assert mixed.dtypes == docs.dtypes and set(copy_counts) <= set(records)
    repeat_histogram = Counter((source, n) for (_, _, source), n in copy_counts.items())
    assert repeat_histogram == {("big", 1): 2000, ("small", 2): 1000}


def test_deep_quota_tree_assigns_each_block_exactly_once(spark):
    quotas = {0: 100_000, 1: 0, 2: 1, 3: 777, 4: 30_000}
    splits = collect_dicts(
        split_quotas(
            table(spark, quotas.items(), "source_no int, blocks long"), 150, seed=1
        )
    )
    blocks_per_source = Counter()
    blocks_per_shard = Counter()
    for split in sorted(splits, key=lambda split: split["first"]):
        assert split["first"] == blocks_per_source[split["source_no"]]
        blocks_per_source[split["source_no"]] += split["blocks"]
        blocks_per_shard[split["shard"]] += split["blocks"]
    assert blocks_per_source == Counter(quotas)
    assert len(blocks_per_shard) == 150 and set(blocks_per_shard.values()) == {871, 872}


def test_samples_follow_hypergeometric_distribution(spark):
    sample = hypergeometric(*(lit(n).cast("long") for n in (7, 12, 8)), col("id"))
    observed = dict(rows(spark.range(20_000).groupBy(sample).agg(count("*") / 20_000)))
    expected = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert observed == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("records", [[], [(1, None, "a"), (2, "", None)]])
def test_corpus_without_words_produces_no_draws(spark, records):
    mix = plan_default_mix(documents(spark, records))
    assert mix.draws.isEmpty() and rows(mix.documents.select("target")) == [
        (0.0,)
    ] * len(records)
