"""Test generic operators against pure Python references, using low limits to exercise large-data code paths."""

import itertools
import math
import random
import statistics
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    physical_plan,
    rows,
    table,
    work_done,
)
from tradeflow.functions.times import MINUTE, SECOND
from tradeflow.operators import correlation, quantiles, smoothing
from tradeflow.operators.as_of import as_of_join
from tradeflow.operators.components import connected_components
from tradeflow.operators.correlation import correlate_series
from tradeflow.operators.near_text import find_one_edit_edges
from tradeflow.operators.ordering import (
    SLICE_COLUMN,
    running_max,
    with_running_aggregates,
    previous_value,
    row_count,
    sort_into_slices,
)
from tradeflow.operators.sampling import sample_per_group
from tradeflow.operators.skew import join_skewed_groups
from tradeflow.operators.smoothing import with_ema
from tradeflow.operators.spans import merge_spans
from tradeflow.operators.trailing import compute_trailing_sums
from tradeflow.session import settings

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def dice():
    return random.Random(7)


def reference_components(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def test_running_aggregates_cross_block_boundaries(spark, dice):
    offsets = [*dice.sample(range(-200_000, 400_000), 150), 65_535, 65_536, 2**62]
    records = [
        (dice.choice(["a", "b", None]), o, dice.choice([None, *range(50)]))
        for o in set(offsets)
    ]
    expected = []
    for key, offset, value in records:
        preceding = [
            v
            for k, o, v in sorted(records, key=lambda r: r[1])
            if k == key and o < offset
        ]
        max_value = max((v for v in preceding if v is not None), default=None)
        expected.append(
            (
                key,
                offset,
                value,
                len(preceding) or None,
                max_value,
                preceding[-1] if preceding else None,
            )
        )
    result_df = with_running_aggregates(
        table(spark, records, "key string, offset long, v int"),
        ["key"],
        count=row_count(),
        top=running_max("v"),
        last=previous_value("v"),
    )
    assert_same_rows(result_df, expected)


def test_duplicate_rows_are_distributed_across_slices(spark):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        (col("id") * 0).alias("v")
    )
    sizes = [
        size
        for _, size in rows(
            sort_into_slices(duplicates_df, ["v"]).groupBy(SLICE_COLUMN).count()
        )
    ]
    assert sum(sizes) == 8000 and max(sizes) <= 2000


@pytest.mark.parametrize("limit", [5, 1000])
def test_quantiles_are_exact_on_small_and_large_data_paths(spark, dice, limit):
    groups = {
        "hot": [dice.choice([1.0, dice.random() * 3]) for _ in range(600)],
        None: [dice.gauss(0, 1) for _ in range(41)],
        "one": [5.0],
        "two": [1.0, 2.0],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    counts_df = quantiles.count_values(
        table(spark, [*records, ("none", None)], "k string, v double"), ["k"], "v"
    )
    assert_same_rows(
        quantiles.compute_medians(counts_df, ["k"], "v", "median", limit),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )
    assert_same_rows(
        quantiles.get_values_at_ranks(
            counts_df, ["k"], "v", {"p99": quantiles.percentile_rank(99)}, limit
        ),
        [
            (key, len(vs), sorted(vs)[math.ceil(len(vs) * 99 / 100) - 1])
            for key, vs in groups.items()
        ],
    )


def test_as_of_join_matches_latest_quote_regardless_of_age(spark, dice):
    timestamps = [at(minutes=15 * step) for step in range(-4, 40)] + [at(days=4000)]
    quotes = [
        (key, time, dice.random())
        for key in "ab"
        for time in dice.sample(timestamps[4:30], 9)
    ]
    events = [
        (key, time) for key in ["a", "b", "A", None] for time in [*timestamps, None]
    ] * 2
    expected = []
    for key, time in events:
        prior_quotes = [
            quote[1:]
            for quote in quotes
            if time and quote[0] == key and quote[1] <= time
        ]
        expected.append((key, time, *max(prior_quotes, default=(None, None))))
    result_df = as_of_join(
        table(spark, events, "k string, time timestamp"),
        table(spark, quotes, "k string, quoted timestamp, rate double"),
        "k",
        "time",
        "quoted",
    )
    assert_same_rows(result_df, expected)


def test_spans_are_not_merged_at_exact_gap_threshold(spark):
    seconds = [
        (0, 0),
        (59.999999, 59.999999),
        (119.999999, 400),
        (130, 130),
        (300, 300),
        (459, 459),
    ]
    spans_df = table(
        spark,
        [
            ("k", at(start), at(end), 1)
            for start, end in [*seconds, (519, 519), (519, 519)]
        ],
        "k string, first_time timestamp, last_time timestamp, n long",
    )
    assert_same_rows(
        merge_spans(spans_df, ["k"], MINUTE, ["n"]),
        [
            ("k", at(0), at(59.999999), 2),
            ("k", at(119.999999), at(459), 4),
            ("k", at(519), at(519), 2),
        ],
    )


@pytest.mark.parametrize("limit", [1, 1000])
def test_trailing_sums_exclude_window_start_and_keep_precision_after_large_values(
    spark, dice, limit
):
    timestamps = [
        at(step / 2, microseconds=jitter)
        for step in range(-40, 40)
        for jitter in (-1, 0, 1, 5000)
    ]
    records = [
        (dice.choice("ab"), dice.choice(timestamps), dice.random()) for _ in range(600)
    ]
    records.append(("a", at(-15), 1e30))
    expected = [
        (
            key,
            time,
            sum(
                v
                for k, t, v in records
                if k == key and 0 <= (time - t).total_seconds() < 5
            ),
        )
        for key, time in {record[:2] for record in records}
    ]
    events_df = table(spark, records, "k string, time timestamp, v double")
    assert_same_rows(
        compute_trailing_sums(
            events_df, ["k"], "time", 5 * SECOND, {"total": col("v")}, limit
        ),
        expected,
    )


def test_trailing_sums_shuffle_each_row_at_most_about_twice(spark):
    records = [
        (f"key {key}", at(5 * step + 1), 1.0)
        for key in range(20)
        for step in range(160)
    ]
    events_df = table(spark, records, "k string, time timestamp, v double")
    with work_done(spark) as metrics:
        sums = rows(
            compute_trailing_sums(
                events_df, ["k"], "time", 5 * SECOND, {"total": col("v")}
            )
        )
    assert sums == rows(records)
    assert len(records) < metrics["rows_shuffled"] < 2.2 * len(records)


# These limits cause cells to be subdivided, shuffled individually, and shuffled in blocks, respectively.
@pytest.mark.parametrize("limit", [1, 20, 1000])
def test_trailing_sums_cross_block_boundaries_with_duplicates_and_nulls(
    spark, dice, many_tasks, limit
):
    timestamps = [
        at(2.5 * step, microseconds=jitter)
        for step in range(-70, 70)
        for jitter in (-1, 0, 1)
    ]
    timestamps += [timestamp.replace(year=1969) for timestamp in timestamps]
    records = [
        (dice.choice("ab"), dice.choice(timestamps), dice.randint(1, 99))
        for _ in range(900)
    ]
    records += records[:100] + [(key, time, None) for key, time, _ in records[50:150]]
    expected = [
        (
            key,
            time,
            sum(
                v or 0
                for k, t, v in records
                if k == key and 0 <= (time - t).total_seconds() < 5
            ),
        )
        for key, time in {record[:2] for record in records}
    ]
    events_df = table(spark, records, "k string, time timestamp, v long")
    terms = {"total": col("v")}
    assert_same_rows(
        compute_trailing_sums(events_df, ["k"], "time", 5 * SECOND, terms, limit),
        expected,
    )
    assert (
        compute_trailing_sums(
            events_df.limit(0), ["k"], "time", 5 * SECOND, terms, limit
        ).collect()
        == []
    )


def test_trailing_sums_keep_rows_with_null_key_or_timestamp(spark):
    records = [(None, at(0), 1), (None, at(1), 2), ("a", None, 4), ("a", at(1), 8)]
    events_df = table(spark, records, "k string, time timestamp, v long")
    sums_df = compute_trailing_sums(
        events_df, ["k"], "time", 5 * SECOND, {"total": col("v")}
    )
    assert_same_rows(
        sums_df, [(None, at(0), 1), (None, at(1), 3), ("a", None, 4), ("a", at(1), 8)]
    )


def test_ema_preserves_state_across_arrow_batches(spark, dice):
    records = [
        (key, step, dice.random()) for key in "abcdefghijk" for step in range(10)
    ]
    expected = []
    for key, step, value in records:
        expected.append(
            (key, step, value, 0.25 * value + 0.75 * expected[-1][3] if step else value)
        )
    series_df = table(
        spark, dice.sample(records, len(records)), "k string, step int, v double"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(with_ema(series_df, ["k"], "step", "v", mean=0.25), expected)


def test_ema_does_not_propagate_infinity_to_other_series(spark):
    records = [
        ("a", n, value) for n, value in enumerate([1.0, math.inf, 2.0, -math.inf])
    ] + [("b", 0, 3.0)]
    series_df = table(spark, records, "k string, step int, v double")
    ema_df = with_ema(series_df, ["k"], "step", "v", m=0.5)
    assert_same_rows(
        ema_df.select("m"), [(1.0,), (math.inf,), (math.inf,), (math.nan,), (3.0,)]
    )


def test_skew_join_does_not_shuffle_hot_key_rows(spark):
    events_df = spark.range(9000, numPartitions=6).withColumn(
        "k", when(col("id") % 3 > 0, col("id"))
    )
    events_df = events_df.fillna(-1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_skewed_groups(
            events_df, events_df.groupBy("k").count(), "k", "count"
        )
        actual = rows(joined_df.select("id", "count", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (n, 1 if n % 3 else 3000) for n in range(9000)
    ]
    assert set(
        Counter(partition_id for _, count, partition_id in actual if count > 1).values()
    ) == {500}


def test_connected_components_resolve_long_chains_per_graph(spark, dice):
    chain = dice.sample(range(100, 124), 24)
    graphs = {
        "chain": list(itertools.pairwise(chain)),
        "mixed": [(dice.randrange(130), dice.randrange(130)) for _ in range(50)]
        + [(500, 500)],
    }
    records = [(g, *edge) for g, edges in graphs.items() for edge in edges]
    assert_same_rows(
        connected_components(table(spark, records, "g string, a int, b int"), ["g"]),
        [
            (g, *pair)
            for g, edges in graphs.items()
            for pair in reference_components(edges).items()
        ],
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark, dice):
    long_prefix = "x" * 3000
    texts = {"".join(dice.choices("abé𝄞", k=dice.randrange(3, 8))) for _ in range(120)}
    texts |= {
        "",
        "z",
        long_prefix + "ab",
        long_prefix + "ba",
        long_prefix + "abc",
        "y" + long_prefix[1:] + "ab",
    }

    def is_one_edit(a: str, b: str) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(longer) - len(shorter) == 1 and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    edges_df = find_one_edit_edges(
        table(spark, [(text,) for text in texts], "text string"), "text", "text"
    )
    edges = rows(edges_df)
    assert "Pandas" not in physical_plan(edges_df)
    assert all(is_one_edit(*edge) for edge in edges)
    all_edges = [
        pair for pair in itertools.combinations(texts, 2) if is_one_edit(*pair)
    ]
    assert reference_components(edges) == reference_components(all_edges)


@pytest.mark.parametrize("block_size", [3, 100])
def test_correlations_use_shared_steps_only(spark, dice, block_size):
    names = [*"abcdefghijé", "a\0", "a\0b"]
    series = {
        name: {step: dice.random() for step in dice.sample(range(9), 5)}
        for name in names
    }
    series |= {"flat": dict.fromkeys(range(8), 0.1) | {8: 0.2}, "short": {0: 1.0}}
    expected = []
    for a, b in itertools.combinations(sorted(series), 2):
        shared_steps = series[a].keys() & series[b].keys()
        x, y = ([series[name][step] for step in shared_steps] for name in (a, b))
        if len(shared_steps) >= 3:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    "g",
                    a,
                    b,
                    len(shared_steps),
                    float(np.corrcoef(x, y)[0, 1]) if has_variance else None,
                )
            )
    points = [
        ("g", name, *point)
        for name, values in series.items()
        for point in values.items()
    ]
    schema = "group string, series string, step int, value double"
    points = table(spark, [*points, ("lonely", "a", 0, 1.0)], schema)
    assert_same_rows(correlate_series(points, 3, block_size=block_size), expected)
    correlated_pairs = [row for row in expected if (row[-1] or 0) >= 0.5]
    assert_same_rows(correlate_series(points, 3, 0.5, block_size), correlated_pairs)


def test_sample_depends_on_seed_but_not_row_order(spark, dice):
    records = (
        [("big", n) for n in range(500)]
        + [(None, n % 3) for n in range(40)]
        + [("few", None)] * 2
    )

    def sample_rows(records, seed):
        return rows(
            sample_per_group(table(spark, records, "k string, v int"), ["k"], 20, seed)
        )

    sampled = sample_rows(records, seed=1)
    assert (
        sampled
        == sample_rows(dice.sample(records, len(records)), seed=1)
        != sample_rows(records, seed=2)
    )
    assert Counter((key, size) for key, _, size in sampled) == {
        ("big", 500): 20,
        (None, 40): 20,
        ("few", 2): 2,
    }
    assert Counter(row[:2] for row in sampled) <= Counter(records)


def test_duplicate_rows_are_sampled_proportionally(spark):
    population_df = spark.range(90_000).select(
        (col("id") % 100).alias("k"), when(col("id") >= 30_000, col("id")).alias("v")
    )
    sample_df = sample_per_group(population_df, ["k"], 30, seed=0)
    assert "WindowGroupLimit" in physical_plan(sample_df)
    duplicate_counts = defaultdict(int)
    for row in collect_dicts(sample_df):
        duplicate_counts[row["k"]] += row["v"] is None
    assert statistics.mean(duplicate_counts.values()) == pytest.approx(10, abs=1)
    assert statistics.stdev(duplicate_counts.values()) == pytest.approx(
        math.sqrt(30 * 2 / 9), abs=0.7
    )


def test_udfs_unpickle_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps([smoothing._compute_ema, correlation._correlate_tile])
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'tradeflow' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )
