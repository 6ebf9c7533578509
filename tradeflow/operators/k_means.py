"""Full-batch k-means clustering with multiple random starts trained in parallel."""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    from_json,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

Centres = list[list[float]]

# Decimal sums do not depend on row order, so results are bit-for-bit reproducible.
_EXACT_DECIMAL_TYPE = "decimal(38,12)"
_MAX_ITERATIONS = 50
_MIN_IMPROVEMENT = 0.01


def fit_centres(
    points: DataFrame, k: int, num_starts: int = 32, seed: int = 0
) -> Centres:
    """Return up to `k` sorted cluster centres for the vectors in `point`, with no empty clusters.

    Each start is initialized with k-means++ and refined with Lloyd's algorithm while its cost improves by
    more than 1% per iteration. Each iteration is one aggregation for all starts and collects only centres and costs.
    """
    if not (candidates := _init_centres(points, k, num_starts, seed))[0]:
        return []
    sums = (
        F.sum(col("point")[axis].cast(_EXACT_DECIMAL_TYPE))
        for axis in range(len(candidates[0][0]))
    )
    mean = array(*(total.cast("double") / count("*") for total in sums))
    cost = F.sum(array_min("distances").cast(_EXACT_DECIMAL_TYPE))
    scored_candidates, prev_costs = [], [float("inf")] * len(candidates)
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            _with_distances(points, candidates)
            .groupBy("start", argmin(col("distances")))
            .agg(mean, cost)
        )
        new_centres, costs = defaultdict(list), defaultdict(float)
        for start, _, centre, cluster_cost in sorted(clusters.collect()):
            new_centres[start].append(centre)
            costs[start] += float(cluster_cost)
        valid = [
            start
            for start in new_centres
            if len(new_centres[start]) == len(candidates[start])
        ]
        scored_candidates += [(costs[start], candidates[start]) for start in valid]
        if not (
            improving := [
                start
                for start in valid
                if costs[start] < (1 - _MIN_IMPROVEMENT) * prev_costs[start]
            ]
        ):
            break
        candidates, prev_costs = [sorted(new_centres[i]) for i in improving], [
            costs[i] for i in improving
        ]
    return min(scored_candidates)[1]


def squared_distances(point: Column, centres: Column) -> Column:
    """Return the squared Euclidean distance from `point` to each centre in `centres`."""

    def squared_distance_to(centre: Column) -> Column:
        diffs = zip_with(point, centre, lambda x, c: x - c)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(centres, squared_distance_to)


def argmin(distances: Column) -> Column:
    """Return the zero-based index of the minimum distance, choosing the first on ties."""
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centres(
    points: DataFrame, k: int, num_starts: int, seed: int
) -> list[Centres]:
    """Sample k-means++ centres using exponential keys weighted by squared distance to the nearest chosen centre."""
    candidates: list[Centres] = [[] for _ in range(num_starts)]
    for centre_index in range(k):
        weight = array_min("distances") if centre_index else lit(1.0)
        point_hash = xxhash64(lit(seed), lit(centre_index), "start", "point")
        uniform = (shiftrightunsigned(point_hash, 12) + 0.5) / 2.0**52
        sampled_point = min_by("point", struct(-log(uniform) / weight, "point"))
        samples = (
            _with_distances(points, candidates)
            .filter(weight > 0)
            .groupBy("start")
            .agg(sampled_point)
        )
        for start, point in samples.collect():
            candidates[start].append(point)
    return list(map(sorted, candidates))


def _with_distances(points: DataFrame, candidates: list[Centres]) -> DataFrame:
    """Return one row per point and `start`, with the squared `distances` to that start's centres."""
    candidates_array = from_json(
        lit(json.dumps(candidates)), "array<array<array<double>>>"
    )
    per_start = points.select(
        "point", posexplode(candidates_array).alias("start", "centres")
    )
    return per_start.withColumn(
        "distances", squared_distances(col("point"), col("centres"))
    )
