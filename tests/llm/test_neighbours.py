import math

import numpy as np
import pytest

from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, rows, table
from tradeflow.llm.multi_index import Grid, build_index, open_index
from tradeflow.llm.neighbours import (
    estimate_candidates_for_recall,
    find_nearest_neighbours,
)
from tradeflow.llm.plans import similar_vectors


def create_embeddings_df(spark, records):
    return with_conflicting_columns(
        table(spark, records, "vec_id long, embedding array<float>").repartition(3)
    )


def brute_force_neighbours(records, query_stride, k) -> list[tuple]:
    ids = np.array([record[0] for record in records])
    vectors = np.array([record[1] for record in records], np.float32).astype(float)
    neighbours = []
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if i != query_idx][:k]
        neighbours += [
            (int(ids[query_idx]), rank + 1, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_grid_traverses_all_cells_in_summed_distance_order():
    rng = np.random.default_rng(0)
    grid = Grid(rng.normal(size=(7, 3)), rng.normal(size=(7, 2)))
    query = rng.normal(size=5)
    distances = [
        -np.concatenate([front, back]) @ query
        for front in grid.front
        for back in grid.back
    ]
    assert list(grid.traverse(query)) == np.argsort(distances).tolist()


def test_plan_meets_recall_target_with_exact_scores(spark, large_dir):
    records = read_sample_rows(large_dir, "embeddings", "vec_id", "embedding")
    actual = rows(similar_vectors(spark, large_dir))
    expected = brute_force_neighbours(records, 20, 20)
    assert {row[:2] for row in actual} == {row[:2] for row in expected} and recall(
        actual, expected
    ) >= 0.94
    vectors = dict(records)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )


def test_clustered_vectors_need_few_candidates_and_recall_estimate_generalizes(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(40, 16))[np.arange(6000) % 40]
        + rng.normal(size=(6000, 16)) / 5
    )
    records = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    index = build_index(create_embeddings_df(spark, records), sample_vectors=1000)
    queries = create_embeddings_df(spark, records[::7])
    num_candidates = estimate_candidates_for_recall(
        index, queries, 10, sample_queries=100
    )
    assert index.cell_sizes.sum() == 6000 and num_candidates < 600
    actual = rows(find_nearest_neighbours(index, queries, 10, num_candidates))
    assert recall(actual, brute_force_neighbours(records, 7, 10)) > 0.9


def test_duplicate_vectors_across_tiles_break_ties_by_id(spark, many_tasks):
    vectors = (
        np.random.default_rng(2).normal(size=(600, 7))
        * np.linspace(0.1, 3, 600)[:, None]
    )
    vectors[::3] = vectors[-1]
    records = list(enumerate(vectors.tolist()))
    index = build_index(create_embeddings_df(spark, records))
    queries = create_embeddings_df(spark, records[::10])
    result = find_nearest_neighbours(
        index, queries, 5, candidates=600, tile_vectors=64, block_queries=16
    )
    assert_same_rows(result, brute_force_neighbours(records, 10, 5))


@pytest.mark.parametrize("count, dimensions", [(500, 7), (50, 1), (0, 4)])
def test_reloaded_index_returns_same_results_as_original(
    spark, tmp_path, count, dimensions
):
    records = list(
        enumerate(np.random.default_rng(3).normal(size=(count, dimensions)).tolist())
    )
    index = build_index(create_embeddings_df(spark, records))
    queries = create_embeddings_df(spark, records[::10])
    index.save(index_dir := str(tmp_path / "index"))
    actual = rows(
        find_nearest_neighbours(open_index(spark, index_dir), queries, 5, candidates=40)
    )
    assert len(actual) == count // 2 and actual == rows(
        find_nearest_neighbours(index, queries, 5, candidates=40)
    )


def test_invalid_vectors_are_ignored(spark):
    valid = [
        (1, [1.0, 2.0, 3.0]),
        (1, [1.0, 2.0, 3.0]),
        (2, [-2.0]),
        (2, [5.0]),
        (3, [0.0, 1.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    vectors = create_embeddings_df(
        spark, [*valid, (None, [1.0]), *enumerate(invalid, 4)]
    )
    index = build_index(vectors)
    assert rows(
        find_nearest_neighbours(
            index, vectors, 20, estimate_candidates_for_recall(index, vectors, 20)
        )
    ) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -2.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 0.0),
    ]


@pytest.mark.parametrize("records", [[], [(0, None)], [(0, [1.0])]])
def test_index_without_other_vectors_returns_no_neighbours(spark, records):
    index = build_index(create_embeddings_df(spark, records))
    queries = create_embeddings_df(spark, [(0, [1.0])])
    assert (
        find_nearest_neighbours(
            index, queries, 3, estimate_candidates_for_recall(index, queries, 3)
        ).collect()
        == []
    )
