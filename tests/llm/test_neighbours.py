import math

import numpy as np
import pytest

from postingmill.llm import neighbours
from postingmill.llm.kernels.forest import Forest
from postingmill.llm.neighbours import ForestSettings, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_df(spark, points: np.ndarray):
    return spark.createDataFrame(list(enumerate(points.tolist())), VECTOR_SCHEMA)


def find_exact_neighbours(points: np.ndarray, query_index: int, k: int) -> list[int]:
    order = np.argsort(
        np.linalg.norm(points - points[query_index], axis=1), kind="stable"
    )
    return order[order != query_index][:k].tolist()


def test_recall_on_random_data_generalizes_beyond_calibration_queries(spark):
    points = np.random.default_rng(1).normal(size=(4000, 32))
    vectors = make_vectors_df(spark, points)
    settings = ForestSettings(trial_queries=40)
    rows = nearest_neighbours(
        vectors, vectors.filter("vec_id % 10 = 0"), 10, settings
    ).collect()
    query_ids = range(0, 4000, 10)
    assert sorted(row[:2] for row in rows) == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    ground_truth = {
        (q, neighbour)
        for q in query_ids
        for neighbour in find_exact_neighbours(points, q, 10)
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)
    for row in rows:
        distance = math.dist(points[row.query_id], points[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-14)


def test_clustered_data_needs_few_leaves(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(100, 16)).repeat(40, axis=0) + rng.normal(
        0, 0.02, (4000, 16)
    )
    index = neighbours.build_index(make_vectors_df(spark, points))
    assert index.rows.count() == 4000
    calibration_queries = index.rows.filter("vec_id % 50 = 0").toArrow()
    assert (
        neighbours.estimate_leaves_needed(index, calibration_queries, 10)
        < 0.05 * index.forest.leaf_count
    )


def test_saved_index_is_searchable_without_rebuilding(spark, tmp_path):
    points = np.random.default_rng(5).normal(size=(200, 6))
    vectors = make_vectors_df(spark, points)
    built_index = neighbours.build_index(vectors, ForestSettings(trees=3))
    neighbours.save_index(built_index, str(tmp_path))
    loaded_index = neighbours.load_index(
        spark, str(tmp_path), ForestSettings(recall=1.0)
    )
    assert np.array_equal(loaded_index.forest.normals, built_index.forest.normals)
    assert np.array_equal(loaded_index.forest.cuts, built_index.forest.cuts)
    rows = sorted(
        neighbours.search(loaded_index, vectors.filter("vec_id = 7"), 5).collect()
    )
    assert [row.vec_id for row in rows] == find_exact_neighbours(points, 7, 5)


def test_splits_oversized_leaf_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(3).normal(size=(600, 8)) + 1e6
    points[::3] = points[0]
    vectors = make_vectors_df(spark, points)
    settings = ForestSettings(cell_rows=16, cell_queries=4)
    rows = nearest_neighbours(
        vectors, vectors.filter("vec_id % 30 = 0"), 5, settings
    ).collect()
    assert sorted(rows) == [
        (query_id, rank, neighbour, 0.0)
        for query_id in range(0, 600, 30)
        for rank, neighbour in enumerate(find_exact_neighbours(points, query_id, 5), 1)
    ]


def test_traversal_starts_with_query_leaves_and_visits_all_leaves():
    points = np.random.default_rng(4).normal(size=(300, 6))
    forest = Forest.fit(points, trees=3, depth=4, seed=0)
    order = list(forest.visit(points[7] + 0.01))
    assert sorted(order[:3]) == forest.leaves(points[7:8] + 0.01)[0].tolist()
    assert sorted(order) == list(range(48))


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (2, [4.0, 4.0]), (None, [1.0, 1.0])]
    vectors = with_conflicting_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 3)], VECTOR_SCHEMA)
    )
    result = nearest_neighbours(vectors, vectors, 10)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert sorted(result.collect()) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]


@pytest.mark.parametrize("rows, queries", [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_candidates_or_queries(spark, rows, queries):
    vectors = make_vectors_df(spark, np.ones((rows, 2)))
    query_vectors = make_vectors_df(spark, np.ones((queries, 2)))
    assert nearest_neighbours(vectors, query_vectors, 3).collect() == []


def test_keeps_valid_vector_when_truncated_vector_has_same_id(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (2, [4.0]), (3, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result = nearest_neighbours(vectors, vectors.filter("vec_id = 1"), 10)
    assert sorted(result.collect()) == [(1, 1, 3, 1.0), (1, 2, 2, 5.0)]
