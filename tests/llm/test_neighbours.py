"""Test approximate nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from quayside.llm import nearest_neighbours
from quayside.llm.kd_tree import KdTree, Regions
from quayside.llm.neighbours import compute_task_sizes
from quayside.llm.projection_index import (
    Points,
    Search,
    chi_square_quantile,
    compute_stopping_radii,
)
from quayside.session import create_local_df
from tests.support import collect_rows


def make_embeddings_df(spark, rows):
    df = create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.selectExpr("*", "1 AS score", "2 AS shard", "3 AS rank", "4 AS query_id")


def test_recall_is_high_and_scores_are_exact_on_random_vectors(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(3_000, 48)) * np.arange(1, 3_001)[:, None]
    )
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = df.filter("vec_id % 20 = 0")
    actual = collect_rows(
        nearest_neighbours(df, queries_df, 5, shard_rows=1_000, block_rows=80)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3_000)
    expected = {
        (q, n)
        for q in range(0, 3_000, 20)
        for n in np.argsort(-cosines[q])[:5].tolist()
    }
    assert len(actual) == len(expected)
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.95 * len(expected)
    assert all(
        abs(cosines[query_id, vec_id] - score) < 1e-12
        for query_id, _, vec_id, score in actual
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3]))


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rows = [(n, [0.3, 0.7, 0.1] if n % 3 else [1.0, -n, 2.0]) for n in range(900)]
    df = make_embeddings_df(spark, rows)
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id IN (2, 500)"), 3, shard_rows=300
    )
    expected = [(2, 1, 1), (2, 2, 4), (2, 3, 5), (500, 1, 1), (500, 2, 2), (500, 3, 4)]
    assert sorted(collect_rows(neighbours_df.drop("score"))) == expected


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e200, 1e200]),
        (2, [2e200, 0.0]),
        (3, [5.0]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    expected_score = pytest.approx(0.5**0.5)
    actual = sorted(collect_rows(nearest_neighbours(df, df, 5)))
    assert actual == [(1, 1, 2, expected_score), (2, 1, 1, expected_score)]
    assert nearest_neighbours(make_embeddings_df(spark, []), df, 5).isEmpty()
    assert nearest_neighbours(df, make_embeddings_df(spark, []), 5).isEmpty()


def test_early_stopping_prunes_most_rows_and_regions_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 64)), 20, 0) + rng.normal(
        0, 0.1, (4_000, 64)
    )
    points = Points.of(np.arange(4_000), vectors, 12, 0)
    critical_value = chi_square_quantile(0.95, 12)
    queries = points[::40]
    result = Search(points, queries, np.full(100, -np.inf), 5, critical_value).run(
        KdTree(points.projected)
    )
    assert (result.found // 20 == queries.ids[:, None] // 20).all()
    assert result.verified_pairs < 0.05 * 100 * 4_000

    regions = Regions.fit(points.projected, depth=6)
    region_ids = regions.home(points.projected)
    query_indices, nearby_region_ids = regions.around(
        queries.projected, compute_stopping_radii(result.scores[:, -1], critical_value)
    )
    assert len(query_indices) < 0.2 * 100 * 64
    for i, neighbour_ids in enumerate(result.found):
        assert set(region_ids[neighbour_ids]) <= {
            region_ids[queries.ids[i]],
            *nearby_region_ids[query_indices == i],
        }


@pytest.mark.parametrize("dimensions", [2, 64, 4_096, 1_000_000])
def test_value_count_per_task_is_bounded(dimensions):
    for count in (0, 10**5, 10**7, 10**11):
        shard_rows, block_rows = compute_task_sizes(count, dimensions)
        assert (
            min(shard_rows, block_rows) >= 1
            and (shard_rows + block_rows) * dimensions < 8_000_000
        )


def test_shard_size_grows_to_limit_region_count():
    assert all(
        count / compute_task_sizes(count, 64)[0] <= 32
        for count in (10**4, 10**5, 2 * 10**6)
    )


def test_regions_fitted_to_identical_points_cover_entire_space():
    regions = Regions.fit(np.ones((9, 3)), 3)
    points = np.random.default_rng(2).normal(size=(50, 3))
    region_ids = regions.home(points)
    assert (
        (regions.lows[region_ids] <= points) & (points <= regions.highs[region_ids])
    ).all()


@pytest.mark.parametrize(
    ("freedom", "quantile"), [(1, 3.841), (6, 12.592), (12, 21.026)]
)
def test_chi_square_quantiles_match_reference_values(freedom, quantile):
    assert chi_square_quantile(0.95, freedom) == pytest.approx(quantile, abs=1e-3)
