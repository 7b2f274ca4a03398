"""Tests for nearest-neighbour search against brute-force inner products."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.neighbours import (
    CONFIDENCE,
    InnerProductEstimator,
    Quantiser,
    build_index,
    search,
)
from tests.llm.corpora import bag, make_df


def make_vectors_df(spark, rows):
    vectors = make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    return vectors.withColumns(
        {
            name: lit(name)
            for name in ("code", "score", "rank", "query_id", "index_block")
        }
    )


def make_skewed_points(n_points):
    rng = np.random.default_rng(1)
    return (
        (rng.normal(size=(n_points, 48)) + 0.5) * rng.uniform(0.5, 2, (n_points, 1))
    ).astype(np.float32)


def test_estimates_are_unbiased_and_error_bounds_hold_and_prune_candidates():
    points = make_skewed_points(3000).astype(np.float64)
    quantiser = Quantiser(points.mean(axis=0), 256, seed=0)
    block = pa.table(
        quantiser.encode(pa.array(list(points))), ["code", "scale", "shift", "error"]
    )
    (estimates, errors), exact = (
        InnerProductEstimator(quantiser, block)(points[:100]),
        points[:100] @ points.T,
    )
    assert abs(((estimates - exact) / errors).mean()) < 0.02
    assert (exact > estimates + CONFIDENCE * errors).mean() < 0.005
    assert (estimates + CONFIDENCE * errors >= np.sort(exact)[:, [-20]]).mean() < 0.1


def test_recall_across_multiple_tiles_with_duplicate_vectors(spark):
    points = make_skewed_points(1500)
    points[::3] = 3 * points[0]
    vectors = make_vectors_df(spark, list(enumerate(points.tolist())))
    result = search(
        build_index(vectors), vectors.filter("vec_id % 2 = 0"), k=10, tile=400
    ).collect()
    exact = np.einsum("qd,vd->qv", points.astype(np.float64), points.astype(np.float64))
    np.fill_diagonal(exact, -np.inf)
    true_neighbours = np.argsort(-exact, kind="stable")[:, :10]
    assert bag((row.query_id, row.rank) for row in result) == bag(
        product(range(0, 1500, 2), range(1, 11))
    )
    assert [row.score for row in result] == pytest.approx(
        [exact[row.query_id, row.vec_id] for row in result], rel=1e-12
    )
    assert (
        np.mean([row.vec_id in true_neighbours[row.query_id] for row in result]) > 0.99
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [nan, 1]),
        (9, [1, -infinity]),
        (None, [9, 9]),
    ]
    vectors = make_vectors_df(
        spark,
        [(0, [1, 2]), (3, [2, 0]), (3, [2, 0]), (2, [2]), (1, [-1, -1]), *invalid_rows],
    )
    result = search(build_index(vectors), vectors.filter("vec_id = 0 OR vec_id > 3"))
    assert bag(result) == bag([(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -3.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert not search(
        build_index(make_vectors_df(spark, rows)), make_vectors_df(spark, rows)
    ).collect()
