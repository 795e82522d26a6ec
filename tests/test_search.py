"""Tests for nearest-neighbor search against brute-force results, on the small-table and large-table code paths."""

import random

import numpy as np
import pytest
from tests.support import assert_same_rows
from tunemesh.operators.line_search import NumberLine
from tunemesh.operators.mean_index import MeanIndex
from tunemesh.operators.vector_search import VectorIndex
from tunemesh.workspace import literal_table

VECTOR_SCHEMA = "id bigint, vector array<double>"


def generate_skewed_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate random vectors where a third are identical, many others tie due to rounding, and two are outliers."""
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions)).round(1)
    vectors[::3] = 0.5
    vectors[[1, 4]] *= 3000
    return vectors


def pairwise_costs(
    queries: np.ndarray, points: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    costs = (
        np.linalg.norm(queries[:, None] - points, axis=2)
        if metric == "euclidean"
        else -(queries[:, None] * points).sum(axis=2)
    )
    return costs.round(9) + 0.0


def reference_top_k(costs: np.ndarray, k: int, excluded=frozenset()) -> list[tuple]:
    ranked = (
        sorted((cost, n) for n, cost in enumerate(row) if (query, n) not in excluded)
        for query, row in enumerate(costs.tolist())
    )
    return [
        (query, rank, n, cost)
        for query, hits in enumerate(ranked)
        for rank, (cost, n) in enumerate(hits[:k], 1)
    ]


def test_search_can_exclude_self_matches_and_unknown_tracks(spark):
    means = zip(
        "abcdefg", [0.400, 0.424, 0.430, 0.438, 0.442, 0.510, 0.600], strict=True
    )
    index = MeanIndex.fit(literal_table(spark, means, "file string, mean double"))
    queries_df = literal_table(spark, [("d",), ("unknown",)], "query_file string")
    assert_same_rows(
        index.search(queries_df, 1),
        [("d", False, 1, "d", 0.0), ("a", True, 1, "a", 0.0)],
    )
    strict_df = index.search(queries_df, 2, include_self=False, fallback=False)
    assert_same_rows(
        strict_df, [("d", False, 1, "e", 0.02), ("d", False, 2, "c", 0.04)]
    )
