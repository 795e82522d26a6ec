"""Tests for the memory usage of vector search tasks."""

from operator import length_hint

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, measure_peak_memory_mb
from tests.test_search import pairwise_costs, reference_top_k, generate_skewed_vectors
from tunemesh.operators import vector_search
from tunemesh.operators.regions import Boxes, NormBands
from tunemesh.operators.tile_search import Tile


@pytest.mark.parametrize("metric", [Boxes, NormBands])
def test_tie_breaking_does_not_materialize_all_vector_pairs(metric):
    points = np.random.default_rng(1).choice([-1.0, 1.0], (500, 40))
    tile, results = Tile(metric, points), []

    def search():
        yield results.extend(
            tile.nearest(
                np.zeros((1_000, 40)), np.full(1_000, np.inf), np.empty((0, 2), int), 5
            )
        )

    assert measure_peak_memory_mb(search()) < 80
    assert results[1].tolist() == [0, 1, 2, 3, 4] * 1_000


def test_queries_are_processed_incrementally_and_respect_exclusions(monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 2)
    points = generate_skewed_vectors(60, 3, 1)
    queries = generate_skewed_vectors(40, 3, 2)
    excluded = {
        (query_id, n)
        for query_id in range(40)
        for n in range(query_id % 2, 60, query_id % 5 + 2)
    }
    rows = [
        {"role": vector_search.POINT, "id": n, "vector": vector}
        for n, vector in enumerate(points.tolist())
    ]
    for query_id, vector in enumerate(queries.tolist()):
        rows.append(
            {
                "role": vector_search.QUERY,
                "query_id": query_id,
                "vector": vector,
                "radius": np.inf,
            }
        )
        rows += [
            {"role": vector_search.EXCLUSION, "query_id": query_id, "id": n}
            for q, n in excluded
            if q == query_id
        ]
    columns = {
        name: [row.get(name) for row in rows]
        for name in ("role", "id", "query_id", "vector", "radius")
    }
    input_batches = iter(
        pa.table(columns | {"is_point": np.arange(len(rows)) < 60}).to_batches(7)
    )
    results = vector_search._make_tile_searcher(Boxes, 5)(input_batches)
    first_batch = next(results)
    assert length_hint(input_batches) > 50
    assert_same_rows(
        pa.Table.from_batches([first_batch, *results]),
        reference_top_k(pairwise_costs(queries, points), 5, excluded),
    )
