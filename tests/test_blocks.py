"""Test block partitioning and its shuffle cost in vector search."""

import numpy as np
import pytest

from tests.support import assert_same_rows, measure_shuffle_metric, to_tuples
from tests.test_search import reference_top_k
from tunemesh.operators import vector_search
from tunemesh.operators.blocks import partition_by_block
from tunemesh.workspace import literal_table


@pytest.mark.parametrize(
    ("blocks", "shared"), [(1, True), (3, True), (16, True), (35, True), (5, False)]
)
def test_each_block_has_a_partition_with_only_its_rows(spark, blocks, shared):
    rows = [(n, list(range(n, blocks))) for n in range(blocks + 1)] + [(-1, None)]
    partitioned_df = partition_by_block(
        literal_table(spark, rows, "n int, targets array<int>"),
        "targets",
        blocks,
        shared,
    )
    actual = to_tuples(partitioned_df.selectExpr("spark_partition_id()", "*"))
    partitions = [
        sorted(n for row_partition, n in actual if row_partition == partition)
        for partition in dict(actual)
    ]
    assert sorted(partitions) == [list(range(block + 1)) for block in range(blocks)]


def test_tiles_share_shuffle_records_when_every_query_probes_every_cell(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "CELL_POINTS", 50)
    monkeypatch.setattr(vector_search, "LANE_ROWS", range(25, 50))
    points, queries = np.random.default_rng(1).normal(size=(2, 450, 6))
    points /= (
        np.linalg.norm(points, axis=1, keepdims=True)
        * np.linspace(1, 1.001, 450)[:, None]
    )
    points_df, queries_df = (
        literal_table(
            spark, enumerate(vectors.tolist()), f"{key} bigint, vector array<double>"
        )
        for key, vectors in (("id", points), ("query_id", queries))
    )
    neighbors_df = vector_search.VectorIndex.build(points_df, "inner_product").nearest(
        queries_df, 1
    )
    assert measure_shuffle_metric(neighbors_df) < 12 * 450
    assert_same_rows(
        neighbors_df, reference_top_k(np.round(-queries @ points.T, 9), 1, set())
    )
