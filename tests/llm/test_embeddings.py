"""Test multi-index traversal against a full grid sort, and embedding deduplication against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows
from tunemesh.llm import embedding_dedup, jobs
from tunemesh.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from tunemesh.llm.multi_index import MultiIndex, multi_sequence
from tunemesh.workspace import literal_table


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosines, rng) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - np.square(cosines)) * orthogonal


def create_embeddings_df(spark, rows, element_type: str = "float"):
    rows = enumerate(rows.tolist()) if isinstance(rows, np.ndarray) else rows
    return literal_table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def brute_force_dedup(vectors: np.ndarray, ids: list[int] | None = None) -> list[tuple]:
    ids = ids or list(range(len(vectors)))
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = np.array(ids)
    while (
        (
            next_components := np.where(adjacency, components, components[:, None]).min(
                axis=1
            )
        )
        < components
    ).any():
        components = next_components
    rows = zip(ids, adjacency.sum(axis=1).tolist(), components.tolist(), strict=True)
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, n_links, component in rows
    ]


@pytest.mark.parametrize("steps", [1, 5, 36])
def test_multi_sequence_visits_cells_in_distance_order(steps):
    first_distances, second_distances = np.random.default_rng(0).random((2, 50, 6))
    grid = (first_distances[:, :, None] + second_distances[:, None, :]).reshape(50, -1)
    assert np.array_equal(
        multi_sequence(first_distances, second_distances, steps),
        np.argsort(grid, axis=1)[:, :steps],
    )


def test_visits_until_returns_cell_rank_in_traversal():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.standard_normal((300, 9)))
    index = MultiIndex.fit(vectors, 7, rng)
    assert index.visits_until(
        vectors[0], index.nearest_cells(vectors[:1], 49)[0]
    ).tolist() == list(range(1, 50))


def test_near_threshold_pairs_meet_target_recall_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(originals[:1500], rng.uniform(0.945, 0.96, (1500, 1)), rng),
        ]
    )
    actual = sorted(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, vectors), IndexSettings(cell_vectors=8)
        ).collect()
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row in (expected_row, (row.vec_id, 0, row.vec_id, True))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row.n_links for row in actual)
        >= 0.95 * sum(n_links for _, n_links, *_ in expected)
        > 1500
    )


def test_large_cluster_is_tiled_and_each_link_is_counted_once(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(embedding_dedup, "TILE_RESIDENTS", 30)
    monkeypatch.setattr(embedding_dedup, "TILE_VISITORS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_COSINES", 2000)
    original_compare_tile = embedding_dedup._compare_tile

    def compare_with_size_limit(threshold, tile):
        if len(tile) > 150:
            raise MemoryError("a tile holds too much of the cloud")
        return original_compare_tile(threshold, tile)

    monkeypatch.setattr(embedding_dedup, "_compare_tile", compare_with_size_limit)
    rng = np.random.default_rng(3)
    background = normalize_vectors(rng.standard_normal((300, 16)))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[15]
    cluster = rotate_vectors(background[[0] * 300], 0.975, rng)
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[[0] * 200], cluster[:40] * 2, chain])
    )
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors),
        IndexSettings(target_recall=1, cell_vectors=16),
    )
    assert_same_rows(result_df, brute_force_dedup(vectors))


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_tiled = embedding_dedup._tiled
    tiled_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "_tiled",
        lambda assigned_df: tiled_dfs.append(original_tiled(assigned_df))
        or tiled_dfs[0],
    )
    rng = np.random.default_rng(4)
    background = normalize_vectors(rng.standard_normal((100, 32)))
    centre = background[:1]
    nearby_centre = rotate_vectors(background[:1], 0.92, rng)
    cluster_specs = [
        (centre, 3000, 0.996),
        (centre, 50, 0.96),
        (nearby_centre, 600, 0.99),
    ]
    vectors = np.vstack(
        [
            background,
            *(
                rotate_vectors(centroid[[0] * size], cosine, rng)
                for centroid, size, cosine in cluster_specs
            ),
        ]
    )
    vectors = np.vstack([vectors, vectors[::9]])
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors), IndexSettings(target_recall=1)
    )
    assert_same_rows(result_df, brute_force_dedup(vectors))
    pair_counts_df = (
        tiled_dfs[0]
        .groupBy("cell", "host", "tile")
        .agg(count_if("visits") * count_if("resides"))
    )
    assert sum(row[-1] for row in pair_counts_df.collect()) < 0.6 * 3000**2


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-320, -0.0]),
        (23, [-1.0, 0.0]),
    ]
    rows += [(30, [1.0, 0.0, 0.0]), (40, [2.0]), (40, [2.0]), (None, [5.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, 30]]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    expected += [*[(40, 2, 40, True)] * 2, (None, 2, 40, False)]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_embeddings_df(spark, rows, "double"))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []


def test_embedding_groups_match_brute_force_on_sample_data(spark, sample):
    rows = read_sample_rows(sample, "embeddings")
    expected = brute_force_dedup(
        np.array([row["embedding"] for row in rows]), [row["vec_id"] for row in rows]
    )
    assert_same_rows(jobs.embedding_groups(spark, sample), expected)
