"""Tests for the shuffle input and memory usage of overlap search tasks."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    measure_peak_memory_mb,
    measure_shuffle_metric,
)
from tunemesh.operators import block_product, overlap
from tunemesh.workspace import literal_table


def make_side_columns(side: str, items: np.ndarray) -> dict:
    """Build one side's columns, with a packed list per row of `items`. Each item has 40 features, none of them broad."""
    fields = {
        "item": items,
        "size": np.full_like(items, 40),
        "bits": np.zeros_like(items),
    }
    columns = {
        f"{side}_{name}": [row.tobytes() for row in values.astype(">i4")]
        for name, values in fields.items()
    }
    return columns | {f"{side}_length": [items.shape[1]] * len(items)}


def test_block_memory_per_basket_entry_is_bounded():
    rng, batch_sizes = np.random.default_rng(1), []

    def generate_batches():
        for sources in np.arange(30_000).reshape(30, -1, 1):
            baskets = rng.integers(50_000, size=sources.shape) + np.arange(200)
            columns = make_side_columns("source", sources // 40) | make_side_columns(
                "basket", baskets
            )
            yield pa.record_batch(columns | {"is_broad": [False] * len(sources)})

    counts = block_product.count_shared_features(generate_batches(), 6, overlap.cosine)
    assert (
        measure_peak_memory_mb(batch_sizes.append(batch.num_rows) for batch in counts)
        < 12 * 30_000 * 200 / 1e6
    )
    assert sum(batch_sizes) == 6 * 750


def test_hot_item_product_is_computed_in_slices():
    actual = []

    def generate_batches():
        for listeners in np.arange(30_000).reshape(30, -1, 1):
            baskets = 1 + (listeners + np.arange(200)) % 1_000
            columns = make_side_columns(
                "source", np.zeros_like(listeners)
            ) | make_side_columns("basket", baskets)
            yield pa.record_batch(columns | {"is_broad": [False] * len(listeners)})

    counts = block_product.count_shared_features(generate_batches(), 6, overlap.cosine)
    assert (
        measure_peak_memory_mb(actual.extend(batch.to_pylist()) for batch in counts)
        < 12 * 30_000 * 200 / 1e6
    )
    assert [(row["other"], row["narrow"]) for row in actual] == [
        (other, 6_000) for other in range(1, 7)
    ]


def test_hot_item_emits_all_pairs_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(block_product, "SLICE_PRODUCTS", 40)
    baskets = 1 + 5 * np.arange(100)[:, None] + np.arange(10)
    is_broad = np.arange(100) >= 90
    columns = make_side_columns("source", np.zeros((100, 1), int)) | make_side_columns(
        "basket", baskets
    )
    counts = list(
        block_product.count_shared_features(
            [pa.record_batch(columns | {"is_broad": is_broad})], None, overlap.cosine
        )
    )
    actual = sorted(
        (row["other"], row["narrow"]) for batch in counts for row in batch.to_pylist()
    )
    assert actual == [
        (other, (baskets[~is_broad] == other).sum()) for other in np.unique(baskets)
    ]
    assert max(batch.num_rows for batch in counts) <= 40


@pytest.mark.parametrize(
    "listeners_per_source", [40, 10**6], ids=["many_sources", "one_hit"]
)
def test_task_memory_does_not_grow_with_basket_or_pair_count(listeners_per_source):
    def generate_batches(num_batches: int):
        for listeners in np.arange(1_000 * num_batches).reshape(num_batches, -1, 1):
            sources = listeners // listeners_per_source
            baskets = 200 * listeners + np.arange(200)
            columns = make_side_columns("source", sources) | make_side_columns(
                "basket", baskets
            )
            yield pa.record_batch(columns | {"is_broad": [False] * len(listeners)})

    small_peak_mb, large_peak_mb = (
        measure_peak_memory_mb(
            block_product.count_shared_features(generate_batches(n), 6, overlap.cosine)
        )
        for n in (8, 24)
    )
    assert large_peak_mb < 1.2 * small_peak_mb


@pytest.mark.parametrize("id_step", [1, -1, 2**55])
@pytest.mark.parametrize("held_partners", [10, 1_000])
def test_counts_are_exact_across_slices_and_tasks(
    spark, monkeypatch, held_partners, id_step
):
    monkeypatch.setattr(block_product, "SLICE_PRODUCTS", 40)
    monkeypatch.setattr(block_product, "HELD_PARTNERS", held_partners)
    monkeypatch.setattr(overlap, "TASK_PRODUCTS", 1_000)
    monkeypatch.setattr(overlap, "BROAD_ITEMS", 30)
    rng = random.Random(3)
    feature_sets = {
        item * id_step: {100 + item % 2, *rng.sample(range(60), rng.randrange(9))}
        for item in range(80)
    }
    feature_sets[id_step] |= set(range(60))
    expected = []
    for item, features in feature_sets.items():
        shared = {
            other: len(features & other_features)
            for other, other_features in feature_sets.items()
            if other != item and features & other_features
        }
        ranked = sorted(
            (-round(n / (len(features) * len(feature_sets[other])) ** 0.5, 9), other)
            for other, n in shared.items()
        )
        expected += [
            (item, other, shared[other], -score, rank)
            for rank, (score, other) in enumerate(ranked[:3], 1)
        ]
    pairs_df = literal_table(
        spark,
        [(item, n) for item, features in feature_sets.items() for n in features],
        "item bigint, feature int",
    )
    assert_same_rows(overlap.top_k_overlaps(pairs_df, 3, overlap.cosine), expected)


def test_splitting_block_across_tasks_does_not_increase_shuffle(spark, monkeypatch):
    pairs_df = spark.range(600).selectExpr("id % 100 AS item", "id div 10 AS feature")
    single_task_shuffle = measure_shuffle_metric(
        overlap.top_k_overlaps(pairs_df, 3, overlap.cosine)
    )
    monkeypatch.setattr(overlap, "TASK_PRODUCTS", 1_500)
    assert (
        measure_shuffle_metric(overlap.top_k_overlaps(pairs_df, 3, overlap.cosine))
        == single_task_shuffle
    )
