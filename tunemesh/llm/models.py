"""Shared helpers for fitted models: bounded sampling, and saving and loading settings and arrays."""

import io

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tunemesh.sources.stored import load_model, save_model
from tunemesh.workspace import literal_table

# Prefilter rows to this multiple of the sample size before sorting, so that tasks do not each send a full sample.
OVERSAMPLING_FACTOR = 2


def lot(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def sample_by_hash(df: DataFrame, key: str, row_count: int, limit: int) -> DataFrame:
    """Sample at most `limit` of `row_count` rows in hash order, independent of partitioning. `key` must be unique."""
    return (
        df.where(lot(key) * row_count <= OVERSAMPLING_FACTOR * limit)
        .orderBy(lot(key), key)
        .limit(limit)
    )


def save_arrays(
    spark: SparkSession, path: str, settings: dict, **arrays: np.ndarray
) -> None:
    """Save a model's settings and arrays as the latest version at `path`."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    save_model(
        spark,
        path,
        settings,
        arrays=literal_table(spark, [(buffer.getvalue(),)], "npz binary"),
    )


def load_arrays(spark: SparkSession, path: str) -> tuple[dict, dict[str, np.ndarray]]:
    saved_model = load_model(spark, path)
    return saved_model.settings, dict(
        np.load(io.BytesIO(saved_model.table("arrays").first().npz))
    )
