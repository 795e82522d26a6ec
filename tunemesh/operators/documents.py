"""Reduce feature documents to one small vector per track.

Matrices are reduced in the scan stage, so only names and vectors are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    exists,
    flatten,
    forall,
    lit,
    min_by,
    size,
    when,
)

from tunemesh.functions.columns import with_pushdown_barrier, first_match, let
from tunemesh.functions.matrices import (
    has_standard_rows,
    is_rectangular,
    overall_mean,
    row_means,
    scale_rows,
    stacked,
)
from tunemesh.functions.numbers import is_finite
from tunemesh.operators.ranking import first_per_key
from tunemesh.schemas import MATRIX_NAMES, MFCC_ROWS

PROFILE_DIMENSIONS = MFCC_ROWS + 2
SCALED_TOLERANCE = 1e-6
STATUSES = (
    "no_name",
    "null_data",
    "not_finite",
    "empty",
    "bad_shape",
    "unscaled",
    "ok",
)


def with_mean(documents: DataFrame) -> DataFrame:
    """Add the `mean` of all matrix values. It is null if any matrix, row or value is null, NaN or infinite."""
    averaged = documents.withColumn(
        "mean", with_pushdown_barrier(overall_mean(stacked()))
    )
    return averaged.withColumn("mean", when(is_finite("mean"), col("mean")))


def file_means(documents: DataFrame) -> DataFrame:
    """Return file, doc_id and mean for each file's earliest document with a finite mean."""
    valid = with_mean(documents.where("file IS NOT NULL")).where("mean IS NOT NULL")
    return valid.groupBy("file").agg(
        F.min("doc_id").alias("doc_id"), min_by("mean", "doc_id").alias("mean")
    )


def file_profiles(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return file, doc_id, `vector` (22 row means) and `extra_cols` for each file's earliest valid document.

    A document is valid if it has the standard row counts and all its row means are finite.
    """
    standard = documents.where(col("file").isNotNull() & has_standard_rows())
    valid = standard.withColumn(
        "vector", with_pushdown_barrier(row_means(stacked()))
    ).where(forall("vector", is_finite))
    return first_per_key(
        valid.withColumns(extra_cols).select("file", "doc_id", "vector", *extra_cols),
        ["file"],
        ["doc_id"],
    )


def with_status(documents: DataFrame) -> DataFrame:
    """Add `status`: the document's first validation error, or ok."""

    def get_status(values: Column) -> Column:
        lo, hi = array_min(values), array_max(values)
        conditions = {
            "no_name": col("file").isNull(),
            "null_data": values.isNull() | exists(values, lambda value: value.isNull()),
            # NaN sorts above every number, so checking the min and max is enough.
            "not_finite": ~(is_finite(lo) & is_finite(hi)),
            "empty": size(values) == 0,
            "bad_shape": ~(has_standard_rows() & is_rectangular(stacked())),
            "unscaled": (lo < -SCALED_TOLERANCE) | (hi > 1 + SCALED_TOLERANCE),
            "ok": lit(True),
        }
        return first_match(conditions)

    return documents.withColumn(
        "status", with_pushdown_barrier(let(flatten(stacked()), get_status))
    )


def rescale_documents(documents: DataFrame) -> DataFrame:
    """Scale every matrix row to [0, 1] across its frames, preserving the document schema."""
    return documents.withColumns({name: scale_rows(name) for name in MATRIX_NAMES})
