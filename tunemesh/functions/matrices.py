"""Column expressions for feature matrices stored as [coefficient][frame] arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    array_size,
    concat,
    expr,
    flatten,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tunemesh.functions.columns import ColumnLike, let
from tunemesh.functions.numbers import is_finite, total
from tunemesh.schemas import MATRIX_NAMES, MFCC_ROWS

# A row whose range is within this tolerance is treated as constant; scaling it would only amplify rounding error.
CONSTANT_RANGE_TOLERANCE = 1e-9


def stacked() -> Column:
    """Concatenate a document's centroid, MFCC and zero-crossing rate matrices. Return null if any is null."""
    return concat(*MATRIX_NAMES)


def has_standard_rows() -> Column:
    """Check that the centroid, MFCC and zero-crossing rate matrices have 1, 20 and 1 rows respectively."""
    return expr(
        f"size(spectral_centroid) = 1 AND size(mfcc) = {MFCC_ROWS} AND size(zero_crossing_rate) = 1"
    )


def is_rectangular(matrix: ColumnLike) -> Column:
    """Check that all rows are non-null and have the same length."""
    lengths = array_distinct(transform(matrix, array_size))
    return (size(lengths) == 1) & get(matrix, 0).isNotNull()


def frame_count(matrix: ColumnLike) -> Column:
    """Return the length of the first row, or null if there is none."""
    return array_size(get(matrix, 0))


def value_count(matrix: ColumnLike) -> Column:
    return aggregate(
        matrix, lit(0).cast("bigint"), lambda acc, row: acc + array_size(row)
    )


def overall_mean(matrix: ColumnLike) -> Column:
    """Return the mean of all values in the matrix, or 0 if there are none.

    Nulls, NaN and infinities at any level propagate through the sum, so a finite mean implies the matrix has none.
    """
    return let(
        flatten(matrix), lambda values: total(values) / greatest(size(values), lit(1))
    )


def row_means(matrix: ColumnLike) -> Column:
    """Return the mean of each row, with null for rows that are null, empty or contain a null."""
    return transform(matrix, lambda row: try_divide(total(row), array_size(row)))


def finite_values(row: ColumnLike) -> Column:
    return F.filter(row, is_finite)


def scale_rows(matrix: ColumnLike) -> Column:
    """Min-max scale each row's finite values to [0, 1], or to 0 for a constant row. Leave other values unchanged."""

    def compute_bounds(row: Column) -> Column:
        finite = finite_values(row)
        return struct(array_min(finite).alias("lo"), array_max(finite).alias("hi"))

    def scale_row(row: Column, bounds: Column) -> Column:
        lo = bounds["lo"]
        span = bounds["hi"] - bounds["lo"]
        return transform(
            row,
            lambda v: when(
                is_finite(v),
                when(span > CONSTANT_RANGE_TOLERANCE, (v - lo) / span).otherwise(0.0),
            ).otherwise(v),
        )

    return zip_with(matrix, transform(matrix, compute_bounds), scale_row)


def transpose(matrix: ColumnLike) -> Column:
    """Transpose a rectangular matrix."""
    return transform(
        get(matrix, 0), lambda _, frame: transform(matrix, lambda row: get(row, frame))
    )
