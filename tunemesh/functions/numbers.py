"""Arithmetic on scalars and on vectors stored as arrays of doubles."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, lit, sqrt, try_divide, when, zip_with

from tunemesh.functions.columns import ColumnLike, as_column

# Compare distances and scores at this many decimal places so floating-point error cannot reorder ties.
DECIMALS = 9


def is_finite(value: ColumnLike) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) <= sys.float_info.max


def fast_round_sql(value: str, decimals: int = DECIMALS) -> str:
    """Build SQL that rounds half to even, using double arithmetic to avoid decimal conversion in inner loops."""
    # Tiny negative values round to -0.0; adding zero normalizes that to 0.0.
    return f"if(abs({value}) < {2**53}e-{decimals}, rint({value} * 1e{decimals}) / 1e{decimals} + 0D, {value})"


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    denominator = as_column(denominator)
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))


def min_max_scale(value: Column, lo: Column, hi: Column) -> Column:
    """Min-max scale `value` without clipping. Return 0.5 if the bounds are equal."""
    return F.round(
        when(hi == lo, 0.5).otherwise(try_divide(value - lo, hi - lo)), DECIMALS
    )


def total(values: ColumnLike) -> Column:
    """Return the sum of an array, or null if it contains a null."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    return total(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: ColumnLike, right: ColumnLike) -> Column:
    return total(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def euclidean(left: ColumnLike, right: ColumnLike) -> Column:
    return F.round(sqrt(squared_distance(left, right)), DECIMALS)


def mean_vector(vector_col: str, num_dims: int, weight_expr: str = "1") -> Column:
    """Aggregate a vector column to its weighted mean, using one sum per dimension to allow map-side aggregation."""
    means = ", ".join(
        f"sum({vector_col}[{dim}] * {weight_expr}) / sum({weight_expr})"
        for dim in range(num_dims)
    )
    return expr(f"array({means})")
