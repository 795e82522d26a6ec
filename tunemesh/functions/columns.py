"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    transform,
    when,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def double_array(values: Iterable) -> Column:
    """Build a possibly nested array literal of doubles at full precision."""

    def to_sql(value) -> str:
        if isinstance(value, Iterable):
            return (
                f"array({', '.join(map(to_sql, value))})"
                if len(value)
                else "cast(array() AS array<double>)"
            )
        return f"double('{float(value)!r}')"

    return expr(to_sql(values))


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal of arbitrary strings with a single `expr` call, regardless of array size."""
    hex_literals = ", ".join(f"X'{value.encode().hex()}'" for value in values)
    return expr(f"cast(array({hex_literals}) AS array<string>)")


def bucket_index(value: ColumnLike, boundaries: Sequence[float]) -> Column:
    """Count the sorted boundaries that are less than or equal to `value`, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))])
    boundary_array = double_array(boundaries)

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= as_column(value), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance_index)


def first_match(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def all_matches(conditions: dict[str, Column]) -> Column:
    """Return the names of all true conditions as an array."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` or a nested lambda references it repeatedly."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator expression so downstream filters cannot be pushed down and recompute it."""
    return explode(array(value))
