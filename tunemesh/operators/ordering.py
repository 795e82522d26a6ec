"""Row numbers and lag/lead rows within ordered groups of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tunemesh.operators.joins import find_hot_keys
from tunemesh.workspace import materialize, ensure_parallelism

WINDOW_ROWS = range(5_000, 500_000)
# Limits the size of the block boundary table, which is broadcast.
BLOCK_LIMIT = 50_000
# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
ROW_BITS = 33


def with_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Assign global 1-based row numbers in `order` by adding each partition's offset to its local row indices."""
    sorted_rows = rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    materialized = materialize(sorted_rows)
    partition_expr = f"int(shiftright({name}, {ROW_BITS}))"
    sizes = dict(materialized.groupBy(expr(partition_expr)).count().collect())
    offsets = [
        *accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=1,
        )
    ]
    return materialized.withColumn(
        name,
        expr(
            f"array({str(offsets)[1:-1]})[{partition_expr}] + {name} % {1 << ROW_BITS}"
        ),
    )


def with_adjacent(
    rows: DataFrame, group_col: str, order: Sequence[str], wrap: bool = False
) -> DataFrame:
    """Deduplicate and order the rows of each non-null group, adding `place` (1-based) and `group_size`.

    `previous` and `next` are structs of the adjacent rows. At group boundaries they are null, or wrap around if
    `wrap` is set. `order` must uniquely identify the distinct rows of a group. Regular groups use a single window;
    a group too large for one task is range-partitioned into blocks that are linked at their boundaries.
    """
    hot_keys = find_hot_keys(rows, [group_col], WINDOW_ROWS)
    row_struct = struct(*(name for name in rows.columns if name != group_col))
    if hot_keys is None:
        return _with_adjacent_by_window(
            ensure_parallelism(rows.repartition(group_col), group_col).distinct(),
            [group_col],
            order,
            row_struct,
            wrap,
        )
    regular_rows = (
        rows.join(broadcast(hot_keys), group_col, "anti")
        .repartition(group_col)
        .distinct()
    )
    skewed_rows = rows.join(broadcast(hot_keys), group_col, "semi").distinct()
    num_blocks = max(
        hot_keys.agg(F.sum("_lanes")).first()[0],
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    skewed_result = _with_adjacent_by_blocks(
        skewed_rows, group_col, order, row_struct, wrap, min(num_blocks, BLOCK_LIMIT)
    )
    return _with_adjacent_by_window(
        regular_rows, [group_col], order, row_struct, wrap
    ).unionByName(skewed_result)


def _unbounded_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _adjacent_columns(window, first, last, wrap: bool) -> dict:
    """Build the `previous` and `next` columns over a window, given each row's own first and last element."""
    before = lag(last).over(window)
    after = lead(first).over(window)
    if wrap:
        full_frame = _unbounded_frame(window)
        before = coalesce(before, F.last(last).over(full_frame))
        after = coalesce(after, F.first(first).over(full_frame))
    return {"previous": before, "next": after}


def _with_adjacent_by_window(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    row_struct,
    wrap: bool,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    counts = {
        "place": row_number().over(window).cast("bigint"),
        "group_size": count("*").over(_unbounded_frame(window)),
    }
    return rows.withColumns(
        counts | _adjacent_columns(window, row_struct, row_struct, wrap)
    )


def _with_adjacent_by_blocks(
    rows: DataFrame,
    group_col: str,
    order: Sequence[str],
    row_struct,
    wrap: bool,
    blocks: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to give both downstream branches the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(blocks, group_col, *order).withColumn(
            "block", spark_partition_id()
        )
    )
    sort_key = struct(*order)
    summaries = partitioned.groupBy(group_col, "block").agg(
        count("*").alias("size"),
        min_by(row_struct, sort_key).alias("first"),
        max_by(row_struct, sort_key).alias("last"),
    )
    window = Window.partitionBy(group_col).orderBy("block")
    adjacent_cols = _adjacent_columns(window, "first", "last", wrap)
    boundaries = summaries.select(
        group_col,
        "block",
        (F.sum("size").over(window) - col("size")).alias("_earlier"),
        F.sum("size").over(_unbounded_frame(window)).alias("_total"),
        adjacent_cols["previous"].alias("_before"),
        adjacent_cols["next"].alias("_after"),
    )
    return (
        _with_adjacent_by_window(
            partitioned, [group_col, "block"], order, row_struct, wrap=False
        )
        .join(broadcast(boundaries), [group_col, "block"])
        .select(
            *rows.columns,
            (col("place") + col("_earlier")).alias("place"),
            col("_total").alias("group_size"),
            coalesce("previous", "_before").alias("previous"),
            coalesce("next", "_after").alias("next"),
        )
    )
