"""Partition rows into *blocks*, one per task, when many blocks need the same row."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit

from tunemesh.functions.columns import with_pushdown_barrier

# Maximum number of blocks that share one shuffled copy of a row, which bounds each task's read amplification.
BLOCKS_PER_GROUP = 16


def partition_by_block(
    df: DataFrame, targets: str, num_blocks: int, share_shuffle: bool = True
) -> DataFrame:
    """Return one partition per block, holding the rows whose `targets` array column contains that block's id.

    With `share_shuffle`, consecutive blocks form at least two groups, and a row is shuffled once per group instead of
    once per block. Each block filters its rows from its group's, trading more shuffle read for less shuffle write.
    """
    num_groups = max(2, math.ceil(num_blocks / BLOCKS_PER_GROUP))
    group_size = math.ceil(num_blocks / num_groups)
    if not share_shuffle or group_size == 1:
        return (
            df.withColumn(targets, explode(targets))
            .repartitionById(num_blocks, targets)
            .drop(targets)
        )
    group_id = expr(
        f"explode(array_distinct(transform({targets}, n -> int(n div {group_size}))))"
    )
    mask = expr(
        f"aggregate({targets}, 0, (bits, n) -> bits | shiftleft(int(n div {group_size} = _group), n % {group_size}))"
    )
    shuffled = (
        df.withColumn("_group", group_id)
        .withColumn(targets, mask)
        .repartitionById(num_groups, "_group")
    )
    # Prevent predicate pushdown below the shuffle, or each filter would trigger its own shuffle.
    shuffled = shuffled.drop("_group").withColumn(
        targets, with_pushdown_barrier(col(targets))
    )
    block_dfs = (
        shuffled.where(f"bit_get({targets}, {offset}) = 1").drop(targets)
        for offset in range(group_size)
    )
    return reduce(lambda left, right: left.union(right), block_dfs)


def with_block(
    pairs: DataFrame,
    key: str,
    other_key: str,
    num_blocks: int,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Add `<key>_block` and `<key>_is_split`. Each key maps to one block, except `hot_keys`, which are salted."""
    with_salt_counts = (
        pairs.withColumn("_lanes", lit(1))
        if hot_keys is None
        else pairs.join(broadcast(hot_keys), key, "left")
    )
    return with_salt_counts.selectExpr(
        *pairs.columns,
        f"int(pmod(hash({key}) + pmod(xxhash64({other_key}), nvl(_lanes, 1)), {num_blocks})) AS {key}_block",
        f"nvl(_lanes, 1) > 1 AS {key}_is_split",
    )


def union_with_padding(*dfs: DataFrame) -> DataFrame:
    """Union two DataFrames by name. Missing array columns become empty arrays, as Arrow writes nulls far more slowly."""
    defaults = {
        name: array().cast(dtype)
        for df in dfs
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    left, right = (
        df.withColumns(
            {name: defaults[name] for name in defaults if name not in df.columns}
        )
        for df in dfs
    )
    return left.unionByName(right, allowMissingColumns=True)
