"""Per-group and global top-k selection."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, pmod, xxhash64

SortOrder = Sequence[str | Column]
# Spark's default for `spark.sql.optimizer.windowGroupLimitThreshold`, and the number of salt buckets used above it.
MAP_SIDE_LIMIT, LANES = 1_000, 256


def top_k(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    Spark limits every group to `k` rows per task before the shuffle, so no task receives an entire hot group.
    """
    if k > MAP_SIDE_LIMIT:
        salted_window = Window.partitionBy(
            *group_cols, pmod(xxhash64(*rows.columns), LANES)
        ).orderBy(*order)
        rows = (
            rows.withColumn("_in_lane", F.row_number().over(salted_window))
            .where(col("_in_lane") <= k)
            .drop("_in_lane")
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return (
        rows.withColumn(rank_col, row_number)
        .where(col(rank_col) <= k)
        .withColumn(rank_col, col(rank_col).cast("bigint"))
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order` with all its columns."""
    return top_k(rows, keys, order, 1, "_place").drop("_place")


def global_top_k(
    rows: DataFrame, order: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of the whole table, ranked from 1. Only `k` rows per task are shuffled."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn(
            rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    )


def seeded_sample(
    rows: DataFrame, key: str, sample_size: int, seed: int, rank_col: str = "draw_no"
) -> DataFrame:
    """Return a uniform sample that depends only on the keys and the seed. Keys must be distinct strings."""
    return global_top_k(
        rows, [md5(concat(lit(str(seed)), key)), key], sample_size, rank_col
    )


def split_by_id_range(rows: DataFrame, key: str, num_splits: int) -> list[DataFrame]:
    """Split rows into up to `num_splits` equal-width ranges of an integer key. Scans skip files outside a range."""
    lo, hi = (bound or 0 for bound in rows.agg(F.min(key), F.max(key)).first())
    boundaries = [
        lo + (hi - lo + 1) * index // num_splits for index in range(num_splits + 1)
    ]
    return [
        rows.where(col(key).between(start, end - 1))
        for start, end in pairwise(boundaries)
        if start < end
    ]
