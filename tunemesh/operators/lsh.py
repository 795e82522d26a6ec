"""Locality-sensitive hashing for Euclidean distance by random projections (Datar et al., 2004)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    transform,
    zip_with,
)

from tunemesh.functions.columns import ColumnLike, as_column, double_array
from tunemesh.functions.numbers import dot, euclidean
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.line_search import nearest_neighbors_1d
from tunemesh.operators.ranking import global_top_k, top_k
from tunemesh.operators.scaling import PersistableModel, MinMaxScaler
from tunemesh.workspace import run_concurrently

LCG_MULTIPLIER, LCG_INCREMENT = 0x5DEECE66D, 11


def _java_gaussians(seed: int) -> Iterator[float]:
    """Yield the same sequence as Java's `Random.nextGaussian` for a seed, using a 48-bit LCG and the polar method."""
    state = (seed ^ LCG_MULTIPLIER) % 2**48

    def next_bits(num_bits: int) -> int:
        nonlocal state
        state = (state * LCG_MULTIPLIER + LCG_INCREMENT) % 2**48
        return state >> (48 - num_bits)

    while True:
        x, y = (((next_bits(26) << 27) + next_bits(27)) / 2**52 - 1 for _ in range(2))
        if 0 < (squared_norm := x * x + y * y) < 1:
            yield from (
                value * math.sqrt(-2 * math.log(squared_norm) / squared_norm)
                for value in (x, y)
            )


def random_directions(
    num_dims: int, num_directions: int, seed: int
) -> list[list[float]]:
    """Generate random unit vectors that match MLlib's `BucketedRandomProjectionLSH` for the same seed."""
    generator = _java_gaussians(seed)
    samples = [list(islice(generator, num_dims)) for _ in range(num_directions)]
    return [
        [value / math.hypot(*direction) for value in direction] for direction in samples
    ]


@dataclass(frozen=True)
class HashModel(PersistableModel):
    """LSH model with one hash table per direction and optional min-max bounds for scaling vectors before hashing."""

    directions: list[list[float]]
    bucket_length: float
    lows: list[float] | None = None
    highs: list[float] | None = None

    def scale(self, raw_vector: ColumnLike) -> Column:
        return (
            as_column(raw_vector)
            if self.lows is None
            else MinMaxScaler(self.lows, self.highs).apply(raw_vector)
        )

    def buckets(self, scaled: ColumnLike) -> Column:
        """Return the bucket of a scaled vector in each hash table."""
        return transform(
            double_array(self.directions),
            lambda direction: floor(dot(scaled, direction) / self.bucket_length),
        )

    def hashed(self, df: DataFrame, raw_vector: ColumnLike) -> DataFrame:
        """Add the scaled `vector` and its `buckets`."""
        return df.withColumn("vector", self.scale(raw_vector)).withColumn(
            "buckets", self.buckets("vector")
        )

    def nearest(
        self,
        df: DataFrame,
        key: str,
        raw_vector: ColumnLike,
        query: list[float],
        k: int,
    ) -> DataFrame:
        """Return rank, `key` and distance for up to `k` nearest rows that share a bucket with the unscaled `query`."""
        query_row = self.hashed(
            df.sparkSession.range(1, numPartitions=1), double_array(query)
        ).first()
        candidates = self.hashed(df, raw_vector).where(
            shares_bucket("buckets", lit(query_row["buckets"]))
        )
        distances = candidates.select(
            key,
            euclidean("vector", double_array(query_row["vector"])).alias("distance"),
        )
        return global_top_k(distances, ["distance", key], k).select(
            "rank", key, "distance"
        )

    def neighbors_of_numbers(
        self, df: DataFrame, key: str, value_col: str, k: int, num_rows: int
    ) -> DataFrame:
        """Compute `nearest` for all `num_rows` rows at once. Values must be scalars within the model's bounds.

        Each bucket of either direction maps to its own interval on a single axis. The gaps are wider than the
        intervals, so one sorted search covers all buckets.
        """
        signs = sorted({direction[0] for direction in self.directions})
        hashed = replace(self, directions=[[sign] for sign in signs]).hashed(
            df, array(value_col)
        )
        entries = hashed.selectExpr(
            key, "vector", "posexplode(buckets) AS (table_no, bucket)"
        )
        positions = entries.selectExpr(
            key, "(bucket * 2 + table_no) * 3 + vector[0] AS place"
        )
        same_bucket = nearest_neighbors_1d(
            positions, key, "place", k, num_rows * len(signs)
        ).where("distance <= 1")
        query_key = f"query_{key}"
        candidates = same_bucket.drop("rank").repartition(query_key).distinct()
        return top_k(candidates, [query_key], ["distance", key], k).select(
            query_key, "rank", key, "distance"
        )


def first_matching_table(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the 1-based index of the first hash table in which two rows share a bucket, or 0 if there is none."""
    return array_position(zip_with(left, right, lambda a, b: a == b), True)


def shares_bucket(left: ColumnLike, right: ColumnLike) -> Column:
    return first_matching_table(left, right) > 0


def candidate_counts(hashed: DataFrame) -> DataFrame:
    """Count the rows that share a bucket with each distinct `buckets` value, as `candidates`.

    Rows are pre-aggregated by bucket combination, so only combinations are joined. Scalars in [0, 1]
    have at most 2 / bucket_length + 2 combinations.
    """
    combinations = hashed.groupBy("buckets").agg(F.count("*").alias("members"))
    entries = combinations.select(
        "*", posexplode("buckets").alias("table_no", "bucket")
    )
    collisions = skew_aware_join(
        entries.drop("members"),
        entries.withColumnRenamed("buckets", "other"),
        ["table_no", "bucket"],
    )
    deduplicated = collisions.where(
        first_matching_table("buckets", "other") == col("table_no") + 1
    )
    return deduplicated.groupBy("buckets").agg(F.sum("members").alias("candidates"))


class TuningResult(NamedTuple):
    """`recall` is the fraction of true pairs that share a bucket; `cost` is the mean number of collisions per point."""

    bucket_length: float
    tables: int
    recall: float
    cost: float


def evaluate_param_grid(
    points: DataFrame,
    num_points: int,
    true_pairs: DataFrame,
    directions: list[list[float]],
    bucket_lengths: Sequence[float],
    table_counts: Sequence[int],
) -> list[TuningResult]:
    """Evaluate every combination of bucket length and table count on `points` (id, vector).

    A table count of n uses the first n directions. Recall comes from the first table in which each true pair
    (query_id, id) collides, and cost from bucket sizes, so the grid takes one pass and generates no candidate pairs.
    """
    projections = transform(
        double_array(directions), lambda direction: dot("vector", direction)
    )
    projected = points.select("id", projections.alias("along"))
    lengths = explode(double_array(sorted(set(bucket_lengths))))

    def bucketize(projection_col: str) -> Column:
        return transform(projection_col, lambda value: floor(value / col("length")))

    pairs = skew_aware_join(
        true_pairs.join(projected.toDF("query_id", "own"), "query_id"),
        projected,
        ["id"],
    )
    first_matches = pairs.withColumn("length", lengths).groupBy(
        "length", first_matching_table(bucketize("own"), bucketize("along"))
    )
    entries = projected.withColumn("length", lengths).select(
        "length", posexplode(bucketize("along"))
    )
    bucket_sizes = entries.groupBy(*entries.columns).count()
    collisions = bucket_sizes.groupBy("length", "pos").agg(
        expr("sum(double(count) * (count - 1))")
    )
    first_matches, collisions = run_concurrently(
        points.sparkSession, first_matches.count().collect, collisions.collect
    )

    def evaluate_params(bucket_length: float, num_tables: int) -> TuningResult:
        matches_by_table = {
            table: count
            for length, table, count in first_matches
            if length == bucket_length
        }
        recall = sum(
            matches_by_table.get(table + 1, 0) for table in range(num_tables)
        ) / sum(matches_by_table.values())
        num_collisions = sum(
            count
            for length, table, count in collisions
            if length == bucket_length and table < num_tables
        )
        return TuningResult(
            bucket_length, num_tables, recall, num_collisions / num_points
        )

    return [
        evaluate_params(*params) for params in product(bucket_lengths, table_counts)
    ]
