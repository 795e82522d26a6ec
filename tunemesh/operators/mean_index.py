"""Exact search index over one mean value per track, min-max scaled across the corpus."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from tunemesh.functions.columns import ColumnLike, as_column
from tunemesh.functions.numbers import min_max_scale
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.line_search import FAR, NumberLine, nearest_neighbors_1d
from tunemesh.operators.ranking import top_k
from tunemesh.operators.vector_search import VectorIndex
from tunemesh.sources.stored import load_model, save_model
from tunemesh.workspace import cache_with_scratch_tables, materialize_with_metrics

# A query of at least this magnitude is equidistant from all scaled means in floating-point arithmetic.
ALL_TIED_THRESHOLD = 1e20


@dataclass(frozen=True)
class MeanIndex:
    """`means` has one row per file with its `mean`. The bounds and the first file are None for an empty index."""

    means: DataFrame
    size: int
    lo: float | None
    hi: float | None
    first_file: str | None
    first_mean: float | None

    @classmethod
    def fit(cls, means: DataFrame) -> "MeanIndex":
        """Materialize the means and compute their bounds in a single pass."""
        materialized, metrics = materialize_with_metrics(
            means,
            size=count("*"),
            lo=F.min("mean"),
            hi=F.max("mean"),
            first_file=F.min("file"),
            first_mean=min_by("mean", "file"),
        )
        return cls(materialized, **metrics)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MeanIndex":
        saved_model = load_model(spark, path)
        return cls(saved_model.table("means"), **saved_model.settings)

    def save(self, path: str) -> None:
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in ("means", "line")
        }
        save_model(self.means.sparkSession, path, settings, means=self.means)

    def bounds(self) -> dict[str, Column]:
        return {"lo": lit(self.lo).cast("double"), "hi": lit(self.hi).cast("double")}

    def scale(self, mean: ColumnLike) -> Column:
        """Min-max scale a mean using the index's bounds. The result may fall outside [0, 1]."""
        return min_max_scale(as_column(mean), **self.bounds())

    def vectors(self) -> DataFrame:
        """Return the indexed rows with their `scaled` mean."""
        return self.means.withColumn("scaled", self.scale("mean"))

    @cached_property
    def line(self) -> Callable[[int], NumberLine]:
        """A factory that builds a `NumberLine` of the scaled means for up to `k` neighbors, cached per `k`."""
        spark = self.means.sparkSession
        return cache_with_scratch_tables(
            spark,
            lambda k: NumberLine.of(self.vectors(), "file", "scaled", k, self.size),
        )

    def nearest(self, queries: DataFrame, value: str, k: int) -> DataFrame:
        """Join each query, outliers included, to the neighbors of its scaled `value`: rank, file and distance."""
        is_outlier = F.abs(value) >= FAR
        neighbors = self.line(k).nearest(queries.where(~is_outlier), value, "file")
        outliers = queries.where(is_outlier)
        if outliers.isEmpty():
            return neighbors
        # Outliers produce too many ties for the sorted search to break by file name, so use the vector search.
        clamped = array(
            greatest(least(value, lit(ALL_TIED_THRESHOLD)), lit(-ALL_TIED_THRESHOLD))
        ).alias("vector")
        query_vectors = outliers.select(
            col(value).alias("query_id"), clamped
        ).distinct()
        points = self.vectors().selectExpr("file AS id", "array(scaled) AS vector")
        matches = VectorIndex.build(points, depth=k, size=self.size).nearest(
            query_vectors, k
        )
        distance_expr = (
            f"if(abs(query_id) < {ALL_TIED_THRESHOLD}, cost, abs(query_id)) AS distance"
        )
        outlier_neighbors = matches.selectExpr(
            f"query_id AS {value}", "rank", "id AS file", distance_expr
        )
        return neighbors.unionByName(
            skew_aware_join(outliers, outlier_neighbors, [value])
        )

    def all_neighbors(self, k: int) -> DataFrame:
        """Return the neighbors (query_file, rank, file, distance) of every indexed file, including self-matches."""
        return nearest_neighbors_1d(self.vectors(), "file", "scaled", k, self.size)

    def seeds(self, queries: DataFrame, fallback: bool = True) -> DataFrame:
        """Add the `scaled` mean of each row's `query_file` and an `is_fallback` flag.

        An unknown file is replaced by the first indexed one if `fallback` is set; otherwise its row is dropped.
        """
        joined = skew_aware_join(
            queries,
            self.vectors().selectExpr("file AS query_file", "scaled"),
            ["query_file"],
            "left",
        )
        seeds = joined.withColumn("is_fallback", col("scaled").isNull())
        if not fallback:
            return seeds.where("NOT is_fallback")
        fallback_mean = self.scale(lit(self.first_mean).cast("double"))
        resolved_file = when(col("is_fallback"), self.first_file).otherwise(
            col("query_file")
        )
        return seeds.withColumns(
            {"query_file": resolved_file, "scaled": coalesce("scaled", fallback_mean)}
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        include_self: bool = True,
        fallback: bool = True,
    ) -> DataFrame:
        """Find the neighbors of each `query_file` resolved by `seeds`, adding is_fallback, rank, file and distance."""
        seeds = self.seeds(queries, fallback)
        if include_self:
            return self.line(k).nearest(seeds, "scaled", "file").drop("scaled")
        candidates = self.line(k + 1).nearest(
            seeds.select("query_file", "scaled").distinct(), "scaled", "file"
        )
        neighbors = top_k(
            candidates.where("file != query_file").drop("scaled"),
            ["query_file"],
            ["rank"],
            k,
        )
        return skew_aware_join(seeds.drop("scaled"), neighbors, ["query_file"])
