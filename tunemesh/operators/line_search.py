"""Exact one-dimensional nearest-neighbour search, using a sort instead of pairwise comparisons.

Values have nine decimal places. A *stop* is one distinct value with its `k` smallest ids; larger ids can never be
selected, so duplicates collapse to one row. A query's neighbours lie within `k` stops on either side of it, so they can
be found by sorting queries and stops together.

Large inputs are range-partitioned at quantiles of the stops into *cells* that are sorted separately, so outliers and
dense ranges do not cause skew. Each cell also receives a copy of the boundary stops (the *rim*) of nearby cells. Small
inputs are cheaper to replicate to every task than to partition.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from tunemesh.functions.columns import bucket_index
from tunemesh.functions.numbers import fast_round_sql
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.ranking import top_k
from tunemesh.workspace import input_sizes, materialize, task_count

SHORT_LINE_POINTS = 50_000
QUERY_BYTES_PER_LANE = 64 << 10
TASK_POINTS = range(1_000, 2_000_000)
CELLS_PER_TASK = 8
# Caps the list of cells, which is embedded in the query plan, sorted in a single task, and broadcast.
CELL_LIMIT = 20_000
# At or above this distance a double cannot represent nine decimal places, and far more than `k` stops may tie.
FAR = 2.0**21


def quantile_boundaries(df: DataFrame, num_buckets: int) -> list[float]:
    """Return sorted boundaries that split the `value` column into at most `num_buckets` buckets of similar row count."""
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return (
        sorted(set(df.approxQuantile("value", probabilities, 0.1 / num_buckets)))
        if probabilities
        else []
    )


def _with_neighbor_candidates(
    df: DataFrame, item: str, partition_clause: str, order: str, k: int
) -> DataFrame:
    """Return rows with a null `item`, adding `nearby`: the items at their sort position and `k` more on either side."""
    ranked = df.selectExpr(
        "*", f"count({item}) OVER ({partition_clause} ORDER BY {order}) AS passed"
    )
    window = f"{partition_clause} ORDER BY passed RANGE BETWEEN {k} PRECEDING AND {k} FOLLOWING"
    return ranked.selectExpr(
        "*", f"collect_list({item}) OVER ({window}) AS nearby"
    ).where(f"{item} IS NULL")


@dataclass(frozen=True)
class NumberLine:
    """A one-dimensional index for searches of up to `k` neighbours. `rims` is None for small inputs."""

    stops: DataFrame
    rims: DataFrame | None
    k: int
    cell: Column | None = None

    @classmethod
    def of(
        cls, points: DataFrame, key: str, value: str, k: int, size: int
    ) -> "NumberLine":
        """Index `size` points with distinct keys. Large indexes are materialized eagerly for reuse across searches."""
        top_ids = top_k(
            points.selectExpr(f"{key} AS id", f"{value} AS value"), ["value"], ["id"], k
        )
        # A second window reuses the partitioning by value, whereas a groupBy on a double would not.
        grouped = top_ids.selectExpr(
            "*", "collect_list(id) OVER (PARTITION BY value) AS ids"
        ).where("rank = 1")
        stops = grouped.selectExpr("value", "struct(value, ids) AS stop")
        if size <= SHORT_LINE_POINTS:
            return cls(stops, None, k)
        stops = materialize(stops)
        num_cells = min(
            CELLS_PER_TASK * task_count(points.sparkSession, size, TASK_POINTS),
            CELL_LIMIT,
        )
        cell = bucket_index("value", quantile_boundaries(stops, num_cells))
        stops = stops.withColumn("cell", cell)
        cell_window = "OVER (PARTITION BY cell ORDER BY value)"
        is_boundary = f"lag(value, {k}) {cell_window} IS NULL OR lead(value, {k}) {cell_window} IS NULL AS is_outer"
        boundary_stops = stops.selectExpr("*", is_boundary).where("is_outer")
        return cls(
            stops,
            materialize(
                boundary_stops.groupBy("cell").agg(expr("collect_list(stop) AS rim"))
            ),
            k,
            cell,
        )

    def _in_lanes(self, queries: DataFrame, value: str) -> DataFrame:
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(math.ceil(sum(input_sizes(queries)) / QUERY_BYTES_PER_LANE), 2),
            num_cores,
        )
        bucketed = queries.selectExpr(
            f"int(pmod(xxhash64(*), {num_partitions})) AS lane",
            f"{value} AS value",
            "struct(*) AS query",
        )
        replicated = self.stops.selectExpr(
            f"explode(sequence(0, {num_partitions - 1})) AS lane", "value", "stop"
        )
        combined = bucketed.unionByName(
            replicated, allowMissingColumns=True
        ).repartitionById(num_partitions, "lane")
        return _with_neighbor_candidates(
            combined, "stop", "PARTITION BY lane", "value", self.k
        )

    def _in_cells(self, queries: DataFrame, value: str) -> DataFrame:
        query_values = (
            queries.selectExpr(f"{value} AS value")
            .distinct()
            .withColumn("cell", self.cell)
        )
        query_cells = query_values.select("cell").distinct()
        cells = _with_neighbor_candidates(
            self.rims.unionByName(query_cells, allowMissingColumns=True),
            "rim",
            "",
            "cell",
            self.k,
        )
        boundary_stops = (
            cells.selectExpr("cell AS borrower", "explode(flatten(nearby)) AS stop")
            .selectExpr("*", "stop.value")
            .withColumn("cell", self.cell)
            .where("cell != borrower")
            .selectExpr("borrower AS cell", "value", "stop")
        )
        candidates = self.stops.join(
            broadcast(query_cells), "cell", "semi"
        ).unionByName(boundary_stops)
        return _with_neighbor_candidates(
            candidates.unionByName(query_values, allowMissingColumns=True),
            "stop",
            "PARTITION BY cell",
            "value",
            self.k,
        )

    def values_near(self, queries: DataFrame, value: str) -> DataFrame:
        """Return the distinct indexed values whose neighbours could change if a point were added or removed at a query."""
        candidates = (
            self._in_lanes(queries, value)
            if self.rims is None
            else self._in_cells(queries, value)
        )
        return candidates.selectExpr("explode(nearby.value) AS value").distinct()

    def nearest(self, queries: DataFrame, value: str, key: str) -> DataFrame:
        """Return one row per query and neighbour, with `rank`, the neighbour's id in column `key`, and `distance`.

        Neighbours are ordered by distance, then id. The distance from queries to points must be less than `FAR`.
        """
        candidate = f"struct({fast_round_sql('abs(near.value - value)')} AS distance, near_id AS id)"
        candidates = f"flatten(transform(nearby, near -> transform(near.ids, near_id -> {candidate})))"
        top_k_expr = f"slice(sort_array({candidates}), 1, {self.k}) AS _best"
        if self.rims is None:
            results = self._in_lanes(queries, value).selectExpr("query.*", top_k_expr)
        else:
            results = skew_aware_join(
                queries,
                self._in_cells(queries, value).selectExpr(
                    f"value AS {value}", top_k_expr
                ),
                [value],
            )
        # With a plain explode, Spark would evaluate each array a second time to check whether it is empty.
        exploded = results.selectExpr(
            *queries.columns, "posexplode_outer(_best) AS (_place, _hit)"
        ).where("_place >= 0")
        return exploded.selectExpr(
            *queries.columns,
            "bigint(_place + 1) AS rank",
            f"_hit.id AS {key}",
            "_hit.distance",
        )


def nearest_neighbors_1d(
    points: DataFrame, key: str, value: str, k: int, size: int
) -> DataFrame:
    """Return query_<key>, rank, `key` and distance for the `k` nearest to each of `size` points, including itself."""
    queries = points.selectExpr(f"{key} AS query_{key}", value)
    return (
        NumberLine.of(points, key, value, k, size)
        .nearest(queries, value, key)
        .drop(value)
    )
