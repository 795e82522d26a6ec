"""Nearest-neighbour and radius joins for vectors of any dimension.

Points are partitioned into *cells*, spatial regions fitted on a sample. Each query searches its own cell first to
get a search radius, and is then routed only to the other cells that intersect that radius (Lu et al., 2012).
Cells with many points are split into *shards* and cells with many queries are replicated across *lanes*, so each
task gets one *tile* of bounded size regardless of skew. A task holds its tile's points in memory and streams the
queries. When many tiles need the same points and queries, groups of tiles share one shuffled copy. Neither side is
broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from tunemesh.operators.blocks import partition_by_block, union_with_padding
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.ranking import top_k
from tunemesh.operators.regions import METRICS, Boxes, NormBands
from tunemesh.operators.task_input import GrowableArray, split_batches_by_flag
from tunemesh.operators.tile_search import TIE_TOLERANCE, Tile, positions_within_groups
from tunemesh.sources.stored import load_model, save_model
from tunemesh.workspace import materialize, materialize_with_count, task_count

CELL_POINTS = 100_000
LANE_ROWS = range(1_000, 100_000)
# Load that an excluded pair adds to a lane, relative to one query.
EXCLUSION_WEIGHT = 0.05
# Approximate number of shards per tile group. Within a group, shards share queries and lanes share points.
GROUP_SHARDS = 4
# These two limits cap the sample, which holds the only vectors collected to the driver.
SAMPLE_PER_CELL = 64
CELL_LIMIT = 8_192
ROUTING_BLOCK = 512
QUERY_BLOCK = 4_096
POINT, QUERY, EXCLUSION = range(3)
UNEQUAL_LENGTHS = "all vectors must have the same length"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if pc.count_distinct(pc.list_value_length(vectors), mode="all").as_py() != 1:
        raise ValueError(UNEQUAL_LENGTHS)
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _find_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _with_computed_column(
    rows: DataFrame, name: str, kind: str, compute: Callable[[pa.RecordBatch], pa.Array]
) -> DataFrame:
    """Add column `name` of type `kind` by applying `compute` to small blocks of rows."""

    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROUTING_BLOCK):
                block = batch.slice(start, ROUTING_BLOCK)
                yield block.append_column(name, compute(block))

    return rows.mapInArrow(
        add_column, rows.withColumn(name, lit(None).cast(kind)).schema
    )


def _assign_cell(
    rows: DataFrame, cell_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add a `cell` column with the cell that `cell_fn` assigns to each vector."""
    return _with_computed_column(
        rows,
        "cell",
        "int",
        lambda block: pa.array(cell_fn(_to_matrix(block["vector"])), pa.int32()),
    )


def _route_to_cells(
    rows: DataFrame, mask_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Add each row's target `cells`, dropping rows with none. `mask_fn` maps a block to a row-by-cell mask."""

    def list_cells(block: pa.RecordBatch) -> pa.Array:
        row_idx, cells = np.nonzero(mask_fn(block))
        return pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(block.num_rows + 1)),
            cells.astype(np.int32),
        )

    return _with_computed_column(rows, "cells", "array<int>", list_cells).where(
        "size(cells) > 0"
    )


def _assign_default_cell(rows: DataFrame | None) -> DataFrame | None:
    return None if rows is None else rows.withColumn("cell", lit(0))


def _route_to_own_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cells", array("cell"))


def _cell_sizes(rows: DataFrame, cells: int, size: str = "count(*)") -> list[int]:
    counts = dict(rows.groupBy("cell").agg(expr(size)).collect())
    return [counts.get(cell, 0) for cell in range(cells)]


def _may_exceed_duplicate_limit(points: DataFrame, limit: int) -> bool:
    """Check whether any vector may occur more than `limit` times, shuffling only hashes."""
    return (
        not points.groupBy(xxhash64("vector"))
        .count()
        .where(col("count") > limit)
        .isEmpty()
    )


def _tile_numbers(lanes: list[int], shards: list[int]) -> list[int]:
    """Return tile ids in (cell, shard, lane) order, assigned so that nearby ids share points or queries."""
    lane_counts = np.repeat(lanes, shards)
    lane_counts = lane_counts[lane_counts > 0]
    shard_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)
    return np.argsort(
        np.lexsort(
            (
                (positions_within_groups(shard_ids) + 0.5) / lane_counts[shard_ids],
                shard_ids // GROUP_SHARDS,
            )
        )
    ).tolist()


def _tiled(
    points: DataFrame,
    routed_queries: DataFrame,
    excluded: DataFrame | None,
    lanes: list,
    shards: list,
) -> DataFrame:
    """Union points, queries and exclusions, tagged with `role` and `tiles`. Each lane is a query_id hash range."""
    offsets = [0, *accumulate(a * b for a, b in zip(lanes, shards, strict=True))]
    layout = lanes, shards, offsets, _tile_numbers(lanes, shards) or [0]
    lane_counts, shard_counts, cell_offsets, tile_ids = (
        expr(f"array({str(values)[1:-1]})") for values in layout
    )

    def get_tile_id(
        cell: Column, shard: Column | None = None, lane: Column | None = None
    ) -> Column:
        shard = pmod(xxhash64("id"), shard_counts[cell]) if shard is None else shard
        lane = (
            shiftright(pmod(xxhash64("query_id"), 2**32) * lane_counts[cell], 32)
            if lane is None
            else lane
        )
        return get(
            tile_ids,
            (cell_offsets[cell] + shard * lane_counts[cell] + lane).cast("int"),
        )

    def get_shard_tiles(cell: Column) -> Column:
        return transform(
            sequence(lit(0), shard_counts[cell] - 1),
            lambda shard: get_tile_id(cell, shard=shard),
        )

    def is_searched(cell: Column) -> Column:
        return lane_counts[cell] > 0

    def tag_rows(rows: DataFrame, role: int, tiles: Column, *columns: str) -> DataFrame:
        return rows.select(tiles.alias("tiles"), lit(role).alias("role"), *columns)

    point_cell = col("cell")
    query_tiles = flatten(transform(F.filter("cells", is_searched), get_shard_tiles))
    point_tiles = transform(
        sequence(lit(0), lane_counts[point_cell] - 1),
        lambda lane: get_tile_id(point_cell, lane=lane),
    )
    rows = union_with_padding(
        tag_rows(routed_queries, QUERY, query_tiles, "query_id", "vector", "radius"),
        tag_rows(
            points.where(is_searched(point_cell)), POINT, point_tiles, "id", "vector"
        ),
    )
    if excluded is None:
        return rows
    exclusion_rows = tag_rows(
        excluded.where(is_searched(point_cell)),
        EXCLUSION,
        array(get_tile_id(point_cell)),
        "query_id",
        "id",
    )
    return union_with_padding(rows, exclusion_rows)


def _read_points(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray] | None:
    """Return the ids and vectors of a tile's points, or None if it has no points."""
    ids = []
    values = GrowableArray(np.float64)
    lengths = set()
    for batch in batches:
        # A column shares memory with its whole batch, so copy it to let the batch be freed.
        ids.append(pa.concat_arrays([batch["id"]]))
        values.extend(vectors := _to_matrix(batch["vector"]))
        lengths.add(vectors.shape[1])
    if len(lengths) > 1:
        raise ValueError(UNEQUAL_LENGTHS)
    return (
        (pa.concat_arrays(ids), values.array().reshape(-1, *lengths)) if ids else None
    )


def _rebatch_by_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by query_id into small tables, keeping each query together with its exclusions."""
    buffer, load = [], 0
    for batch in batches:
        query_count = pc.equal(batch["role"], QUERY).true_count
        buffer.append(batch)
        load += query_count + EXCLUSION_WEIGHT * (batch.num_rows - query_count)
        if load >= 2 * QUERY_BLOCK:
            table = pa.Table.from_batches(buffer)
            last_query_start = pc.index(
                table["query_id"], table["query_id"][-1]
            ).as_py()
            buffer = table[last_query_start:].to_batches()
            load = 0
            yield table[:last_query_start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _make_tile_searcher(
    metric: type, k: int | None, exclude_self: bool = False, ascending: bool = False
) -> Callable:
    """Build a mapInArrow function that runs a top-`k` search on one tile, or a radius search if `k` is None.

    Its input must be the points sorted by id, followed by the queries and exclusions sorted by query_id.
    """

    def search_queries(
        tile: Tile, ids: pa.Array, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        queries, excluded = (
            rows.filter(pc.equal(rows["role"], role)) for role in (QUERY, EXCLUSION)
        )
        if not queries.num_rows:
            return
        query_ids = queries["query_id"].combine_chunks()
        excluded_pairs = np.column_stack(
            [
                _find_indices(excluded["query_id"], query_ids),
                _find_indices(excluded["id"], ids),
            ]
        )
        if exclude_self:
            excluded_pairs = np.vstack(
                [
                    excluded_pairs,
                    np.column_stack(
                        [np.arange(len(query_ids)), _find_indices(query_ids, ids)]
                    ),
                ]
            )
        excluded_pairs = excluded_pairs[(excluded_pairs >= 0).all(axis=1)]
        vectors = _to_matrix(queries["vector"])
        radius = queries["radius"].to_numpy()
        for start in range(0, len(vectors), QUERY_BLOCK):
            block = slice(start, start + QUERY_BLOCK)
            if k is None:
                results = tile.within(vectors[block], radius[block])
            else:
                block_exclusions = excluded_pairs[
                    (block.start <= excluded_pairs[:, 0])
                    & (excluded_pairs[:, 0] < block.stop)
                ] - [start, 0]
                results = [
                    tile.nearest(vectors[block], radius[block], block_exclusions, k)
                ]
            for query_idx, point_idx, costs in results:
                columns = [
                    query_ids.take(query_idx + start),
                    positions_within_groups(query_idx) + 1,
                    ids.take(point_idx),
                    costs,
                ]
                hits = pa.record_batch(columns, ["query_id", "rank", "id", "cost"])
                yield (
                    hits.filter(pc.less(hits["query_id"], hits["id"]))
                    if ascending
                    else hits
                )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        point_batches, query_batches = split_batches_by_flag(batches, "is_point")
        ids, vectors = _read_points(point_batches) or (None, None)
        tile = None if ids is None else Tile(metric, vectors)
        for rows in _rebatch_by_query(query_batches):
            if tile is not None:
                yield from search_queries(tile, ids, rows)

    return search_tile


@dataclass(frozen=True)
class VectorIndex:
    """Distributed vector index. Each point has a unique `id`, a finite `vector` and an assigned `cell`.

    Each query has a unique `query_id` and a `vector`. Searches return `cost`: the distance or negative inner
    product, rounded to nine decimals. Points and queries are read more than once, so they should be cheap to scan.
    """

    points: DataFrame
    sizes: list[int]
    metric: str
    cells: Boxes | NormBands | None

    @classmethod
    def build(
        cls,
        points: DataFrame,
        metric: str = "euclidean",
        depth: int | None = None,
        size: int | None = None,
        cell_count: int | None = None,
    ) -> "VectorIndex":
        """Partition the points into `cell_count` cells, or task-sized cells by default. Pass `size` to skip a count.

        Set `depth` to the most neighbours any search needs, including exclusions, to drop duplicate vectors beyond it.
        """
        size = points.count() if size is None else size
        if size <= (0 if cell_count else CELL_POINTS):
            return cls(points.withColumn("cell", lit(0)), [size], metric, None)
        if depth is not None and _may_exceed_duplicate_limit(points, depth):
            points, size = materialize_with_count(
                top_k(points, ["vector"], ["id"], depth).drop("rank")
            )
        target_cell_count = min(cell_count or math.ceil(size / CELL_POINTS), CELL_LIMIT)
        fraction = min(1.0, max(target_cell_count * SAMPLE_PER_CELL, 4_096) / size)
        sample = (
            points.where(pmod(xxhash64("id"), 2**32) < fraction * 2**32)
            .toArrow()
            .sort_by("id")
        )
        cells, _ = METRICS[metric].fit(
            _to_matrix(sample["vector"]), target_cell_count, covering=True
        )
        assigned_points = materialize(_assign_cell(points, cells.home))
        return cls(
            assigned_points, _cell_sizes(assigned_points, len(cells)), metric, cells
        )

    def save(self, path: str, **extra_settings) -> None:
        """Save the points and cells to `path`, along with any `extra_settings`."""
        cells = self.cells and {
            name: values.tolist() for name, values in vars(self.cells).items()
        }
        settings = {
            "sizes": self.sizes,
            "metric": self.metric,
            "cells": cells,
            **extra_settings,
        }
        save_model(self.points.sparkSession, path, settings, points=self.points)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        model = load_model(spark, path)
        metric = model.settings["metric"]
        cell_fields = model.settings["cells"]
        cells = cell_fields and METRICS[metric](
            **{name: np.array(values) for name, values in cell_fields.items()}
        )
        return cls(model.table("points"), model.settings["sizes"], metric, cells)

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = False,
        excluded: DataFrame | None = None,
        reach: float = 1.0,
    ) -> DataFrame:
        """Return query_id, rank, id and cost for each query's `k` nearest points, ranked by cost and then id.

        With `exclude_self`, the queries must be the indexed points themselves, and self-matches are skipped.
        `excluded` lists (query_id, id) pairs to skip. A `reach` below 1 makes a distance search approximate:
        it prunes cells that barely overlap a query's radius, and each result is at most 1 / reach times as far as
        the true neighbour of that rank. Search within a cell is exact, so recall depends only on cell pruning.
        """
        searcher = _make_tile_searcher(METRICS[self.metric], k, exclude_self)
        cells = self.cells
        unbounded_queries = queries.select(
            "query_id", "vector", lit(math.inf).alias("radius")
        )
        if cells is None:
            loads = self.sizes if exclude_self else None
            return self._meet(
                _route_to_own_cell(_assign_default_cell(unbounded_queries)),
                searcher,
                _assign_default_cell(excluded),
                loads,
            )
        if excluded is not None:
            excluded = materialize(
                skew_aware_join(excluded, self.points.select("id", "cell"), ["id"])
            )

        def find_remaining_cells(block: pa.RecordBatch) -> np.ndarray:
            limit = reach * block["radius"].to_numpy() + TIE_TOLERANCE
            cell_mask = cells.floors(_to_matrix(block["vector"])) <= limit[:, None]
            cell_mask[np.arange(block.num_rows), block["first"].to_numpy()] = False
            return cell_mask

        assigned_queries = materialize(
            _assign_cell(
                unbounded_queries, lambda vectors: cells.floors(vectors).argmin(axis=1)
            )
        )
        initial_hits = self._meet(
            _route_to_own_cell(assigned_queries), searcher, excluded
        )
        initial_hits = materialize(top_k(initial_hits, ["query_id"], ["cost", "id"], k))
        radii = initial_hits.where(col("rank") == k).select("query_id", "cost")
        bounded_queries = assigned_queries.join(radii, "query_id", "left").selectExpr(
            "query_id", "vector", "coalesce(cost, radius) AS radius", "cell AS first"
        )
        remaining_hits = self._meet(
            materialize(
                _route_to_cells(bounded_queries, find_remaining_cells).drop("first")
            ),
            searcher,
            excluded,
        )
        return top_k(
            initial_hits.unionByName(remaining_hits), ["query_id"], ["cost", "id"], k
        )

    def within(
        self, queries: DataFrame, radius: float, ascending: bool = False
    ) -> DataFrame:
        """Return query_id, id and cost for all pairs with cost <= `radius`. If `ascending`, require query_id < id."""
        cells = self.cells
        bounded_queries = queries.select(
            "query_id", "vector", lit(float(radius)).alias("radius")
        )

        def find_cells_in_radius(block: pa.RecordBatch) -> np.ndarray:
            return cells.floors(_to_matrix(block["vector"])) <= radius + TIE_TOLERANCE

        routed_queries = (
            _route_to_own_cell(_assign_default_cell(bounded_queries))
            if cells is None
            else _route_to_cells(bounded_queries, find_cells_in_radius)
        )
        return self._meet(
            routed_queries,
            _make_tile_searcher(METRICS[self.metric], None, ascending=ascending),
        ).drop("rank")

    def _meet(
        self,
        routed_queries: DataFrame,
        searcher: Callable,
        excluded: DataFrame | None = None,
        loads: list[int] | None = None,
    ) -> DataFrame:
        """Co-partition queries with the points in their `cells` and search one tile per shard and lane."""
        load_rows = routed_queries.selectExpr(
            "explode(cells) AS cell", "true AS is_query"
        )
        if excluded is not None:
            load_rows = load_rows.union(excluded.selectExpr("cell", "false"))
        cell_load_sql = (
            f"if(any(is_query), ceil(sum(if(is_query, 1, {EXCLUSION_WEIGHT}D))), 0)"
        )
        loads = loads or _cell_sizes(load_rows, len(self.sizes), cell_load_sql)
        loads = [
            load if size else 0 for load, size in zip(loads, self.sizes, strict=True)
        ]
        total_load = max(sum(loads), 1)
        num_tasks = task_count(routed_queries.sparkSession, total_load, LANE_ROWS)
        lanes = [
            max(num_tasks * load // total_load, math.ceil(load / LANE_ROWS.stop))
            for load in loads
        ]
        shards = [max(math.ceil(size / (2 * CELL_POINTS)), 1) for size in self.sizes]

        tiled = _tiled(self.points, routed_queries, excluded, lanes, shards)
        dtypes = dict(tiled.dtypes)
        result_schema = f"query_id {dtypes['query_id']}, rank bigint, id {dtypes['id']}, cost double"
        # Replication exceeds the input size only when there are multiple cells with several lanes each.
        share_copies = self.cells is not None and sum(lanes) > 2 * np.count_nonzero(
            lanes
        )
        partitioned = partition_by_block(
            tiled, "tiles", max(int(np.dot(lanes, shards)), 1), share_copies
        )
        # Each task gets one tile. Points have a null query_id, so they sort first.
        sorted_rows = partitioned.sortWithinPartitions("query_id", "role", "id")
        return sorted_rows.withColumn("is_point", col("role") == POINT).mapInArrow(
            searcher, result_schema
        )


def knn_self_join(points: DataFrame, k: int, size: int | None = None) -> DataFrame:
    """Return the exact `k` nearest neighbours of every point, excluding self-matches."""
    index = VectorIndex.build(points, depth=k + 1, size=size)
    return index.nearest(
        points.withColumnRenamed("id", "query_id"), k, exclude_self=True
    )


def knn_with_exclusions(
    points: DataFrame,
    queries: DataFrame,
    excluded: DataFrame,
    k: int,
    metric: str = "euclidean",
    size: int | None = None,
) -> DataFrame:
    """Return the exact `k` nearest points for every query, skipping any number of `excluded` (query_id, id) pairs."""
    size = points.count() if size is None else size
    depth = None
    if size > CELL_POINTS:
        depth = k + (
            excluded.groupBy("query_id").count().agg(F.max("count")).first()[0] or 0
        )
    return VectorIndex.build(points, metric, depth, size).nearest(
        queries, k, excluded=excluded
    )
