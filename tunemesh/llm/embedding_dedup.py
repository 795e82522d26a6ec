"""Near-duplicate detection on embeddings using an inverted multi-index.

Each distinct vector is assigned to one index cell and probes as many of its nearest cells as the target recall requires.
The vectors probing a cell (queries) are compared exactly with those assigned to it (candidates). Matching pairs, or
links, are never shuffled: each task emits only per-vector link counts and local connected component labels.

Each large cluster of near-duplicates has a *core*: the vectors within half the threshold angle of its centroid. By the
triangle inequality every pair in a core is linked, so those links are counted without pairwise comparison.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    lpad,
    percentile,
    posexplode,
    when,
    xxhash64,
)

from tunemesh.llm.models import sample_by_hash
from tunemesh.llm.multi_index import MultiIndex
from tunemesh.llm.ragged import RaggedArray
from tunemesh.operators.graph import connected_components
from tunemesh.operators.joins import skew_aware_join
from tunemesh.workspace import literal_table, materialize

log = logging.getLogger(__name__)

# Oversized cells are split into tiles of about this many candidates (residents) and queries (visitors).
# Each tile is processed as a separate group.
TILE_RESIDENTS = 2048
TILE_VISITORS = 8192
# Minimum sampled size and minimum estimated total size for a cluster to get a core.
CORE_SAMPLED, CORE_VECTORS = 8, 512
BLOCK_COSINES = 1 << 21
FINDINGS = "node string, gained bigint, joins string"


@dataclass(frozen=True)
class IndexSettings:
    """Cosine similarity threshold, target recall and index training limits.

    Codebooks are trained on at most `sample_vectors` distinct vectors, sampled by hash, and sized for about
    `cell_vectors` vectors per cell. The first `recall_queries` sampled vectors are searched by brute force against all
    vectors to determine how many cells to probe. Every vector is indexed and searched.
    """

    threshold: float = 0.95
    target_recall: float = 0.95
    cell_vectors: int = 64
    sample_vectors: int = 32_768
    recall_queries: int = 1024
    seed: int = 42


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _row_blocks(rows: int, columns: int) -> Iterator[slice]:
    step = max(BLOCK_COSINES // max(columns, 1), 1)
    return (slice(start, start + step) for start in range(0, rows, step))


def _estimate_probes_from_sample(
    vectors: DataFrame, index: MultiIndex, queries: pa.Table, settings: IndexSettings
) -> int:
    """Estimate the probes needed for the target recall, using a brute-force search of all vectors as ground truth."""
    query_vectors = _l2_normalize(_to_matrix(queries["embedding"]))
    query_nodes = queries["node"].to_numpy()

    def count_links_by_probe_depth(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in _row_blocks(len(batch), len(query_vectors))
        ):
            unit_vectors = _l2_normalize(_to_matrix(block["embedding"]))
            nodes = block["node"].to_numpy(zero_copy_only=False)
            is_match = query_vectors @ unit_vectors.T >= settings.threshold
            cells = index.nearest_cells(unit_vectors, 1)[:, 0]
            probe_depths = [np.zeros(0, np.int64)]
            for query in np.flatnonzero(is_match.any(axis=1)):
                neighbors = np.flatnonzero(is_match[query])
                probe_depths.append(
                    index.visits_until(
                        query_vectors[query],
                        cells[neighbors[nodes[neighbors] != query_nodes[query]]],
                    )
                )
            yield pa.record_batch(
                list(np.unique_counts(np.concatenate(probe_depths))),
                ["visits", "links"],
            )

    histogram = vectors.select("node", "embedding").mapInArrow(
        count_links_by_probe_depth, "visits bigint, links bigint"
    )
    return math.ceil(
        histogram.agg(
            percentile("visits", settings.target_recall, col("links"))
        ).first()[0]
        or 1
    )


def _estimate_probes_at_threshold(
    index: MultiIndex, queries: np.ndarray, settings: IndexSettings, rng
) -> int:
    """Estimate the probes needed for the target recall on synthetic neighbors exactly at the similarity threshold.

    These are the weakest possible links, and a sample of real data may not contain any.
    """
    if queries.shape[1] < 2:
        return 1
    queries = np.resize(queries, (settings.recall_queries, queries.shape[1]))
    noise = rng.standard_normal(queries.shape)
    orthogonal = _l2_normalize(
        noise - (noise * queries).sum(axis=1, keepdims=True) * queries
    )
    cells = index.nearest_cells(
        settings.threshold * queries
        + math.sqrt(1 - settings.threshold**2) * orthogonal,
        1,
    )
    probe_depths = [
        index.visits_until(query, cell)
        for query, cell in zip(queries, cells, strict=True)
    ]
    return math.ceil(np.quantile(probe_depths, settings.target_recall))


def _find_dense_centroids(
    sample: np.ndarray, size: int, settings: IndexSettings
) -> np.ndarray:
    """Return the normalized centroid of each large cluster, using the first sampled vectors as seeds."""
    seeds = sample[: settings.recall_queries]
    min_cluster_size = max(CORE_SAMPLED, CORE_VECTORS * len(sample) / size)
    is_unassigned = np.ones(len(sample), bool)
    centroids = [sample[:0]]
    for block in _row_blocks(len(seeds), len(sample)):
        for is_neighbor in seeds[block] @ sample.T >= settings.threshold:
            if np.count_nonzero(is_neighbor & is_unassigned) >= min_cluster_size:
                centroids.append(
                    _l2_normalize(
                        sample[is_neighbor & is_unassigned].sum(axis=0, keepdims=True)
                    )
                )
                is_unassigned &= ~is_neighbor
    return np.vstack(centroids)


def _assign_cells(vectors: DataFrame, size: int, settings: IndexSettings) -> DataFrame:
    """Fit the index and add each vector's `cells` to probe (assigned cell first) and its `core` (-1 if none)."""
    sample = sample_by_hash(
        vectors.select("node", "embedding"), "node", size, settings.sample_vectors
    ).toArrow()
    unit_sample = _l2_normalize(_to_matrix(sample["embedding"]))
    rng = np.random.default_rng(settings.seed)
    n_codewords = min(
        math.ceil(math.sqrt(size / settings.cell_vectors)),
        math.ceil(len(unit_sample) / 4),
    )
    index = MultiIndex.fit(unit_sample, n_codewords, rng)
    centroids = _find_dense_centroids(unit_sample, size, settings)
    sample_probes = _estimate_probes_from_sample(
        vectors, index, sample[: settings.recall_queries], settings
    )
    n_probes = max(
        sample_probes,
        _estimate_probes_at_threshold(
            index, unit_sample[: settings.recall_queries], settings, rng
        ),
    )
    log.info(
        "each of %d vectors visits %d of %d cells", size, n_probes, index.cell_count
    )
    half_angle_cosine = math.sqrt((1 + settings.threshold) / 2) + 1e-9

    @arrow_udf("cells array<int>, core int")
    def assign_cells_and_core(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalize(_to_matrix(embeddings))
        cells = RaggedArray(
            index.nearest_cells(unit_vectors, n_probes).ravel(),
            np.arange(len(unit_vectors) + 1) * n_probes,
        )
        cores = np.where(
            unit_vectors @ centroids.T >= half_angle_cosine,
            np.arange(len(centroids), dtype=np.int32),
            -1,
        )
        return pa.StructArray.from_arrays(
            [cells.to_arrow(), cores.max(axis=1, initial=-1)], ["cells", "core"]
        )

    return vectors.withColumn("place", assign_cells_and_core("embedding")).select(
        "node", "copies", "embedding", "place.*"
    )


def _merge_labels(
    labels: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    adjacency: np.ndarray,
) -> None:
    """Propagate each connected component's minimum label in place, merging this block's links with earlier ones."""
    endpoints = np.concatenate([queries, candidates])
    while True:
        query_neighbor_labels = np.where(
            adjacency, labels[candidates], len(labels)
        ).min(axis=1)
        neighbor_labels = np.append(
            query_neighbor_labels,
            np.where(adjacency, labels[queries, None], len(labels)).min(axis=0),
        )
        if (neighbor_labels >= labels[endpoints]).all():
            return
        np.minimum.at(labels, labels[endpoints], neighbor_labels)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Compare a tile's queries with its candidates.

    Returns each matched `node` with its link count (`gained`) and its local component's representative (`joins`).
    Two vectors that probe each other's cells are compared twice; the link is counted when the smaller node is the query.
    """
    tile = tile.sort_by("node")
    unit_vectors = _l2_normalize(_to_matrix(tile["embedding"]))
    cells = _to_matrix(tile["cells"])
    copies = tile["copies"].to_numpy()
    all_queries, all_candidates = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("visits", "resides")
    )
    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile), dtype=np.int32)
    for block in _row_blocks(len(all_queries), len(all_candidates)):
        is_match = (
            unit_vectors[all_queries[block]] @ unit_vectors[all_candidates].T
            >= threshold
        ) & (all_queries[block, None] != all_candidates)
        row_mask = is_match.any(axis=1)
        column_mask = is_match.any(axis=0)
        if not row_mask.any():
            continue
        queries, candidates, is_match = (
            all_queries[block][row_mask],
            all_candidates[column_mask],
            is_match[row_mask][:, column_mask],
        )
        query_cells, inverse_indices = np.unique_inverse(cells[queries, 0])
        is_mutual = np.array(
            [(cells[candidates] == cell).any(axis=1) for cell in query_cells]
        )[inverse_indices]
        unique_links = is_match & (~is_mutual | (queries[:, None] < candidates))
        link_counts[queries] += unique_links @ copies[candidates]
        link_counts[candidates] += copies[queries] @ unique_links
        _merge_labels(labels, queries, candidates, unique_links)
    matched = np.flatnonzero(link_counts)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(matched),
            "gained": link_counts[matched],
            "joins": nodes.take(labels[matched]),
        }
    )


def _tiled(placed: DataFrame) -> DataFrame:
    """Replicate each vector to every tile where it is a query (`visits`) or a candidate (`resides`).

    A cell's candidates are grouped by core (`host`), and vectors never probe their own core. Within each group,
    candidates are hash-partitioned into `blocks` and queries into `lanes`, with one tile per block and lane. Most cells
    have a single group with a single tile.
    """
    probes = placed.select("*", posexplode("cells").alias("stop", "cell"))
    counts = probes.groupBy("cell", "core").agg(
        F.expr("count_if(stop = 0) residents"), F.expr("count(*) visitors")
    )
    tile_grids = counts.selectExpr(
        "cell",
        "core AS host",
        f"ceil(residents / {TILE_RESIDENTS}) AS blocks",
        f"ceil((sum(visitors) OVER (PARTITION BY cell) - if(core < 0, 0, visitors)) / {TILE_VISITORS}) AS lanes",
        "max(core) OVER (PARTITION BY cell) >= 0 AS has_cores",
    )
    non_default_grids = materialize(
        tile_grids.where("has_cores OR blocks != 1 OR lanes != 1")
    )
    tile_exprs = {
        "own_block": "pmod(xxhash64(node, 0), blocks)",
        "own_lane": "pmod(xxhash64(node, 1), lanes)",
        "visited": "if(core < 0 OR core != host, sequence(own_lane, blocks * lanes - 1, lanes), array())",
        "inhabited": "if(stop = 0 AND core = host, sequence(own_block * lanes, (own_block + 1) * lanes - 1), array())",
    }
    probes_with_grids = probes.join(non_default_grids, "cell", "left").fillna(
        {"host": -1, "blocks": 1, "lanes": 1}
    )
    return (
        probes_with_grids.where("blocks > 0 AND lanes > 0")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in tile_exprs.items()))
        .withColumn("tile", explode(array_union("visited", "inhabited")))
        .withColumn("visits", F.expr("size(visited) > 0 AND tile % lanes = own_lane"))
        .withColumn(
            "resides", F.expr("size(inhabited) > 0 AND tile DIV lanes = own_block")
        )
        .select(
            "cell",
            "host",
            "tile",
            "node",
            "copies",
            "embedding",
            "cells",
            "visits",
            "resides",
        )
    )


def _find_similar_vectors(
    vectors: DataFrame, size: int, settings: IndexSettings
) -> DataFrame:
    """Return link counts and local component labels from all tiles and cores, for distinct vectors of equal dimension."""
    assignments = materialize(_assign_cells(vectors, size, settings))
    tiles = _tiled(assignments).groupBy("cell", "host", "tile")
    tile_results = tiles.applyInArrow(
        lambda tile: _compare_tile(settings.threshold, tile), FINDINGS
    )
    core_members = assignments.where("core >= 0")
    # Safe to broadcast: there are at most `recall_queries` cores.
    cores = broadcast(
        core_members.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("node").alias("joins")
        )
    )
    return tile_results.union(
        core_members.join(cores, "core").selectExpr("node", "total - copies", "joins")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the smallest id in the connected component) and `kept` for every row.

    A link is a pair whose double-precision cosine similarity is at least the threshold. There are no false positives.
    Recall is near the target for pairs at the threshold and higher for more similar pairs. Identical vectors are always
    linked and are deduplicated before the search.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, have no links. Vectors of
    different dimensions are never linked. Duplicate rows count as separate copies, and all are `kept` if their id is
    the smallest. A row with a null `vec_id` is linked as usual but never kept. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (0 < settings.threshold <= 1 and 0 < settings.target_recall <= 1):
        raise ValueError("threshold and target recall must be above 0 and at most 1")
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    # Key each distinct vector by a 128-bit hash so duplicates can be grouped without shuffling every full vector.
    hash_parts = (
        lpad(F.hex(xxhash64(lit(salt), "embedding")), 16, "0") for salt in range(2)
    )
    keyed_vectors = embeddings.select(
        "vec_id", when(is_valid, concat(*hash_parts)).alias("node"), "embedding"
    )
    agg_exprs = (
        count("*").alias("copies"),
        F.min("vec_id").alias("least"),
        first("embedding").alias("embedding"),
    )
    distinct_vectors = materialize(
        keyed_vectors.where("node IS NOT NULL").groupBy("node").agg(*agg_exprs)
    )

    counts_by_dim = (
        distinct_vectors.groupBy(F.size("embedding"))
        .count()
        .where("count > 1")
        .collect()
    )
    matches_by_dim = (
        _find_similar_vectors(
            distinct_vectors.where(F.size("embedding") == dim), size, settings
        )
        for dim, size in counts_by_dim
    )
    matches = materialize(
        reduce(
            DataFrame.union,
            matches_by_dim,
            literal_table(embeddings.sparkSession, [], FINDINGS),
        )
    )

    labels = connected_components(
        matches.where("node != joins").selectExpr("node AS a", "joins AS b").distinct()
    )
    link_counts = matches.groupBy("node").agg(F.sum("gained").alias("gained"))
    nodes = (
        distinct_vectors.drop("embedding")
        .join(labels, "node", "left")
        .join(link_counts, "node", "left")
    )
    node_stats = nodes.selectExpr(
        "node",
        "least",
        "nvl(label, node) AS label",
        "copies - 1 + nvl(gained, 0) AS n_links",
    )
    linked_nodes = materialize(node_stats.where("n_links > 0"))
    component_ids = materialize(
        linked_nodes.groupBy("label").agg(F.min("least").alias("component_id"))
    )
    node_components = materialize(
        skew_aware_join(linked_nodes, component_ids, ["label"]).select(
            "node", "n_links", "component_id"
        )
    )

    row_keys = materialize(
        keyed_vectors.select("vec_id", coalesce("node", lit("")).alias("node"))
    )
    return (
        skew_aware_join(row_keys, node_components, ["node"], "left")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("nvl(vec_id = component_id, false)"))
    )
