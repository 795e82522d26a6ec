"""Algorithms on track graphs: connected components, PageRank and greedy walks over adjacency lists."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tunemesh.operators.joins import skew_aware_join
from tunemesh.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    ensure_parallelism,
)

EDGES_PER_TASK = 500_000
EDGES_PER_LANE = 500_000
ITERATIONS_PER_STAGE = 5
# Vertex ids stay below 2^51, which leaves the high bits for the salt bucket (lane).
POOL, LANE_SHIFT = -1, 51


def _label_local_components(edges: pa.Table) -> pa.Table:
    """Label each node with the lowest-`priority` node in its connected component, using only the given edges."""
    endpoints = pa.concat_tables(
        [
            edges.select([side, f"{side}_priority"]).rename_columns(
                ["node", "priority"]
            )
            for side in "ab"
        ]
    )
    nodes = pc.unique(
        endpoints.sort_by([("priority", "ascending"), ("node", "ascending")])["node"]
    )
    a, b = (pc.index_in(edges[side], nodes).to_numpy() for side in "ab")
    labels = np.arange(len(nodes))
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return pa.table({"node": nodes, "label": nodes.take(labels)})


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        rows,
        labels.selectExpr(f"node AS {column}", "label AS merged"),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("merged", column)).select(*rows.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and its component `label` for every endpoint of the undirected edges (a, b).

    Each iteration partitions the edges evenly across tasks, contracts each task's local components, and continues on
    the contracted graph. Nodes merge by a hashed priority, so even a long path shrinks by a constant factor per
    iteration (Lacki et al., 2018).
    """
    edges, num_edges = materialize_with_count(edges.select("a", "b"))
    node_type = dict(edges.dtypes)["a"]
    components = None
    for iteration in count():
        num_tasks = max(math.ceil(num_edges / EDGES_PER_TASK), 1)
        priorities = (
            f"xxhash64({side}, {iteration}) AS {side}_priority" for side in "ab"
        )
        with_task = edges.selectExpr(
            "*", *priorities, f"int(pmod(hash(a, b), {num_tasks})) AS task"
        )
        grouped = with_task.repartitionById(num_tasks, "task").groupBy("task")
        local_labels = grouped.applyInArrow(
            _label_local_components, f"node {node_type}, label {node_type}"
        )
        min_label = min_by(
            "label", struct(xxhash64("label", lit(iteration)), "label")
        ).alias("label")
        labels = materialize(
            local_labels
            if num_tasks == 1
            else local_labels.groupBy("node").agg(min_label)
        )
        components = (
            labels
            if components is None
            else materialize(_relabel(components, "label", labels))
        )
        if num_tasks == 1:
            return components
        contracted = _relabel(_relabel(edges, "a", labels), "b", labels).where("a != b")
        remaining = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, num_edges = materialize_with_count(remaining)


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, size: int
) -> DataFrame:
    """Return the probability (`share`) from each salted source (`outlet`) to each `vertex`, including `POOL` edges."""
    sources = nodes.selectExpr(
        "node AS source", "vertex AS sender", "lanes AS sender_lanes", "outflow"
    )
    targets = nodes.selectExpr(
        "node AS target", "vertex", "lanes", "outflow = 0 AS is_dead_end"
    )
    num_pool_salts = math.ceil(size / EDGES_PER_LANE)
    transitions = skew_aware_join(
        skew_aware_join(edges, sources, ["source"]), targets, ["target"]
    ).selectExpr(
        "sender",
        "sender_lanes",
        "vertex",
        "lanes",
        "is_dead_end",
        "weight / outflow AS share",
    )
    pool_transitions = targets.selectExpr(
        f"{POOL}L",
        str(num_pool_salts),
        "vertex",
        "lanes",
        "is_dead_end",
        f"1D / {size}",
    )
    pool = f"struct({POOL}L AS vertex, {num_pool_salts}L AS lanes)"
    # Any score sent to a dangling node is also sent to the pool vertex.
    return transitions.union(pool_transitions).selectExpr(
        f"sender + shiftleft(pmod(xxhash64(vertex), sender_lanes), {LANE_SHIFT}) AS outlet",
        f"inline(if(is_dead_end, array(struct(vertex, lanes), {pool}), array(struct(vertex, lanes))))",
        "share",
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return `node` and PageRank `score` after exactly `iterations` steps over distinct edges (source, target, weight).

    Dangling nodes distribute their score uniformly. A virtual `POOL` vertex holds their total, and its edges also
    guarantee every node a row in every iteration. Each iteration is then one join and one sum with nothing to collect
    to the driver, so several run as one query. Vertices with a very high out-degree are salted.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 1, target, weight * 0, 0) AS (node, weight, links)"
    )
    totals = endpoints.groupBy("node").agg(
        expr("sum(weight) AS outflow"),
        expr(f"greatest(ceil(sum(links) / {EDGES_PER_LANE}), 1) AS lanes"),
    )
    indexed = totals.withColumn("vertex", monotonically_increasing_id())
    nodes, metrics = materialize_with_metrics(
        indexed, size=F.count("*"), dead_ends=expr("count_if(outflow = 0)")
    )
    num_nodes = max(metrics["size"], 1)
    transitions = materialize(_transition_probabilities(edges, nodes, num_nodes))
    initial_score = f"if(vertex = {POOL}, {metrics['dead_ends']}, 1) / {num_nodes}"
    num_salts = F.max("lanes").alias("lanes")
    scores = transitions.groupBy("vertex").agg(
        num_salts, expr(f"{initial_score} AS score")
    )
    updated_score = expr(
        f"(1 - {damping}D) * {initial_score} + {damping}D * sum(score * share) AS score"
    )
    # Without salting, the scores are already partitioned by the next join key.
    join_key = (
        "vertex"
        if num_nodes <= EDGES_PER_LANE
        else f"explode(sequence(vertex, vertex + shiftleft(lanes - 1, {LANE_SHIFT}), {1 << LANE_SHIFT}))"
    )
    for iteration in range(1, iterations + 1):
        source_scores = scores.selectExpr(f"{join_key} AS outlet", "score").hint(
            "shuffle_hash"
        )
        scores = (
            transitions.join(source_scores, "outlet")
            .groupBy("vertex")
            .agg(num_salts, updated_score)
        )
        if iteration % ITERATIONS_PER_STAGE == 0 and iteration < iterations:
            scores = materialize(scores)
    return nodes.join(scores, "vertex").select("node", "score")


def greedy_walks(neighbors: DataFrame, max_steps: int) -> DataFrame:
    """Walk from every node to the best unvisited neighbour up to `max_steps` times, returning start, step, id and cost.

    `neighbors` holds a short ranked list per node, with columns query_id, rank, id and cost.
    """
    ranked = sort_array(collect_list(struct("rank", "id", "cost")))
    adjacency = materialize(
        neighbors.groupBy(col("query_id").alias("at")).agg(ranked.alias("choices"))
    )
    walks = ensure_parallelism(adjacency, "at").selectExpr(
        "at AS start", "slice(choices, 1, 0) AS taken", "at"
    )
    unvisited = "filter(choices, choice -> choice.id != start AND NOT array_contains(taken.id, choice.id))"
    next_step = f"explode(array(slice(coalesce({unvisited}, array()), 1, 1))) AS move"
    for _ in range(max_steps):
        # This is a no-op for a finished walk, which still has no unvisited neighbours.
        with_step = skew_aware_join(walks, adjacency, ["at"], "left").selectExpr(
            "start", "taken", "at", next_step
        )
        walks = with_step.selectExpr(
            "start",
            "concat(taken, move) AS taken",
            "coalesce(get(move, 0).id, at) AS at",
        )
    return walks.selectExpr("start", "posexplode(taken)").selectExpr(
        "start", "pos + 1 AS step", "col.id", "col.cost"
    )
