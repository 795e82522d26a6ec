"""Tests for joins, ordering and graph algorithms on skewed data with a hot key."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import assert_same_rows, run_sql, to_tuples
from tunemesh.operators import graph, joins, line_search, ordering
from tunemesh.operators.hierarchy import resolve_ancestors
from tunemesh.plans import catalog, hashing, listening, recommend
from tunemesh.plans.listening_sql import TRANSITION_COUNTS
from tunemesh.workspace import literal_table


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def reference_page_rank(edges: list[tuple], iterations: int) -> list[tuple]:
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        adjacency[node_index[source], node_index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(len(node_index), 1 / len(node_index))
    for _ in range(iterations):
        scores = (
            0.15 / len(node_index) + 0.85 * (scores / adjacency.sum(axis=1)) @ adjacency
        )
    return list(zip(node_index, scores.tolist(), strict=True))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(
    spark, no_broadcasts, monkeypatch, capsys, how
):
    monkeypatch.setattr(joins, "LANE_ROWS", range(10, 20))
    fact_df = spark.range(600).selectExpr(
        "id",
        "CASE WHEN id < 200 THEN 1 WHEN id < 300 THEN 77 WHEN id > 350 THEN id END AS key",
    )
    dimension_df = literal_table(
        spark, [(1, "a"), (1, "b"), (400, "c"), (None, "d")], "key bigint, name string"
    )
    joined_df = joins.skew_aware_join(fact_df, dimension_df, ["key"], how)
    assert "_lane" in get_query_plan(joined_df, capsys)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", how))


def test_hot_key_is_distributed_across_all_partitions(spark, no_broadcasts):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = joins.salted_join(
            spark.range(4000).selectExpr("id AS row", "0L AS id"),
            spark.range(3),
            ["id"],
            lane_rows=range(10, 50),
        )
        partition_sizes = Counter(
            partition
            for (partition,) in to_tuples(joined_df.select(spark_partition_id()))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 2000


@pytest.mark.parametrize("wrap", [False, True])
def test_range_partitioned_group_preserves_order(spark, monkeypatch, wrap):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", range(10, 25))
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 1, 2, rng.randrange(3, 60)]),
            rng.choice([0, rng.randrange(50)]),
            rng.randrange(99),
        )
        for _ in range(400)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [
            {"at": sort_key, "item": item}
            for owner, sort_key, item in sorted(set(rows))
            if owner == group
        ]
        padded = [
            group_rows[-1] if wrap else None,
            *group_rows,
            group_rows[0] if wrap else None,
        ]
        expected += [
            (group, *row.values(), n + 1, len(group_rows), padded[n], padded[n + 2])
            for n, row in enumerate(group_rows)
        ]
    df = literal_table(spark, rows, "owner bigint, at int, item bigint")
    assert_same_rows(
        ordering.with_adjacent(df, "owner", ["at", "item"], wrap), expected
    )


def largest_cell_share(index: line_search.NumberLine) -> float:
    sizes = [size for _, size in to_tuples(index.stops.groupBy("cell").count())]
    return max(sizes) / sum(sizes)


def test_outlier_mean_does_not_skew_cell_sizes(spark):
    points_df = spark.range(60_000).selectExpr(
        "id", "if(id = 0, 1D, round(0.004 + id / 1e8, 9)) AS at"
    )
    assert (
        largest_cell_share(line_search.NumberLine.of(points_df, "id", "at", 5, 60_000))
        < 0.05
    )


def test_hot_hash_bucket_is_distributed_across_cells(spark, samples, monkeypatch):
    build_index = line_search.NumberLine.of
    indexes = []
    monkeypatch.setattr(line_search, "SHORT_LINE_POINTS", 0)
    monkeypatch.setattr(
        line_search.NumberLine,
        "of",
        lambda *args: indexes.append(build_index(*args)) or indexes[-1],
    )
    hashing.lsh_neighbors(spark, str(samples / "sf0.1"), bucket_length=0.9)
    assert largest_cell_share(*indexes) < 0.05


def test_deep_chains_and_long_cycles_resolve_without_broadcasts(spark, no_broadcasts):
    chain = {n: n - 1 for n in range(1, 20)}
    cycle = {100 + n: 100 + (n + 1) % 11 for n in range(11)}
    parents = {0: None, 200: 105, 300: 999} | chain | cycle
    rows_by_id = {
        row.id: row
        for row in resolve_ancestors(
            literal_table(spark, parents.items(), "id bigint, up bigint"), "id", "up"
        ).collect()
    }
    assert (rows_by_id[19].status, rows_by_id[19].chain) == (
        "ok",
        list(range(19, -1, -1)),
    )
    assert (rows_by_id[200].status, sorted(rows_by_id[200].chain)) == (
        "cycle",
        [*range(100, 111), 200],
    )
    assert (rows_by_id[300].status, rows_by_id[300].chain) == ("orphan", [300])


def test_connected_components_finds_path_star_and_pairs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 40)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(n, n + 1) for n in range(2000, 2020, 2)]
    )
    labels_df = graph.connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    )
    components_df = (
        labels_df.groupBy("label")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("label")
    )
    assert_same_rows(
        components_df,
        [
            (0, 150, 151),
            (1000, 1099, 100),
            *((n, n + 1, 2) for n in range(2000, 2020, 2)),
        ],
    )


def test_page_rank_handles_salted_hub_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 8)
    edges = (
        [(-1, n, n % 3 + 1) for n in range(40)]
        + [(n, n * 7 % 40, 2) for n in range(1, 15)]
        + [(3, -1, 1), (2**62, -1, 5)]
    )
    scores_df = graph.page_rank(
        literal_table(spark, edges, "source bigint, target bigint, weight bigint"),
        6,
        0.85,
    )
    assert_same_rows(scores_df, reference_page_rank(edges, 6), 1e-14)


def test_track_centrality_matches_power_iteration(spark, sample):
    expected = reference_page_rank(to_tuples(run_sql(sample, TRANSITION_COUNTS)), 20)
    assert_same_rows(listening.track_centrality(spark, sample), expected, 1e-14)


@pytest.mark.parametrize(
    "job",
    [
        recommend.recommend_tracks,
        catalog.list_audio_files,
        catalog.corpus_reconciliation,
    ],
)
def test_serving_plans_prune_audio_content_and_stay_in_the_jvm(
    spark, sample, capsys, job
):
    plan = get_query_plan(job(spark, sample), capsys)
    assert not any(
        keyword in plan
        for keyword in (
            "content",
            "Python",
            "Arrow",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
        )
    )
