"""Test source mixing against hand-computed targets and a reference implementation of Pareto sampling."""

import math
import struct
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tunemesh.llm import jobs, mixing
from tunemesh.llm.mixing import MixSettings, mix_sources, repeat_rows


def reference_targets(
    sizes: dict, weights: dict, total: float, max_copies: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in capped_targets]
        size_per_weight = (total - sum(capped_targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped_sources
            if size_per_weight * weights[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: size_per_weight * weights[source] for source in uncapped_sources
            }
        capped_targets |= newly_capped


def pareto_rank(row) -> float:
    hashed = 42
    for value in (
        struct.pack("<i", 42),
        struct.pack("<q", row.doc_id),
        struct.pack("<q", row.size),
    ):
        hashed = xxhash.xxh64_intdigest(value, hashed)
    uniform = ((hashed >> 12) + 0.5) / 2**52
    inclusion_prob = row.expected % 1
    return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))


def reference_sample(rows: list) -> dict:
    copies = {row.doc_id: math.floor(row.expected + 1e-9) for row in rows}
    remaining_budget = rows[0].target - sum(
        row.size * copies[row.doc_id] for row in rows
    )
    for row in sorted(
        (row for row in rows if row.expected - copies[row.doc_id] > 1e-9),
        key=pareto_rank,
    ):
        if row.size / 2 > remaining_budget:
            break
        copies[row.doc_id] += 1
        remaining_budget -= row.size
    return copies


@pytest.mark.parametrize("bins", [1, mixing.RANK_BINS])
def test_source_mix_matches_full_sort_on_sample_data(spark, sample, monkeypatch, bins):
    monkeypatch.setattr(mixing, "RANK_BINS", bins)
    word_counts = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_sample_rows(sample, "documents")
    }
    by_source = defaultdict(list)
    for row in jobs.source_mix(spark, sample).collect():
        by_source[row.source].append(row)
    assert {
        row.doc_id: row.size for rows in by_source.values() for row in rows
    } == word_counts
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    for source, target in reference_targets(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    ).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert sum(row.expected * row.size for row in rows) == pytest.approx(target)
        assert {row.doc_id: row.copies for row in rows} == reference_sample(rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken == row.size * row.copies <= 2 * row.size for row in rows)


def test_excess_is_redistributed_and_null_source_sorts_last(spark):
    sources = ["a"] * 10 + ["B"] * 10 + ["é"] * 20 + [None] * 60
    docs = documents(
        spark, [(doc_id, "word", None, source) for doc_id, source in enumerate(sources)]
    )
    totals_df = (
        mix_sources(docs, [3, 1, 2], MixSettings(1.5))
        .groupBy("source", "target")
        .sum("copies")
    )
    assert_same_rows(
        totals_df, [("B", 20.0, 20), ("a", 20.0, 20), ("é", 40.0, 40), (None, 70.0, 70)]
    )


def test_full_budget_is_allocated_to_weighted_sources(spark):
    docs = documents(
        spark, [(doc_id, "word", None, "abc"[doc_id % 3]) for doc_id in range(120)]
    )
    totals_df = (
        mix_sources(docs, {"a": 3, "c": 1}, MixSettings(0.5))
        .groupBy("source", "target")
        .sum("copies")
    )
    assert_same_rows(totals_df, [("a", 45.0, 45), ("b", 0.0, 0), ("c", 15.0, 15)])


def test_shortfall_from_ineligible_documents_is_redistributed(spark):
    docs = documents(
        spark, [(doc_id, "word", None, "ab"[doc_id // 50]) for doc_id in range(100)]
    )
    mixed_df = mix_sources(
        docs, {"a": 1, "b": 1}, priority=when(col("doc_id") >= 40, 1)
    )
    assert_same_rows(
        mixed_df.groupBy("source", "target").sum("copies"),
        [("a", 20.0, 20), ("b", 80.0, 80)],
    )


def test_targets_are_met_with_thousands_of_sources_and_skew(spark, no_broadcasts):
    source_expr = "if(id % 3 = 0, 'hot', string(id % 4001)) AS source"
    docs = spark.range(18_000).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 4001 % 23 AS words"
    )
    mixed_df = mix_sources(docs, [3, 1, 0, 2], MixSettings(1.2), size=col("words"))
    source_totals = sorted(
        mixed_df.groupBy("source", "target")
        .agg(F.sum("words"), expr("sum(words * copies)"))
        .collect()
    )
    sizes = {source: size for source, _, size, _ in source_totals}
    weights = {source: (3, 1, 0, 2)[index % 4] for index, source in enumerate(sizes)}
    targets = reference_targets(sizes, weights, 1.2 * sum(sizes.values()), 2)
    assert {source: target for source, target, *_ in source_totals} == pytest.approx(
        targets
    )
    assert all(
        abs(sampled_size - target) <= 23 / 2
        for _, target, _, sampled_size in source_totals
    )


def test_draws_fixed_size_sample_with_unequal_probabilities(spark, no_broadcasts):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "array(1, 2, 8, 64)[int(id % 4)] AS worth"
    )
    mixed_df = mix_sources(
        docs, {"hot": 1}, MixSettings(scale=0.9125), size=lit(1), priority=col("worth")
    )
    priority_stats = (
        mixed_df.groupBy("worth")
        .agg(avg("expected"), F.sum("copies"))
        .orderBy("worth")
        .collect()
    )
    assert [expected for _, expected, _ in priority_stats] == pytest.approx(
        [0.15, 0.3, 1.2, 2]
    )
    assert [copies / 3000 for *_, copies in priority_stats] == pytest.approx(
        [0.15, 0.3, 1.2, 2], abs=0.025
    )
    assert sum(copies for *_, copies in priority_stats) == 10_950


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, "word " * (doc_id % 9), None, "ab"[doc_id % 2])
            for doc_id in range(200)
        ],
    )
    results = [
        sorted(
            mix_sources(df, [1], MixSettings(0.5, seed=seed))
            .select("doc_id", "copies")
            .collect()
        )
        for df, seed in [(docs, 1), (docs.repartition(7), 1), (docs, 2)]
    ]
    assert results[0] == results[1] != results[2]


def test_handles_edge_case_rows_and_conflicting_columns(spark, capsys):
    rows = [(doc_id, text, None, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None, None)] * 2 + [
        (20, None, None, "empty"),
        (21, "not wanted", None, "other"),
    ]
    rows += [(22, "long " * 300_000, None, None)]
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, rows)),
        {"odd": 1, None: 1, "empty": 5},
        MixSettings(scale=3),
    )
    sizes = [len((text or "").encode().split()) for _, text, *_ in rows]
    expected = [
        (row[0], size, 2 * (size > 0 and row[3] != "other"))
        for row, size in zip(rows, sizes, strict=True)
    ]
    assert_same_rows(mixed_df.select("doc_id", "size", "copies"), expected)
    assert mixed_df.select(
        "rank", "level", "row", "priority", "`odd.name`"
    ).distinct().collect() == [("extra",) * 5]
    assert repeat_rows(mixed_df).count() == sum(copies for *_, copies in expected)
    assert "Python" not in get_query_plan(mixed_df, capsys)


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), [1]).collect() == []
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), {"a": -1})
