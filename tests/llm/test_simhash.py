"""Test SimHash fingerprints against reference implementations and both Hamming searches against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tunemesh.llm import hamming, jobs
from tunemesh.llm.fingerprints import (
    block_tables,
    count_near_duplicates,
    fingerprint_documents,
    find_near_duplicate_pairs,
)
from tunemesh.llm.simhash_dedup import (
    deletion_variants,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tunemesh.operators import graph
from tunemesh.workspace import literal_table


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(weights: dict[bytes, int]) -> int:
    hashes = np.array([xxhash.xxh64_intdigest(term, 42) for term in weights], np.uint64)
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
    votes = np.array(list(weights.values()), int) @ (2 * bits - 1)
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def shingle_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return reference_simhash(
        Counter(b" ".join(words[start : start + shingle_size]) for start in starts)
    )


def term_fingerprint(text: str | None) -> int:
    lowercased = "".join(character.lower()[0] for character in text or "")
    counts = Counter(lowercased.encode().split())
    return reference_simhash(
        {
            term: count.bit_length() * min(len(term.decode()), 12)
            for term, count in counts.items()
        }
    )


def brute_force_pairs(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count: int, bits: range = range(64)) -> list[int]:
    """Generate distinct fingerprints by flipping up to four of the given bits in a few cluster centers."""
    rng = random.Random(count)
    centers = [0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for _ in range(count)
    )
    return list({rng.choice(centers) ^ mask for mask in flip_masks})


def create_fingerprints_df(spark, fingerprints: list[int]):
    return literal_table(
        spark, enumerate(map(signed, fingerprints)), "doc_id bigint, fingerprint bigint"
    )


def expected_pairs(fingerprints: list[int], radius: int) -> list[list[int]]:
    return [
        sorted((signed(fingerprints[a]), signed(fingerprints[b])))
        for a, b in brute_force_pairs(fingerprints, radius)
    ]


def test_term_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300), generate_text(2, 2000) * 150]
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, texts))
    )
    expected = [
        (doc_id, f"{term_fingerprint(text):016x}", "extra")
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        fingerprints_df.select("doc_id", hamming.as_hex("fingerprint"), "score"),
        expected,
    )


def test_similarity_decreases_with_edit_size(spark):
    words = generate_text(1, 600).split()
    replacements = generate_text(2, 600).split()
    fingerprints_df = fingerprint_documents(
        documents(
            spark, [" ".join(replacements[:n] + words[n:]) for n in (0, 20, 200, 600)]
        )
    )
    original = lit(signed(term_fingerprint(" ".join(words))))
    similarity_df = fingerprints_df.select(
        hamming.hamming_similarity(original, fingerprints_df.fingerprint)
    )
    identical, small_edit, large_edit, unrelated = (
        row[0] for row in similarity_df.collect()
    )
    assert (
        identical == 1
        and small_edit > 0.85 > large_edit > unrelated
        and unrelated < 0.7
    )


@pytest.mark.parametrize(
    ("tables", "radius"),
    [
        (block_tables, 0),
        (block_tables, 3),
        (deletion_variants, 1),
        (deletion_variants, 2),
        (deletion_variants, 5),
    ],
)
def test_signature_tables_find_each_pair_within_radius_once(spark, tables, radius):
    fingerprints = generate_clustered_fingerprints(400)
    pairs_df = hamming.find_pairs_within_radius(
        create_fingerprints_df(spark, fingerprints), tables(radius), radius
    )
    assert_same_rows(pairs_df, expected_pairs(fingerprints, radius))


@pytest.mark.parametrize(
    ("tables", "radius"), [(block_tables, 3), (deletion_variants, 2)]
)
def test_hot_buckets_are_split_without_losing_pairs(
    spark, monkeypatch, no_broadcasts, tables, radius
):
    monkeypatch.setattr(hamming, "BUCKET_ROWS", 48)
    monkeypatch.setattr(hamming, "SIZING_SAMPLE", 1)
    original_split = hamming._split_hot_buckets
    levels = []
    monkeypatch.setattr(
        hamming,
        "_split_hot_buckets",
        lambda *args: levels.extend(original_split(*args)) or levels,
    )
    fingerprints = generate_clustered_fingerprints(600, range(40, 56))
    pairs_df = hamming.find_pairs_within_radius(
        create_fingerprints_df(spark, fingerprints), tables(radius), radius
    )
    assert_same_rows(pairs_df, expected_pairs(fingerprints, radius))
    assert len(levels) > 1
    assert all(
        level_df.groupBy("table", "key").count().where("count > 48").isEmpty()
        for level_df in levels
    )


def test_near_duplicate_counts_and_pairs_match_brute_force(spark):
    distinct = generate_clustered_fingerprints(120)
    fingerprints = distinct + distinct[:30] + distinct[:1] * 50
    df = create_fingerprints_df(spark, fingerprints).union(
        literal_table(spark, [(-1, None)] * 2, "doc_id bigint, fingerprint bigint")
    )
    counts = Counter(
        doc_id for pair in brute_force_pairs(fingerprints, 3) for doc_id in pair
    )
    expected = [(doc_id, counts[doc_id]) for doc_id in range(len(fingerprints))] + [
        (-1, 0)
    ] * 2
    assert_same_rows(
        count_near_duplicates(df.withColumn("n_near", lit("extra"))).select(
            "doc_id", "n_near"
        ),
        expected,
    )
    assert_same_rows(
        find_near_duplicate_pairs(df).select("a", "b"), expected_pairs(distinct, 3)
    )
    assert count_near_duplicates(create_fingerprints_df(spark, [])).collect() == []


def test_transitive_matches_form_one_group_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 12)
    chain = [(1 << bits) - 1 for bits in range(64, -1, -2)]
    groups_df = group_fingerprints(
        create_fingerprints_df(spark, [*chain, 0x5555]), col("doc_id")
    )
    assert_same_rows(
        groups_df, [*((signed(value), 0) for value in chain), (0x5555, len(chain))]
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (31, long_text),
        (30, long_text.upper() + " more"),
        (40, "twice here"),
        (40, "twice here"),
    ]
    rows += [(40, generate_text(2, 50)), (None, "one"), (None, generate_text(3, 50))]
    component_ids = [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 9, 30, 30, 40, 40, 40, 3, None]
    docs_df = with_conflicting_columns(documents(spark, rows))
    labeled_rows = zip(rows, component_ids, strict=True)
    expected = [
        (doc_id, signed(shingle_fingerprint(text)), component_id)
        for (doc_id, text), component_id in labeled_rows
    ]
    assert_same_rows(find_near_duplicate_groups(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, 4, 5, 6, 7, 8, 9, 30, 40, 40, None]
    )


def test_custom_shingle_size_and_empty_input(spark):
    fingerprints_df = find_near_duplicate_groups(
        documents(spark, EDGE_CASE_TEXTS), shingle_words=5, max_distance=0
    ).select("fingerprint")
    assert_same_rows(
        fingerprints_df,
        [(signed(shingle_fingerprint(text, 5)),) for text in EDGE_CASE_TEXTS],
    )
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_jobs_match_brute_force_on_sample_data(spark, sample):
    docs = read_sample_rows(sample, "documents")
    ids, fingerprints = [doc["doc_id"] for doc in docs], [
        shingle_fingerprint(doc["text"]) for doc in docs
    ]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        reference_component_ids(ids, brute_force_pairs(fingerprints, 2)),
        strict=True,
    )
    assert_same_rows(jobs.simhash_groups(spark, sample), expected)
    fingerprints = [term_fingerprint(doc["text"]) for doc in docs]
    counts = Counter(i for pair in brute_force_pairs(fingerprints, 3) for i in pair)
    expected = [
        (ids[i], f"{value:016x}", counts[i]) for i, value in enumerate(fingerprints)
    ]
    assert_same_rows(jobs.document_fingerprints(spark, sample), expected)
