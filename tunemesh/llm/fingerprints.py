"""SimHash document fingerprints (Charikar, 2002), searched using permuted block tables (Manku et al., 2007)."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tunemesh.llm.batches import map_texts
from tunemesh.llm.hamming import (
    BITS,
    IndexTable,
    bit_ranges,
    find_pairs_within_radius,
    majority_bits,
    build_index_table,
)
from tunemesh.llm.ngrams import hash_strings, split_words
from tunemesh.llm.ragged import RaggedArray
from tunemesh.operators.joins import skew_aware_join
from tunemesh.workspace import materialize

RADIUS = 3
LEADING_BLOCKS = 3
MAX_TERM_LENGTH_WEIGHT = 12


def _compute_simhashes(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.utf8_lower(texts))
    encoded_words = words.dictionary_encode()
    word_ids = RaggedArray(encoded_words.indices.to_numpy(), offsets)
    doc_term_keys, term_counts = np.unique_counts(
        word_ids.owners.astype(np.int64) << 32 | word_ids.values
    )
    terms = RaggedArray(
        doc_term_keys & 0xFFFFFFFF,
        np.searchsorted(doc_term_keys >> 32, np.arange(len(offsets))),
    )
    length_weights = np.minimum(
        pc.utf8_length(encoded_words.dictionary).to_numpy(), MAX_TERM_LENGTH_WEIGHT
    )
    weights = np.frexp(term_counts)[1] * length_weights[terms.values]
    return pa.array(
        majority_bits(
            terms.with_values(hash_strings(encoded_words.dictionary)[terms.values]),
            weights,
        )
    )


def term_simhash(text: Column | str = "text") -> Column:
    """Return the 64-bit SimHash of the full text as a bigint. Null or blank text hashes to 0, and tied bits are 0.

    Terms are lowercased words split on ASCII whitespace. Each term's XXH64 hash is weighted by the bit length of its
    count times its length, with the length capped at MAX_TERM_LENGTH_WEIGHT. Length is a proxy for IDF, so a
    fingerprint depends only on its own text and is comparable across corpora and runs.
    """
    return map_texts(_compute_simhashes, text, "bigint")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace `fingerprint`, the `term_simhash` of `text`. All rows and other columns are preserved."""
    return docs.withColumn("fingerprint", term_simhash())


def block_tables(
    radius: int = RADIUS, leading: int = LEADING_BLOCKS
) -> list[IndexTable]:
    """Split fingerprints into `radius + leading` blocks and build an index table per combination of `leading` blocks.

    Each table is keyed on its chosen blocks. Fingerprints within the radius differ in at most `radius` blocks, so they
    share a key in at least one table. More leading blocks give longer keys and smaller buckets but require more tables.
    """
    if radius < 0 or leading < 1 or radius + leading > BITS:
        raise ValueError(f"cannot cut {BITS} bits into {radius} + {leading} blocks")
    return [
        build_index_table(key_blocks)
        for key_blocks in combinations(bit_ranges(radius + leading), leading)
    ]


def _count_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    return materialize(
        fingerprints.groupBy("fingerprint").agg(count("*").alias("copies")).dropna()
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = RADIUS, leading: int = LEADING_BLOCKS
) -> DataFrame:
    """Return every pair `a` < `b` of distinct `fingerprint` values within the Hamming radius, with their `distance`.

    Fingerprints are deduplicated first, so documents that share one are not expanded into pairs. Nulls are ignored.
    """
    pairs = find_pairs_within_radius(
        _count_by_fingerprint(fingerprints), block_tables(radius, leading), radius
    )
    return pairs.withColumn("distance", expr("bit_count(a ^ b)"))


def count_near_duplicates(
    fingerprints: DataFrame, radius: int = RADIUS, leading: int = LEADING_BLOCKS
) -> DataFrame:
    """Add or replace `n_near`, the number of other rows with a `fingerprint` within the radius, including exact matches.

    Null fingerprints never match; duplicate rows match each other. The input is scanned more than once, so materialize
    it first. All rows and other columns are preserved.
    """
    fingerprint_counts = _count_by_fingerprint(fingerprints)
    pairs = find_pairs_within_radius(
        fingerprint_counts, block_tables(radius, leading), radius, carry="copies"
    )
    matches = pairs.selectExpr(
        "stack(2, a, b_copies, b, a_copies) AS (fingerprint, copies)"
    ).unionByName(fingerprint_counts)
    neighbor_counts = materialize(
        matches.groupBy("fingerprint")
        .agg((F.sum("copies") - 1).alias("n_near"))
        .where("n_near > 0")
    )
    docs = fingerprints.drop("n_near")
    return skew_aware_join(docs, neighbor_counts, ["fingerprint"], "left").select(
        *docs.columns, expr("nvl(n_near, 0) AS n_near")
    )
