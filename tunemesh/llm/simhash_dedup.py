"""Near-duplicate detection using SimHash fingerprints of word shingles, indexed by deletion-variant signatures."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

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
from tunemesh.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tunemesh.operators.graph import connected_components
from tunemesh.operators.joins import skew_aware_join
from tunemesh.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum number of shingle strings built at a time, to limit memory use on very long texts.
MAX_BUFFERED_SHINGLES = 1 << 15


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    widths = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    hashes = np.empty(len(starts), np.uint64)
    for chunk in (
        slice(start, start + MAX_BUFFERED_SHINGLES)
        for start in range(0, len(starts), MAX_BUFFERED_SHINGLES)
    ):
        chunk_words = words.take(concat_ranges(starts[chunk], widths[chunk]))
        shingles = pa.LargeListArray.from_arrays(
            lengths_to_offsets(widths[chunk]), chunk_words
        )
        hashes[chunk] = hash_strings(
            pc.binary_join(shingles, pa.scalar(" ", words.type))
        )
    return pa.array(majority_bits(RaggedArray(hashes, lengths_to_offsets(n_shingles))))


def shingle_simhash(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of the full text as a bigint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased, and joined by spaces into shingles. Repeated shingles
    count once per occurrence. A text shorter than a shingle is treated as one shingle; a null or blank text yields 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(partial(_compute_simhashes, shingle_words), text, "bigint")


def deletion_variants(max_distance: int = MAX_DISTANCE) -> list[IndexTable]:
    """Build one index table per bit, keyed on that bit's segment with the bit deleted.

    With `max_distance // 2 + 1` segments, fingerprints within `max_distance` differ by at most one bit in some segment,
    so they share the variant that deletes it. This uses half as many segments as exact matching, doubling key length.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be between 0 and {BITS - 1} bits")
    segments = bit_ranges(max_distance // 2 + 1)
    return [
        build_index_table([range(bits.start, bit), range(bit + 1, bits.stop)])
        for bits in segments
        for bit in bits
    ]


def group_fingerprints(
    fingerprinted: DataFrame, sort_key: Column, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each distinct `fingerprint` with `least`, the minimum `sort_key` in its connected component."""
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    edges = find_pairs_within_radius(
        distinct, deletion_variants(max_distance), max_distance
    )
    labels = connected_components(edges).selectExpr("node AS fingerprint", "label")
    min_keys = materialize(
        labels.join(distinct, "fingerprint")
        .groupBy("label")
        .agg(F.min("least").alias("reached"))
    )
    joined = distinct.join(
        skew_aware_join(labels, min_keys, ["label"]), "fingerprint", "left"
    )
    return joined.select("fingerprint", coalesce("reached", "least").alias("least"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest `doc_id` in its connected component).

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives. Texts are read once and
    never shuffled; fingerprints are deduplicated before any join, regardless of the number of copies.

    Null and blank texts have fingerprint 0 and match like any other. Duplicate rows are preserved. A null `doc_id` is
    still grouped; `component_id` is null only if all ids in the group are. Other columns are ignored; empty input
    yields empty output.
    """
    fingerprinted = materialize(
        docs.select(
            "doc_id", shingle_simhash("text", shingle_words).alias("fingerprint")
        )
    )
    groups = materialize(group_fingerprints(fingerprinted, col("doc_id"), max_distance))
    return skew_aware_join(fingerprinted, groups, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "least AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties on id are broken by a hash of the text; if the texts are also equal, an arbitrary row is
    kept. Texts are anti-joined against the rows to drop, which is the smaller set, and are shuffled at most once.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )
    fingerprint = shingle_simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select(row_key.alias("identity"), fingerprint))
    groups = group_fingerprints(fingerprinted, col("identity"), max_distance)
    canonical_keys = groups.selectExpr(
        "least AS identity", "true AS is_first"
    ).distinct()
    key_counts = (
        fingerprinted.groupBy("identity")
        .count()
        .join(canonical_keys, "identity", "left")
    )
    duplicates, metrics = materialize_with_metrics(
        key_counts.where("is_first IS NULL OR count > 1"), repeated=count("is_first")
    )

    rows = docs.select(row_key.alias("identity"), struct("*").alias("row"))
    deduped = rows.join(duplicates, "identity", "anti")
    if metrics["repeated"]:
        deduped = deduped.union(
            rows.join(duplicates.where("is_first"), "identity", "semi").dropDuplicates(
                ["identity"]
            )
        )
    return deduped.select("row.*")
