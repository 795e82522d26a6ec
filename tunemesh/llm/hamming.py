"""64-bit fingerprints: voting them from hashes, and joining those within a Hamming radius through signature tables."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lower, lpad

from tunemesh.llm.ragged import RaggedArray
from tunemesh.workspace import materialize, materialize_with_count

BITS = 64
# A bucket is split further from about this size on. One in SIZING_SAMPLE fingerprints is counted to find such buckets;
# splitting is exact, so a misjudged bucket changes the work and never the result.
BUCKET_ROWS = 256
SIZING_SAMPLE = 16
_BYTE_SIGNS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


class IndexTable(NamedTuple):
    """A way to index fingerprints: the SQL of a key that is equal exactly when the bits of `mask` are."""

    mask: int
    key: str


def majority_bits(hashes: RaggedArray, weights: np.ndarray | None = None) -> np.ndarray:
    """Per row, the bits that its hashes vote for: each adds its weight where it has a 1 and takes it off where a 0."""
    by_byte = hashes.values.astype("<u8").view(np.uint8).reshape(-1, 8)
    slots = hashes.owners.astype(np.intp) << 8
    tallies = (
        np.bincount(slots + by_byte[:, byte], weights, len(hashes) << 8)
        for byte in range(8)
    )
    votes = np.hstack([tally.reshape(-1, 256) @ _BYTE_SIGNS for tally in tallies])
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()


def as_hex(fingerprint: Column | str) -> Column:
    """16 lower-case hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def hamming_similarity(a: Column, b: Column) -> Column:
    """The share of bits on which two fingerprints agree: 1 if equal, about a half for unrelated texts."""
    return 1 - bit_count(a.bitwiseXOR(b)) / BITS


def bit_ranges(parts: int) -> list[range]:
    """The bits of a fingerprint in `parts` consecutive ranges of nearly equal width."""
    return [
        range(BITS * part // parts, BITS * (part + 1) // parts) for part in range(parts)
    ]


def build_index_table(spans: Sequence[range]) -> IndexTable:
    """The table whose key is the given ranges of bits, moved together in that order."""
    terms, width = [], 0
    for span in filter(None, spans):
        bits = f"shiftrightunsigned(fingerprint, {span.start}) & {_mask_sql((1 << len(span)) - 1)}"
        terms.append(f"shiftleft({bits}, {width})")
        width += len(span)
    return IndexTable(
        sum(1 << bit for span in spans for bit in span), " | ".join(terms)
    )


def _mask_sql(mask: int) -> str:
    return f"bigint('{mask - (mask >> (BITS - 1) << BITS)}')"


def _mask_array_sql(masks: Sequence[int]) -> str:
    return f"array({', '.join(map(_mask_sql, masks))})"


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend a mask by each of `radius + 1` parts of the other bits. Close fingerprints agree on at least one part."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [
        mask | sum(1 << bit for bit in free[part :: radius + 1])
        for part in range(radius + 1)
    ]


def _split_hot_buckets(
    entries: DataFrame, masks: list[int], radius: int
) -> list[DataFrame]:
    """Index the members of large buckets again under longer keys, until no bucket is large. One table per level."""
    levels, first = [], 0
    while True:
        sampled = (
            entries.where(f"pmod(xxhash64(fingerprint), {SIZING_SAMPLE}) = 0")
            .groupBy("table", "key")
            .count()
        )
        hot, found = materialize_with_count(
            sampled.where(f"count > {BUCKET_ROWS // SIZING_SAMPLE}").drop("count")
        )
        # With no more free bits than the radius, a bucket is small and its members are all close.
        if not found or BITS - max(map(int.bit_count, masks)) <= radius:
            return [*levels, entries]
        levels.append(entries.join(hot, ["table", "key"], "anti"))
        members = materialize(entries.join(hot, ["table", "key"], "semi"))
        child = f"(table - {first}) * {radius + 1} + part"
        first, masks = first + len(masks), [
            wider for mask in masks for wider in _refine_mask(mask, radius)
        ]
        longer = {
            "table": expr(f"{first} + {child}"),
            "key": expr(f"fingerprint & {_mask_array_sql(masks)}[{child}]"),
        }
        entries = (
            members.selectExpr("*", f"explode(sequence(0, {radius})) AS part")
            .withColumns(longer)
            .drop("part")
        )


def find_pairs_within_radius(
    fingerprints: DataFrame,
    tables: Sequence[IndexTable],
    radius: int,
    carry: str | None = None,
) -> DataFrame:
    """Each pair `a` < `b` of the distinct `fingerprint`s that share a key and differ in at most `radius` bits, once.

    Keys meet in an equality join whose condition verifies the distance, so only true links leave it, and only from
    the first table that holds them. A cloud of near copies would make buckets too large for that; they are split.
    The column that `carry` names comes along from both ends, as `a_<carry>` and `b_<carry>`.
    """
    keys = (
        f"posexplode(array({', '.join(table.key for table in tables)})) AS (table, key)"
    )
    carried = [carry] if carry else []
    entries = fingerprints.selectExpr(keys, "fingerprint", *carried).withColumn(
        "root", col("table")
    )
    levels = _split_hot_buckets(entries, [table.mask for table in tables], radius)
    index = reduce(DataFrame.unionByName, levels)
    differing = "(x.fingerprint ^ y.fingerprint)"
    agreeing = (
        f"WHEN {differing} & {_mask_sql(table.mask)} = 0 THEN {root}"
        for root, table in enumerate(tables)
    )
    # Both sides use the same columns, so they are one shuffle that is read twice.
    condition = (
        f"x.table = y.table AND x.key = y.key AND x.fingerprint < y.fingerprint AND bit_count({differing}) <= {radius} "
        f"AND least(x.root, y.root) = CASE {' '.join(agreeing)} END"
    )
    pairs = index.alias("x").join(index.alias("y").hint("merge"), expr(condition))
    ends = (
        f"{side}.{name} AS {end}_{name}"
        for name in carried
        for side, end in ("xa", "yb")
    )
    pairs = pairs.selectExpr("x.fingerprint AS a", "y.fingerprint AS b", *ends)
    return pairs if len(levels) == 1 else pairs.distinct()
