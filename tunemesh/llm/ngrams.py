"""Task-local word splitting, hashing and sparse n-gram counting for a chunk of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tunemesh.llm.batches import MAX_CHUNK_ROWS, PORTION_SIZE
from tunemesh.llm.ragged import RaggedArray, lengths_to_offsets

# Matches the seed of Spark's xxhash64 so the hashes can be reproduced in SQL.
HASH_SEED = 42
# The row index and feature index are packed into one 32-bit sort key.
MAX_FEATURE_BITS = 32 - (MAX_CHUNK_ROWS - 1).bit_length()
_GOLDEN = np.uint32(0x9E3779B1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[lengths_to_offsets(word_lists.value_lengths())],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    hashes = np.empty(len(strings), np.uint64)
    step = 1 << 16
    for start in range(0, len(strings), step):
        encoded = (
            strings[start : start + step]
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes[start : start + step] = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, [HASH_SEED] * step), np.uint64
        )
    return hashes


def _ngram_keys(
    symbols: np.ndarray,
    row_ids: np.ndarray,
    window_size: int,
    orders: Sequence[int],
    bits: int,
) -> np.ndarray:
    """Return a packed (row, feature) key for every n-gram that starts within the first `window_size` symbols."""
    keys = []
    hashes = np.zeros(len(symbols), np.uint32)
    for order in range(1, min(max(orders), len(symbols)) + 1):
        size = min(window_size, len(symbols) - order + 1)
        last = slice(order - 1, order - 1 + size)
        hashes = ((hashes[:size] ^ hashes[:size] >> 15) + symbols[last]) * _GOLDEN
        if order in orders:
            keys.append(
                (row_ids[:size] << bits | hashes >> (32 - bits))[
                    row_ids[:size] == row_ids[last]
                ]
            )
    return np.concatenate(keys)


def ngram_counts(
    rows: RaggedArray, orders: Sequence[int], bits: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct n-grams in each row of 32-bit symbols, hashed to `bits` bits, and their counts.

    Very long rows are counted one window at a time, so working memory is bounded by the number of features.
    """
    if bits > MAX_FEATURE_BITS or len(rows) > MAX_CHUNK_ROWS:
        raise ValueError(
            f"at most {MAX_CHUNK_ROWS} rows and {MAX_FEATURE_BITS} feature bits fit in a key"
        )
    keys = np.zeros(0, np.uint32)
    counts = np.zeros(0, np.int64)
    row_ids = rows.owners.view(np.uint32)
    for start in range(0, len(rows.values), PORTION_SIZE):
        window = slice(start, start + PORTION_SIZE + max(orders))
        unique = np.unique_counts(
            _ngram_keys(
                rows.values[window], row_ids[window], PORTION_SIZE, orders, bits
            )
        )
        if start:
            keys, inverse = np.unique_inverse(np.concatenate([keys, unique.values]))
            counts = np.bincount(
                inverse, np.concatenate([counts, unique.counts])
            ).astype(np.int64)
        else:
            keys, counts = unique
    offsets = np.searchsorted(keys >> bits, np.arange(len(rows) + 1, dtype=np.uint32))
    return RaggedArray((keys & (1 << bits) - 1).view(np.int32), offsets), counts
