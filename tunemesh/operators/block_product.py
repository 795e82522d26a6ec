"""Per-task overlap computation: a sparse product of the task's items with the baskets of their features.

Each input row pairs, for one feature, one of the task's own items (`source_*`) with a basket of candidates (`basket_*`).
Rows are contiguous per source, so they are processed as a stream. Memory use is limited to one slice of products and a
bounded buffer of counts for the current source, regardless of the number of rows, items and candidates.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tunemesh.functions.numbers import DECIMALS
from tunemesh.operators.tile_search import TIE_TOLERANCE, positions_within_groups

SLICE_PRODUCTS = 250_000
# A source with more candidates than this may emit a pair several times, with partial counts that the caller sums.
HELD_PARTNERS = 500_000
ITEM_FIELDS = ("item", "size", "bits")


class _PairCounts(NamedTuple):
    """Shared feature counts for distinct pairs, grouped by source `item` and sorted by `other` within each group."""

    item: np.ndarray
    other: np.ndarray
    size: np.ndarray
    other_size: np.ndarray
    narrow: np.ndarray
    broad: np.ndarray


COUNT_COLUMNS = _PairCounts._fields


def _take(pairs: _PairCounts, places: np.ndarray | slice) -> _PairCounts:
    return _PairCounts(*(column[places] for column in pairs))


def _list_lengths(rows: pa.RecordBatch, side: str) -> np.ndarray:
    return rows[f"{side}_length"].to_numpy()


def _decode_field(rows: pa.RecordBatch, side: str, field: str) -> np.ndarray:
    """Decode one field of all packed lists. Values are fixed-width big-endian integers of 0 to 8 bytes."""
    count = int(_list_lengths(rows, side).sum())
    packed = b"".join(rows[f"{side}_{field}"].to_numpy(zero_copy_only=False))
    width = len(packed) // count
    # Read overlapping eight-byte words, each ending in one value, then mask off the preceding bytes.
    words = np.ndarray(count, ">u8", bytes(8 - width) + packed, strides=(width,))
    return (words & np.uint64(256**width - 1)).view(np.int64)


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose products fit in the CPU cache."""
    for batch in filter(len, batches):
        lengths = _list_lengths(batch, "basket")
        starts = _run_starts((np.cumsum(lengths) - lengths) // SLICE_PRODUCTS)
        yield from (
            batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
        )


def _argsort_pairs(
    sources: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort products by source index and candidate, and each pair's offset in that order."""
    # Pack each product into one integer for the fastest sort. Ids that do not fit are replaced by their ranks.
    index_bits = len(others).bit_length()
    id_bits = 63 - index_bits - int(sources[-1]).bit_length()
    if (others >> id_bits).any():
        others = np.unique(others, return_inverse=True)[1]
    sort_keys = np.sort(
        (sources << id_bits | others) << index_bits | np.arange(len(others))
    )
    return sort_keys & (2**index_bits - 1), _run_starts(sort_keys >> index_bits)


def _count_slice_pairs(rows: pa.RecordBatch) -> _PairCounts:
    """Count the shared features of each pair that co-occurs in one slice."""
    items, sizes, bits = (_decode_field(rows, "source", field) for field in ITEM_FIELDS)
    others, other_sizes, other_bits = (
        _decode_field(rows, "basket", field) for field in ITEM_FIELDS
    )
    row_indices = np.repeat(np.arange(len(items)), _list_lengths(rows, "basket"))
    sources = np.cumsum(np.append(False, items[1:] != items[:-1]))
    order, starts = _argsort_pairs(sources[row_indices], others)
    # Broad features are counted from the items' bitmasks instead of their products.
    is_narrow = ~rows["is_broad"].to_numpy(zero_copy_only=False)
    narrow = np.add.reduceat(is_narrow[row_indices][order], starts, dtype=np.int64)
    item_idx = row_indices[starts]
    other_idx = order[starts]
    broad = np.bitwise_count(bits[item_idx] & other_bits[other_idx]).astype(np.int64)
    return _PairCounts(
        items[item_idx],
        others[other_idx],
        sizes[item_idx],
        other_sizes[other_idx],
        narrow,
        broad,
    )


def _merge_counts(buffered: _PairCounts, incoming: _PairCounts) -> _PairCounts:
    """Sum two sets of counts for the same source. Mutates `buffered`, which must not be reused."""
    idx = np.searchsorted(buffered.other, incoming.other)
    is_new = buffered.other.take(idx, mode="clip") != incoming.other
    buffered.narrow[idx[~is_new]] += incoming.narrow[~is_new]
    return _PairCounts(
        *(
            np.insert(old, idx[is_new], new[is_new])
            for old, new in zip(buffered, incoming, strict=True)
        )
    )


def _iter_pair_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_PairCounts, bool]]:
    """Yield all pair counts in bounded chunks, each with a flag for whether its sources' counts are complete."""
    buffered = _PairCounts(*np.empty((len(COUNT_COLUMNS), 0), np.int64))
    is_complete = True
    for pairs in map(_count_slice_pairs, _iter_slices(batches)):
        num_continued = (
            np.count_nonzero(pairs.item == buffered.item[0])
            if len(buffered.item)
            else 0
        )
        if num_continued and len(buffered.item) > HELD_PARTNERS:
            yield buffered, False
            buffered = _take(pairs, slice(num_continued))
            is_complete = False
        elif num_continued:
            buffered = _merge_counts(buffered, _take(pairs, slice(num_continued)))
        if num_continued < len(pairs.item):
            # Buffer the last source, since it may continue in the next slice.
            last_start = _run_starts(pairs.item)[-1]
            yield buffered, is_complete
            buffered = _take(pairs, np.arange(last_start, len(pairs.item)))
            is_complete = True
            yield _take(pairs, slice(num_continued, last_start)), True
    yield buffered, is_complete


def _top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top `k` scores in each run of equal `groups`, breaking ties by lowest id."""
    starts = _run_starts(groups)
    lengths = np.diff(starts, append=len(groups))
    # Split each run into k chunks. The smallest chunk maximum is a lower bound on the k-th best score,
    # so few entries need sorting.
    chunk_starts = (starts[:, None] + lengths[:, None] * np.arange(k) // k).ravel()
    lower_bounds = np.maximum.reduceat(scores, chunk_starts).reshape(-1, k).min(axis=1)
    indices = np.flatnonzero(scores >= np.repeat(lower_bounds - TIE_TOLERANCE, lengths))
    indices = indices[
        np.lexsort(
            (
                ids[indices],
                -np.floor(scores[indices] * 10**DECIMALS + 0.5),
                groups[indices],
            )
        )
    ]
    return indices[positions_within_groups(groups[indices]) < k]


def count_shared_features(
    batches: Iterable[pa.RecordBatch], top_k: int | None, measure: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield `narrow` and `broad` shared feature counts for at least each source's `top_k` candidates, or all if None.

    For a source with more than `HELD_PARTNERS` candidates, a pair's `narrow` count may be split across several rows.
    """
    for pairs, is_complete in _iter_pair_counts(batches):
        if top_k is not None and is_complete and len(pairs.item):
            scores = measure(pairs.narrow + pairs.broad, pairs.size, pairs.other_size)
            pairs = _take(
                pairs, _top_k_per_group(pairs.item, scores, pairs.other, top_k)
            )
        for start in range(0, len(pairs.item), SLICE_PRODUCTS):
            yield pa.record_batch(
                _take(pairs, slice(start, start + SLICE_PRODUCTS))._asdict()
            )
