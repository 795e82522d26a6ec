"""Vectorised byte-pair encoding (BPE) merges over many symbol sequences, applying one rank per sequence per step."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tunemesh.llm.ragged import RaggedArray

# Sentinel ranks: WAITING marks a pair that may still end up in one token, BORDER a pair that never can.
WAITING = np.int32(2**31 - 2)
BORDER = np.int32(2**31 - 1)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _iter_boundary_tokens(
    tokens: np.ndarray, children: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the tokens, then their descendants down one side of the merge tree, using -1 past a leaf."""
    while (tokens >= 0).any():
        yield tokens
        tokens = np.where(tokens >= 0, children[tokens], -1)


class MergeTable:
    """A vocabulary's BPE merges in rank order: `left[r]` and `right[r]` merge into `merged[r]`."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        merged: np.ndarray,
        vocabulary_size: int,
    ):
        ranks = np.arange(len(merged), dtype=np.int32)
        token_ranks, left_child, right_child = np.full(
            (3, vocabulary_size), -1, np.int32
        )
        token_ranks[merged], left_child[merged], right_child[merged] = (
            ranks,
            left,
            right,
        )
        if (token_ranks[merged] != ranks).any() or (
            np.maximum(token_ranks[left], token_ranks[right]) >= ranks
        ).any():
            raise ValueError(
                "every token must come from one merge, of tokens that earlier merges made"
            )
        # Two adjacent symbols can only end up in one token if they meet at the boundary between the sides of a merge.
        boundary_pairs = [
            _pair_keys(a, b)
            for a in _iter_boundary_tokens(left, right_child)
            for b in _iter_boundary_tokens(right, left_child)
        ]
        self._pairs = pd.Index(
            pd.unique(np.concatenate([_pair_keys(left, right), *boundary_pairs]))
        )
        self._merged = merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(_pair_keys(left, right)).astype(np.int32)
        return np.where(
            pair_indices < 0,
            BORDER,
            np.where(pair_indices < len(self._merged), pair_indices, WAITING),
        )

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Merge each non-empty sequence until no mergeable pair remains, and return the resulting tokens.

        In each step, every sequence merges all occurrences of its lowest-ranked pair, and finished sequences are
        dropped from the working arrays. Sequences are split at boundaries that no token can span, so even megabytes
        of text without a space take hundreds of steps rather than one per rank.
        """
        tokens = np.full(len(sequences.values), -1, np.int32)
        symbols = sequences.values.astype(np.int32)
        positions = np.arange(len(tokens), dtype=np.int32)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[sequences.offsets[1:] - 1] = BORDER
        while len(symbols):
            offsets = np.concatenate([[0], np.flatnonzero(ranks == BORDER) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < WAITING
            finished_idx = np.flatnonzero(~is_active)
            tokens[positions[finished_idx]] = symbols[finished_idx]

            merge_idx = _select_non_overlapping(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx], ranks[merge_idx] = (
                self._merged[ranks[merge_idx]],
                ranks[merge_idx + 1],
            )
            is_active[merge_idx + 1] = False
            is_changed = np.zeros(len(symbols), bool)
            is_changed[merge_idx] = is_changed[merge_idx - 1] = True

            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(is_changed[active_idx] & (ranks != BORDER))
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
        return sequences.with_values(tokens).where(tokens >= 0)


def _select_non_overlapping(pair_starts: np.ndarray) -> np.ndarray:
    """Select every other pair, starting from the left, in each run of overlapping pairs such as `aaaaa`."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) & 1 == 0]
