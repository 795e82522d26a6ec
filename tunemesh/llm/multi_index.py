"""Inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half."""

from dataclasses import dataclass
from typing import Self

import numpy as np

KMEANS_STEPS = 8
# Approximate number of vector-to-codeword distances computed at a time.
MAX_DISTANCES_PER_BLOCK = 1 << 21


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute squared distances to the codewords, omitting each point's squared norm as it does not affect ranking."""
    return (codebook * codebook).sum(axis=1) - 2 * points @ codebook.T


def _split_into_blocks(points: np.ndarray, num_codewords: int) -> list[np.ndarray]:
    return np.array_split(
        points, len(points) * num_codewords // MAX_DISTANCES_PER_BLOCK + 1
    )


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit a codebook with k-means++ seeding, so that a cluster of near-duplicates does not take most codewords."""
    codebook = np.zeros((k, points.shape[1]))
    min_distances = np.full(len(points), 4.0)
    for i in range(k):
        codebook[i] = points[
            np.searchsorted(
                np.cumsum(min_distances), rng.random() * min_distances.sum()
            )
            % len(points)
        ]
        min_distances = np.minimum(
            min_distances, np.square(points - codebook[i]).sum(axis=1)
        )
    for _ in range(KMEANS_STEPS):
        labels = np.concatenate(
            [
                _distances(block, codebook).argmin(axis=1)
                for block in _split_into_blocks(points, k)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, counts, out=codebook, where=counts > 0)
    return codebook


def multi_sequence(first: np.ndarray, second: np.ndarray, num_cells: int) -> np.ndarray:
    """Return the `num_cells` nearest cells for each row of two distance matrices (the multi-sequence algorithm).

    Cell `i * num_codewords + j` has distance `first[i] + second[j]`. With both halves sorted, the next cell is always
    the nearest on a frontier that has one cell per first-half codeword. The traversal is vectorised across rows.
    """
    num_codewords = second.shape[1]
    rows = np.arange(len(first))
    sort_orders = [
        np.argsort(half, axis=1, kind="stable")[:, :num_cells]
        for half in (first, second)
    ]
    first, second = (
        np.take_along_axis(half, order, 1)
        for half, order in zip((first, second), sort_orders, strict=True)
    )
    second = np.pad(second, ((0, 0), (0, 1)), constant_values=np.inf)
    frontier = first + second[:, :1]
    cursors = np.zeros(first.shape, np.intp)
    cells = np.empty((len(first), num_cells), np.int32)
    for step in range(num_cells):
        nearest = frontier[:, : step + 1].argmin(axis=1)
        cells[:, step] = (
            sort_orders[0][rows, nearest] * num_codewords
            + sort_orders[1][rows, cursors[rows, nearest]]
        )
        cursors[rows, nearest] += 1
        frontier[rows, nearest] = (
            first[rows, nearest] + second[rows, cursors[rows, nearest]]
        )
    return cells


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. A vector's cell is the pair of codewords nearest to its halves."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, rng: np.random.Generator
    ) -> Self:
        return cls(
            *(
                _kmeans(half, num_codewords, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def _half_distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _distances(first_half, self.first), _distances(second_half, self.second)

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return the `num_cells` nearest cells for each vector, starting with its own cell."""
        blocks = _split_into_blocks(vectors, len(self.first))
        return np.vstack(
            [
                multi_sequence(*self._half_distances(block), num_cells)
                for block in blocks
            ]
        )

    def visits_until(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of probes from `vector` needed to guarantee reaching each of the given cells."""
        (first,), (second,) = self._half_distances(vector[None])
        unique_cells, inverse_indices = np.unique_inverse(cells)
        cell_distances = (
            first[unique_cells // len(second)]
            + second[unique_cells % len(second)]
            + 1e-12
        )
        return np.searchsorted(
            np.sort(second), cell_distances[:, None] - first, "right"
        ).sum(axis=1)[inverse_indices]
