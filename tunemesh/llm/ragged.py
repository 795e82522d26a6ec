"""Variable-length rows backed by one flat NumPy array, used within tasks to hold words, symbols and token ids."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> Self:
        """Convert an Arrow list array. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        return type(self)(values, self.offsets)

    def sums(self) -> np.ndarray:
        """Sum each row independently of its neighbors. Empty rows sum to 0."""
        non_empty = self.lengths > 0
        row_sums = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        totals = np.zeros(len(self), row_sums.dtype)
        totals[non_empty] = row_sums
        return totals

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return type(self)(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> Self:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return type(self)(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate rows `group_offsets[i]:group_offsets[i + 1]` into row `i`."""
        return type(self)(self.values, self.offsets[group_offsets])

    def followed_by(self, other: Self) -> Self:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return type(self)(np.concatenate([self.values, other.values]), offsets)
