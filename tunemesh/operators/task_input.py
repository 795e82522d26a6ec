"""Helpers for streaming a task's Arrow batches, keeping only the required values in memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def split_batches_by_flag(
    batches: Iterable[pa.RecordBatch], flag_col: str
) -> tuple[Iterator[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Split batches into the leading rows, where `flag_col` is true, and the remaining rows.

    The two iterators must be consumed in that order. Neither yields an empty batch.
    """
    batches, remainder = (batch for batch in batches if batch.num_rows), []

    def iter_flagged() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if num_flagged := batch[flag_col].true_count:
                yield batch[:num_flagged]
            if num_flagged < batch.num_rows:
                remainder.append(batch[num_flagged:])
                return

    def iter_remaining() -> Iterator[pa.RecordBatch]:
        yield from remainder
        yield from batches

    return iter_flagged(), iter_remaining()


class GrowableArray:
    """An array that grows in place, since concatenating chunks at the end would need twice the memory."""

    def __init__(self, dtype: type):
        self.dtype = dtype
        self.data = bytearray()

    def extend(self, values: np.ndarray) -> None:
        self.data += values.astype(self.dtype, copy=False).tobytes()

    def array(self) -> np.ndarray:
        """Return a zero-copy view of the values. The array cannot be extended while the view is in use."""
        return np.frombuffer(self.data, self.dtype)
