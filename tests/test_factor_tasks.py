"""Tests for in-memory batch handling in factor training tasks."""

import numpy as np
import pyarrow as pa
from tunemesh.operators.task_input import split_batches_by_flag


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def test_split_by_flag_is_independent_of_batch_boundaries():
    for num_flagged in range(7):
        table = pa.table(
            {"n": range(6), "is_first": [n < num_flagged for n in range(6)]}
        )
        splits = split_batches_by_flag(table.to_batches(2), "is_first")
        actual = [
            [n for batch in split for n in batch["n"].to_pylist()] for split in splits
        ]
        assert actual == [list(range(num_flagged)), list(range(num_flagged, 6))]
