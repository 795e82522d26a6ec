"""Pass Arrow data to NumPy code in chunks so task memory usage does not scale with Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tunemesh.llm.ragged import lengths_to_offsets

PORTION_SIZE = 1 << 20
MAX_CHUNK_ROWS = 2048


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize input text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_slices(sizes: np.ndarray, limit: int = PORTION_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of at most MAX_CHUNK_ROWS rows whose total size is within `limit`.

    A row larger than `limit` gets its own slice.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + MAX_CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def text_chunk_slices(texts: pa.Array, limit: int = PORTION_SIZE) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    function: Callable, text: Column | str, result_type: str, limit: int = PORTION_SIZE
) -> Column:
    """Apply an array-to-array function to chunks of whole texts. Each task gets its own copy of the function."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_chunk_slices(texts, limit):
                yield function(texts[row_slice])

    return arrow_udf(map_batches, result_type)(sanitize_text(text))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and each text's byte offset. Texts must be non-null."""
    _, offsets, data = (large_strings := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_mask(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split `utf8_bytes` output before each marked byte. Return all segments and each text's offset into them."""
    is_boundary = np.append(is_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, offsets)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by an integer `key` into single-key batches of at most `limit` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        keys, start = batch[key].to_numpy(), 0
        while start < len(keys):
            if buffer and (
                row_count == limit or buffer[0][key][0].as_py() != keys[start]
            ):
                yield pa.concat_batches(buffer)
                buffer, row_count = [], 0
            stop = min(
                int(np.searchsorted(keys, keys[start], "right")),
                start + limit - row_count,
            )
            buffer.append(batch[start:stop])
            row_count, start = row_count + stop - start, stop
    if buffer:
        yield pa.concat_batches(buffer)
