"""Packing token ids into fixed-length training sequences using best-fit decreasing (Ding et al., 2024).

The output is a table of matrices, each usable as one training batch:

- `shard`, `matrix`: the key. `n_rows`, `n_columns`: the shape. `dtype`: the little-endian NumPy integer type.
- `input_ids`, `position_ids`: the two matrices as row-major bytes. Positions restart at 0 in every segment.
- `cu_seqlens`: the start offset of each segment in the flattened matrix, followed by the matrix size.
- `doc_ids`, `pieces`: the document id and piece index of each segment. Padding is a segment with a null piece.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemesh.llm.batches import rebatch_by_key, text_chunk_slices, sanitize_text
from tunemesh.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tunemesh.llm.vocabulary import DEFAULT_TOKENIZER, ENCODING_CHUNK_BYTES, Vocabulary
from tunemesh.sources.stored import StoredTable

MATRIX_SCHEMA = (
    "shard bigint, matrix bigint, n_rows int, n_columns int, dtype string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, pieces array<int>"
)
# Keep row groups small: the rows are wide and a reader loads a whole group into memory.
PARQUET_OPTIONS = {"parquet.block.size": 16 << 20, "compression": "zstd"}


@dataclass(frozen=True)
class PackingSettings:
    """Matrix shape, end-of-document token (also used for padding), and shard and pool sizes.

    Each shard receives about `shard_documents` documents' worth of pieces. At most `pool_pieces` pieces are buffered
    and packed at a time, which bounds task memory regardless of document length.
    """

    sequence_length: int = 2048
    matrix_rows: int = 16
    end_token: str = "<|endoftext|>"
    shard_documents: int = 2048
    pool_pieces: int = 8192


class _CapacityIndex:
    """Index of open rows by remaining capacity. A segment tree over all capacities finds the best fit in log time."""

    def __init__(self, max_capacity: int):
        self._leaves = 1 << max_capacity.bit_length()
        self._largest_below = [0] * (2 * self._leaves)
        self._rows = [[] for _ in range(max_capacity + 1)]

    def _set(self, capacity: int, value: int) -> None:
        tree = self._largest_below
        node = self._leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])

    def add(self, row: int, capacity: int) -> None:
        self._rows[capacity].append(row)
        self._set(capacity, capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit row for `size` and return it with its remaining capacity, or None if no row fits."""
        tree, node = self._largest_below, 1
        if tree[node] < size:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        if not self._rows[capacity]:
            self._set(capacity, 0)
        return row, capacity


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack items largest first (ties in input order) into best-fit rows and return each row's item indices."""
    rows = []
    capacity_index = _CapacityIndex(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        row, remaining = capacity_index.take_tightest(sizes[item]) or (
            len(rows),
            capacity,
        )
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        capacity_index.add(row, remaining - sizes[item])
    return rows


def _split_documents(
    doc_ids: pa.Array, ids: RaggedArray, end_id: int, seq_len: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Append the end token to each document and split it into pieces of `seq_len` ids plus any remainder."""
    values = np.insert(ids.values.astype(dtype), ids.offsets[1:], end_id)
    counts = ids.lengths // seq_len + 1
    piece_indices = RaggedArray(
        concat_ranges(np.zeros_like(counts), counts), lengths_to_offsets(counts)
    )
    starts = (
        lengths_to_offsets(ids.lengths + 1)[piece_indices.owners]
        + piece_indices.values * seq_len
    )
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(values)) * dtype.itemsize),
        pa.py_buffer(values),
    ]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    columns = (
        doc_ids.take(piece_indices.owners),
        pa.array(piece_indices.values, pa.int32()),
        pieces,
    )
    return pa.record_batch(list(columns), ["doc_id", "piece", "ids"])


def _build_matrices(
    pool: pa.RecordBatch, end_id: int, dtype: np.dtype, settings: PackingSettings
) -> Iterator[dict]:
    seq_len = settings.sequence_length
    id_bytes = pool["ids"]
    sizes = (pc.binary_length(id_bytes).to_numpy() // dtype.itemsize).tolist()
    doc_ids = pool["doc_id"].to_pylist()
    pieces = pool["piece"].to_pylist()
    # Pieces arrive in hash order. Sort rows back into that order so each matrix mixes long and short pieces.
    rows = sorted(best_fit_decreasing(sizes, seq_len))
    for start in range(0, len(rows), settings.matrix_rows):
        segments = []
        for row in rows[start : start + settings.matrix_rows]:
            segments += [
                (doc_ids[item], pieces[item], sizes[item], id_bytes[item].as_py())
                for item in row
            ]
            if pad_len := seq_len - sum(sizes[item] for item in row):
                segments.append(
                    (None, None, pad_len, np.full(pad_len, end_id, dtype).tobytes())
                )
        segment_doc_ids, segment_pieces, lengths, ids = zip(*segments, strict=True)
        yield {
            "n_rows": sum(lengths) // seq_len,
            "n_columns": seq_len,
            "dtype": dtype.str,
            "input_ids": b"".join(ids),
            "position_ids": concat_ranges(np.zeros(len(lengths), np.int64), lengths)
            .astype(dtype)
            .tobytes(),
            "cu_seqlens": lengths_to_offsets(lengths).tolist(),
            "doc_ids": segment_doc_ids,
            "pieces": segment_pieces,
        }


def pack_documents(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each `text` in full, append the end token, and pack the ids into matrices (see the module docstring).

    Only documents longer than a sequence are split, into full pieces plus a remainder; nothing is truncated. Pieces
    are sharded by a hash of `doc_id` and piece index. This single shuffle (two bytes per token for most vocabularies)
    mixes sources, spreads very long documents across shards, and makes the output independent of input partitioning.

    A null or empty text yields only the end token. Duplicate rows and rows with a null or duplicate `doc_id` are all
    packed. Equal-length pieces are packed in hash order. Other columns are ignored; empty input yields no matrices.
    """
    vocabulary = Vocabulary(tokenizer)
    end_id = vocabulary.special_ids[settings.end_token]
    seq_len = settings.sequence_length
    dtype = np.dtype("<u2" if max(vocabulary.size, seq_len) <= 1 << 16 else "<u4")
    schema = to_arrow_schema(StructType.fromDDL(MATRIX_SCHEMA))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], ENCODING_CHUNK_BYTES):
                yield _split_documents(
                    batch["doc_id"][chunk],
                    vocabulary.encode(batch["text"][chunk]),
                    end_id,
                    seq_len,
                    dtype,
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = rebatch_by_key(batches, "shard", settings.pool_pieces)
        for shard, shard_pools in groupby(pools, lambda pool: pool["shard"][0].as_py()):
            matrices = (
                matrix
                for pool in shard_pools
                for matrix in _build_matrices(pool, end_id, dtype, settings)
            )
            for matrix_index, matrix in enumerate(matrices):
                yield pa.RecordBatch.from_pylist(
                    [matrix | {"shard": shard, "matrix": matrix_index}], schema
                )

    n_shards = max(math.ceil(docs.count() / settings.shard_documents), 1)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    piece_hash = xxhash64("doc_id", "piece")
    return (
        texts.mapInArrow(tokenize_partition, "doc_id bigint, piece int, ids binary")
        .withColumn("shard", pmod(piece_hash, lit(n_shards)))
        .repartition("shard")
        .sortWithinPartitions("shard", piece_hash, "doc_id", "piece", "ids")
        .mapInArrow(pack_partition, MATRIX_SCHEMA)
    )


def write_matrices(matrices: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the Parquet table at `path` with the matrices and return the stored table."""
    return StoredTable(matrices.sparkSession, path, MATRIX_SCHEMA).replace(
        matrices, **PARQUET_OPTIONS
    )


def unpack_segments(matrices: DataFrame) -> DataFrame:
    """Explode matrices into one row per document piece: `doc_id`, `piece`, location, `n_tokens` and `ids` as bytes."""
    itemsize = "int(right(dtype, 1))"
    bounds = (
        "slice(cu_seqlens, 1, size(pieces)) AS starts",
        "slice(cu_seqlens, 2, size(pieces)) AS stops",
    )
    return (
        matrices.selectExpr(
            "shard",
            "matrix",
            "n_columns",
            "dtype",
            "input_ids",
            "doc_ids",
            "pieces",
            *bounds,
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(doc_ids, pieces, starts, stops)) AS (doc_id, piece, start, stop)",
        )
        .where("piece IS NOT NULL")
        .selectExpr(
            "doc_id",
            "piece",
            "shard",
            "matrix",
            "int(start DIV n_columns) AS row_no",
            "start % n_columns AS column_no",
            "stop - start AS n_tokens",
            f"substring(input_ids, start * {itemsize} + 1, (stop - start) * {itemsize}) AS ids",
        )
    )
