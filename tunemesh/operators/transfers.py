"""Chunked file transfers: chunk deduplication, completeness checks and file reassembly."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, struct, when

from tunemesh.operators.joins import skew_aware_join

PIECE_COLUMNS = "transfer_id bigint, chunk_no int, file_name string, chunk_count int, sent_at timestamp_ntz, chunk binary"
STATE_COLUMNS = "transfer_id bigint, file_name string, expected int, received int, is_complete boolean"
PART_COLUMNS = (
    "transfer_id bigint, part_no int, content binary, size_bytes bigint, sha256 string"
)
PART_FIELDS = pa.schema(
    {
        "transfer_id": pa.int64(),
        "part_no": pa.int32(),
        "content": pa.binary(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
PART_BYTES = 16 << 20
# sent_at is null exactly when the payload is null, so chunks can be counted without reading the payload.
IS_USABLE = "sent_at IS NOT NULL AND chunk_no >= 0 AND chunk_no < expected"


def best_pieces(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks by latest sent_at, then greatest payload. Null-payload rows still supply name and count."""
    latest_chunk = F.max(when(isnotnull("chunk"), struct("sent_at", "chunk")))
    deduplicated = chunks.groupBy("transfer_id", "chunk_no").agg(
        F.min("file_name").alias("file_name"),
        F.max("chunk_count").alias("chunk_count"),
        latest_chunk.alias("winner"),
    )
    return deduplicated.select(*deduplicated.columns[:-1], "winner.*")


def transfer_states(pieces: DataFrame) -> DataFrame:
    """Return each transfer's file name, expected and received chunk counts, and completion status."""
    transfers = pieces.groupBy("transfer_id").agg(
        F.min("file_name").alias("file_name"), F.max("chunk_count").alias("expected")
    )
    joined = skew_aware_join(
        pieces.select("transfer_id", "chunk_no", "sent_at"), transfers, ["transfer_id"]
    )
    chunk_counts = joined.groupBy(*transfers.columns).agg(
        expr(f"int(count_if({IS_USABLE})) AS received")
    )
    return chunk_counts.withColumn(
        "is_complete", expr("expected > 0 AND received = expected")
    )


def _concat_chunk_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bytes]]:
    """Yield (transfer_id, concatenated bytes) for each run of consecutive chunks of a transfer within a batch."""
    for batch in filter(len, batches):
        transfer_ids = batch["transfer_id"].to_numpy()
        run_starts = np.flatnonzero(
            np.append(True, transfer_ids[1:] != transfer_ids[:-1])
        )
        runs = pa.ListArray.from_arrays(
            np.append(run_starts, len(transfer_ids)), batch["chunk"]
        )
        payloads = pc.binary_join(runs, pa.scalar(b"", batch["chunk"].type))
        yield from zip(
            transfer_ids[run_starts].tolist(), payloads.to_pylist(), strict=True
        )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for transfer_id, runs in groupby(_concat_chunk_runs(batches), itemgetter(0)):
        digest = hashlib.sha256()
        total_bytes = 0
        part_no = 0
        buffer = bytearray()
        for _, payload in runs:
            digest.update(payload)
            total_bytes += len(payload)
            buffer += payload
            while len(buffer) > PART_BYTES:
                yield {
                    "transfer_id": transfer_id,
                    "part_no": part_no,
                    "content": buffer[:PART_BYTES],
                }
                part_no, buffer = part_no + 1, buffer[PART_BYTES:]
        summary = {"size_bytes": total_bytes, "sha256": digest.hexdigest()}
        yield {
            "transfer_id": transfer_id,
            "part_no": part_no,
            "content": buffer,
        } | summary


def _reassemble_sorted_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_parts, buffered_bytes = [], 0
    for part in _parts(batches):
        buffered_parts.append(part)
        buffered_bytes += len(part["content"])
        if buffered_bytes >= PART_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_parts, PART_FIELDS)
            buffered_parts, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_parts, PART_FIELDS)


def reassemble_files(pieces: DataFrame, states: DataFrame) -> DataFrame:
    """Reassemble complete transfers into `content` parts. A file's last part also has its size_bytes and sha256.

    A clip fits in one part. Chunks are streamed in order, so memory use depends on part size, not transfer size.
    """
    complete_transfers = states.where("is_complete").select("transfer_id", "expected")
    valid_chunks = skew_aware_join(pieces, complete_transfers, ["transfer_id"]).where(
        IS_USABLE
    )
    sorted_chunks = valid_chunks.repartition("transfer_id").sortWithinPartitions(
        "transfer_id", "chunk_no"
    )
    return sorted_chunks.select("transfer_id", "chunk").mapInArrow(
        _reassemble_sorted_chunks, PART_COLUMNS
    )
