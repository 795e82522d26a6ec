"""Streaming jobs that restore and analyse audio received as whole-file or chunked messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tunemesh.functions.binary import sha256, size_bytes
from tunemesh.functions.matrices import frame_count, overall_mean, stacked
from tunemesh.operators.audio import feature_matrices
from tunemesh.operators.decoding import Decoder
from tunemesh.operators.messages import parse_audio_messages
from tunemesh.operators.spectra import Analysis
from tunemesh.operators.transfers import (
    PART_COLUMNS,
    PIECE_COLUMNS,
    STATE_COLUMNS,
    best_pieces,
    reassemble_files,
    transfer_states,
)
from tunemesh.schemas import MESSAGE_KEY
from tunemesh.sources.feature_store import FeatureStore
from tunemesh.sources.keyed import MergedTable, UpsertTable, hash_bucketing
from tunemesh.sources.stored import Commit, StoredTable
from tunemesh.sources.tables import stream_table
from tunemesh.streaming.consumers import (
    ENVELOPE_SCHEMA,
    REJECTS_SCHEMA,
    invalid_messages,
    latest_message,
)
from tunemesh.streaming.runner import (
    BatchOptions,
    SourceOptions,
    message_stream,
    run_stream,
    stream_id,
)
from tunemesh.workspace import cached, materialize, scratch_folder


def restored_audio(spark: SparkSession, output: str) -> MergedTable:
    """Return the table maintained by `consume_audio`, with the latest playable `content` for each file_name."""
    schema = f"file_name string, messages bigint, {ENVELOPE_SCHEMA}, content binary"
    merge_latest = partial(latest_message, key="file_name", value="content")
    return MergedTable(spark, f"{output}/restored_audio", schema, merge_latest)


def consume_audio(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Upsert the latest content of each file on the audio topic into `restored_audio`.

    Invalid messages are written to `unrestored_messages`. Returns each file's message count, size and SHA-256 digest.
    """
    output = output or scratch_folder(spark, "consume-audio")
    files = restored_audio(spark, output)
    rejects = StoredTable(spark, f"{output}/unrestored_messages", REJECTS_SCHEMA)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            rejects.append(invalid_messages(messages), batch_id)
            files.upsert(
                messages.where("reason IS NULL").selectExpr("*", "1L AS messages"),
                batch_id,
            )

    stream = parse_audio_messages(
        message_stream(spark, data_dir, "audio_messages", intake)
    )
    run_stream(stream, process_batch, f"{output}/checkpoints/restored_audio", intake)
    return files.read().select(
        "file_name",
        "messages",
        size_bytes("content").alias("size_bytes"),
        sha256("content").alias("sha256"),
    )


def stream_extract_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    analysis: Analysis = Analysis(),
    decoder: Decoder | None = None,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Append a feature document to `feature_docs` for each audio message as it arrives.

    Invalid and undecodable messages are written to `feature_rejects`. Other jobs may append to the same store; only
    this stream's documents are returned.
    """
    output = output or scratch_folder(spark, "stream-extraction")
    store = FeatureStore(spark, output)
    checkpoint = f"{output}/checkpoints/message_extraction"
    store.require(analysis)
    messages = parse_audio_messages(
        message_stream(spark, data_dir, "audio_messages", intake)
    )
    files = messages.selectExpr(
        *MESSAGE_KEY,
        "file_name AS file",
        "reason AS fault",
        "if(reason IS NULL, content, NULL) AS content",
    )
    error_columns = {
        "reason": coalesce("fault", "reason"),
        "detail": expr("if(fault IS NULL, detail, 'not a valid audio message')"),
    }
    results = (
        feature_matrices(files, analysis, decoder)
        .withColumns(error_columns)
        .drop("fault", "is_pcm")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, Commit(stream_id(spark, checkpoint), batch_id))

    run_stream(results, process_batch, checkpoint, intake)
    return (
        store.documents.read()
        .where(col("writer") == stream_id(spark, checkpoint))
        .select(
            *MESSAGE_KEY,
            "file",
            frame_count("mfcc").cast("bigint").alias("frames"),
            overall_mean(stacked()).alias("mean"),
        )
    )


def transferred_files(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table where `reassemble_chunks` stores completed files, keyed by transfer_id and part_no."""
    keys = ["transfer_id", "part_no"]
    return UpsertTable(
        spark,
        f"{output}/transferred_files",
        PART_COLUMNS,
        keys,
        hash_bucketing("transfer_id"),
    )


def reassemble_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batching: BatchOptions = BatchOptions(),
) -> DataFrame:
    """Reassemble files from chunks that may be out of order, duplicated or missing, and return each transfer's status.

    `transfer_pieces` stores the preferred chunk for each chunk number, so a late chunk can still complete or correct
    a file in `transferred_files`. Each micro-batch recomputes only the `transfers` for which it has chunks.
    """
    output = output or scratch_folder(spark, "reassembly")
    pieces = MergedTable(
        spark,
        f"{output}/transfer_pieces",
        PIECE_COLUMNS,
        best_pieces,
        hash_bucketing("transfer_id"),
    )
    states = UpsertTable(spark, f"{output}/transfers", STATE_COLUMNS, ["transfer_id"])
    files = transferred_files(spark, output)

    def process_batch(chunks: DataFrame, batch_id: int) -> None:
        received_pieces = pieces.upsert(chunks, batch_id)
        existing_files = None
        if not files.is_new():
            transfer_ids = received_pieces.select("transfer_id").distinct()
            received_pieces = materialize(pieces.read(transfer_ids))
            existing_files = files.read(transfer_ids)
        updated_states = states.update(transfer_states(received_pieces), batch_id)
        files.update(
            reassemble_files(received_pieces, updated_states),
            batch_id,
            replacing=existing_files,
        )

    stream = stream_table(spark, data_dir, "audio_chunks", **batching.file_options())
    run_stream(stream, process_batch, f"{output}/checkpoints/transfers", batching)
    digests = files.read().select("transfer_id", "size_bytes", "sha256").dropna()
    return states.read().join(digests, "transfer_id", "left")
