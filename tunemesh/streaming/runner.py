"""Shared sources and query runners for Structured Streaming jobs."""

import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, from_json, inline

from tunemesh.schemas import MESSAGE_KEY, TABLE_SCHEMAS
from tunemesh.session import SHARED_WORKER_CONFIG
from tunemesh.sources.audio import AudioFolder, AudioTable
from tunemesh.sources.filesystem import Folder
from tunemesh.sources.tables import stream_table
from tunemesh.sources.topics import AUDIO_TOPIC, FEATURE_TOPIC, KafkaTopic, open_topic
from tunemesh.workspace import is_local, temporary_tables

DEFAULT_TOPICS = {"feature_messages": FEATURE_TOPIC, "audio_messages": AUDIO_TOPIC}
# Defaults, unless set on the session. Deduplication state outgrows the heap, so RocksDB keeps it on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Without Hadoop's native library, the default checkpoint file manager spawns several processes per local rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class BatchOptions:
    """Micro-batch size limits and trigger interval for a streaming job.

    If `interval` (in seconds) is set, the job runs indefinitely; otherwise it processes the available data and stops.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int = 256 << 30
    interval: float | None = None

    def file_options(self) -> dict:
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {"maxBytesPerTrigger": self.bytes_per_batch}


@dataclass(frozen=True)
class SourceOptions(BatchOptions):
    """Message source and micro-batch options for a streaming job.

    If `interval` (in seconds) is set, the job runs indefinitely; otherwise it processes the available data and stops.
    `broker` is `kafka://host:port` or a directory of topics; if unset, the job reads the table in the data directory.
    `broker_options` are passed through to the Kafka consumer, e.g. `group.id=players` or `sasl.mechanism=PLAIN`.
    """

    broker: str | None = None
    topic: str | None = None
    broker_options: tuple[str, ...] = ()
    messages_per_batch: int = 10_000_000


def _open_stream(
    spark: SparkSession, data_dir: str, table: str, options: SourceOptions
) -> DataFrame:
    if options.broker is None:
        return stream_table(spark, data_dir, table, **options.file_options())
    topic = open_topic(
        spark,
        options.broker,
        options.topic or DEFAULT_TOPICS.get(table, table),
        options.broker_options,
    )
    if isinstance(topic, KafkaTopic):
        return topic.stream(maxOffsetsPerTrigger=options.messages_per_batch)
    return topic.stream(**options.file_options())


def raw_message_stream(
    spark: SparkSession, data_dir: str, table: str, options: SourceOptions
) -> DataFrame:
    """Stream partition, offset, appended_at and msg_value from a topic's earliest offsets, including redeliveries."""
    return _open_stream(spark, data_dir, table, options).select(
        *MESSAGE_KEY, "appended_at", "msg_value"
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages, however late they arrive. With no watermark, every key stays in state indefinitely."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def message_stream(
    spark: SparkSession, data_dir: str, table: str, options: SourceOptions
) -> DataFrame:
    return deduplicate_messages(raw_message_stream(spark, data_dir, table, options))


def _event_stream(
    spark: SparkSession, data_dir: str, table: str, options: SourceOptions
) -> DataFrame:
    """Stream a table's rows. Rows read from a topic are parsed from JSON and include the broker's `appended_at`."""
    events = _open_stream(spark, data_dir, table, options)
    if options.broker is None:
        return events
    return events.select(
        "appended_at",
        inline(array(from_json(expr("string(msg_value)"), TABLE_SCHEMAS[table]))),
    )


def play_stream(
    spark: SparkSession,
    data_dir: str,
    options: SourceOptions,
    required: Sequence[str],
    *optional: str,
) -> DataFrame:
    """Stream the given columns of plays, deduplicated by ID. Rows with a null ID or `required` column are dropped."""
    plays = _event_stream(spark, data_dir, "plays", options).dropna(
        subset=["play_id", *required]
    )
    return (
        plays.select("play_id", *required, *optional)
        .dropDuplicates(["play_id"])
        .select(*required, *optional)
    )


def request_stream(
    spark: SparkSession, data_dir: str, options: SourceOptions, route: str
) -> DataFrame:
    """Stream the requests for `route` that have a non-null ID and argument.

    Requests read from a topic are deduplicated by ID, and a null `requested_at` falls back to the broker timestamp.
    """
    requests = _event_stream(spark, data_dir, "app_requests", options).where(
        col("route") == route
    )
    requests = requests.dropna(subset=["request_id", "argument"])
    if options.broker is None:
        return requests
    return requests.withColumn(
        "requested_at", coalesce("requested_at", "appended_at")
    ).dropDuplicates(["request_id"])


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the query ID that Spark assigned when the stream first started with this checkpoint."""
    return Folder(spark, checkpoint).read_json("metadata")["id"]


def _stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each micro-batch opens a state store per shuffle partition; Spark's default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        settings |= SHARED_WORKER_CONFIG
        if urlparse(checkpoint).scheme in ("", "file"):
            settings |= LOCAL_DISK_SETTINGS
    return settings


def run_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    batching: BatchOptions,
) -> None:
    """Call `handle` with each micro-batch and its batch ID, resuming from `checkpoint`.

    A failed batch is replayed with the same ID, which stored tables use to make writes idempotent.
    Scratch tables are deleted after each batch, so the stream can run indefinitely.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            handle(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{batching.interval} seconds"}
        if batching.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    defaults = _stream_settings(spark, checkpoint)
    # A query copies the session config on startup, so the defaults only need to be set until it has started.
    with _stream_start_lock:
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        try:
            for name, value in missing_settings.items():
                spark.conf.set(name, value)
            query = writer.start()
        finally:
            for name in missing_settings:
                spark.conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_on_new_files(
    corpus: AudioTable | AudioFolder,
    suffixes: Sequence[str] | None,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    batching: BatchOptions,
) -> None:
    """Call `run_stream` on the audio files not yet processed under this checkpoint."""
    if isinstance(corpus, AudioTable) or not batching.interval:
        run_stream(
            corpus.stream(suffixes, checkpoint, **batching.file_options()),
            handle,
            checkpoint,
            batching,
        )
        return
    # Poll the directory tree, since new files are only discovered by listing it again.
    while True:
        with temporary_tables(corpus.spark):
            run_on_new_files(
                replace(corpus),
                suffixes,
                handle,
                checkpoint,
                replace(batching, interval=None),
            )
        time.sleep(batching.interval)
