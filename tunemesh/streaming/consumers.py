"""Consumers that ingest topics into tables exactly once and route invalid messages to rejects tables."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from tunemesh.functions.binary import size_bytes
from tunemesh.operators.messages import parse_audio_messages, parse_feature_messages
from tunemesh.schemas import MESSAGE_ORDER, MESSAGE_SCHEMA
from tunemesh.sources.stored import StoredTable, append_routed
from tunemesh.sources.tables import read_table
from tunemesh.sources.topics import FEATURE_TOPIC
from tunemesh.streaming.runner import (
    SourceOptions,
    raw_message_stream,
    deduplicate_messages,
    message_stream,
    run_stream,
)
from tunemesh.workspace import run_concurrently, scratch_folder

ENVELOPE_SCHEMA = "msg_partition int, msg_offset bigint, appended_at timestamp_ntz"
REJECTS_SCHEMA = f"{ENVELOPE_SCHEMA}, reason string, msg_value binary"


def ingest_vectors(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    intake: SourceOptions,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Ingest the feature topic into the `valid` and `rejects` tables under `folder`, and return the valid rows.

    `on_batch` receives each micro-batch of valid messages read back from storage, so it can scan them repeatedly.
    """
    valid_table = StoredTable(
        spark, f"{folder}/valid", f"{ENVELOPE_SCHEMA}, file string, feature double"
    )
    routes = {
        "rejected": StoredTable(spark, f"{folder}/rejects", REJECTS_SCHEMA),
        "valid": valid_table,
    }

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        append_routed(
            messages,
            when(isnull("reason"), "valid").otherwise("rejected"),
            routes,
            batch_id,
        )
        if on_batch is not None:
            on_batch(valid_table.read_batch(batch_id), batch_id)

    stream = parse_feature_messages(
        message_stream(spark, data_dir, "feature_messages", intake)
    )
    run_stream(stream, process_batch, f"{folder}/checkpoint", intake)
    return valid_table.read()


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the envelope, rejection reason and raw payload of each invalid parsed message, for a rejects table."""
    return messages.dropna(subset="reason").select(
        "msg_partition", "msg_offset", "appended_at", "reason", "msg_value"
    )


def latest_message(rows: DataFrame, key: str, value: str) -> DataFrame:
    """For each key, return the sum of `messages` and the envelope and value of the latest message in broker order."""
    latest = max_by(struct(*MESSAGE_ORDER, value), struct(*MESSAGE_ORDER))
    return (
        rows.groupBy(key)
        .agg(F.sum("messages").alias("messages"), latest.alias("last"))
        .select(key, "messages", "last.*")
    )


def consume_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Ingest the feature topic into the typed table `feature_messages/valid`, routing invalid messages to `rejects`."""
    folder = f"{output or scratch_folder(spark, 'consume-features')}/feature_messages"
    return ingest_vectors(spark, data_dir, folder, intake)


def stream_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    audio_topic: str | None = None,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Write invalid messages from both topics to `rejected_<source>`, with their raw payload and rejection reason.

    `intake.topic` sets the feature topic and `audio_topic` sets the audio topic. Valid messages are filtered out
    before deduplication, so they are neither shuffled nor kept in state.
    """
    output = output or scratch_folder(spark, "stream-rejects")

    def ingest_rejects(
        source: str,
        table: str,
        parse: Callable[[DataFrame], DataFrame],
        options: SourceOptions,
    ) -> DataFrame:
        rejects = StoredTable(spark, f"{output}/rejected_{source}", REJECTS_SCHEMA)
        invalid_stream = deduplicate_messages(
            invalid_messages(parse(raw_message_stream(spark, data_dir, table, options)))
        )
        run_stream(
            invalid_stream,
            rejects.append,
            f"{output}/checkpoints/rejected_{source}",
            options,
        )
        payload_size = coalesce(size_bytes("msg_value"), lit(0))
        return rejects.read().select(
            lit(source).alias("source"),
            "msg_partition",
            "msg_offset",
            "reason",
            payload_size.alias("size_bytes"),
        )

    feature_rejects, audio_rejects = run_concurrently(
        spark,
        partial(
            ingest_rejects,
            "features",
            "feature_messages",
            parse_feature_messages,
            intake,
        ),
        partial(
            ingest_rejects,
            "audio",
            "audio_messages",
            parse_audio_messages,
            replace(intake, topic=audio_topic),
        ),
    )
    return feature_rejects.union(audio_rejects)


def archive_messages(
    spark: SparkSession,
    data_dir: str,
    output: str,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Append feature messages since the last checkpoint, valid or not, to `message_archive`; return the full table."""
    archive = StoredTable(
        spark, f"{output}/message_archive", f"{ENVELOPE_SCHEMA}, msg_value binary"
    )
    stream = message_stream(spark, data_dir, "feature_messages", intake)
    run_stream(stream, archive.append, f"{output}/checkpoints/message_archive", intake)
    return archive.read()


def stream_resume(
    spark: SparkSession, data_dir: str, *, output: str | None = None, restarts: int = 1
) -> DataFrame:
    """Simulate restarts by replaying the feature topic in stages, stopping the archiving consumer after each.

    Returns the archive's counts and offsets per partition, to verify that no message was lost or duplicated.
    """
    output = output or scratch_folder(spark, "stream-resume")
    replay_table = StoredTable(
        spark, f"{output}/replay/{FEATURE_TOPIC}", MESSAGE_SCHEMA
    )
    messages = read_table(spark, data_dir, "feature_messages")
    appended_at = col("appended_at")
    quantiles = [stage / (restarts + 1) for stage in range(1, restarts + 1)]
    cutoffs = (
        messages.agg(
            percentile_approx(appended_at, quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    stage_no = sum(
        (
            (appended_at > lit(cutoff).cast("timestamp_ntz")).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )
    for stage in range(restarts + 1):
        replay_table.append(messages.where(stage_no == stage), stage)
        archived_messages = archive_messages(
            spark, data_dir, output, SourceOptions(broker=f"{output}/replay")
        )
    partition_stats = archived_messages.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("next_offset"),
        coalesce(F.sum(size_bytes("msg_value")), lit(0)).alias("payload_bytes"),
    )
    return partition_stats.selectExpr(
        *partition_stats.columns[:-1],
        "next_offset - first_offset - messages AS missing_offsets",
        "payload_bytes",
    )
