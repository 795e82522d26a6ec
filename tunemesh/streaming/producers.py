"""Producers that publish track vectors and audio files to topics from the executors."""

import time
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    encode,
    from_json,
    isnull,
    lit,
    when,
)

from tunemesh.functions.binary import BYTE_CHARSET, sha256, size_bytes
from tunemesh.functions.names import MP3, base_name, has_suffix
from tunemesh.functions.payloads import (
    UNLIMITED_JSON_OPTIONS,
    encode_audio_payload,
    encode_feature_payload,
    max_audio_message_bytes,
)
from tunemesh.operators.documents import file_means
from tunemesh.operators.mean_index import MeanIndex
from tunemesh.operators.ranking import first_per_key
from tunemesh.schemas import MESSAGE_ORDER
from tunemesh.sources.audio import key_filter, open_audio
from tunemesh.sources.filesystem import escape_glob
from tunemesh.sources.stored import StoredTable, write_run_report
from tunemesh.sources.tables import read_table
from tunemesh.sources.topics import AUDIO_TOPIC, FEATURE_TOPIC, MAX_BLOCK_MS, open_topic
from tunemesh.streaming.runner import BatchOptions, run_on_new_files
from tunemesh.workspace import materialize, observe_metrics, scratch_folder

RELEASE_INTERVAL_SECONDS = 1.0


def rate_limited_batches(df: DataFrame, rows_per_second: float) -> Iterator[DataFrame]:
    """Yield batches of about one second's worth of rows, throttled to `rows_per_second`.

    Rows are staged in a scratch table of small files, so no task sleeps and each batch uses as many tasks as it needs.
    """
    if rows_per_second <= 0:
        raise ValueError("the rate must be positive")
    reader = df.sparkSession.read.schema(df.schema)
    batch_size = max(int(rows_per_second * RELEASE_INTERVAL_SECONDS), 1)
    df.write.option("maxRecordsPerFile", batch_size).parquet(
        path := scratch_folder(df.sparkSession, "outbox")
    )
    batches = [{}]
    for file, row_count in sorted(
        reader.parquet(path)
        .select("_metadata.file_path")
        .groupBy("file_path")
        .count()
        .collect()
    ):
        if row_count + sum(batches[-1].values()) > batch_size:
            batches.append({})
        batches[-1][escape_glob(unquote(file))] = row_count
    last_batch_time = time.monotonic()
    for files in filter(None, batches):
        time.sleep(
            max(
                last_batch_time
                + sum(files.values()) / rows_per_second
                - time.monotonic(),
                0,
            )
        )
        last_batch_time = time.monotonic()
        yield reader.parquet(*files)


def publish_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    target: str | None = None,
    target_topic: str = FEATURE_TOPIC,
    target_options: tuple[str, ...] = (),
    max_block_ms: int = MAX_BLOCK_MS,
    scaled: bool = False,
) -> DataFrame:
    """Publish each track's mean, or its `scaled` mean, as one JSON message keyed by its file.

    `target` is `kafka://host:port` or a folder, by default `<output>/topics`. Files already published to the topic
    are skipped, so a rerun sends only what is missing. `target_options` are Kafka producer settings, as `name=value`.
    Returns the parsed contents of the topic.
    """
    output = output or scratch_folder(spark, "publish-features")
    options = (f"max.block.ms={max_block_ms}", *target_options)
    topic = open_topic(spark, target or f"{output}/topics", target_topic, options)
    means = file_means(read_table(spark, data_dir, "feature_docs"))
    vectors = MeanIndex.fit(means).vectors() if scaled else means
    payload = encode_feature_payload("file", array("scaled" if scaled else "mean"))
    messages = vectors.select(
        col("file").cast("binary").alias("msg_key"), payload.alias("msg_value")
    )
    new_messages, metrics = observe_metrics(
        messages.join(topic.read().select("msg_key").distinct(), "msg_key", "anti"),
        sent=count("*"),
    )
    topic.publish(new_messages)
    write_run_report(spark, output, "publish_features", metrics.get)
    published = topic.read().select(
        from_json(
            col("msg_value").cast("string"), "file string, features array<double>"
        ).alias("sent")
    )
    return published.selectExpr(
        "sent.file",
        "size(sent.features) AS dimensions",
        "get(sent.features, 0) AS feature",
    )


def publish_audio(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    audio_root: str | None = None,
    suffixes: tuple[str, ...] = MP3,
    target: str | None = None,
    target_topic: str = AUDIO_TOPIC,
    target_options: tuple[str, ...] = (),
    max_block_ms: int = MAX_BLOCK_MS,
    files_per_second: float | None = None,
    max_bytes: int = 1 << 20,
    batching: BatchOptions = BatchOptions(),
) -> DataFrame:
    """Publish each incoming audio file as one JSON message keyed by its path, with optional rate limiting.

    Messages already in the topic at job start are not resent, whichever run published them. Oversized or unreadable
    files are recorded in `unsent_files`. Kafka's `max.request.size` is derived from `max_bytes` unless `target_options`
    overrides it; the topic must also accept messages of that size. Returns each file's status and the digest of the
    decoded content of its latest message.
    """
    output = output or scratch_folder(spark, "publish-audio")
    options = (
        f"max.block.ms={max_block_ms}",
        f"max.request.size={max_audio_message_bytes(max_bytes)}",
        *target_options,
    )
    topic = open_topic(spark, target or f"{output}/topics", target_topic, options)
    unsent_table = StoredTable(
        spark,
        f"{output}/unsent_files",
        "relative_path string, status string, size_bytes bigint",
    )
    digest = concat(sha256("msg_key"), sha256("msg_value")).alias("digest")
    drop_published = key_filter(topic.read().select(digest), "anti")
    status = (
        when(isnull("content"), "unreadable")
        .when(size_bytes("content") > max_bytes, "too_large")
        .otherwise("sent")
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        # Materialize so both writes see the same bytes, even if a file changes in between. A scratch table is
        # compressed and read in bounded splits, whereas a cache would give each task all of its audio uncompressed.
        classified_files = materialize(
            files.select(
                "relative_path",
                status.alias("status"),
                size_bytes("content").alias("size_bytes"),
                when(status == "sent", col("content")).alias("content"),
            )
        )
        unsent_table.append(
            classified_files.where("status != 'sent'").drop("content"), batch_id
        )
        key = col("relative_path").cast("binary").alias("msg_key")
        payload = encode_audio_payload(base_name("relative_path"), "content").alias(
            "msg_value"
        )
        new_messages = drop_published(
            classified_files.where("status = 'sent'")
            .select(key, payload)
            .select("*", digest)
        ).drop("digest")
        for batch in (
            [new_messages]
            if files_per_second is None
            else rate_limited_batches(new_messages, files_per_second)
        ):
            topic.publish(batch)

    corpus = open_audio(spark, data_dir, audio_root)
    run_on_new_files(
        corpus, suffixes, process_batch, f"{output}/checkpoints/publish_audio", batching
    )
    audio_data = from_json(
        col("msg_value").cast("string"), "audio_data string", UNLIMITED_JSON_OPTIONS
    )["audio_data"]
    published = (
        topic.read()
        .withColumn("content", encode(audio_data, BYTE_CHARSET))
        .select(
            *MESSAGE_ORDER,
            col("msg_key").cast("string").alias("relative_path"),
            lit("sent").alias("status"),
            size_bytes("content").alias("size_bytes"),
            sha256("content").alias("sha256"),
        )
    )
    file_statuses = published.unionByName(
        unsent_table.read(), allowMissingColumns=True
    ).where(has_suffix("relative_path", suffixes))
    return first_per_key(
        file_statuses, ["relative_path"], [desc(name) for name in MESSAGE_ORDER]
    ).select(
        "relative_path",
        base_name("relative_path").alias("file_name"),
        "status",
        "size_bytes",
        "sha256",
    )
