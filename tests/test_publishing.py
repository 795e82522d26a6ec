"""Tests for producers: repeated runs against one topic, rate limiting, and calls to Spark's Kafka connector."""

import time

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.odd_rows import START_TIME
from tests.support import add_rows, to_tuples
from tunemesh.sources.topics import FolderTopic, open_topic
from tunemesh.streaming import consumers, producers, requests
from tunemesh.streaming.runner import SourceOptions
from tunemesh.workspace import literal_table

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@pytest.fixture
def kafka_writes(spark, monkeypatch) -> list[tuple[dict, list]]:
    """Mock the Kafka connector: return no rows on reads and record the options and rows of each write."""
    writes = []
    original_load = DataFrameReader.load
    original_save = DataFrameWriter.save

    def mock_load(reader, *args, **options):
        is_kafka = options.get("format") == "kafka"
        return (
            literal_table(spark, [], KAFKA_RECORD_SCHEMA)
            if is_kafka
            else original_load(reader, *args, **options)
        )

    def mock_save(writer, *args, **options):
        is_kafka = options.get("format") == "kafka"
        return (
            writes.append((options, writer._df.collect()))
            if is_kafka
            else original_save(writer, *args, **options)
        )

    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return writes


def test_rerun_publishes_only_new_and_modified_files(spark, tmp_path):
    (root := tmp_path / "music").mkdir()
    for files in ({"a.mp3": b"1", "c.mp3": b"2"}, {"b.mp3": b"33", "c.mp3": b"444"}):
        for name, content in files.items():
            (root / name).write_bytes(content)
        result_df = producers.publish_audio(
            spark, ".", audio_root=str(root), target=str(tmp_path)
        )
    assert sorted(to_tuples(result_df.select("relative_path", "size_bytes"))) == [
        ("a.mp3", 1),
        ("b.mp3", 2),
        ("c.mp3", 3),
    ]
    messages = open_topic(spark, str(tmp_path), "audio_files").read().collect()
    assert sorted(row.msg_key for row in messages) == [
        b"a.mp3",
        b"b.mp3",
        b"c.mp3",
        b"c.mp3",
    ]
    assert len({(row.msg_partition, row.msg_offset) for row in messages}) == 4


def test_publishing_respects_rate_limit(spark, tmp_path, monkeypatch):
    original_publish = FolderTopic.publish
    commits = []

    def timed_publish(topic: FolderTopic, messages_df) -> None:
        commits.append((time.monotonic(), messages_df.count()))
        original_publish(topic, messages_df)

    monkeypatch.setattr(FolderTopic, "publish", timed_publish)
    data_dir = add_rows(
        tmp_path, "audio_files", [(f"{n}.mp3", START_TIME, b"x") for n in range(20)]
    )
    assert producers.publish_audio(spark, data_dir, files_per_second=5).count() == 20
    timestamps, batch_sizes = zip(*commits, strict=True)
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 5
    assert all(
        sum(batch_sizes[1 : i + 1]) <= 5 * (timestamps[i] - timestamps[0]) + 2
        for i in range(len(commits))
    )


def test_max_request_size_fits_worst_case_payload_and_options_are_forwarded(
    spark, tmp_path, kafka_writes
):
    data_dir = add_rows(
        tmp_path, "audio_files", [("silence.mp3", START_TIME, bytes(2**20))]
    )
    # Dummy credentials for this test.
    jaas_option = 'sasl.jaas.config=Plain required username="a" password="b=c";'
    producers.publish_audio(
        spark, data_dir, target="kafka://host:1", target_options=(jaas_option,)
    )
    ((options, (record,)),) = kafka_writes
    assert (
        6 * 2**20
        < len(record.key) + len(record.value)
        < int(options["kafka.max.request.size"])
    )
    assert options["kafka.sasl.jaas.config"] == jaas_option.partition("=")[2]
    assert (options["kafka.bootstrap.servers"], options["kafka.max.block.ms"]) == (
        "host:1",
        "120000",
    )


@pytest.mark.parametrize(
    "job", [producers.publish_features, requests.publish_recommendations]
)
def test_feature_and_recommendation_producers_forward_kafka_options(
    spark, odd, kafka_writes, job
):
    job(
        spark,
        odd,
        target="kafka://host:1",
        target_topic="t",
        target_options=("max.request.size=9",),
        max_block_ms=5,
    )
    ((options, records),) = kafka_writes
    assert records and (options["topic"], options["kafka.max.request.size"]) == (
        "t",
        "9",
    )
    assert options["kafka.max.block.ms"] == "5"


def test_each_consumer_subscribes_to_its_topic_with_broker_options(spark, monkeypatch):
    subscriptions = {}

    def failing_load(reader, **options):
        subscriptions[options["subscribe"]] = options["kafka.group.id"]
        raise ConnectionError

    monkeypatch.setattr(DataStreamReader, "load", failing_load)
    source_options = SourceOptions(
        broker="kafka://host:1", topic="vectors", broker_options=("group.id=players",)
    )
    with pytest.raises(ConnectionError):
        consumers.stream_rejects(spark, ".", audio_topic="sound", intake=source_options)
    assert subscriptions == {"vectors": "players", "sound": "players"}


def test_audio_is_published_from_snapshot_without_caching(
    spark, tmp_path, monkeypatch, capsys
):
    (root := tmp_path / "music").mkdir()
    for name, content in {"a.mp3": b"12", "b.mp3": b"12345"}.items():
        (root / name).write_bytes(content)
    original_publish = FolderTopic.publish

    def modify_files_then_publish(topic, messages_df):
        (root / "a.mp3").write_bytes(b"123456")
        (root / "b.mp3").write_bytes(b"1")
        messages_df.explain()
        original_publish(topic, messages_df)

    monkeypatch.setattr(FolderTopic, "publish", modify_files_then_publish)
    result_df = producers.publish_audio(
        spark, str(tmp_path), audio_root=str(root), max_bytes=4
    )
    outcomes = sorted(to_tuples(result_df["file_name", "status", "size_bytes"]))
    assert outcomes == [("a.mp3", "sent", 2), ("b.mp3", "too_large", 5)]
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "InMemoryTableScan" not in plan
