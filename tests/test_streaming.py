"""Streaming jobs produce the same tables regardless of micro-batch boundaries, restarts and crashes."""

import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.odd_rows import (
    at,
    make_audio_message,
    document,
    messages,
    make_edge_case_tables,
    write_tables,
)
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    get_job_sql,
    read_table_rows,
    to_tuples,
)
from tunemesh.operators import line_search, transfers
from tunemesh.plans import recommend
from tunemesh.sources import keyed
from tunemesh.sources.stored import StoredTable
from tunemesh.sources.topics import KafkaTopic, from_kafka_records, open_topic
from tunemesh.streaming import audio, consumers, listening, producers, requests, vectors
from tunemesh.streaming.runner import SourceOptions
from tunemesh.workspace import literal_table

# (job, streaming source table, last table written in each micro-batch)
STREAM_CASES = [
    (consumers.consume_features, "feature_messages", "valid"),
    (consumers.stream_rejects, "feature_messages", "rejected_features"),
    (vectors.stream_knn, "feature_messages", "buffer"),
    (vectors.stream_neighbors, "feature_messages", "answers"),
    (vectors.stream_index_upsert, "feature_messages", "vectors"),
    (vectors.neighbor_table_refresh, "feature_messages", "neighbors"),
    (audio.consume_audio, "audio_messages", "restored_audio"),
    (audio.reassemble_chunks, "audio_chunks", "transferred_files"),
    (producers.publish_audio, "audio_files", "audio_files"),
    (requests.publish_recommendations, "app_requests", "recommendations"),
    (listening.playback_history, "plays", "playback_history"),
    (listening.trending_tracks, "plays", "daily_chart"),
    (listening.listening_sessions, "plays", "sessions"),
    (listening.activity_recommendations, "plays", "suggestions"),
]


def play(play_id: int, minutes: float, track_id: int = 2) -> dict:
    return {
        "play_id": play_id,
        "user_id": 1,
        "track_id": track_id,
        "played_at": at(minutes),
        "received_at": at(minutes),
    }


@pytest.fixture
def loaded_parts(monkeypatch) -> Counter:
    """Count how many times each part of a keyed table is loaded."""
    counts = Counter()
    original_load = keyed.MergedTable._load
    monkeypatch.setattr(
        keyed.MergedTable,
        "_load",
        lambda table, paths: counts.update(paths) or original_load(table, paths),
    )
    return counts


@pytest.mark.parametrize(("job", "streamed", "last_written"), STREAM_CASES)
def test_output_is_unaffected_by_batching_restarts_and_crashes(
    spark, tmp_path, monkeypatch, crash_before_commit, job, streamed, last_written
):
    monkeypatch.setattr(keyed, "PARTS_PER_MERGE", 2)
    tables = make_edge_case_tables()
    rows = random.Random(3).sample(tables[streamed], len(tables[streamed]))
    data_dir = write_tables(tmp_path, tables | {streamed: rows[::4]})

    def run_job():
        param_name = "intake" if "intake" in job.__kwdefaults__ else "batching"
        return job(
            spark,
            data_dir,
            output=f"{tmp_path}/out",
            **{param_name: SourceOptions(files_per_batch=1)},
        )

    run_job()
    for offset in (1, 2, 3):
        add_rows(tmp_path, streamed, rows[offset::4])
    with crash_before_commit(last_written):
        run_job()
    assert_matches_sql(run_job(), data_dir, get_job_sql(job))


def test_messages_are_stored_exactly_once_across_restarts_and_idle_run(
    spark, odd, tmp_path
):
    for _ in range(2):
        assert_matches_sql(
            consumers.stream_resume(spark, odd, output=str(tmp_path), restarts=2),
            odd,
            get_job_sql(consumers.stream_resume),
        )
    assert StoredTable(spark, f"{tmp_path}/message_archive").parts() == [
        "batch=0",
        "batch=1",
        "batch=2",
    ]


def test_archive_deduplicates_redelivery_after_restart(spark, tmp_path):
    message_rows = messages([b"a", None, b"c"])
    for rows in (message_rows[:2], message_rows[1:]):
        archived_df = consumers.archive_messages(
            spark, add_rows(tmp_path, "feature_messages", rows), f"{tmp_path}/out"
        )
    assert sorted(row.msg_offset for row in archived_df.collect()) == [0, 3, 6]


def test_producer_and_consumer_start_with_empty_input(spark, tmp_path):
    assert producers.publish_audio(
        spark, ".", audio_root=str(tmp_path), target=f"{tmp_path}/topics"
    ).isEmpty()
    assert audio.consume_audio(
        spark, ".", intake=SourceOptions(broker=f"{tmp_path}/topics")
    ).isEmpty()


def test_late_play_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*plays) -> list[tuple]:
        return sorted(
            to_tuples(
                listening.listening_sessions(
                    spark, add_rows(tmp_path, "plays", plays), output=f"{tmp_path}/out"
                )
            )
        )

    assert ingest_and_get_sessions(play(1, 0), play(2, 60)) == [
        (1, at(0), at(0), 1, 1),
        (1, at(60), at(60), 1, 1),
    ]
    assert ingest_and_get_sessions(play(3, 30, track_id=5), play(1, 0)) == [
        (1, at(0), at(60), 3, 2)
    ]
    assert ingest_and_get_sessions(play(4, -30)) == [(1, at(-30), at(60), 4, 2)]


def test_playback_history_counts_late_events_and_ignores_duplicates(spark, tmp_path):
    minutes_per_week = 7 * 24 * 60
    for plays in (
        [play(1, 0), play(2, 5 * minutes_per_week)],
        [play(3, 6 * minutes_per_week)],
        [play(4, 1), play(1, 0)],
    ):
        add_rows(tmp_path, "plays", plays)
    history_df = listening.playback_history(
        spark, str(tmp_path), intake=SourceOptions(files_per_batch=1)
    )
    assert [row.play_count for row in history_df.collect()] == [4]


@pytest.mark.parametrize(
    "job", [listening.activity_recommendations, listening.listening_sessions]
)
def test_single_user_batch_reads_only_one_bucket(
    spark, tmp_path, monkeypatch, loaded_parts, job
):
    data_dir = write_tables(tmp_path, make_edge_case_tables())
    run_stream = listening.run_stream
    buckets_read = set()
    job(spark, data_dir, output=f"{tmp_path}/out")

    def spy_run_stream(*args) -> None:
        loaded_parts.clear()
        run_stream(*args)
        buckets_read.update(path.rpartition("/")[2] for path in loaded_parts)

    monkeypatch.setattr(listening, "run_stream", spy_run_stream)
    add_rows(tmp_path, "plays", [play(9000, 45, track_id=15) | {"user_id": 3}])
    assert_matches_sql(
        job(spark, data_dir, output=f"{tmp_path}/out"), data_dir, get_job_sql(job)
    )
    assert (
        len(buckets_read),
        len({path.rpartition("/")[2] for path in loaded_parts}),
    ) == (1, 4)


def test_25_million_character_message_is_restored_byte_for_byte(spark, tmp_path):
    content = bytes(range(256)) + b"made-up audio" * 1_930_000
    data_dir = add_rows(
        tmp_path, "audio_messages", messages([make_audio_message("long.wav", content)])
    )
    audio.consume_audio(spark, data_dir, output=f"{tmp_path}/out")
    assert to_tuples(
        audio.restored_audio(spark, f"{tmp_path}/out").read().select("content")
    ) == [(content,)]


def test_out_of_range_queries_break_distance_ties_by_file_name(spark, tmp_path):
    add_rows(
        tmp_path,
        "feature_docs",
        [document(doc_id, f"{doc_id:03d}", doc_id) for doc_id in range(60)],
    )
    queries = [
        {"file": "a", "features": [value]}
        for value in (1e18, -1e18, 2e14, 1e200, 3e6, 0.5)
    ]
    data_dir = add_rows(tmp_path, "feature_messages", messages(queries))
    scaled_by_file = dict(
        to_tuples(recommend.build_knn_index(spark, data_dir).select("file", "scaled"))
    )
    neighbor_rows = vectors.stream_neighbors(spark, data_dir).collect()
    assert len(neighbor_rows) == 5 * len(queries)
    for row in neighbor_rows:
        ranked = sorted(
            (round(abs(row.query_scaled - value), 9), file)
            for file, value in scaled_by_file.items()
        )
        assert ranked[row.rank - 1] == (
            pytest.approx(row.distance, rel=1e-15),
            row.file,
        )


def test_recommendations_exclude_tracks_played_before_request(spark, tmp_path):
    empty_features = {"mfcc": [], "spectral_centroid": []}
    documents = [
        document(n, f"{n:06d}.mp3", n, zero_crossing_rate=[[n]], **empty_features)
        for n in range(101)
    ]
    add_rows(tmp_path, "feature_docs", documents)
    add_rows(tmp_path, "plays", [play(track, track, track) for track in range(101)])
    request_rows = [
        (1, at(3), 1),
        (2, at(90), 1),
        (3, at(99), 1),
        (4, at(200), 1),
        (5, at(200), None),
    ]
    data_dir = add_rows(
        tmp_path,
        "app_requests",
        [(*row, "recommendation", "x/000000.wav") for row in request_rows],
    )
    result_df = requests.publish_recommendations(spark, data_dir, target=str(tmp_path))
    first_unplayed_by_request = {1: 3, 2: 90, 3: 99, 5: 0}
    expected = [
        (request_id, rank, f"{track:06d}.mp3", track / 100)
        for request_id, first_track in first_unplayed_by_request.items()
        for rank, track in enumerate(range(first_track, 101)[:5], 1)
    ]
    assert_same_rows(
        result_df.select("request_id", "rank", "file", "distance"), expected
    )
    requests.publish_recommendations(spark, data_dir, target=str(tmp_path))
    assert open_topic(spark, str(tmp_path), "recommendations").read().count() == len(
        request_rows
    )


def test_playback_history_reads_plays_from_topic(spark, tmp_path):
    event = b'{"play_id": 1, "user_id": 7, "track_id": 2, "played_at": "2024-03-09T23:00:00", "ms_played": 40}'
    events_df = literal_table(
        spark,
        [(None, event), (None, event), (None, b"{x")],
        "msg_key binary, msg_value binary",
    )
    open_topic(spark, str(tmp_path), "plays").publish(events_df)
    history_df = listening.playback_history(
        spark, ".", intake=SourceOptions(broker=str(tmp_path))
    )
    assert to_tuples(history_df) == [(7, 2, 1, 40, at(0), at(0))]


def test_stream_knn_respects_buffer_size(spark, tmp_path):
    payloads = [
        {"features": [0.0001 if n == 102 else n / 1000], "file": f"{n:03d}"}
        for n in range(180)
    ]
    neighbor_rows = (
        vectors.stream_knn(
            spark, add_rows(tmp_path, "feature_messages", messages(payloads))
        )
        .orderBy("rank")
        .collect()
    )
    assert [row.file for row in neighbor_rows] == ["000", "001", "002", "003", "004"]
    assert neighbor_rows[1].line == "2: 001 with distance 0.001000000"


@pytest.mark.parametrize("short_line", [0, 1000])
def test_small_batch_rewrites_only_nearby_neighbor_lists(
    spark, tmp_path, monkeypatch, loaded_parts, short_line
):
    monkeypatch.setattr(line_search, "SHORT_LINE_POINTS", short_line)
    add_rows(
        tmp_path,
        "feature_docs",
        [document(doc_id, f"{doc_id:03d}", doc_id) for doc_id in range(200)],
    )
    data_dir = add_rows(
        tmp_path,
        "feature_messages",
        messages(
            [{"file": "007", "features": [0.52]}, {"file": "new", "features": [0.47]}]
        ),
    )
    monkeypatch.setattr(vectors, "RANGES_PER_CORE", 7)
    result_df = vectors.neighbor_table_refresh(
        spark, data_dir, output=f"{tmp_path}/out"
    )
    assert (
        0
        < len(
            {
                path
                for path in loaded_parts
                if "/line/batch=0/" in path and loaded_parts[path] > 1
            }
        )
        < 20
    )
    assert_matches_sql(result_df, data_dir, get_job_sql(vectors.neighbor_table_refresh))
    assert (
        StoredTable(spark, f"{tmp_path}/out/live_neighbors/neighbors")
        .read_batch(1)
        .count()
        <= 3 * 11 * 5
    )


def test_large_transfer_is_stored_in_parts_and_retracted_when_chunk_count_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(transfers, "PART_BYTES", 100)
    data_dir = add_rows(
        tmp_path,
        "audio_chunks",
        [(1, "a", n, 25, at(-n), bytes([n]) * 10) for n in range(25)],
    )
    files_table = audio.transferred_files(spark, f"{tmp_path}/out")
    result_df = audio.reassemble_chunks(spark, data_dir, output=f"{tmp_path}/out")
    assert_matches_sql(result_df, data_dir, get_job_sql(audio.reassemble_chunks))
    parts = [row.content for row in files_table.read().orderBy("part_no").collect()]
    assert (len(parts), b"".join(parts)) == (3, bytes(n // 10 for n in range(250)))
    add_rows(tmp_path, "audio_chunks", [(1, "a", 0, 26, at(0), None)])
    audio.reassemble_chunks(spark, data_dir, output=f"{tmp_path}/out")
    assert files_table.read().isEmpty()


def test_published_vectors_are_consumed_exactly_once(spark, odd, tmp_path):
    for _ in range(2):
        published_df = producers.publish_features(
            spark, odd, target=str(tmp_path), scaled=True
        )
    consumed_df = consumers.consume_features(
        spark, odd, intake=SourceOptions(broker=str(tmp_path))
    ).select("file", "feature")
    assert_same_rows(consumed_df, published_df.select("file", "feature").distinct(), 0)
    assert to_tuples(consumed_df.selectExpr("min(feature)", "max(feature)")) == [(0, 1)]


def test_published_audio_is_restored_byte_for_byte(spark, odd, tmp_path):
    producers.publish_audio(
        spark,
        odd,
        target=str(tmp_path),
        suffixes=(".wav", ".txt"),
        files_per_second=100,
    )
    audio.consume_audio(
        spark, odd, output=f"{tmp_path}/out", intake=SourceOptions(broker=str(tmp_path))
    )
    content_by_name = {
        row["relative_path"].split("/")[-1]: row["content"]
        for row in read_table_rows(odd, "audio_files")
    }
    restored_df = (
        audio.restored_audio(spark, f"{tmp_path}/out")
        .read()
        .select("file_name", "content")
    )
    assert dict(to_tuples(restored_df)) == {
        name: content
        for name, content in content_by_name.items()
        if name.endswith((".wav", ".txt"))
    }


def test_kafka_records_map_to_message_table_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = literal_table(
        spark, [(b"k", b"v", "t", 1, 7, datetime(2024, 3, 4, 12, tzinfo=UTC))], schema
    )
    assert to_tuples(from_kafka_records(records_df)) == [
        (7, 1, "t", datetime(2024, 3, 4, 12), b"v", b"k")
    ]
    assert open_topic(spark, "kafka://a:1,b:2", "t") == KafkaTopic(
        spark, "a:1,b:2", "t"
    )


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, odd):
    original_conf = spark.conf.getAll
    consumers.consume_features(spark, odd)
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])
