"""Tests on a synthetic seven-track dataset, small enough to compute each job's expected output by hand.

Every feature except the centroid is 0, so scaled means and profile distances follow from TRACK_POSITIONS.
"""

import hashlib

import pytest

from tests.odd_rows import START_TIME, at, make_audio_message, messages, write_tables
from tests.support import assert_same_rows
from tunemesh.jobs import JOBS
from tunemesh.plans import feature_store
from tunemesh.sources.stored import StoredTable

TRACK_POSITIONS = {1: 0.0, 2: 0.04, 3: 0.12, 4: 0.25, 5: 0.43, 6: 0.68, 7: 1.0}
NEAREST_NEIGHBORS = {
    1: "23456",
    2: "13456",
    3: "21456",
    4: "35216",
    5: "46321",
    6: "57432",
    7: "65432",
}
QUEUES = {
    1: "234567",
    2: "134567",
    3: "214567",
    4: "321567",
    5: "432167",
    6: "54321",
    7: "654321",
}
BUCKETS = {
    1: (0, 0),
    2: (0, -1),
    3: (1, -2),
    4: (2, -3),
    5: (4, -5),
    6: (6, -7),
    7: (10, -10),
}
SAME_BUCKET = {track: str(track) for track in TRACK_POSITIONS} | {1: "12", 2: "21"}
TRACK_FILES = {track: f"{track:06d}.mp3" for track in TRACK_POSITIONS}
SAMPLE_ORDER = sorted(
    TRACK_POSITIONS,
    key=lambda track: hashlib.md5(f"42{TRACK_FILES[track]}".encode()).hexdigest(),
)
DAY = START_TIME.date()
ROOT_HALF = 0.707106781
ABC = hashlib.sha256(b"abc").hexdigest()
ARTISTS = [(10, "Ether")] * 3 + [(20, "Moss")] * 2 + [(30, "Nobody"), (None, None)]
PLAYS = [(1, track, track, "finished") for track in range(1, 6)]
PLAYS += [
    (2, 1, 0, "NEXT"),
    (2, 5, 1, "NEXT"),
    (3, 6, 0, None),
    (3, 6, 40, None),
    (None, 2, 0, None),
]


def tables() -> dict[str, list]:
    track_metadata = zip(
        TRACK_POSITIONS,
        ARTISTS,
        [1, 2, 2, 3, 3, 4, 404],
        ["a,b", "A, b,c", "c", *[None] * 4],
        strict=True,
    )
    tracks = [
        (
            n,
            n,
            f"T{n}",
            1,
            None,
            *artist,
            genre,
            tags,
            "3:60" if n == 3 else "1:00",
            -1 if n == 5 else n,
        )
        for n, artist, genre, tags in track_metadata
    ]
    plays = [
        (n, user, track, at(t), at(t), 1000, end_reason, "catalog")
        for n, (user, track, t, end_reason) in enumerate(PLAYS)
    ]
    requests = [
        ("recommendation", "x/000002.wav"),
        ("recommendation", "no"),
        ("play", "a/000001.mp3"),
    ]
    requests += [("artist", "ETHER"), ("artist", "Eth")]
    payloads = [
        {"file": file, "features": [value]}
        for file, value in [("a", 0.2), ("b", 0.4), ("a", 0.7)]
    ]
    documents = [
        (n, TRACK_FILES[n], [[0.0]] * 20, [[value]], [[0.0]])
        for n, value in TRACK_POSITIONS.items()
    ]
    return {
        "feature_docs": [*documents, (8, TRACK_FILES[1], None, [[1.0, 3.0, 2.0]], [])],
        "raw_tracks": [*tracks, (8, 1, "", 1, None, 10, "Other", 1, None, None, None)],
        "raw_artists": [
            (10, "Ether", None, None, None),
            (20, "Moss", None, None, None),
        ],
        "raw_genres": [(1, None, "G"), (2, 1, "G"), (3, None, "G"), (4, 99, "G")],
        "audio_files": [
            (path, START_TIME, b"abc")
            for path in ("a/000001.mp3", "a/000002.mp3", "b/3.wav", "n.txt")
        ],
        "plays": [*plays, plays[0]],
        "app_requests": [
            (request_id, START_TIME, None, *request)
            for request_id, request in enumerate(requests, 1)
        ],
        "playlist_entries": [(1, 5, 7), (1, 9, 6), (1, 9, 6)],
        "feature_messages": messages([*payloads, b"{x"]) + messages(payloads[:1]),
        "audio_messages": messages(
            [make_audio_message("a", b"old"), None, make_audio_message("a", b"abc")]
        ),
        "audio_chunks": [
            (1, "a", 1, 2, START_TIME, b"c"),
            (1, "a", 0, 2, START_TIME, b"ab"),
            (2, "b", 0, 2, START_TIME, b"x"),
        ],
        "metadata_files": [
            (
                1,
                "raw_tracks.csv",
                START_TIME,
                "track_id,track_title\n2,New\n9,\nx,Bad\n",
            ),
            (2, "features.csv", START_TIME, ",m\n,1\ntrack_id,\n2,0.5\n3\n"),
        ],
    }


def to_ranked_rows(rankings: dict[int, str]) -> list[tuple]:
    return [
        (key, rank, int(item))
        for key, items in rankings.items()
        for rank, item in enumerate(items, 1)
    ]


def neighbors(rankings: dict[int, str]) -> list[tuple]:
    return [
        (
            TRACK_FILES[a],
            rank,
            TRACK_FILES[b],
            abs(TRACK_POSITIONS[a] - TRACK_POSITIONS[b]),
        )
        for a, rank, b in to_ranked_rows(rankings)
    ]


def to_dimension_rows(
    key: tuple, centroid_values: tuple, other_values: tuple
) -> list[tuple]:
    return [
        (*key, dim, *(other_values if dim else centroid_values)) for dim in range(22)
    ]


# (job, side output table, select expressions, expected rows)
SIDE_OUTPUT_CASES = [
    ("consume_audio", "unrestored_messages", ["msg_offset", "reason"], [(3, "empty")]),
    (
        "feature_store_audit",
        "feature_quarantine",
        ["doc_id", "status"],
        [(8, "null_data")],
    ),
    (
        "feature_store_upsert",
        "unusable_feature_docs",
        ["doc_id", "status"],
        [(8, "null_data")],
    ),
    (
        "load_multi_header_csv",
        "multi_header_quarantine",
        ["export_id", "reason", "record"],
        [(2, "field_count", "3")],
    ),
    (
        "metadata_upsert",
        "track_export_quarantine",
        ["record_no", "reason", "record"],
        [(3, "bad_id", "x,Bad")],
    ),
    ("stream_rejects", "rejected_features", ["msg_value"], [(b"{x",)]),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("archive"), tables())


def test_rescaled_documents_are_written_without_output_dir(
    spark, archive, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_store, "scratch_folder", lambda *_: str(tmp_path))
    feature_store.minmax_per_track(spark, archive)
    constant_docs = [
        (n, TRACK_FILES[n], [[0.0]] * 20, [[0.0]], [[0.0]]) for n in TRACK_POSITIONS
    ]
    stored_df = StoredTable(spark, f"{tmp_path}/rescaled_feature_docs").read()
    assert_same_rows(
        stored_df, [*constant_docs, (8, TRACK_FILES[1], None, [[0.0, 1.0, 0.5]], [])]
    )
