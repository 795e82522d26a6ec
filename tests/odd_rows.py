"""A small dataset of edge-case rows. All names and texts are synthetic, and malformed values are intentional."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.signals import generate_noisy_tone, encode_wav
from tests.support import add_rows

START_TIME = datetime(2024, 3, 9, 23, 0)
LARGE_ID = 2**62 + 1
TRACK_IDS = [2, 3, 5, 7, 10, 11, 15, 20, 1234567, 2**40, LARGE_ID, -4]
NAN, INFINITY = float("nan"), float("inf")


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def document(doc_id: int, file: str | None, seed: int, **overrides) -> dict:
    rng = random.Random(seed)
    rows = [[rng.random() for _ in range(3)] for _ in range(22)]
    defaults = {
        "spectral_centroid": rows[:1],
        "mfcc": rows[1:21],
        "zero_crossing_rate": rows[21:],
    }
    return {"doc_id": doc_id, "file": file} | defaults | overrides


def messages(payloads: list, first_offset: int = 0) -> list[tuple]:
    """Build message rows across two partitions, with offset gaps and duplicate broker timestamps."""
    encoded = (
        json.dumps(payload).encode() if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return [
        (first_offset + 3 * n, n % 2, "topic", at(n // 3), value)
        for n, value in enumerate(encoded)
    ]


def make_audio_message(name, content: bytes) -> dict:
    return {"file_name": name, "audio_data": content.decode("latin-1")}


def _make_documents() -> list[dict]:
    invalid_cases = [
        {"mfcc": None},
        {"mfcc": [None] * 20},
        {"spectral_centroid": [[0.5, None, 0.5]]},
        {"zero_crossing_rate": [[NAN, 0.1, 0.2]]},
        {"zero_crossing_rate": [[INFINITY, -INFINITY, 0.2]]},
    ]
    edge_cases = [
        {"mfcc": [], "spectral_centroid": [], "zero_crossing_rate": []},
        {"mfcc": [[]] * 20, "spectral_centroid": [[]], "zero_crossing_rate": [[]]},
        {"mfcc": [[0.1, 0.2, 0.3]] * 13},
        {"spectral_centroid": [[0.25]]},
        {"spectral_centroid": [[-0.0, 31.0, 1e-300]]},
    ]
    return [
        *(
            document(n - 9, "000002.mp3", n, **overrides)
            for n, overrides in enumerate(invalid_cases)
        ),
        *(
            document(10 + n, f"{track_id:06d}.mp3", n)
            for n, track_id in enumerate(TRACK_IDS)
        ),
        *(
            document(30 + n, f"odd {n}.mp3", 30 + n, **overrides)
            for n, overrides in enumerate(edge_cases)
        ),
        *(
            document(40 + n, name, 1)
            for n, name in enumerate(
                ["", "3.mp3", "000003.wav", "é", "￮", "😀", "Z", None]
            )
        ),
        document(LARGE_ID, "000005.mp3", 99),
    ]


def _make_feature_payloads() -> list:
    rng = random.Random(1)
    return [
        *(
            {"features": [rng.random()], "file": f"{rng.choice(TRACK_IDS[:6]):06d}.mp3"}
            for _ in range(12)
        ),
        {"file": "new é", "features": [1], "extra": {"nested": [None]}},
        {"file": "", "features": [-250.5]},
        {"file": "000003.mp3", "features": [4.2e-7]},
        *(
            {"file": "a", "features": value}
            for value in (
                [],
                [1, 2],
                ["0.5"],
                [None],
                [True],
                [[1]],
                0.5,
                None,
                {},
                [NAN],
            )
        ),
        *({"file": name, "features": [0.5]} for name in (None, 7, ["a"])),
        {},
        *(
            None,
            b"",
            b" ",
            b"null",
            b"[]",
            b'"text"',
            b"{x",
            b"{'file': 'a', 'features': [1]}",
        ),
        *(
            b'{"file": "a", "features": [1]}' + suffix
            for suffix in (b" x", b"]", b", {}", b"{}", b"\n")
        ),
        b'{"file": "\xe9", "features": [1]}',
        b'{"file": "a", "features": [1],}',
        b'{"file": "a", "features": [1e999]}',
    ]


def _make_exports() -> list[tuple]:
    header = "track_id,album_title,artist_name,track_title,track_duration,track_listens"
    files = [
        (
            "raw_tracks.csv",
            f'\ufeff{header}\r\n2,A,NA,"Say ""hi"",\r\ntwice",1:00,-5\r\n\r\n99, b ,,"back\\",,x\r\nx,,,,,\r\n3,short',
        ),
        (
            "raw_tracks.csv",
            'track_title,remark,track_id\nOne,1.5,2\nTwo,1e3,002\n"",7,5\na,b,c,d\n""\nBig,1,1234567890123456789\n',
        ),
        ("raw_tracks.csv", f'{header}\n7,ok,ok,ok,1:00,1\n8,"cut off'),
        ("raw_tracks.csv", header),
        ("raw_tracks.csv", ""),
        (
            "raw_artists.csv",
            "artist_id,artist_name,artist_latitude,artist_active,note\n1,Éther,-1.5,TRUE,\n2,,3,false,\n",
        ),
        (
            "raw_albums.csv",
            "\nalbum_id,album_title,album_date_released\n4,Night,2/29/2024\n5,Day,13/45/2024\n",
        ),
        ("raw_albums.csv", "album_title\nNo id column\n"),
        (
            "tracks.csv",
            ',album,track\n,title,listens\ntrack_id,,\n2,"A,B",3\n3,,4\n4,few\nx,y,z\n',
        ),
        ("tracks.csv", "track_id,a\n1,2\n"),
        (
            "features.csv",
            "feature,mfcc,zcr\nstatistics,mean,mean\nnumber,01,01\ntrack_id,,\n2,-1.5e+02,0.1\n2,3,\n",
        ),
        ("features.csv", "feature,mfcc\n2,1\n"),
        ("other.csv", "a,b\n1,2\n"),
    ]
    return [
        (n, name, at(-(n // 2)), content) for n, (name, content) in enumerate(files)
    ]


def _make_plays() -> list[tuple]:
    rng, rows = random.Random(2), []
    for n in range(260):
        user_id = rng.choice([1, 1, 1, 1, 1, 1, None, LARGE_ID, -1, *range(2, 18)])
        played_at = rng.choice(
            [None, *[at(30 * rng.randrange(12) + rng.choice([0, 0, 1e-6, 7]))] * 9]
        )
        reason = rng.choice(["finished", "NEXT", "previous", " next", None])
        origin = rng.choice(["catalog", "Catalog", None])
        duration = rng.choice([None, -5, 30_000, 2**31 - 1])
        rows.append(
            (
                n,
                user_id,
                rng.choice([None, 999, 2, 2, *TRACK_IDS]),
                played_at,
                at(n // 4),
                duration,
                reason,
                origin,
            )
        )
    return rows + rows[::7]


def make_edge_case_tables() -> dict[str, list]:
    audio = {
        f"000/{track_id:06d}.mp3": generate_noisy_tone(n, 900 + 400 * n)
        for n, track_id in enumerate(TRACK_IDS[:9])
    }
    audio |= {
        "001/000002.mp3": generate_noisy_tone(20),
        "2.wav": generate_noisy_tone(21, rate=22050),
        "a b/é+1.mp3": generate_noisy_tone(21, rate=22050),
        "_x/._000404.mp3": encode_wav([0.0] * 600),
        "000/000404.mp3": b"not audio",
        "001/000404.wav": generate_noisy_tone(22),
        "002/000404.mp3": generate_noisy_tone(23),
        "000/000005.wav": b"",
        "000/cut.v2.mp3": generate_noisy_tone(24)[:500],
        "000/000010.MP3": generate_noisy_tone(25),
        ".mp3": bytes(range(256)) * 8,
        "big.mp3": bytes(2**20 + 1),
        "notes.txt": b"x" * 2500,
    }
    tags = [
        "Rock, pop",
        "rock,POP,pop",
        " ,",
        None,
        "jazz,rock",
        "a,b,c,d,e,f,g,h,i,rock",
        "a,b,c,d,e,f,g,h,i,j",
        "É,é,a",
    ]
    durations = ["3:05", "1:02:03", "3:60", " 3:05", None, "12345:00", "3:05\n"]
    tracks = [
        {
            "row_no": n,
            "track_id": track_id,
            "track_title": [f"Title {n}", None, "", "NA"][n % 4],
            "album_id": [None, 1, 2][n % 3],
            "artist_id": [1, 2, None, 77, 3][n % 5],
            "artist_name": ["ÉTHER", "Other", None][n % 3],
            "genre_id": [1, 112, 2, None, 3, 5, 404, 8][n % 8],
            "tags": tags[n % 8],
            "track_duration": durations[n % 7],
            "track_listens": [-1, None, 5][n % 3],
        }
        for n, track_id in enumerate([*TRACK_IDS, 2, 2, None, None, 999])
    ]
    genres = [
        (1, None),
        (2, None),
        (3, 4),
        (4, 3),
        (5, 3),
        (6, 6),
        (7, 404),
        (8, 7),
        (100, 1),
        *((n + 1, n) for n in range(100, 112)),
    ]
    arguments = [
        *audio,
        None,
        "",
        "../000/000002.mp3",
        "x/000003.flac",
        "000007",
        "éther",
        "Éther ",
        "ét",
        "na",
    ]
    requests = [
        (route, argument)
        for route in ("recommendation", "play", "artist", "Play")
        for argument in arguments
    ]
    audio_messages = messages(
        [
            *(
                make_audio_message("a.mp3", generate_noisy_tone(seed, 700))
                for seed in range(3)
            ),
            make_audio_message("A.mp3", bytes(range(256))),
            make_audio_message("empty.mp3", b""),
            make_audio_message(None, generate_noisy_tone(4, 700)),
            {"file_name": "a.mp3", "audio_data": "Ā"},
            {"file_name": "a.mp3", "audio_data": 5},
            None,
            b'{"file_name": "a.mp3", "audio_data": "RI',
        ]
    )
    feature_messages = messages(_make_feature_payloads())
    return {
        "audio_files": [(path, START_TIME, content) for path, content in audio.items()],
        "compressed_files": [
            (1, "a.bak", START_TIME, generate_noisy_tone(30)),
            (2, "a.bak", START_TIME, b""),
        ],
        "feature_docs": _make_documents(),
        "raw_tracks": tracks,
        "raw_artists": [
            {"artist_id": n, "artist_name": name}
            for n, name in [
                (1, "Éther"),
                (1, "Éther"),
                (1, "E"),
                (2, None),
                (None, "NA"),
            ]
        ],
        "raw_genres": [
            (genre_id, parent_id, "Same" if genre_id % 2 else None)
            for genre_id, parent_id in genres
        ],
        "metadata_files": _make_exports(),
        "feature_messages": feature_messages + feature_messages[::4],
        "audio_messages": audio_messages + audio_messages[::3],
        "audio_chunks": [
            (1, "b", 1, 2, at(0), b"\x00\xff"),
            (1, "a", 0, 2, at(5), b"\x7f"),
            (1, None, 0, 1, at(5), b"\x80"),
            (1, "a", 0, 2, at(9), None),
            (1, "a", 2, 2, at(0), b"past the end"),
            (2, "c", 0, 1, at(0), b"whole until more is announced"),
            (2, "c", -1, 3, at(900), b"negative"),
            (3, None, 0, 0, at(0), b"nothing expected"),
            (4, "d", 0, 1, at(0), b""),
            (4, "d", 0, 1, at(0), b""),
            (5, "e", 0, 1, at(0), None),
        ],
        "plays": _make_plays(),
        "playlist_entries": [
            (1, 5, 2),
            (1, 5, 2),
            (1, 5, 3),
            (1, -1, LARGE_ID),
            (1, 9, 2),
            (1, 7, None),
            (2, 0, 404),
            (3, 0, None),
        ],
        "app_requests": [
            (n, at(2 * n), [None, 1, 1, 2][n % 4], *request)
            for n, request in enumerate(requests)
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        add_rows(data_dir, name, rows)
    return str(data_dir)
