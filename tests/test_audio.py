"""Test audio decoding and per-frame features against closed-form results and a frame-by-frame reference."""

import numpy as np
import pytest

from tests.signals import chunk, reference_features, read_samples
from tests.support import assert_same_rows, read_table_rows
from tunemesh.plans import audio_analysis

SAMPLE_INDICES = np.arange(8192)
DATA_CHUNK = chunk(b"data", b"\x00\x40" * 3)


@pytest.fixture(scope="module", params=["sample", "odd"])
def corpus(request) -> tuple[str, dict]:
    """Return a data directory and the samples and sample rate of each decodable file, keyed by path."""
    data_dir = request.getfixturevalue(request.param)
    clips = {
        row["relative_path"]: read_samples(row["content"])
        for row in read_table_rows(data_dir, "audio_files")
    }
    return data_dir, {path: clip for path, clip in clips.items() if clip}


def test_each_playable_file_either_decodes_or_is_rejected(spark, corpus):
    data_dir, clips = corpus
    contents = {
        row["relative_path"]: row["content"]
        for row in read_table_rows(data_dir, "audio_files")
    }

    def get_channel_count(path: str) -> int:
        return contents[path][contents[path].index(b"fmt ") + 10]

    expected = [
        (
            path,
            rate,
            get_channel_count(path),
            len(x),
            len(x) / rate,
            float(np.abs(x).max()),
            float(np.sqrt(np.mean(x * x))),
        )
        for path, (x, rate) in clips.items()
    ]
    assert_same_rows(audio_analysis.decode_audio(spark, data_dir), expected)
    playable_paths = {
        row["relative_path"]
        for row in read_table_rows(data_dir, "audio_files")
        if row["relative_path"].endswith((".mp3", ".wav"))
    }
    assert {
        row.relative_path
        for row in audio_analysis.extraction_rejects(spark, data_dir).collect()
    } == playable_paths - set(clips)


def test_frame_tables_and_summary_match_reference(spark, corpus):
    data_dir, clips = corpus
    features = {path: reference_features(*clip) for path, clip in clips.items()}
    frames = [
        (path, frame, values)
        for path, rows in features.items()
        for frame, values in enumerate(rows.T.tolist())
    ]
    expected_mfccs = [
        (path, frame, index, value)
        for path, frame, values in frames
        for index, value in enumerate(values[1:21])
    ]
    expected_summary = [
        (
            path,
            dim,
            len(row),
            *map(float, (row.mean(), row.std(), row.min(), row.max())),
        )
        for path, rows in features.items()
        for dim, row in enumerate(rows)
    ]
    assert_same_rows(audio_analysis.mfcc_frames(spark, data_dir), expected_mfccs, 6e-7)
    assert_same_rows(
        audio_analysis.spectral_centroid_frames(spark, data_dir),
        [(*key, values[0]) for *key, values in frames],
        1e-7,
    )
    assert_same_rows(
        audio_analysis.zero_crossing_frames(spark, data_dir),
        [(*key, int(values[21] * 2048), values[21]) for *key, values in frames],
    )
    assert_same_rows(
        audio_analysis.audio_feature_summary(spark, data_dir), expected_summary, 6e-7
    )
