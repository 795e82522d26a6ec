"""WAV file builders for tests and frame-by-frame reference implementations of the audio features."""

import io
import math
import struct
import wave
from functools import cache

import numpy as np


def chunk(chunk_id: bytes, body: bytes, size: int | None = None) -> bytes:
    return (
        chunk_id
        + struct.pack("<I", len(body) if size is None else size)
        + body
        + b"\0" * (len(body) % 2)
    )


def make_riff(*chunks: bytes) -> bytes:
    return chunk(b"RIFF", b"WAVE" + b"".join(chunks))


def make_format_chunk(
    rate: int = 8000, channels: int = 1, bits: int = 16, format_tag: int = 1
) -> bytes:
    block_align = channels * bits // 8
    return chunk(
        b"fmt ",
        struct.pack(
            "<HHIIHH", format_tag, channels, rate, rate * block_align, block_align, bits
        ),
    )


def encode_wav(samples, rate: int = 8000, bits: int = 16) -> bytes:
    """Encode an array of shape (samples,) or (samples, channels) as an integer PCM WAV file."""
    values = np.round(
        np.asarray(samples, float).reshape(len(samples), -1) * 2 ** (bits - 1)
    ).astype(np.int64)
    sample_bytes = (
        (values + 128 if bits == 8 else values)
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    return make_riff(
        make_format_chunk(rate, values.shape[1], bits),
        chunk(b"data", sample_bytes[:, : bits // 8].tobytes()),
    )


def generate_noisy_tone(seed: int, length: int = 3000, rate: int = 8000) -> bytes:
    rng = np.random.default_rng(seed)
    phase = np.cumsum(np.linspace(*rng.uniform(0.05, 2, 2), length))
    return encode_wav(0.4 * np.sin(phase) + rng.uniform(-0.1, 0.1, length), rate)


def read_samples(content: bytes) -> tuple[np.ndarray, int] | None:
    """Return mono samples and the sample rate using `wave`, or None if the file is empty, truncated or not integer PCM."""
    try:
        with wave.open(io.BytesIO(content)) as file:
            channels, width, rate, num_frames, *_ = file.getparams()
            data = file.readframes(num_frames)
    except (wave.Error, EOFError):
        return None
    if not rate or not num_frames or len(data) < num_frames * channels * width:
        return None
    values = [
        int.from_bytes(data[i : i + width], "little", signed=width > 1)
        for i in range(0, len(data), width)
    ]
    centered = np.array(values, float) - (128 if width == 1 else 0)
    return (centered / 2 ** (8 * width - 1)).reshape(-1, channels).mean(axis=1), rate


@cache
def _mel_filters(rate: int, length: int, bands: int) -> np.ndarray:
    max_mel = (
        3 * (rate / 2) / 200
        if rate < 2000
        else 15 + 27 * math.log(rate / 2000) / math.log(6.4)
    )
    mels = [max_mel * n / (bands + 1) for n in range(bands + 2)]
    edges = [
        200 * mel / 3 if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27) for mel in mels
    ]
    fft_freqs = np.arange(length // 2 + 1) * rate / length
    return np.array(
        [
            np.interp(
                fft_freqs, edges[n : n + 3], [0, 2 / (edges[n + 2] - edges[n]), 0]
            )
            for n in range(bands)
        ]
    )


def reference_features(
    samples,
    rate: int,
    length: int = 2048,
    hop: int = 512,
    bands: int = 128,
    num_mfcc: int = 20,
):
    """Return unscaled feature rows: spectral centroid, MFCCs and zero-crossing rate."""
    window = np.sin(np.pi * np.arange(length) / length) ** 2
    zero_padded = np.pad(samples, length // 2)
    edge_padded = np.pad(samples, length // 2, "edge")
    centroids, mel_db, zero_crossing_rates = [], [], []
    for start in range(0, len(samples) + 1, hop):
        spectrum = np.abs(np.fft.fft(zero_padded[start : start + length] * window))[
            : length // 2 + 1
        ]
        centroids.append(
            np.average(np.arange(len(spectrum)) * rate / length, weights=spectrum)
            if spectrum.any()
            else 0
        )
        mel_db.append(
            10
            * np.log10(
                np.maximum(_mel_filters(rate, length, bands) @ spectrum**2, 1e-10)
            )
        )
        zero_crossing_rates.append(
            np.count_nonzero(np.diff(edge_padded[start : start + length] < -1e-10))
            / length
        )
    mel_db = np.maximum(mel_db, np.max(mel_db) - 80)
    mfccs = [
        mel_db
        @ np.cos(np.pi * k * (2 * np.arange(bands) + 1) / (2 * bands))
        * math.sqrt((2 if k else 1) / bands)
        for k in range(num_mfcc)
    ]
    return np.array([centroids, *mfccs, zero_crossing_rates])


def reference_document(content: bytes) -> np.ndarray | None:
    """Return a file's 22 min-max scaled feature rows, or None if it cannot be decoded."""
    if (clip := read_samples(content)) is None:
        return None
    return np.array(
        [
            (row - row.min()) / np.ptp(row) if np.ptp(row) > 1e-9 else row * 0
            for row in reference_features(*clip)
        ]
    )
