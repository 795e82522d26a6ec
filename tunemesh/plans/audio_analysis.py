"""Audio analysis jobs: loudness, unscaled per-frame features and decoding failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, expr, posexplode

from tunemesh.functions.names import AUDIO_EXTENSIONS
from tunemesh.functions.numbers import fast_round_sql
from tunemesh.operators import audio
from tunemesh.operators.decoding import Decoder
from tunemesh.operators.spectra import Analysis
from tunemesh.sources.audio import open_audio
from tunemesh.sources.stored import publish_table
from tunemesh.workspace import scratch_folder


def _round_to_six_decimals(name: str) -> Column:
    return expr(f"{fast_round_sql(name, 6)} AS {name}")


def decode_audio(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_root: str | None = None,
    with_samples: bool = False,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Decode each file to mono at its native sample rate and return its length, peak, RMS and optionally samples."""
    return audio.decoded(
        audio.waveforms(
            open_audio(spark, data_dir, audio_root).read(), with_samples, decoder
        )
    )


def mfcc_frames(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Compute per-frame mel-frequency cepstral coefficients (timbre) for each decodable file."""
    files = open_audio(spark, data_dir, audio_root).read()
    return (
        audio.decoded(audio.feature_matrices(files, analysis, decoder, scaled=False))
        .select("relative_path", posexplode("mfcc").alias("coefficient", "row"))
        .select(
            "relative_path", "coefficient", posexplode("row").alias("frame", "mfcc")
        )
        .select("relative_path", "frame", "coefficient", _round_to_six_decimals("mfcc"))
    )


def spectral_centroid_frames(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Compute the per-frame spectral centroid (brightness) for each decodable file."""
    centroids = audio.spectral_centroids(
        open_audio(spark, data_dir, audio_root).read(), analysis, decoder
    )
    return centroids.select(
        "relative_path", posexplode("centroids").alias("frame", "centroid_hz")
    )


def zero_crossing_frames(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Compute the per-frame zero-crossing rate (noisiness) for each decodable file."""
    crossings = audio.zero_crossings(
        open_audio(spark, data_dir, audio_root).read(), analysis, decoder
    )
    frames = crossings.select(
        "relative_path", posexplode("crossings").alias("frame", "crossings")
    )
    return frames.withColumn("zcr", col("crossings") / analysis.frame_length)


def audio_feature_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Summarise each file's unscaled features per dimension, preserving magnitudes that per-track scaling removes."""
    stat_columns = ("mean", "std", "lo", "hi")
    feature_stats = audio.feature_statistics(
        open_audio(spark, data_dir, audio_root).read(), analysis, decoder
    )
    return (
        feature_stats.select(
            "relative_path",
            "frames",
            posexplode(arrays_zip(*stat_columns)).alias("dim", "row"),
        )
        .select("relative_path", "dim", "frames", "row.*")
        .select(
            "relative_path", "dim", "frames", *map(_round_to_six_decimals, stat_columns)
        )
    )


def extraction_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    audio_root: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Record audio files that fail to decode, with reasons, in `undecodable_files` so they can be fetched again."""
    failed_files = audio.waveforms(
        open_audio(spark, data_dir, audio_root).read(AUDIO_EXTENSIONS), decoder=decoder
    ).dropna(subset="reason")
    rejects = failed_files.select("relative_path", "size_bytes", "reason", "detail")
    return publish_table(
        rejects, f"{output or scratch_folder(spark, 'rejects')}/undecodable_files"
    )
