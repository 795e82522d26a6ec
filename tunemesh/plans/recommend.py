"""Recommendation jobs based on one scalar per track: the scaled mean of all its feature values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tunemesh.functions.matrices import overall_mean, stacked
from tunemesh.functions.names import AUDIO_EXTENSIONS, base_name, feature_key
from tunemesh.functions.numbers import safe_divide
from tunemesh.operators.audio import decoded, feature_matrices
from tunemesh.operators.decoding import Decoder
from tunemesh.operators.documents import file_means
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.mean_index import MeanIndex
from tunemesh.operators.ranking import first_per_key
from tunemesh.operators.tracks import with_paths
from tunemesh.sources.audio import open_audio
from tunemesh.sources.stored import publish_table
from tunemesh.sources.tables import read_requests, read_table
from tunemesh.workspace import materialize, materialize_with_metrics, scratch_folder


def open_index(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> MeanIndex:
    """Load the index from `index_path` if given, otherwise fit a new one on the feature store."""
    if index_path:
        return MeanIndex.load(spark, index_path)
    return MeanIndex.fit(file_means(read_table(spark, data_dir, "feature_docs")))


def _read_requested_files(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    requests = read_requests(spark, data_dir, "recommendation", path).dropna()
    return requests.select("request_id", feature_key("argument").alias("query_file"))


def build_knn_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save every track's mean and the scaler bounds as `knn_index`, and return the reloaded index."""
    path = f"{output or scratch_folder(spark, 'knn-index')}/knn_index"
    open_index(spark, data_dir).save(path)
    index = MeanIndex.load(spark, path)
    return index.vectors().withColumns(index.bounds())


def recommend_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    k: int = 5,
    include_self: bool = True,
    fallback: bool = True,
    any_format: bool = False,
    index_path: str | None = None,
    audio_root: str | None = None,
) -> DataFrame:
    """Return the paths of the `k` most similar tracks for each recommendation request, or for `path` if given.

    With `fallback`, a query for a track without features uses the first indexed file instead and is flagged with
    `is_fallback`. Neighbours without an audio file are dropped without re-ranking the rest. With `any_format`,
    indexed names match audio files regardless of extension, which is required if the corpus contains non-MP3 files.
    """
    index = open_index(spark, data_dir, index_path)
    if any_format:
        rekeyed_means = index.means.withColumn("file", feature_key("file"))
        index = MeanIndex.fit(first_per_key(rekeyed_means, ["file"], ["doc_id"]))
    neighbors = index.search(
        _read_requested_files(spark, data_dir, path), k, include_self, fallback
    )
    listing = open_audio(spark, data_dir, audio_root).listing()
    playable = with_paths(neighbors, listing, feature_key if any_format else base_name)
    return playable.select(
        "request_id",
        "rank",
        "query_file",
        "is_fallback",
        "file",
        "relative_path",
        "distance",
    )


def knn_all_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 5,
    index_path: str | None = None,
) -> DataFrame:
    """Precompute each track's exact `k` nearest neighbours as `mean_neighbors`, so requests can be served by lookup."""
    neighbors = open_index(spark, data_dir, index_path).all_neighbors(k)
    return publish_table(
        neighbors, f"{output or scratch_folder(spark, 'neighbors')}/mean_neighbors"
    )


def query_by_audio(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    index_path: str | None = None,
    audio_root: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Recommend tracks for unindexed files by extracting their audio features. Only unindexed files are decoded."""
    index = open_index(spark, data_dir, index_path)
    corpus = open_audio(spark, data_dir, audio_root)
    listing = corpus.listing(AUDIO_EXTENSIONS).withColumn(
        "file", feature_key("relative_path")
    )
    unindexed_files = skew_aware_join(listing, index.means, ["file"], "anti")
    features = decoded(
        feature_matrices(corpus.read(paths=unindexed_files), decoder=decoder)
    )
    means = features.select(
        col("relative_path").alias("query_path"), overall_mean(stacked()).alias("mean")
    )
    queries = materialize(means).select(
        "query_path", index.scale("mean").alias("query_scaled")
    )
    neighbors = index.line(k).nearest(queries, "query_scaled", "file")
    return neighbors.select("query_path", "rank", "query_scaled", "file", "distance")


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    index_path: str | None = None,
    audio_root: str | None = None,
) -> DataFrame:
    """Count how often each track is recommended for other tracks, to find hubs and never-recommended tracks."""
    index = open_index(spark, data_dir, index_path)
    request_counts = (
        _read_requested_files(spark, data_dir)
        .groupBy("query_file")
        .agg(count("*").alias("requests"))
    )
    recommendations = with_paths(
        index.search(request_counts, k).where("file != query_file"),
        open_audio(spark, data_dir, audio_root).listing(),
    )
    exposure = recommendations.groupBy("file").agg(
        F.sum("requests").alias("offers"),
        F.sum(when(col("is_fallback"), col("requests"))).alias("fallback_offers"),
        count_distinct("query_file").alias("sources"),
        F.min("rank").alias("best_rank"),
    )
    exposure, metrics = materialize_with_metrics(exposure, offers=F.sum("offers"))
    all_files = (
        index.means.select("file")
        .join(exposure, "file", "left")
        .fillna(0, ["offers", "fallback_offers", "sources"])
    )
    return all_files.withColumn(
        "share", safe_divide("offers", lit(metrics["offers"] or 0))
    )
