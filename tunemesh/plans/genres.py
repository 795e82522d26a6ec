"""Genre jobs: hierarchy resolution, classification, and track, audio and listening statistics per genre."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    posexplode,
    stddev_samp,
    try_divide,
    when,
)

from tunemesh.functions.names import track_file_name
from tunemesh.functions.numbers import DECIMALS, safe_divide
from tunemesh.operators.classifier import NeighborClassifier
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.listening import distinct_plays
from tunemesh.operators.ranking import top_k
from tunemesh.operators.suggestions import sound_neighbors
from tunemesh.operators.tracks import (
    deduplicate_tracks,
    genre_ancestry,
    tracks_with_root_genre,
)
from tunemesh.plans.profiles import read_profiles
from tunemesh.plans.recommend import open_index
from tunemesh.sources.stored import publish_table, write_run_report
from tunemesh.sources.tables import read_table
from tunemesh.workspace import run_concurrently, materialize, scratch_folder


def _read_tracks_with_root_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks_with_root_genre(
        read_table(spark, data_dir, "raw_tracks"),
        read_table(spark, data_dir, "raw_genres"),
    )


def _read_files_with_root_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_tracks_with_root_genre(spark, data_dir).select(
        "track_id", "root_id", track_file_name("track_id").alias("file")
    )


def genre_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each genre's root genre, depth and path, flagging missing parents and cycles."""
    return genre_ancestry(read_table(spark, data_dir, "raw_genres")).selectExpr(
        "genre_id",
        "status",
        "root_id",
        "if(status = 'ok', size(chain) - 1, NULL) AS depth",
        "if(status = 'ok', array_join(cast(reverse(chain) AS array<string>), '/'), NULL) AS id_path",
    )


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks assigned directly to each genre, and roll up track and artist counts across its subgenres."""
    genres = read_table(spark, data_dir, "raw_genres")
    raw_tracks = read_table(spark, data_dir, "raw_tracks")
    per_artist = (
        deduplicate_tracks(raw_tracks)
        .groupBy("genre_id", "artist_id")
        .agg(count("*").alias("tracks"))
    )
    per_ancestor = skew_aware_join(
        per_artist, genre_ancestry(genres).select("genre_id", "chain"), ["genre_id"]
    ).select("artist_id", "tracks", posexplode("chain").alias("steps_up", "genre_id"))
    rollup = per_ancestor.groupBy("genre_id").agg(
        F.sum(when(col("steps_up") == 0, col("tracks"))).alias("own_tracks"),
        F.sum("tracks").alias("family_tracks"),
        count_distinct("artist_id").alias("family_artists"),
    )
    counts = (
        genres.select("genre_id", "genre_title")
        .join(rollup, "genre_id", "left")
        .fillna(0)
    )
    return counts.withColumn(
        "share",
        safe_divide(
            "family_tracks", raw_tracks.agg(count_distinct("track_id")).scalar()
        ),
    )


def genre_sound_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of track profiles per root genre and dimension."""
    profiles = (
        _read_files_with_root_genre(spark, data_dir)
        .dropna(subset="root_id")
        .join(read_profiles(spark, data_dir), "file")
    )
    values = profiles.select("root_id", posexplode("vector").alias("dim", "value"))
    return values.groupBy("root_id", "dim").agg(
        count("*").alias("tracks"),
        avg("value").alias("mean"),
        F.round(stddev_samp("value"), DECIMALS).alias("std"),
    )


def genre_charts(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top `k` tracks per root genre by distinct listeners, as cold-start recommendations."""
    plays = distinct_plays(
        read_table(spark, data_dir, "plays").dropna(subset="track_id"),
        "track_id",
        "user_id",
    )
    play_stats = plays.groupBy("track_id").agg(
        count_distinct("user_id").alias("listeners"), count("*").alias("play_count")
    )
    candidates = (
        _read_tracks_with_root_genre(spark, data_dir)
        .dropna(subset="root_id")
        .join(play_stats, "track_id")
    )
    top_tracks = top_k(
        candidates, ["root_id"], [desc("listeners"), desc("play_count"), "track_id"], k
    )
    return top_tracks.select(
        "root_id", "rank", "track_id", "track_title", "listeners", "play_count"
    )


def neighbor_genre_agreement(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Compare mean-based and profile-based search by how often a track's neighbours share its root genre."""
    roots, mean_neighbors, profile_neighbors = run_concurrently(
        spark,
        lambda: materialize(
            _read_files_with_root_genre(spark, data_dir)
            .select("file", "root_id")
            .dropna()
        ),
        lambda: open_index(spark, data_dir)
        .all_neighbors(k)
        .where("file != query_file"),
        partial(sound_neighbors, read_profiles(spark, data_dir), k),
    )

    def count_genre_matches(method: str, neighbors: DataFrame) -> DataFrame:
        pairs = skew_aware_join(neighbors, roots, ["file"]).join(
            roots.toDF("query_file", "query_root"), "query_file"
        )
        return pairs.selectExpr(
            f"'{method}' AS method",
            "count(*) AS pairs",
            "count_if(root_id = query_root) AS matches",
        )

    match_counts = count_genre_matches("mean", mean_neighbors).union(
        count_genre_matches("profile", profile_neighbors)
    )
    return match_counts.withColumn("agreement", try_divide("matches", "pairs"))


def classify_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 7,
    held_out_one_in: int = 5,
) -> DataFrame:
    """Predict root genres from profiles for unlabelled tracks and a holdout set of labelled tracks.

    Saves `genre_model`, writes `genre_predictions` and reports holdout accuracy. The holdout set contains the
    labelled tracks whose ids are multiples of `held_out_one_in`.
    """
    output = output or scratch_folder(spark, "genre-model")
    profiles = _read_files_with_root_genre(spark, data_dir).join(
        read_profiles(spark, data_dir), "file"
    )
    tracks = materialize(
        profiles.selectExpr("track_id AS id", "root_id AS label", "vector")
    )
    is_training = isnotnull("label") & (col("id") % held_out_one_in != 0)
    model = NeighborClassifier.fit(tracks.where(is_training), k)
    predictions = model.predict(tracks.where(~is_training)).selectExpr(
        "id AS track_id", "label AS root_id", "predicted AS predicted_root_id"
    )
    _, published = run_concurrently(
        spark,
        partial(model.save, f"{output}/genre_model"),
        partial(publish_table, predictions, f"{output}/genre_predictions"),
    )
    metrics = published.selectExpr(
        "count(root_id) AS held_out",
        "avg(int(root_id = predicted_root_id)) AS accuracy",
    )
    write_run_report(spark, output, "classify_genre", metrics.first().asDict())
    return published
