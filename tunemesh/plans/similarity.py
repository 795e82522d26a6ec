"""Track and artist similarity jobs based on profiles or tags, and jobs built on the nearest-neighbour graph."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tunemesh.functions.names import track_file_name
from tunemesh.functions.numbers import mean_vector
from tunemesh.functions.text import tag_set
from tunemesh.operators.documents import PROFILE_DIMENSIONS
from tunemesh.operators.graph import connected_components, greedy_walks
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.overlap import top_k_set_overlaps, jaccard
from tunemesh.operators.ranking import top_k
from tunemesh.operators.suggestions import sound_neighbors, unheld_neighbors
from tunemesh.operators.tracks import deduplicate_tracks
from tunemesh.operators.vector_search import VectorIndex, knn_self_join
from tunemesh.plans.profiles import read_profiles
from tunemesh.sources.stored import publish_table
from tunemesh.sources.tables import read_table
from tunemesh.workspace import materialize, materialize_with_count, scratch_folder


def _load_profile_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    return materialize_with_count(
        read_profiles(spark, data_dir).selectExpr("file AS id", "vector")
    )


def knn_profiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None, k: int = 5
) -> DataFrame:
    """Write `profile_neighbors`: each track's exact `k` nearest neighbours by 22-D profile, excluding itself."""
    neighbors = sound_neighbors(read_profiles(spark, data_dir), k)
    return publish_table(
        neighbors, f"{output or scratch_folder(spark, 'neighbors')}/profile_neighbors"
    )


def ann_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 5,
    reach: float = 0.55,
    cells: int | None = None,
) -> DataFrame:
    """Save the `profile_index` and write `approximate_neighbors`. Use this when exact search is too expensive.

    `cells` is the number of index cells and defaults to ceil(sqrt(track count) / 4). Each query's own cell determines
    its search radius, and cells farther than `reach` times that radius are pruned. Reported distances are always exact.
    """
    output = output or scratch_folder(spark, "ann")
    points, num_points = _load_profile_points(spark, data_dir)
    cells = cells or math.ceil(math.sqrt(num_points) / 4)
    VectorIndex.build(points, depth=k + 1, size=num_points, cell_count=cells).save(
        f"{output}/profile_index"
    )
    index = VectorIndex.load(spark, f"{output}/profile_index")
    neighbors = index.nearest(
        points.toDF("query_id", "vector"), k, exclude_self=True, reach=reach
    )
    return publish_table(
        neighbors.toDF("query_file", "rank", "file", "distance"),
        f"{output}/approximate_neighbors",
    )


def similar_track_pairs(
    spark: SparkSession, data_dir: str, *, radius: float = 0.1
) -> DataFrame:
    """Find all track pairs with profiles within `radius`, such as duplicates and remasters. The search is exact."""
    points, num_points = _load_profile_points(spark, data_dir)
    pairs = VectorIndex.build(points, size=num_points).within(
        points.toDF("query_id", "vector"), radius, ascending=True
    )
    return pairs.toDF("file_a", "file_b", "distance")


def similar_artists(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find each artist's `k` closest artists by the mean profile of their tracks."""
    tracks = deduplicate_tracks(read_table(spark, data_dir, "raw_tracks")).where(
        "artist_id IS NOT NULL"
    )
    files = tracks.select(
        col("artist_id").alias("id"), track_file_name("track_id").alias("file")
    )
    mean_profile = mean_vector("vector", PROFILE_DIMENSIONS).alias("vector")
    points, num_points = materialize_with_count(
        files.join(read_profiles(spark, data_dir), "file")
        .groupBy("id")
        .agg(mean_profile)
    )
    return knn_self_join(points, k, num_points).toDF(
        "artist_id", "rank", "similar_artist_id", "distance"
    )


def tag_similar_tracks(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find each track's `k` closest tracks by the Jaccard similarity of their tags. No tags are filtered out."""
    tracks = deduplicate_tracks(read_table(spark, data_dir, "raw_tracks")).where(
        "tags IS NOT NULL"
    )
    top_matches = top_k_set_overlaps(
        tracks.select(col("track_id").alias("item"), tag_set("tags").alias("features")),
        k,
        jaccard,
    )
    return top_matches.selectExpr(
        "item AS track_id",
        "rank",
        "other AS similar_track_id",
        "shared AS shared_tags",
        "similarity",
    )


def playlist_continuation(
    spark: SparkSession, data_dir: str, *, k: int = 5, neighbors_per_track: int = 5
) -> DataFrame:
    """Recommend `k` new tracks per playlist, ranked by how many of its tracks have them as a neighbour."""
    entries = (
        read_table(spark, data_dir, "playlist_entries")
        .select("playlist_id", "track_id")
        .dropna()
        .distinct()
    )
    playlist_files = entries.select(
        "playlist_id", track_file_name("track_id").alias("file")
    )
    neighbors = sound_neighbors(read_profiles(spark, data_dir), neighbors_per_track)
    edges = materialize(
        neighbors.selectExpr("query_file AS file", "file AS neighbor", "distance")
    )
    score_exprs = count("*").alias("votes"), F.min("distance").alias("distance")
    candidates = unheld_neighbors(
        playlist_files, edges, "playlist_id", "file", *score_exprs
    )
    top_candidates = top_k(
        candidates, ["playlist_id"], [desc("votes"), "distance", "file"], k
    )
    return top_candidates.select("playlist_id", "rank", "file", "votes", "distance")


def neighbor_components(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find the connected components of the mutual k-NN graph, each labelled with its minimum file name."""
    points, num_points = _load_profile_points(spark, data_dir)
    pairs = knn_self_join(points, k, num_points).selectExpr(
        "least(query_id, id) AS a", "greatest(query_id, id) AS b"
    )
    edges = materialize(
        pairs.groupBy("a", "b").count().where("count = 2").drop("count")
    )
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS file")
        .groupBy("file")
        .agg(count("*").alias("links"))
    )
    labelled_nodes = (
        points.selectExpr("id AS file")
        .join(degrees, "file", "left")
        .join(connected_components(edges).toDF("file", "label"), "file", "left")
        .selectExpr(
            "file", "coalesce(links, 0) AS links", "coalesce(label, file) AS label"
        )
    )
    labelled_nodes = materialize(labelled_nodes)
    components = labelled_nodes.groupBy("label").agg(
        F.min("file").alias("component"), count("*").alias("component_size")
    )
    return skew_aware_join(labelled_nodes, components, ["label"]).drop("label")


def autoplay_queue(
    spark: SparkSession, data_dir: str, *, moves: int = 10, k: int = 5
) -> DataFrame:
    """Build a queue from each track by greedily walking the k-NN graph to the nearest unvisited neighbour."""
    points, num_points = _load_profile_points(spark, data_dir)
    return greedy_walks(knn_self_join(points, k, num_points), moves).toDF(
        "start_file", "step", "file", "distance"
    )
