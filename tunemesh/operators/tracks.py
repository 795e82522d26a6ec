"""Track metadata operators: deduplication, root genre lookup and catalog joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, when

from tunemesh.functions.names import base_name, track_id_of
from tunemesh.operators.hierarchy import resolve_ancestors
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.ranking import first_per_key

CATALOG_FIELDS = ("album_title", "artist_name", "track_title")


def deduplicate_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Return one row per non-null track_id, keeping the first in source file order."""
    return first_per_key(
        raw_tracks.where("track_id IS NOT NULL"), ["track_id"], ["row_no"]
    )


def genre_ancestry(raw_genres: DataFrame) -> DataFrame:
    """Return genre_id, chain, status and `root_id`, which is null unless the chain ends at a root genre."""
    ancestry = resolve_ancestors(raw_genres, "genre_id", "genre_parent_id")
    return ancestry.withColumn(
        "root_id", when(col("status") == "ok", element_at("chain", -1))
    )


def tracks_with_root_genre(raw_tracks: DataFrame, raw_genres: DataFrame) -> DataFrame:
    """Return deduplicated tracks with their genre's `root_id`, or null if the genre has no root."""
    root_genres = genre_ancestry(raw_genres).select("genre_id", "root_id")
    return skew_aware_join(
        deduplicate_tracks(raw_tracks), root_genres, ["genre_id"], "left"
    )


def catalog(
    listing: DataFrame, raw_tracks: DataFrame, fields: tuple[str, ...] = CATALOG_FIELDS
) -> DataFrame:
    """Join listed files to their track's `fields`, keeping only files whose stem is a known track id."""
    files = listing.select(
        "relative_path",
        base_name("relative_path").alias("file_name"),
        track_id_of("relative_path").alias("track_id"),
    )
    matched_files = skew_aware_join(
        files, deduplicate_tracks(raw_tracks).select("track_id", *fields), ["track_id"]
    )
    return matched_files.select("relative_path", "file_name", "track_id", *fields)


def with_paths(
    df: DataFrame, listing: DataFrame, key_fn: Callable[[str], Column] = base_name
) -> DataFrame:
    """Add the minimum relative_path that `key_fn` maps to each row's `file`, dropping unmatched rows."""
    paths = listing.groupBy(key_fn("relative_path").alias("file")).agg(
        F.min("relative_path").alias("relative_path")
    )
    return skew_aware_join(df, paths, ["file"])
