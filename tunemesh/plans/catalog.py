"""Catalog jobs: file listings, catalog builds, playback, playlists and reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    to_date,
    when,
)

from tunemesh.functions import names
from tunemesh.functions.binary import chunks, sha256, size_bytes
from tunemesh.functions.text import now_playing
from tunemesh.operators.documents import file_means
from tunemesh.operators.joins import skew_aware_join, salted_join
from tunemesh.operators.ordering import with_adjacent
from tunemesh.operators.tracks import catalog, deduplicate_tracks
from tunemesh.plans.metadata import EXPORT_SCHEMAS, read_metadata, write_metadata_tables
from tunemesh.schemas import MESSAGE_KEY
from tunemesh.sources.audio import open_audio
from tunemesh.sources.stored import publish_table
from tunemesh.sources.tables import read_requests, read_table
from tunemesh.workspace import scratch_folder

# Each request fans out to one row per chunk, so requests for hot files are split at a low threshold.
REQUESTS_PER_PARTITION = range(200, 2_000)


def list_audio_files(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_root: str | None = None,
    recursive: bool = True,
    suffixes: tuple[str, ...] = names.AUDIO_EXTENSIONS,
) -> DataFrame:
    """List playable files with their join keys for features and metadata. No audio is read."""
    path = col("relative_path")
    files = (
        open_audio(spark, data_dir, audio_root, recursive)
        .listing(suffixes)
        .select(
            path,
            names.folder_of(path).alias("folder"),
            names.base_name(path).alias("file_name"),
            names.feature_key(path).alias("feature_key"),
            names.track_id_of(path).alias("track_id"),
        )
    )
    return files.withColumn("padded_id", names.padded_id("track_id"))


def build_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    audio_root: str | None = None,
    csv_root: str | None = None,
) -> DataFrame:
    """Join the audio listing to track metadata and overwrite `<output>/catalog`, the table of playable tracks.

    Files without metadata, or whose name is not a track id, are dropped.
    """
    listing = open_audio(spark, data_dir, audio_root).listing(names.AUDIO_EXTENSIONS)
    playable_tracks = catalog(
        listing, read_metadata(spark, data_dir, "raw_tracks", csv_root)
    )
    return publish_table(
        playable_tracks, f"{output or scratch_folder(spark, 'catalog')}/catalog"
    )


def csv_to_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    audio_root: str | None = None,
    csv_root: str | None = None,
) -> DataFrame:
    """Build the `catalog` from raw CSV exports and audio, with all track columns for each playable file.

    Also overwrites `raw_tracks`, `raw_artists` and `raw_genres` (empty if the export is missing), so the catalog,
    genre, tag and artist jobs can use the output as their data directory. Bad records go to `metadata_quarantine`.
    """
    output = output or scratch_folder(spark, "csv-to-catalog")
    write_metadata_tables(
        spark,
        data_dir,
        output,
        csv_root,
        ("raw_tracks.csv", "raw_artists.csv", "raw_genres.csv"),
    )
    track_id, *fields = EXPORT_SCHEMAS["raw_tracks.csv"]
    listing = open_audio(spark, data_dir, audio_root).listing(names.AUDIO_EXTENSIONS)
    playable_tracks = catalog(
        listing, read_table(spark, output, "raw_tracks"), ("row_no", *fields)
    )
    catalog_rows = playable_tracks.select(
        "relative_path", "file_name", "row_no", track_id, *fields
    )
    return publish_table(catalog_rows, f"{output}/catalog")


def artist_exists(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str | None = None,
    csv_root: str | None = None,
) -> DataFrame:
    """Check whether each requested artist, or the given `name`, exists, using a case-insensitive full-name match."""
    requests = read_requests(spark, data_dir, "artist", name).withColumn(
        "name", lower("argument")
    )
    artists = read_metadata(spark, data_dir, "raw_artists", csv_root)
    artist_names = artists.selectExpr(
        "lower(artist_name) AS name", "true AS found"
    ).distinct()
    return skew_aware_join(requests, artist_names, ["name"], "left").selectExpr(
        "request_id", "argument", "found IS NOT NULL AS found"
    )


def playback_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    audio_root: str | None = None,
    chunk_size: int = 1024,
    with_bytes: bool = False,
) -> DataFrame:
    """Split each play request's file, or the given `path`, into numbered chunks with digests and optional bytes.

    Each file is read, chunked and hashed once, however often it is requested. Requests must exactly match a listed
    path, which prevents path traversal outside the corpus.
    """
    requests = read_requests(spark, data_dir, "play", path).dropna()
    requested_paths = requests.selectExpr("request_id", "argument AS relative_path")
    files = open_audio(spark, data_dir, audio_root).read(
        paths=requested_paths.select("relative_path").distinct()
    )
    exploded = files.select(
        "relative_path",
        posexplode(chunks("content", chunk_size)).alias("chunk_no", "chunk"),
    )
    file_chunks = exploded.select(
        col("chunk_no").cast("bigint"),
        "relative_path",
        size_bytes("chunk").alias("size_bytes"),
        sha256("chunk").alias("sha256"),
        *(["chunk"] if with_bytes else []),
    )
    # The optimizer underestimates the size of compressed audio, so hint a sort-merge join to prevent a broadcast.
    joined = salted_join(
        requested_paths.hint("merge"),
        file_chunks,
        ["relative_path"],
        lane_rows=REQUESTS_PER_PARTITION,
    )
    return joined.select("request_id", *file_chunks.columns)


def playlist_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist entry's position, next and previous track (wrapping at both ends), and caption."""
    entries = read_table(spark, data_dir, "playlist_entries").where(
        "track_id IS NOT NULL"
    )
    adjacency = with_adjacent(
        entries, "playlist_id", ["list_position", "track_id"], wrap=True
    ).selectExpr(
        "playlist_id",
        "place AS entry_no",
        "track_id",
        "next.track_id AS next_track_id",
        "previous.track_id AS previous_track_id",
    )
    captions = deduplicate_tracks(read_table(spark, data_dir, "raw_tracks")).select(
        "track_id", now_playing("track_title", "artist_name").alias("now_playing")
    )
    return skew_aware_join(adjacency, captions, ["track_id"], "left").select(
        *adjacency.columns, "now_playing"
    )


def corpus_reconciliation(
    spark: SparkSession, data_dir: str, *, audio_root: str | None = None
) -> DataFrame:
    """Count each track's metadata rows, audio files and feature documents to find tracks that cannot be served."""

    def extract_track_ids(files: DataFrame, name) -> DataFrame:
        digits = regexp_extract(name, r"\A([0-9]{1,18})\.(mp3|wav)\z", 1)
        return files.select(digits.try_cast("bigint").alias("track_id"))

    sources = {
        "metadata_rows": read_table(spark, data_dir, "raw_tracks").select("track_id"),
        "audio_count": extract_track_ids(
            open_audio(spark, data_dir, audio_root).listing(),
            names.base_name("relative_path"),
        ),
        "document_count": extract_track_ids(
            read_table(spark, data_dir, "feature_docs"), "file"
        ),
    }
    tagged_ids = reduce(
        DataFrame.union,
        (ids.withColumn("source", lit(name)) for name, ids in sources.items()),
    )
    counts = (
        tagged_ids.dropna()
        .groupBy("track_id")
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
    )
    return counts.select(
        "track_id",
        names.track_file_name("track_id").alias("expected_file"),
        *sources,
        (least(*sources) > 0).alias("is_complete"),
    )


def request_outcomes(
    spark: SparkSession, data_dir: str, *, audio_root: str | None = None
) -> DataFrame:
    """Count total requests, servable requests and distinct missing targets per day and route.

    Play requests need an exact path match, recommendations a valid feature document, and artist requests a known name.
    """
    argument = col("argument")
    routes = {
        "play": (argument, open_audio(spark, data_dir, audio_root).listing()),
        "recommendation": (
            names.feature_key(argument),
            file_means(read_table(spark, data_dir, "feature_docs")).select("file"),
        ),
        "artist": (
            lower(argument),
            read_table(spark, data_dir, "raw_artists")
            .select(lower("artist_name"))
            .distinct(),
        ),
    }
    target = coalesce(
        *(
            when(col("route") == route, join_key)
            for route, (join_key, _) in routes.items()
        )
    )
    known_targets = (
        lookup.toDF("target").withColumn("route", lit(route))
        for route, (_, lookup) in routes.items()
    )
    requests = read_table(spark, data_dir, "app_requests").where(
        col("route").isin(*routes)
    )
    request_counts = requests.groupBy(
        to_date("requested_at").alias("request_date"), "route", target.alias("target")
    ).count()
    joined = skew_aware_join(
        request_counts,
        reduce(DataFrame.union, known_targets).withColumn("is_known", lit(True)),
        ["route", "target"],
        "left",
    )
    daily_counts = joined.groupBy("request_date", "route").agg(
        expr("sum(count) AS requests"),
        expr("sum(if(is_known, count, 0)) AS served"),
        expr("count_if(is_known IS NULL AND target IS NOT NULL) AS missing_targets"),
    )
    return daily_counts.withColumn("served_share", col("served") / col("requests"))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files found, documents stored, and messages sent and received, to reconcile a run end to end."""
    distinct_messages_sql = f"count(DISTINCT {', '.join(MESSAGE_KEY)})"
    measures = {
        "audio_files": {
            "files_found": "count(*)",
            "mp3_files": "count_if(endswith(relative_path, '.mp3'))",
        },
        "feature_docs": {
            "documents_stored": "count(*)",
            "files_stored": "count(DISTINCT file)",
        },
        "feature_messages": {
            "feature_messages_received": "count(*)",
            "feature_messages_sent": distinct_messages_sql,
        },
        "audio_messages": {
            "audio_messages_received": "count(*)",
            "audio_messages_sent": distinct_messages_sql,
        },
    }

    def compute_totals(table: str) -> DataFrame:
        counts = read_table(spark, data_dir, table).selectExpr(
            *(f"{sql} AS {name}" for name, sql in measures[table].items())
        )
        return counts.unpivot([], None, "measure", "total")

    return reduce(DataFrame.union, map(compute_totals, measures))
