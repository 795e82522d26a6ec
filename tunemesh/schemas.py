"""Explicit schemas for the input tables. Nothing is inferred, so an upstream type change fails at scan time."""

# The three matrices of a feature document, each indexed [coefficient][frame], in profile dimension order.
MATRIX_NAMES = ("spectral_centroid", "mfcc", "zero_crossing_rate")
MFCC_ROWS = 20
MATRIX_COLUMNS = "mfcc array<array<double>>, spectral_centroid array<array<double>>, zero_crossing_rate array<array<double>>"

FEATURE_DOCS_SCHEMA = f"doc_id bigint, file string, {MATRIX_COLUMNS}"
MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, topic string, appended_at timestamp_ntz, msg_value binary"
MESSAGE_KEY = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("appended_at", "msg_partition", "msg_offset")

TABLE_SCHEMAS = {
    "audio_files": "relative_path string, modified_at timestamp_ntz, content binary",
    "compressed_files": "file_id bigint, relative_path string, modified_at timestamp_ntz, content binary",
    "feature_docs": FEATURE_DOCS_SCHEMA,
    "raw_tracks": (
        "row_no bigint, track_id bigint, track_title string, album_id bigint, album_title string, artist_id bigint, "
        "artist_name string, genre_id bigint, tags string, track_duration string, track_listens bigint"
    ),
    "raw_artists": (
        "artist_id bigint, artist_name string, artist_location string, artist_bio string, artist_favorites bigint"
    ),
    "raw_genres": "genre_id bigint, genre_parent_id bigint, genre_title string",
    "metadata_files": "export_id bigint, file_name string, exported_at timestamp_ntz, content string",
    "feature_messages": MESSAGE_SCHEMA,
    "audio_messages": MESSAGE_SCHEMA,
    "audio_chunks": (
        "transfer_id bigint, file_name string, chunk_no int, chunk_count int, sent_at timestamp_ntz, chunk binary"
    ),
    "plays": (
        "play_id bigint, user_id bigint, track_id bigint, played_at timestamp_ntz, received_at timestamp_ntz, "
        "ms_played int, end_reason string, origin string"
    ),
    "playlist_entries": "playlist_id bigint, list_position int, track_id bigint",
    "app_requests": "request_id bigint, requested_at timestamp_ntz, user_id bigint, route string, argument string",
}
