"""Registry of the jobs exposed by the CLI."""

from tunemesh.plans import (
    audio_analysis,
    catalog,
    collaborative,
    extraction,
    feature_store,
    genres,
    hashing,
    listening,
    metadata,
    neural,
    personal,
    profiles,
    recommend,
    similarity,
)
from tunemesh.streaming import audio as live_audio
from tunemesh.streaming import consumers, producers, requests, vectors
from tunemesh.streaming import listening as live_listening

JOBS = (
    audio_analysis.decode_audio,
    audio_analysis.mfcc_frames,
    audio_analysis.spectral_centroid_frames,
    audio_analysis.zero_crossing_frames,
    audio_analysis.audio_feature_summary,
    audio_analysis.extraction_rejects,
    catalog.list_audio_files,
    catalog.build_catalog,
    catalog.csv_to_catalog,
    catalog.artist_exists,
    catalog.playback_chunks,
    catalog.playlist_adjacency,
    catalog.corpus_reconciliation,
    catalog.request_outcomes,
    catalog.record_counts,
    collaborative.collaborative_filter,
    collaborative.evaluate_collaborative,
    collaborative.tune_collaborative,
    extraction.extract_features,
    extraction.extract_compressed_audio,
    extraction.incremental_extraction,
    extraction.audio_to_recommendations,
    feature_store.feature_store_preview,
    feature_store.sample_query_tracks,
    feature_store.feature_store_roundtrip,
    feature_store.feature_store_audit,
    feature_store.feature_store_upsert,
    feature_store.minmax_per_track,
    feature_store.frame_table,
    feature_store.feature_quantiles,
    genres.genre_tree,
    genres.genre_distribution,
    genres.genre_sound_profiles,
    genres.genre_charts,
    genres.neighbor_genre_agreement,
    genres.classify_genre,
    hashing.lsh_recommend,
    hashing.lsh_hash,
    hashing.lsh_recall,
    hashing.lsh_neighbors,
    hashing.tune_lsh,
    listening.recommendation_engagement,
    listening.next_track_transitions,
    listening.track_centrality,
    listening.approx_listeners,
    metadata.load_metadata,
    metadata.load_any_csv,
    metadata.track_listing,
    metadata.infer_metadata_types,
    metadata.load_multi_header_csv,
    metadata.metadata_upsert,
    metadata.metadata_audit,
    metadata.artist_summary,
    neural.neural_recommender,
    personal.colisten_neighbors,
    personal.colisten_recommendations,
    personal.taste_recommendations,
    personal.hybrid_recommendations,
    personal.evaluate_recommendations,
    profiles.track_profiles,
    profiles.minmax_profiles,
    profiles.standardize,
    profiles.reduce_dimensions,
    profiles.explained_variance,
    profiles.cluster_tracks,
    recommend.build_knn_index,
    recommend.recommend_tracks,
    recommend.knn_all_tracks,
    recommend.query_by_audio,
    recommend.recommendation_exposure,
    similarity.knn_profiles,
    similarity.ann_neighbors,
    similarity.similar_track_pairs,
    similarity.similar_artists,
    similarity.tag_similar_tracks,
    similarity.playlist_continuation,
    similarity.neighbor_components,
    similarity.autoplay_queue,
    live_audio.consume_audio,
    live_audio.stream_extract_features,
    live_audio.reassemble_chunks,
    consumers.consume_features,
    consumers.stream_rejects,
    consumers.stream_resume,
    live_listening.playback_history,
    live_listening.trending_tracks,
    live_listening.listening_sessions,
    live_listening.activity_recommendations,
    producers.publish_features,
    producers.publish_audio,
    requests.publish_recommendations,
    vectors.stream_knn,
    vectors.stream_neighbors,
    vectors.stream_index_upsert,
    vectors.neighbor_table_refresh,
)
