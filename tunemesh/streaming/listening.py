"""Tables updated incrementally from the play stream. Late events are always counted; redeliveries are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    expr,
    lit,
    unix_date,
)

from tunemesh.functions.names import track_file_name
from tunemesh.operators.documents import file_profiles
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.listening import GAP_MINUTES, sessions
from tunemesh.operators.ranking import top_k
from tunemesh.operators.suggestions import sound_neighbors, unheld_neighbors
from tunemesh.sources.keyed import MergedTable, UpsertTable, hash_bucketing
from tunemesh.sources.stored import StoredTable
from tunemesh.sources.tables import read_table
from tunemesh.streaming.runner import SourceOptions, play_stream, run_stream
from tunemesh.workspace import materialize_with_metrics, scratch_folder

HISTORY_COLUMNS = (
    "user_id bigint, track_id bigint, play_count bigint, total_ms bigint, "
    "first_played_at timestamp_ntz, last_played_at timestamp_ntz"
)
SESSION_COLUMNS = "user_id bigint, started_at timestamp_ntz, last_played_at timestamp_ntz, play_count bigint, tracks bigint"
SESSION_PLAY_COLUMNS = "user_id bigint, played_at timestamp_ntz, track_id bigint"
COUNT_COLUMNS = "user_id bigint, track_id bigint, play_count bigint"
SUGGESTION_COLUMNS = "user_id bigint, rank bigint, file string, score bigint"
BY_LISTENER = hash_bucketing("user_id")
CHART_COLUMNS = (
    "play_date date, rank bigint, track_id bigint, play_count bigint, listeners bigint"
)


def _sum_play_counts(rows: DataFrame) -> DataFrame:
    """Sum `play_count`, grouping by all other columns."""
    return rows.groupBy(*rows.drop("play_count").columns).agg(
        F.sum("play_count").alias("play_count")
    )


def _merge_history(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "track_id").agg(
        F.sum("play_count").alias("play_count"),
        F.sum("total_ms").alias("total_ms"),
        F.min("first_played_at").alias("first_played_at"),
        F.max("last_played_at").alias("last_played_at"),
    )


def playback_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Maintain `playback_history`: play counts and listening time per user and track, used to train recommenders."""
    output = output or scratch_folder(spark, "history")
    history_table = MergedTable(
        spark, f"{output}/playback_history", HISTORY_COLUMNS, _merge_history
    )
    plays = play_stream(
        spark, data_dir, intake, ["user_id", "track_id"], "ms_played", "played_at"
    ).selectExpr(
        "user_id",
        "track_id",
        "1L AS play_count",
        "bigint(greatest(ms_played, 0)) AS total_ms",
        "played_at AS first_played_at",
        "played_at AS last_played_at",
    )
    run_stream(
        plays, history_table.upsert, f"{output}/checkpoints/playback_history", intake
    )
    return history_table.read()


def trending_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 10,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Maintain `daily_chart`: the `k` most played tracks per day. Each micro-batch reranks only the affected days."""
    output = output or scratch_folder(spark, "trending")
    schema = "play_date date, track_id bigint, user_id bigint, play_count bigint"
    listens = StoredTable(spark, f"{output}/daily_listens", schema)
    chart = UpsertTable(
        spark, f"{output}/daily_chart", CHART_COLUMNS, ["play_date", "rank"]
    )

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        listens.append(_sum_play_counts(plays), batch_id)
        # Filter on literal dates so that predicate pushdown skips the files for all other days.
        days = (
            listens.read_batch(batch_id)
            .agg(collect_set(unix_date("play_date")))
            .first()[0]
        )
        affected_listens = listens.read().where(
            col("play_date").isin([expr(f"date_from_unix_date({day})") for day in days])
        )
        totals = affected_listens.groupBy("play_date", "track_id").agg(
            F.sum("play_count").alias("play_count"),
            count_distinct("user_id").alias("listeners"),
        )
        chart.update(
            top_k(totals, ["play_date"], [desc("play_count"), "track_id"], k), batch_id
        )

    plays = play_stream(spark, data_dir, intake, ["track_id", "played_at"], "user_id")
    plays_with_date = plays.selectExpr(
        "date(played_at) AS play_date", "track_id", "user_id", "1L AS play_count"
    )
    run_stream(
        plays_with_date, process_batch, f"{output}/checkpoints/daily_chart", intake
    )
    return chart.read()


def listening_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    gap_minutes: int = GAP_MINUTES,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Sessionize each user's plays into `sessions`, starting a new session after a gap longer than `gap_minutes`.

    Each micro-batch recomputes only sessions that end at most `gap_minutes` before the user's earliest new play, or
    later. Sessions that a late event merges or shifts are deleted in the same commit that writes their replacement.
    """
    output = output or scratch_folder(spark, "sessions")
    play_log = MergedTable(
        spark,
        f"{output}/session_plays",
        SESSION_PLAY_COLUMNS,
        lambda plays: plays,
        BY_LISTENER,
    )
    sessions_table = UpsertTable(
        spark,
        f"{output}/sessions",
        SESSION_COLUMNS,
        ["user_id", "started_at"],
        BY_LISTENER,
    )

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        new_plays = play_log.upsert(plays, batch_id)
        if sessions_table.is_new():
            sessions_table.update(sessions(play_log.read(), gap_minutes), batch_id)
            return
        earliest_plays = new_plays.groupBy("user_id").agg(
            F.min("played_at").alias("since")
        )
        existing_sessions = sessions_table.read(earliest_plays.select("user_id")).join(
            earliest_plays, "user_id"
        )
        reopened_sessions = existing_sessions.where(
            f"since - last_played_at <= INTERVAL {int(gap_minutes)} MINUTES"
        )
        user_cutoffs = (
            earliest_plays.union(reopened_sessions.select("user_id", "started_at"))
            .groupBy("user_id")
            .agg(F.min("since").alias("since"))
        )
        user_cutoffs, metrics = materialize_with_metrics(
            user_cutoffs, since=F.min("since").cast("string")
        )
        stored_plays = play_log.read(buckets=play_log.buckets_of(new_plays))
        recent_plays = stored_plays.where(
            col("played_at") >= lit(metrics["since"]).cast("timestamp_ntz")
        )
        affected_plays = skew_aware_join(recent_plays, user_cutoffs, ["user_id"]).where(
            "played_at >= since"
        )
        sessions_table.update(
            sessions(affected_plays, gap_minutes), batch_id, replacing=reopened_sessions
        )

    stream = play_stream(spark, data_dir, intake, ["user_id", "played_at"], "track_id")
    run_stream(stream, process_batch, f"{output}/checkpoints/sessions", intake)
    return sessions_table.read()


def activity_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 5,
    neighbors_per_track: int = 5,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Maintain the top `k` `suggestions` per user: unheard nearest neighbours of played tracks, scored by play count.

    Each micro-batch rescores only the users with plays in it, which also removes a suggestion once it is played.
    """
    folder = f"{output or scratch_folder(spark, 'activity')}/live_suggestions"
    neighbors_table = StoredTable(
        spark, f"{folder}/neighbors", "file string, neighbor string"
    )
    history_table = MergedTable(
        spark, f"{folder}/history", COUNT_COLUMNS, _sum_play_counts, BY_LISTENER
    )
    suggestions = UpsertTable(
        spark,
        f"{folder}/suggestions",
        SUGGESTION_COLUMNS,
        ["user_id", "rank"],
        BY_LISTENER,
    )
    if not neighbors_table.parts():
        neighbors = sound_neighbors(
            file_profiles(read_table(spark, data_dir, "feature_docs")),
            neighbors_per_track,
        )
        neighbors_table.replace(
            neighbors.selectExpr("query_file AS file", "file AS neighbor")
        )

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        history = history_table.upsert(plays, batch_id)
        existing_suggestions = None
        if not suggestions.is_new():
            active_users = history.select("user_id").distinct()
            history = history_table.read(active_users)
            existing_suggestions = suggestions.read(active_users)
        files = history.select(
            "user_id", track_file_name("track_id").alias("file"), "play_count"
        )
        candidates = unheld_neighbors(
            files,
            neighbors_table.read(),
            "user_id",
            "file",
            F.sum("play_count").alias("score"),
        )
        top_candidates = top_k(candidates, ["user_id"], [desc("score"), "file"], k)
        suggestions.update(top_candidates, batch_id, replacing=existing_suggestions)

    plays = play_stream(spark, data_dir, intake, ["user_id", "track_id"]).selectExpr(
        "*", "1L AS play_count"
    )
    run_stream(plays, process_batch, f"{folder}/checkpoint", intake)
    return suggestions.read()
