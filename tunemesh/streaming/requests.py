"""Streaming job that processes recommendation requests and publishes the responses to a topic."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)

from tunemesh.functions.names import feature_key, track_file_name
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.mean_index import MeanIndex
from tunemesh.plans.recommend import open_index
from tunemesh.sources.keyed import MergedTable, hash_bucketing
from tunemesh.sources.tables import read_table
from tunemesh.sources.topics import MAX_BLOCK_MS, RECOMMENDATION_TOPIC, open_topic
from tunemesh.streaming.runner import SourceOptions, request_stream, run_stream
from tunemesh.workspace import materialize, materialize_with_metrics, scratch_folder

RESPONSE_SCHEMA = (
    "request_id bigint, user_id bigint, query_file string, is_fallback boolean, "
    "tracks array<struct<file: string, distance: double>>"
)
SEARCH_EXPANSION_FACTOR = 4


def _aggregate_first_listens(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "file").agg(F.min("heard_at").alias("heard_at"))


def recommend_unheard_tracks(
    index: MeanIndex, requests: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Return each request with `tracks`: the `k` nearest files that the user had not heard before `requested_at`.

    `history` has one `heard_at` per user_id and file. A small neighbour search satisfies most requests. Only those
    with fewer than `k` results are retried with more neighbours, so the cost scales with the number of tracks a
    request has to skip rather than the length of the user's history.
    """
    responses = []
    num_neighbors = k
    pending = index.seeds(requests)
    while True:
        num_neighbors = min(num_neighbors * SEARCH_EXPANSION_FACTOR, max(index.size, 1))
        candidates = skew_aware_join(
            index.line(num_neighbors).nearest(pending, "scaled", "file"),
            history,
            ["user_id", "file"],
            "left",
        )
        unheard_tracks = candidates.where(
            "heard_at IS NULL OR heard_at >= requested_at"
        )
        top_tracks = F.slice(
            sort_array(collect_list(struct("distance", "file"))), 1, k
        ).alias("tracks")
        results = pending.join(
            unheard_tracks.groupBy("request_id").agg(top_tracks), "request_id", "left"
        )
        is_incomplete = coalesce(array_size("tracks"), lit(0)) < (
            k if num_neighbors < index.size else 0
        )
        results, metrics = materialize_with_metrics(
            results, short=count_if(is_incomplete)
        )
        completed = results.where(~is_incomplete)
        responses.append(
            completed.selectExpr(
                *requests.columns, "is_fallback", "nvl(tracks, array()) AS tracks"
            )
        )
        if not metrics["short"]:
            return reduce(DataFrame.union, responses)
        pending = results.where(is_incomplete).drop("tracks")


def publish_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    index_path: str | None = None,
    k: int = 5,
    target: str | None = None,
    target_topic: str = RECOMMENDATION_TOPIC,
    target_options: tuple[str, ...] = (),
    max_block_ms: int = MAX_BLOCK_MS,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Publish a response to each request with the `k` most similar tracks that the user had not heard at request time.

    The history is a snapshot of `plays` at job start; each micro-batch reads only its users' buckets. Requests that
    already have a response in the topic are skipped, so restarts are idempotent. Returns the parsed contents of the
    topic, one row per recommended track.
    """
    output = output or scratch_folder(spark, "publish-recommendations")
    options = (f"max.block.ms={max_block_ms}", *target_options)
    topic = open_topic(spark, target or f"{output}/topics", target_topic, options)
    processed_ids = materialize(
        topic.read()
        .selectExpr("try_cast(string(msg_key) AS bigint) AS request_id")
        .distinct()
    )
    index = open_index(spark, data_dir, index_path)
    schema = "user_id bigint, file string, heard_at timestamp_ntz"
    history = MergedTable(
        spark,
        scratch_folder(spark, "heard"),
        schema,
        _aggregate_first_listens,
        hash_bucketing("user_id"),
    )
    plays = read_table(spark, data_dir, "plays").dropna(subset=["user_id", "track_id"])
    history.upsert(
        plays.select(
            "user_id",
            track_file_name("track_id").alias("file"),
            expr("received_at AS heard_at"),
        )
    )

    def process_batch(requests: DataFrame, _: int) -> None:
        pending = materialize(requests.join(processed_ids, "request_id", "anti"))
        responses = recommend_unheard_tracks(
            index, pending, history.read(buckets=history.buckets_of(pending)), k
        ).drop("requested_at")
        payload = to_json(struct("*"), {"ignoreNullFields": "false"}).cast("binary")
        topic.publish(
            responses.select(
                expr("binary(string(request_id)) AS msg_key"),
                payload.alias("msg_value"),
            )
        )

    requests = request_stream(spark, data_dir, intake, "recommendation")
    normalized_requests = requests.select(
        "request_id",
        "user_id",
        "requested_at",
        feature_key("argument").alias("query_file"),
    )
    run_stream(
        normalized_requests,
        process_batch,
        f"{output}/checkpoints/publish_recommendations",
        intake,
    )
    published = (
        topic.read()
        .select(
            from_json(col("msg_value").cast("string"), RESPONSE_SCHEMA).alias("sent")
        )
        .select("sent.*")
    )
    return published.selectExpr("*", "posexplode(tracks) AS (place, track)").selectExpr(
        "request_id",
        "bigint(place + 1) AS rank",
        "user_id",
        "query_file",
        "is_fallback",
        "track.*",
    )
