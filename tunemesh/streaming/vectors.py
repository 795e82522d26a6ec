"""Nearest-neighbor search and incremental index updates over the stream of track vectors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc_nulls_last, first, struct

from tunemesh.functions.columns import bucket_index
from tunemesh.functions.numbers import DECIMALS
from tunemesh.functions.text import format_neighbor_line
from tunemesh.operators.documents import file_means
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.line_search import (
    NumberLine,
    nearest_neighbors_1d,
    quantile_boundaries,
)
from tunemesh.operators.mean_index import MeanIndex
from tunemesh.operators.ranking import first_per_key, global_top_k
from tunemesh.schemas import MESSAGE_ORDER
from tunemesh.sources.keyed import MergedTable, UpsertTable, hash_bucketing
from tunemesh.sources.stored import StoredTable, has_model, load_model, save_model
from tunemesh.sources.tables import read_table
from tunemesh.streaming.consumers import ENVELOPE_SCHEMA, ingest_vectors, latest_message
from tunemesh.streaming.runner import SourceOptions
from tunemesh.workspace import (
    run_concurrently,
    materialize,
    materialize_with_count,
    scratch_folder,
)

RANGES_PER_CORE = 2
NEIGHBOR_COLUMNS = "query_file string, rank bigint, file string, distance double"
ANSWER_COLUMNS = (
    "msg_partition int, msg_offset bigint, rank bigint, query_file string, query_scaled double, "
    "file string, distance double"
)


def stream_knn(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    buffer_size: int = 100,
    k: int = 5,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Keep the earliest `buffer_size` valid vectors in a `buffer` table and return the `k` nearest to the first.

    Messages are ordered by broker timestamp, partition and offset, so late arrivals are still ranked correctly.
    """
    job_dir = f"{output or scratch_folder(spark, 'stream-knn')}/first_vectors"
    buffer = StoredTable(
        spark, f"{job_dir}/buffer", f"{ENVELOPE_SCHEMA}, file string, feature double"
    )

    def update_buffer(messages: DataFrame, batch_id: int) -> None:
        buffer.replace(
            buffer.read()
            .unionByName(messages)
            .orderBy(*MESSAGE_ORDER)
            .limit(buffer_size),
            batch_id,
        )

    ingest_vectors(spark, data_dir, job_dir, intake, update_buffer)
    query = first(struct("file", "feature")).over(Window.orderBy(*MESSAGE_ORDER))
    buffer_df = buffer.read().limit(buffer_size).withColumn("query", query)
    distances = buffer_df.withColumn(
        "distance", F.round(F.abs(col("feature") - col("query.feature")), DECIMALS)
    )
    neighbors = global_top_k(distances, ["distance", "file", *MESSAGE_ORDER], k)
    line_col = format_neighbor_line("rank", "file", "distance").alias("line")
    return neighbors.select(
        "rank", col("query.file").alias("query_file"), "file", "distance", line_col
    )


def stream_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    index_path: str | None = None,
    k: int = 5,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Find the `k` nearest indexed tracks for each incoming vector and append them to an `answers` table.

    If `index_path` is not set, the index is built once from the feature store and saved in the output directory.
    """
    output = output or scratch_folder(spark, "stream-neighbors")
    if index_path is None and not has_model(spark, index_path := f"{output}/knn_index"):
        MeanIndex.fit(file_means(read_table(spark, data_dir, "feature_docs"))).save(
            index_path
        )
    index = MeanIndex.load(spark, index_path)
    results_table = StoredTable(
        spark, f"{output}/answered_vectors/answers", ANSWER_COLUMNS
    )

    def append_neighbors(messages: DataFrame, batch_id: int) -> None:
        queries = messages.select(
            "msg_partition",
            "msg_offset",
            col("file").alias("query_file"),
            index.scale("feature").alias("query_scaled"),
        )
        results_table.append(index.nearest(queries, "query_scaled", k), batch_id)

    ingest_vectors(
        spark, data_dir, f"{output}/answered_vectors", intake, append_neighbors
    )
    return results_table.read()


def stream_index_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Upsert each track's latest published vector into a `vectors` table and return the min-max scaled vectors.

    The table stores raw values. Scaling bounds are computed on read, so a new minimum or maximum needs no rewrite.
    """
    job_dir = f"{output or scratch_folder(spark, 'live-index')}/live_index"
    schema = f"file string, messages bigint, {ENVELOPE_SCHEMA}, feature double"
    vectors_table = MergedTable(
        spark,
        f"{job_dir}/vectors",
        schema,
        lambda df: latest_message(df, "file", "feature"),
    )

    def upsert_vectors(messages: DataFrame, batch_id: int) -> None:
        vectors_table.upsert(messages.selectExpr("*", "1L AS messages"), batch_id)

    ingest_vectors(spark, data_dir, job_dir, intake, upsert_vectors)
    index = MeanIndex.fit(vectors_table.read().withColumnRenamed("feature", "mean"))
    return index.vectors().selectExpr(
        "file", "messages", "mean AS feature", "appended_at AS updated_at", "scaled"
    )


def _get_points_near_ranges(
    table: UpsertTable, range_ids: list[int], num_ranges: int, margin: int
) -> tuple[DataFrame, int]:
    """Return the points in and around the given ranges, along with their row count.

    The search radius doubles until both sides of each range have at least `margin` distinct values or no ranges left.
    """
    radius = 1
    while True:
        adjacent_spans = [range(i - radius, i) for i in range_ids if i > radius]
        adjacent_spans += [
            range(i + 1, i + radius + 1)
            for i in range_ids
            if i + radius + 1 < num_ranges
        ]
        ranges_to_read = {
            j
            for i in range_ids
            for j in range(max(i - radius, 0), min(i + radius + 1, num_ranges))
        }
        points, num_points = materialize_with_count(table.read(buckets=ranges_to_read))
        if len(ranges_to_read) == num_ranges:
            return points, num_points
        distinct_counts = dict(
            points.groupBy(table.merged.bucketing(num_ranges))
            .agg(count_distinct("value"))
            .collect()
        )
        if all(
            sum(distinct_counts.get(j, 0) for j in span) >= margin
            for span in adjacent_spans
        ):
            return points, num_points
        radius *= 2


def neighbor_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 5,
    intake: SourceOptions = SourceOptions(),
) -> DataFrame:
    """Update a `neighbors` table as new and changed vectors arrive, flagging rows that differ from its initial state.

    The `line` table stores all tracks, range-partitioned by value. Each micro-batch reads only the ranges around a
    changed track's old and new values, and rewrites only the neighbor lists of tracks within `k` positions of those.
    """
    job_dir = f"{output or scratch_folder(spark, 'neighbor-refresh')}/live_neighbors"
    keep_latest = partial(
        first_per_key,
        keys=["file"],
        order=[desc_nulls_last(name) for name in MESSAGE_ORDER],
    )
    values_table = MergedTable(
        spark,
        f"{job_dir}/values",
        f"file string, value double, {ENVELOPE_SCHEMA}",
        keep_latest,
        hash_bucketing("file"),
    )
    neighbors_table = UpsertTable(
        spark, f"{job_dir}/neighbors", NEIGHBOR_COLUMNS, ["query_file", "rank"]
    )
    baseline_table = StoredTable(
        spark, f"{job_dir}/starting_neighbors", NEIGHBOR_COLUMNS
    )
    # All tables are seeded from the feature store as batch 0, so streaming batch IDs are offset by one.
    if values_table.is_new():
        means = file_means(read_table(spark, data_dir, "feature_docs"))
        values_table.upsert(
            means.withColumn("value", F.round("mean", DECIMALS)),
            0,
            has_distinct_keys=True,
        )
    seed_df = (
        values_table.read().select("file", "value")
        if neighbors_table.is_new()
        else None
    )
    if not has_model(spark, f"{job_dir}/ranges"):
        num_ranges = RANGES_PER_CORE * spark.sparkContext.defaultParallelism
        save_model(
            spark,
            f"{job_dir}/ranges",
            {
                "borders": quantile_boundaries(
                    seed_df.select("value").distinct(), num_ranges
                )
            },
        )
    boundaries = load_model(spark, f"{job_dir}/ranges").settings["borders"]
    range_id_col = bucket_index("value", boundaries)
    points_table = UpsertTable(
        spark,
        f"{job_dir}/line",
        "file string, value double",
        ["file", "value"],
        lambda _: range_id_col,
    )
    if seed_df is not None:
        points_table.update(seed_df, 0)
        neighbors_table.update(
            baseline_table.replace(
                nearest_neighbors_1d(seed_df, "file", "value", k, seed_df.count()), 0
            ),
            0,
        )

    def refresh_neighbors(messages: DataFrame, batch_id: int) -> None:
        updated_files = values_table.upsert(
            messages.withColumn("value", F.round("feature", DECIMALS)), batch_id + 1
        ).select("file")

        def read_points(before_batch_id: int) -> DataFrame:
            return materialize(
                values_table.read(updated_files, before_batch_id).select(
                    "file", "value"
                )
            )

        old_points, new_points = run_concurrently(
            spark,
            partial(read_points, batch_id + 1),
            partial(read_points, batch_id + 2),
        )
        points_table.update(new_points, batch_id + 1, replacing=old_points)
        changed_ranges = points_table.merged.buckets_of(
            changed_points := old_points.union(new_points)
        )
        points, num_points = _get_points_near_ranges(
            points_table, changed_ranges, len(boundaries) + 1, 2 * k + 2
        )
        index = NumberLine.of(points, "file", "value", k, num_points)
        queries = points.toDF("query_file", "value")
        # Each change affects 2k neighbor lists at its old value and 2k at its new one; a large batch affects them all.
        if (
            len(changed_ranges) <= len(boundaries)
            or updated_files.count() * 4 * k < num_points
        ):
            queries = materialize(
                skew_aware_join(
                    queries,
                    index.values_near(changed_points, "value"),
                    ["value"],
                    "semi",
                )
            )
        neighbors_table.update(
            index.nearest(queries, "value", "file").drop("value"), batch_id + 1
        )

    ingest_vectors(spark, data_dir, job_dir, intake, refresh_neighbors)
    baseline_df = baseline_table.read().selectExpr(
        "query_file", "rank", "file AS first_file"
    )
    joined_df = neighbors_table.read().join(baseline_df, ["query_file", "rank"], "left")
    return joined_df.selectExpr(
        "query_file",
        "rank",
        "file",
        "distance",
        "NOT file <=> first_file AS is_changed",
    )
