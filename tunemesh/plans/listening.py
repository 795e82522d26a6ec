"""Listening statistics: engagement, distinct listeners and track-to-track transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tunemesh.operators.graph import page_rank
from tunemesh.operators.listening import distinct_plays, transitions
from tunemesh.operators.ranking import top_k
from tunemesh.sources.stored import publish_table
from tunemesh.sources.tables import read_table
from tunemesh.workspace import scratch_folder

# 2^12 registers give a standard error of about 1.6%; estimates are nearly exact at low cardinalities.
SKETCH_BITS = 12


def recommendation_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily completion and skip metrics for recommended and user-selected plays."""
    outcomes = read_table(spark, data_dir, "plays").selectExpr(
        "play_id",
        "user_id",
        "date(received_at) AS received_date",
        "coalesce(lower(origin), 'unknown') AS origin",
        "lower(end_reason) = 'finished' AS is_finished",
        "lower(end_reason) IN ('next', 'previous') AS is_skipped",
    )
    daily_stats = (
        distinct_plays(outcomes, *outcomes.columns[1:])
        .groupBy("received_date", "origin")
        .agg(
            count("*").alias("play_count"),
            count_if("is_finished").alias("finished"),
            count_if("is_skipped").alias("skipped"),
            count_distinct("user_id").alias("listeners"),
        )
    )
    return daily_stats.withColumn("finish_rate", col("finished") / col("play_count"))


def next_track_transitions(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the `k` most frequent next tracks for each track, with their transition probabilities."""
    counts = transitions(read_table(spark, data_dir, "plays"))
    totals = counts.groupBy("track_id").agg(F.sum("transitions").alias("total"))
    ranked = top_k(
        counts, ["track_id"], [desc("transitions"), "next_track_id"], k
    ).join(totals, "track_id")
    return ranked.selectExpr(
        "track_id",
        "rank",
        "next_track_id",
        "transitions",
        "transitions / total AS probability",
    )


def track_centrality(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score tracks by PageRank over track-to-track transitions, as a popularity prior. Scores sum to 1."""
    edges = transitions(read_table(spark, data_dir, "plays")).toDF(
        "source", "target", "weight"
    )
    return page_rank(edges, iterations, damping).toDF("track_id", "score")


def estimate_distinct_listeners(
    sketches: DataFrame, weeks: Sequence[str] | None = None
) -> DataFrame:
    """Estimate distinct listeners per track from saved sketches, optionally filtered to `weeks` (Monday dates)."""
    filtered = (
        sketches if weeks is None else sketches.where(col("week").isin(list(weeks)))
    )
    return filtered.groupBy("track_id").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners")
    )


def approx_listeners(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write `listener_sketches`, one HyperLogLog per track and week, and estimate listeners per week and overall."""
    plays = read_table(spark, data_dir, "plays").dropna(subset=["user_id", "track_id"])
    weekly_sketches = plays.groupBy(
        "track_id", expr("trunc(date(received_at), 'week') AS week")
    ).agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    sketches = publish_table(
        weekly_sketches,
        f"{output or scratch_folder(spark, 'listeners')}/listener_sketches",
    )
    per_week = sketches.selectExpr(
        "track_id", "string(week) AS period", "hll_sketch_estimate(sketch) AS listeners"
    )
    return per_week.unionByName(
        estimate_distinct_listeners(sketches).withColumn("period", lit("all"))
    )
