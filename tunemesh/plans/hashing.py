"""Jobs that build and query locality-sensitive hashing (LSH) indexes and evaluate their recall and cost."""

from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, lit, posexplode

from tunemesh.operators.documents import PROFILE_DIMENSIONS
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.lsh import (
    HashModel,
    candidate_counts,
    random_directions,
    shares_bucket,
    evaluate_param_grid,
)
from tunemesh.operators.mean_index import MeanIndex
from tunemesh.operators.ranking import seeded_sample
from tunemesh.operators.vector_search import knn_self_join
from tunemesh.plans.profiles import read_profiles
from tunemesh.plans.recommend import open_index
from tunemesh.sources.stored import publish_table
from tunemesh.workspace import literal_table, materialize_with_count, scratch_folder

TUNING_COLUMNS = "setting_no int, bucket_length double, hash_tables int, recall double, cost double, is_best boolean"


def _build_hash_model(
    index: MeanIndex, bucket_length: float, tables: int, seed: int
) -> HashModel:
    directions = random_directions(1, tables, seed)
    return HashModel(directions, bucket_length, [index.lo or 0.0], [index.hi or 0.0])


def lsh_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 5,
    bucket_length: float = 0.1,
    tables: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Hash all track means, save `lsh_model`, and find up to `k` neighbours of one track sampled using `seed`."""
    index = open_index(spark, data_dir)
    model = _build_hash_model(index, bucket_length, tables, seed)
    model.save(spark, f"{output or scratch_folder(spark, 'lsh')}/lsh_model")
    query_file, query_mean = seeded_sample(index.means, "file", 1, seed).select(
        "file", "mean"
    ).first() or ("", 0.0)
    neighbors = model.nearest(index.means, "file", array("mean"), [query_mean], k)
    return neighbors.select(
        "rank", lit(query_file).alias("query_file"), "file", "distance"
    )


def lsh_hash(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    bucket_length: float = 0.1,
    tables: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Save `lsh_model` with its scaler bounds, reload it, and return every track's bucket in each hash table."""
    index = open_index(spark, data_dir)
    path = f"{output or scratch_folder(spark, 'lsh')}/lsh_model"
    _build_hash_model(index, bucket_length, tables, seed).save(spark, path)
    hashed = HashModel.load(spark, path).hashed(index.means, array("mean"))
    return hashed.select("file", posexplode("buckets").alias("table_no", "bucket"))


def lsh_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    bucket_length: float = 0.1,
    tables: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Compute each track's LSH candidate count and recall against its exact nearest neighbours.

    An exact neighbour that shares a bucket is always among the top `k` candidates, so no bucket search is needed.
    """
    index = open_index(spark, data_dir)
    model = _build_hash_model(index, bucket_length, tables, seed)
    hashed = model.hashed(index.means, array("mean")).select("file", "buckets")
    exact_neighbors = (
        index.all_neighbors(k)
        .selectExpr("query_file AS file", "file AS neighbor")
        .join(hashed, "file")
    )
    pairs = skew_aware_join(
        exact_neighbors, hashed.toDF("neighbor", "other"), ["neighbor"]
    )
    hits = count_if(shares_bucket("buckets", "other"))
    recall = pairs.groupBy("file", "buckets").agg(
        hits.alias("hits"), (hits / F.count("*")).alias("recall")
    )
    return skew_aware_join(recall, candidate_counts(hashed), ["buckets"]).select(
        "file", "candidates", "hits", "recall"
    )


def lsh_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 5,
    bucket_length: float = 0.1,
    tables: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Write every track's LSH neighbours to `hashed_neighbors`, without generating all pairs within a bucket."""
    index = open_index(spark, data_dir)
    neighbors = _build_hash_model(
        index, bucket_length, tables, seed
    ).neighbors_of_numbers(index.means, "file", "mean", k, index.size)
    return publish_table(
        neighbors, f"{output or scratch_folder(spark, 'lsh')}/hashed_neighbors"
    )


def tune_lsh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 5,
    bucket_lengths: tuple[float, ...] = (0.05, 0.1, 0.2),
    table_counts: tuple[int, ...] = (2, 5, 10),
    target_recall: float = 0.9,
    seed: int = 42,
) -> DataFrame:
    """Grid-search LSH parameters on profiles and save the cheapest model meeting `target_recall` as `best_lsh_model`.

    Falls back to the highest recall. All trials share the same projection directions and exact k-NN search.
    """
    directions = random_directions(PROFILE_DIMENSIONS, max(table_counts), seed)
    points, count = materialize_with_count(
        read_profiles(spark, data_dir).selectExpr("file AS id", "vector")
    )
    if count < 2:
        return literal_table(spark, [], TUNING_COLUMNS)
    trials = evaluate_param_grid(
        points,
        count,
        knn_self_join(points, k, count),
        directions,
        bucket_lengths,
        table_counts,
    )
    eligible = [trial for trial in trials if trial.recall >= target_recall]
    best = (
        min(eligible, key=attrgetter("cost"))
        if eligible
        else max(trials, key=attrgetter("recall"))
    )
    model = HashModel(directions[: best.tables], best.bucket_length)
    model.save(spark, f"{output or scratch_folder(spark, 'lsh-tuning')}/best_lsh_model")
    return literal_table(
        spark,
        [(n, *trial, trial is best) for n, trial in enumerate(trials, 1)],
        TUNING_COLUMNS,
    )
