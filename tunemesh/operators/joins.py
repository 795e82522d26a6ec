"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tunemesh.workspace import (
    input_sizes,
    is_broadcastable,
    materialize,
    observe_metrics,
    task_count,
)

LANE_ROWS = range(5_000, 250_000)
# Caps the broadcast size. Any key outside the top 2,000 holds under 0.05% of the rows.
HOT_KEY_LIMIT = 2_000


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], lane_rows: range
) -> DataFrame | None:
    """Return the hot keys and the number of salt buckets (`_lanes`) each needs, or None if there are none.

    A key is hot if it exceeds the target rows per task: the rows per core, clamped to `lane_rows`.
    """
    spark = rows.sparkSession
    key_counts = (
        rows.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("_rows"))
    )
    observed, observation = observe_metrics(
        key_counts, total=F.sum("_rows"), most=F.max("_rows")
    )
    top_keys = (
        observed.where(col("_rows") > lane_rows.start)
        .orderBy(desc("_rows"), *keys)
        .limit(HOT_KEY_LIMIT)
        .toArrow()
    )
    if not top_keys.num_rows:
        return None
    metrics = observation.get
    rows_per_task = metrics["total"] / task_count(spark, metrics["total"], lane_rows)
    salt_counts = spark.createDataFrame(top_keys, observed.schema).selectExpr(
        *keys, f"ceil(_rows / {rows_per_task}D) AS _lanes"
    )
    return salt_counts.where("_lanes > 1") if metrics["most"] > rows_per_task else None


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lane_rows: range | None = None,
) -> DataFrame:
    """Join by salting the fact rows of hot keys and replicating only those keys' dimension rows to each salt bucket.

    `how` is inner, left, semi or anti. The salt is a hash of the row, so it is deterministic across task retries.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(facts, keys, lane_rows or LANE_ROWS)
    if hot_keys is None:
        return facts.join(dimension, keys, how)

    def add_salt(rows: DataFrame, salt) -> DataFrame:
        return (
            rows.join(broadcast(hot_keys), keys, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )

    num_salts = coalesce("_lanes", lit(1))
    salted_facts = add_salt(facts, pmod(xxhash64(*facts.columns), num_salts))
    replicated_dimension = add_salt(dimension, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(replicated_dimension, [*keys, "_lane"], how).drop("_lane")


def skew_aware_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    If either side is within the broadcast threshold, skew is harmless and Spark chooses the join strategy.
    Otherwise, hot keys are salted.
    """
    if is_broadcastable(dimension) or is_broadcastable(facts):
        return facts.join(dimension, list(keys), how)
    # Finding hot keys takes an extra pass, so materialize to avoid recomputing upstream joins or searches.
    return salted_join(
        materialize(facts) if len(input_sizes(facts)) > 1 else facts,
        dimension,
        keys,
        how,
    )
