"""Scratch storage and Spark execution helpers shared by all jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Typical Parquet row group size. Row groups are read whole, regardless of the scan's split size.
ROW_GROUP_BYTES = 128 << 20
CONCURRENT_ACTIONS = 16
# Spark thread-local property holding the directory of the innermost `temporary_tables` block, if any.
TEMPORARY_FOLDER = "tunemesh.temporaryFolder"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tunemesh-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tunemesh/{label}-{uuid.uuid4().hex}"


@contextmanager
def _use_scratch_folder(spark: SparkSession, folder: str | None) -> Iterator[None]:
    outer_dir = spark.sparkContext.getLocalProperty(TEMPORARY_FOLDER)
    spark.sparkContext.setLocalProperty(TEMPORARY_FOLDER, folder)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(TEMPORARY_FOLDER, outer_dir)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Redirect `materialize` output within the block to a temporary directory that is deleted on exit."""
    temp_dir = scratch_folder(spark, "temporary")
    try:
        with _use_scratch_folder(spark, temp_dir):
            yield
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def cache_with_scratch_tables(spark: SparkSession, function: Callable) -> Callable:
    """Memoize `function`, exempting its scratch tables from `temporary_tables` cleanup so cached results stay valid."""
    return cache(_use_scratch_folder(spark, None)(function))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    The result survives executor loss, has truncated lineage, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    temp_dir = spark.sparkContext.getLocalProperty(TEMPORARY_FOLDER)
    path = (
        f"{temp_dir}/stage-{uuid.uuid4().hex}"
        if temp_dir
        else scratch_folder(spark, "stage")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and delete its intermediate scratch tables."""
    outer_dir = spark.sparkContext.getLocalProperty(TEMPORARY_FOLDER)
    with temporary_tables(spark):
        rows = step()
        with _use_scratch_folder(spark, outer_dir):
            return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with the named aggregate metrics, computed in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, size=count("*"))
    return materialized_df, metrics["size"]


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be collected during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(column.alias(name) for name, column in metrics.items())
        ),
        observation,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist `rows` for the duration of the block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def input_sizes(rows: DataFrame) -> list[int]:
    """Return the size in bytes of each source table. Uses plan leaves, as Spark greatly overestimates join sizes."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    ]


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the total input size of `rows` is within the session's broadcast join threshold."""
    return (
        sum(input_sizes(rows)) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def ensure_parallelism(
    rows: DataFrame, key: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores for CPU-heavy work, unless its files or row groups already use over half.

    A streaming DataFrame has no size statistics, so pass its source table as `sized_like`.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    source_df = rows if sized_like is None else sized_like
    has_enough_splits = (
        2 * sum(input_sizes(source_df)) > num_cores * ROW_GROUP_BYTES
        or 2 * len(source_df.inputFiles()) > num_cores
    )
    return rows if has_enough_splits else rows.repartition(num_cores, key)


def task_count(spark: SparkSession, work: float, per_task: range) -> int:
    """Return the number of tasks: one per core, adjusted to keep the work per task within the `per_task` range."""
    usable_cores = min(
        math.ceil(work / per_task.start), spark.sparkContext.defaultParallelism
    )
    return max(usable_cores, math.ceil(work / per_task.stop), 1)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so the optimizer knows its size and whether it is empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
