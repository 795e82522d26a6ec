"""Readers for the input tables in a data directory. Each `<name>.parquet` is a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from tunemesh.schemas import TABLE_SCHEMAS
from tunemesh.sources.filesystem import Folder, escape_glob
from tunemesh.sources.stored import StoredTable
from tunemesh.workspace import literal_table


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. For tables written by a job, only the current parts are read."""
    table = StoredTable(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])
    if parts := table.parts():
        return table.read(parts)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(table.folder.path)
    )


def read_requests(
    spark: SparkSession, data_dir: str, route: str, argument: str | None = None
) -> DataFrame:
    """Return request_id and argument for all requests to `route`, or one synthetic request if `argument` is given."""
    if argument is not None:
        return literal_table(
            spark, [(0, argument)], "request_id bigint, argument string"
        )
    requests = read_table(spark, data_dir, "app_requests")
    return requests.where(requests["route"] == route).select("request_id", "argument")


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    # The streaming file source rejects a single-file path but accepts a glob that matches only that file.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options).parquet(pattern)
    )
