"""Text tables in a data directory, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tunemesh.sources.filesystem import escape_glob

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )
