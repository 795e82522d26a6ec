"""SparkSession defaults tuned for large audio rows. Jobs accept any session."""

from pyspark.sql import SparkSession

# With artifact isolation enabled, each streaming query starts its own class loader and Python workers.
SHARED_WORKER_CONFIG = {"spark.sql.artifact.isolation.enabled": "false"}
DEFAULT_CONFIG = {
    **SHARED_WORKER_CONFIG,
    "spark.sql.session.timeZone": "UTC",
    # A row can hold a megabyte of audio, so Spark's default of 4,096 rows per batch would exceed task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Recording the Python call site of every column expression costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch reuses the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "tunemesh", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding the default config."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_CONFIG | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
