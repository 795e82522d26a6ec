"""Distributed listing and reading of directory trees on the executors.

Spark's `binaryFile` source skips empty files and names that start with `.` or `_`, and collects the whole listing
on the driver. Here the listing is a DataFrame, so it can be filtered and joined before any file is opened.
Works with any location that Arrow's file systems support: a shared mount, `s3://`, `gs://`, `abfs://` or `hdfs://`.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import BinaryType, StructField, StructType

from tunemesh.sources.filesystem import Folder
from tunemesh.workspace import materialize_with_metrics

ENTRY_SCHEMA = pa.schema(
    {
        "relative_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
BATCH_BYTES = 32 << 20


def qualify_root(spark: SparkSession, root: str) -> str:
    """Return `root` as a URI or local path. As in Spark, a path without a scheme uses the default file system."""
    return (
        str(root)
        if "://" in str(root)
        else Folder(spark, root).uri().removeprefix("file:")
    )


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path prefix for a root resolved by `qualify_root`."""
    filesystem, path = (
        fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    )
    return filesystem, path.rstrip("/") + "/"


def list_tree(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """List files under `root` as relative_path, modified_at (UTC) and size_bytes. Runs one Spark job per level."""
    root = qualify_root(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, prefix = open_root(root)
        for batch in batches:
            for folder in batch["relative_path"].to_pylist():
                entries = filesystem.get_file_info(
                    fs.FileSelector((prefix + folder).rstrip("/"))
                )
                columns = [
                    [entry.path[len(prefix) :] for entry in entries],
                    [(entry.mtime_ns or 0) // 1000 for entry in entries],
                    [entry.size for entry in entries],
                    [entry.type == fs.FileType.Directory for entry in entries],
                ]
                yield pa.record_batch(columns, ENTRY_SCHEMA)

    folders = spark.range(1).select(lit("").alias("relative_path"))
    files = None
    while True:
        listing = folders.mapInArrow(
            list_folders,
            "relative_path string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean",
        )
        level_entries, metrics = materialize_with_metrics(
            listing, folders=count_if("is_folder")
        )
        level_files = level_entries.where("NOT is_folder").drop("is_folder")
        files = level_files if files is None else files.unionByName(level_files)
        if not recursive or not metrics["folders"]:
            return files
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        folders = (
            level_entries.where("is_folder")
            .select("relative_path")
            .repartition(num_partitions, "relative_path")
        )


def with_content(listing: DataFrame, root: str) -> DataFrame:
    """Add a `content` column with each file's bytes, or null if the file is missing or permission is denied."""
    root = qualify_root(listing.sparkSession, root)

    def read_file(filesystem: fs.FileSystem, path: str) -> bytes | None:
        try:
            with filesystem.open_input_file(path) as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None

    def load_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, prefix = open_root(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, path in enumerate(batch["relative_path"].to_pylist(), 1):
                contents.append(read_file(filesystem, prefix + path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or rows_read == batch.num_rows:
                    rows = batch.slice(rows_read - len(contents), len(contents))
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    return listing.mapInArrow(
        load_contents,
        StructType([*listing.schema, StructField("content", BinaryType())]),
    )
