"""Readers for the audio corpus, stored either as a table with one row per file or as a directory tree."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from tunemesh.functions.names import has_suffix
from tunemesh.sources.filesystem import escape_glob
from tunemesh.sources.stored import StoredTable
from tunemesh.sources.tables import read_table, stream_table
from tunemesh.sources.tree import list_tree, with_content
from tunemesh.workspace import (
    ROW_GROUP_BYTES,
    input_sizes,
    materialize_with_metrics,
    ensure_parallelism,
)

ARRIVALS_PER_FILE = 10_000
# Shuffling audio costs far more than broadcasting the join keys, so the default broadcast threshold is too low.
BROADCAST_KEY_BYTES = 256 << 20
ROW_OVERHEAD_BYTES = 48


def key_filter(keys: DataFrame, how: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that `semi` or `anti` joins audio rows to single-column `keys`, broadcast if small enough."""
    (join_key,) = keys.columns
    row_bytes = (
        coalesce(octet_length(col(join_key).cast("string")), lit(0))
        + ROW_OVERHEAD_BYTES
    )
    keys, metrics = (
        materialize_with_metrics(keys, size=F.sum(row_bytes))
        if any(input_sizes(keys))
        else (keys, {})
    )
    if not metrics.get("size"):
        return lambda df: df.where(lit(how == "anti"))
    lookup_df = broadcast(keys) if metrics["size"] <= BROADCAST_KEY_BYTES else keys
    return lambda df: df.join(lookup_df, join_key, how)


def _filter_files(
    files: DataFrame, suffixes: Sequence[str] | None, keys: DataFrame | None = None
) -> DataFrame:
    if suffixes is not None:
        files = files.where(has_suffix("relative_path", suffixes))
    return files if keys is None else key_filter(keys, "semi")(files)


@dataclass
class AudioTable:
    """An input table with one row per audio file. If paths are not unique, set `key` to another column."""

    spark: SparkSession
    data_dir: str
    table: str = "audio_files"
    key: str = "relative_path"

    @cached_property
    def _files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, self.table).drop("modified_at")

    def listing(self, suffixes: Sequence[str] | None = None) -> DataFrame:
        """Return the relative_path of each file without reading its content."""
        return _filter_files(self._files, suffixes).select("relative_path")

    def read(
        self, suffixes: Sequence[str] | None = None, paths: DataFrame | None = None
    ) -> DataFrame:
        """Read each file's relative_path and content, optionally filtered by `suffixes` and `paths`."""
        return ensure_parallelism(
            _filter_files(self._files, suffixes, paths and paths.select(self.key)),
            self.key,
        )

    def stream(
        self, suffixes: Sequence[str] | None, checkpoint: str, **options
    ) -> DataFrame:
        """Stream files as they arrive, with the same schema as `read`."""
        files = stream_table(self.spark, self.data_dir, self.table, **options).drop(
            "modified_at"
        )
        return ensure_parallelism(
            _filter_files(files, suffixes), self.key, sized_like=self._files
        )


@dataclass
class AudioFolder:
    """A directory tree with the `AudioTable` interface. Files are filtered by path first to avoid shuffling audio."""

    spark: SparkSession
    root: str
    recursive: bool = True
    key: ClassVar[str] = "relative_path"

    @cached_property
    def _files(self) -> DataFrame:
        return list_tree(self.spark, self.root, self.recursive)

    def listing(self, suffixes: Sequence[str] | None = None) -> DataFrame:
        return _filter_files(self._files, suffixes).select("relative_path")

    def read(
        self, suffixes: Sequence[str] | None = None, paths: DataFrame | None = None
    ) -> DataFrame:
        selected_files = _filter_files(
            self._files, suffixes, paths and paths.select(self.key)
        )
        total_bytes = selected_files.agg(F.sum("size_bytes")).first()[0] or 0
        return self._fetch(selected_files, math.ceil(total_bytes / ROW_GROUP_BYTES))

    def stream(
        self, suffixes: Sequence[str] | None, checkpoint: str, **options
    ) -> DataFrame:
        """Append paths added since the last call to a table next to the checkpoint, then stream the files it lists."""
        arrivals = StoredTable(
            self.spark, f"{checkpoint}_arrivals", "relative_path string"
        )
        new_paths = self.listing(suffixes).join(
            arrivals.read(), "relative_path", "anti"
        )
        if count := new_paths.count():
            arrivals.append(
                new_paths.repartition(
                    math.ceil(count / ARRIVALS_PER_FILE), "relative_path"
                )
            )
        # A byte limit would measure the paths rather than the audio, so limit micro-batches by path count instead.
        files_per_batch = options.get("maxFilesPerTrigger") or math.ceil(
            self.spark.sparkContext.defaultParallelism / 16
        )
        reader = self.spark.readStream.schema(arrivals.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return self._fetch(
            reader.parquet(f"{escape_glob(arrivals.folder.path)}/batch=*")
        )

    def _fetch(self, files: DataFrame, num_tasks: int = 0) -> DataFrame:
        num_tasks = max(num_tasks, self.spark.sparkContext.defaultParallelism)
        return with_content(
            files.select("relative_path").repartition(num_tasks, "relative_path"),
            self.root,
        )


def open_audio(
    spark: SparkSession, data_dir: str, root: str | None = None, recursive: bool = True
) -> AudioTable | AudioFolder:
    """Open the directory tree at `root` if given, otherwise the audio table in `data_dir`."""
    return (
        AudioTable(spark, data_dir)
        if root is None
        else AudioFolder(spark, root, recursive)
    )
