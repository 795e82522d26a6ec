"""Storage for the tables, models and reports that jobs write.

Writes go to a hidden staging directory and are committed atomically by rename, so an interrupted job leaves the
previous state readable. Superseded data stays in place until a retention job removes it.
Each table supports one writer at a time. A table owned by a single stream numbers its parts by that stream's batch
IDs. A table shared by several jobs assigns its own part numbers and tracks the last committed batch per stream.
"""

import logging
import math
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tunemesh.sources.filesystem import Folder, escape_glob
from tunemesh.workspace import literal_table

log = logging.getLogger("tunemesh")

PROGRESS_FILE = "_progress.json"


class Commit(NamedTuple):
    """Identifies a stream's micro-batch. Batch IDs start at 0 in every stream, so the ID alone is not unique."""

    writer: str
    batch_id: int


def _parse_partition_numbers(names: list[str], prefix: str) -> list[int]:
    return sorted(
        int(match[1])
        for name in names
        if (match := re.fullmatch(rf"{prefix}=(\d+)", name))
    )


def create_staging_folder(parent: Folder) -> Folder:
    """Return a unique hidden directory for staging a write before it is committed."""
    return Folder(parent.spark, parent.child(f"_staging-{uuid.uuid4().hex}"))


def drain_batch(rows: DataFrame) -> None:
    """Write a replayed batch to the noop sink. Stateful operators commit state only when their output is consumed."""
    rows.write.format("noop").mode("append").save()


class StoredTable:
    """A table made up of the latest `snapshot=N` directory, if any, and the `batch=N` directories appended since."""

    def __init__(
        self, spark: SparkSession, path: str, schema=None, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.file_format = file_format

    def parts(self, before: float = math.inf) -> list[str]:
        """List the directories that make up the table, currently or `before` a batch, oldest first."""
        names = self.folder.names()
        snapshot = max(
            (
                number
                for number in _parse_partition_numbers(names, "snapshot")
                if number < before
            ),
            default=-1,
        )
        appended = [
            f"batch={number}"
            for number in _parse_partition_numbers(names, "batch")
            if snapshot < number < before
        ]
        return appended if snapshot < 0 else [f"snapshot={snapshot}", *appended]

    def superseded(self) -> list[str]:
        """List paths superseded by a snapshot, which a retention job can delete once no query is reading them.

        The last batch and the table state preceding it are excluded because a stream may replay that batch.
        """
        last_batch = self.next_batch() - 1
        replaced = set(self.folder.names()) - {
            *self.parts(),
            *self.parts(before=last_batch),
            f"batch={last_batch}",
        }
        return sorted(
            self.folder.child(name)
            for name in replaced
            if re.fullmatch(r"(batch|snapshot)=\d+", name)
        )

    def next_batch(self) -> int:
        parts = self.parts()
        return int(parts[-1].split("=")[1]) + 1 if parts else 0

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """Read the current table, or only the given parts."""
        paths = [
            escape_glob(self.folder.child(part))
            for part in (self.parts() if parts is None else parts)
        ]
        if paths:
            return self.spark.read.load(paths, self.file_format, self.schema)
        if self.schema is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return literal_table(self.spark, [], self.schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by a single batch."""
        name = f"batch={batch_id}"
        return self.read([name] if self.folder.has(name) else [])

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows` idempotently per `batch_id`, so the owning stream can safely replay a batch."""
        next_id = self.next_batch()
        if batch_id is None or batch_id >= next_id:
            self._commit(rows, f"batch={next_id if batch_id is None else batch_id}")
        else:
            drain_batch(rows)

    def progress(self) -> dict[str, int]:
        """Return the last committed batch ID for each stream."""
        files = (
            name
            for part in reversed(self.parts())
            if self.folder.has(name := f"{part}/{PROGRESS_FILE}")
        )
        return next(map(self.folder.read_json, files), {})

    def adopt(self, staging: Folder, batch: Commit | int | None) -> None:
        """Commit a staging directory as an append, unless that batch is already committed."""
        part_id = next_id = self.next_batch()
        if isinstance(batch, Commit):
            progress = self.progress()
            if progress.get(batch.writer, -1) >= batch.batch_id:
                return
            staging.write_json(PROGRESS_FILE, progress | {batch.writer: batch.batch_id})
        elif batch is not None:
            part_id = batch
        if part_id >= next_id:
            self.folder.adopt(staging.path, f"batch={part_id}")

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, **writer_options
    ) -> DataFrame:
        """Overwrite the table with a snapshot of `rows`, as of `batch_id` if given, and return the stored rows."""
        name = f"snapshot={self.next_batch() if batch_id is None else batch_id}"
        if not self.folder.has(name):
            self._commit(rows, name, **writer_options)
        self.schema = self.schema or rows.schema
        return self.read([name])

    def _commit(self, rows: DataFrame, name: str, **writer_options) -> None:
        staging_path = create_staging_folder(self.folder).path
        rows.write.save(staging_path, self.file_format, **writer_options)
        self.folder.adopt(staging_path, name)


def append_routed(
    rows: DataFrame,
    route: Column,
    tables: Mapping[str, StoredTable],
    batch: Commit | int | None,
):
    """Append each row to the table named by `route`, computing and writing the rows only once.

    All tables must be on the same file system. They are committed in the given order.
    """
    first_table = next(iter(tables.values()))
    staging = create_staging_folder(first_table.folder)
    rows.withColumn("route", route).write.save(
        staging.path, first_table.file_format, partitionBy="route"
    )
    for name, table in tables.items():
        if staging.has(f"route={name}"):
            table.adopt(Folder(table.spark, staging.child(f"route={name}")), batch)


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the stored rows."""
    return StoredTable(rows.sparkSession, path).replace(rows)


@dataclass(frozen=True)
class SavedModel:
    """A saved model version. Small settings are stored as JSON, and artifacts that scale with the data as tables."""

    spark: SparkSession
    path: str
    settings: dict
    schemas: dict

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(
            escape_glob(f"{self.path}/{name}")
        )


def save_model(
    spark: SparkSession, path: str, settings: dict, **artifacts: DataFrame | MLWritable
) -> None:
    """Save settings, tables and MLlib models together as a new version at `path`."""
    folder = Folder(spark, path)
    staging = create_staging_folder(folder)
    schemas = {}
    for name, artifact in artifacts.items():
        if isinstance(artifact, DataFrame):
            artifact.write.parquet(staging.child(name))
            schemas[name] = artifact.schema.toDDL()
        else:
            artifact.save(staging.child(name))
    staging.write_json("model.json", {"settings": settings, "schemas": schemas})
    folder.adopt(
        staging.path,
        f"version={max(_parse_partition_numbers(folder.names(), 'version'), default=-1) + 1}",
    )


def has_model(spark: SparkSession, path: str) -> bool:
    return bool(_parse_partition_numbers(Folder(spark, path).names(), "version"))


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load the latest model version saved at `path`."""
    folder = Folder(spark, path)
    versions = _parse_partition_numbers(folder.names(), "version")
    if not versions:
        raise FileNotFoundError(f"no model at {path}")
    latest_version = f"version={versions[-1]}"
    return SavedModel(
        spark,
        folder.child(latest_version),
        **folder.read_json(f"{latest_version}/model.json"),
    )


def write_run_report(
    spark: SparkSession, output: str, job: str, metrics: Mapping
) -> None:
    """Log a run's metrics and write them to `reports/<job>-<time>.json` in its output directory."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    Folder(spark, f"{output}/reports").write_json(
        f"{job}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json", dict(metrics)
    )


def next_increasing_ids(table: StoredTable, column: str) -> Column:
    """Generate unique IDs for the next append, above all existing IDs. Scans only the latest non-empty part."""
    max_ids = (
        table.read([part]).agg(F.max(column)).first()[0]
        for part in reversed(table.parts())
    )
    return monotonically_increasing_id() + next(
        (max_id + 1 for max_id in max_ids if max_id is not None), 0
    )
