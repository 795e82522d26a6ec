"""Merge-on-read upserts on plain Parquet: append changes, combine rows per key on read, and compact periodically.

Rows are bucketed by key. A batch writes only its own rows and reads only the buckets containing its keys. Compaction
is tiered by generation within each bucket, so a row is rewritten a logarithmic number of times.
"""

import math
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.ranking import first_per_key
from tunemesh.sources.filesystem import Folder, escape_glob
from tunemesh.sources.stored import drain_batch, create_staging_folder
from tunemesh.workspace import literal_table

PARTS_PER_MERGE = 8
MANIFEST = "_parts.json"
# Takes the number of buckets and returns an expression for a row's bucket ID.
Bucketing = Callable[[int], Column]


def hash_bucketing(column: str) -> Bucketing:
    return lambda buckets: pmod(xxhash64(column), lit(buckets)).cast("int")


def _plan_compaction(generations: list[int]) -> tuple[int, int]:
    """Return how many of a bucket's newest parts to compact and the generation of the resulting part."""
    count = generation = 0
    while generations.count(generation) + bool(count) >= PARTS_PER_MERGE:
        count = count + generations.count(generation)
        generation = generation + 1
    return count, generation


class MergedTable:
    """A merge-on-read table that uses `combine` to reduce rows of its schema to one per key.

    `combine` must be associative and commutative, e.g. sum, min/max or highest version. The bucket count is fixed
    at table creation to one per core. Each commit is a renamed staging directory with a manifest listing the live
    parts of all buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        bucketing: Bucketing | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.combine = combine
        self.bucketing = bucketing

    def _commits(self) -> list[tuple[int, str]]:
        matches = (
            re.fullmatch(r"(?:batch|merge)=(\d+)", name) for name in self.folder.names()
        )
        return sorted((int(match[1]), match[0]) for match in matches if match)

    def _manifest(self, before: float = math.inf) -> dict:
        prior_commits = [
            name for batch_id, name in self._commits() if batch_id < before
        ]
        if not prior_commits:
            return {
                "batch": -1,
                "buckets": self.spark.sparkContext.defaultParallelism,
                "parts": {},
            }
        return self.folder.read_json(f"{prior_commits[-1]}/{MANIFEST}")

    def _paths(self, parts: dict[str, list]) -> list[str]:
        return [
            self.folder.child(f"{commit}/{bucket}")
            for bucket, entries in parts.items()
            for commit, _ in entries
        ]

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(escape_glob, paths))

    def _commit(
        self, rows: DataFrame, name: str, manifest: dict, generations: dict[str, int]
    ) -> None:
        """Write `rows` as a new part in each affected bucket and add those parts to the manifest."""
        staging = create_staging_folder(self.folder)
        if self.bucketing is None:
            bucketed = rows.withColumn("bucket", lit(0))
        else:
            # Rebalancing avoids small files while still letting several tasks write a skewed bucket.
            bucketed = rows.withColumn(
                "bucket", self.bucketing(manifest["buckets"])
            ).hint("rebalance", "bucket")
        bucketed.write.parquet(staging.path, partitionBy="bucket")
        for bucket in staging.names():
            if bucket.startswith("bucket="):
                manifest["parts"].setdefault(bucket, []).append(
                    (name, generations.get(bucket, 0))
                )
        staging.write_json(MANIFEST, manifest)
        self.folder.adopt(staging.path, name)

    def _merge(self, manifest: dict) -> None:
        parts_to_compact, generations = {}, {}
        for bucket, parts in manifest["parts"].items():
            count, generations[bucket] = _plan_compaction(
                [generation for _, generation in parts]
            )
            parts_to_compact[bucket] = [parts.pop() for _ in range(count)]
        if paths := self._paths(parts_to_compact):
            self._commit(
                self.combine(self._load(paths)),
                f"merge={manifest['batch']}",
                manifest,
                generations,
            )

    def _written(self, commit: str) -> list[str]:
        folder = Folder(self.spark, self.folder.child(commit))
        return [
            folder.child(name) for name in folder.names() if name.startswith("bucket=")
        ]

    def is_new(self) -> bool:
        return not self._commits()

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        has_distinct_keys: bool = False,
    ) -> DataFrame:
        """Upsert `rows` idempotently per `batch_id` and return the stored changes. Missing columns are set to null."""
        manifest = self._manifest()
        rows = rows.to(self.schema)
        batch_id = manifest["batch"] + 1 if batch_id is None else batch_id
        if batch_id > manifest["batch"]:
            manifest["batch"] = batch_id
            self._commit(
                rows if has_distinct_keys else self.combine(rows),
                f"batch={batch_id}",
                manifest,
                {},
            )
            self._merge(manifest)
        else:
            drain_batch(rows)
        return self._load(self._written(f"batch={batch_id}"))

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs for the keys in `rows`."""
        return rows.agg(
            collect_set(self.bucketing(self._manifest()["buckets"]))
        ).first()[0]

    def read(
        self,
        lookup_keys: DataFrame | None = None,
        before: float = math.inf,
        buckets: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the current rows or those `before` a batch, optionally filtered by `buckets` or distinct `lookup_keys`."""
        parts = self._manifest(before)["parts"]
        if buckets is None and lookup_keys is not None and self.bucketing and parts:
            buckets = self.buckets_of(lookup_keys)
        if buckets is not None:
            parts = {
                name: parts[name]
                for bucket in buckets
                if (name := f"bucket={bucket}") in parts
            }
        rows = self._load(self._paths(parts))
        if lookup_keys is not None and parts:
            rows = skew_aware_join(
                rows, lookup_keys, lookup_keys.columns, "semi"
            ).select(*rows.columns)
        return (
            self.combine(rows)
            if any(len(entries) > 1 for entries in parts.values())
            else rows
        )

    def superseded(self) -> list[str]:
        """List paths a retention job can delete: replaced by compaction and not needed to replay the last batch."""
        latest = self._manifest()
        retained = {
            *self._paths(latest["parts"]),
            *self._paths(self._manifest(latest["batch"])["parts"]),
        }
        written = (
            path
            for batch, name in self._commits()
            if batch < latest["batch"]
            for path in self._written(name)
        )
        return sorted(set(written) - retained)


class UpsertTable:
    """A keyed table with last-write-wins upserts and deletes, ordered by batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucketing: Bucketing | None = None,
    ):
        self.keys = list(keys)
        versioned_schema = f"{schema}, batch_id bigint, is_removed boolean"
        self.merged = MergedTable(
            spark, path, versioned_schema, self._latest, bucketing
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, [desc("batch_id"), "is_removed"])

    def update(
        self, rows: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows`, which must have unique keys, and return them as stored.

        Keys in `replacing` that are absent from `rows` are deleted in the same commit.
        """
        changes = rows.withColumn("is_removed", lit(False))
        if replacing is not None:
            tombstones = replacing.select(*self.keys, lit(True).alias("is_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned = changes.withColumn("batch_id", lit(batch_id).cast("bigint"))
        return _drop_tombstones(
            self.merged.upsert(versioned, batch_id, has_distinct_keys=replacing is None)
        )

    def is_new(self) -> bool:
        return self.merged.is_new()

    def read(
        self, lookup_keys: DataFrame | None = None, buckets: Iterable[int] | None = None
    ) -> DataFrame:
        return _drop_tombstones(self.merged.read(lookup_keys, buckets=buckets))


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where("NOT is_removed").drop("batch_id", "is_removed")
