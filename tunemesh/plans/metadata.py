"""Jobs that load CSV metadata exports, upsert the track table, and run data quality checks."""

import hashlib
import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
)

from tunemesh.functions.columns import all_matches
from tunemesh.functions.text import duration_seconds, infer_narrowest_type
from tunemesh.operators.csv_records import (
    unpivot_fields,
    multi_header_blocks,
    parse_records,
    rejected,
    single_header_blocks,
)
from tunemesh.operators.csv_tables import (
    RECORD_ORDER,
    apply_declared_schema,
    apply_inferred_schema,
    infer_column_types,
    unpivot_typed_cells,
)
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.ordering import with_row_numbers
from tunemesh.operators.ranking import first_per_key, split_by_id_range
from tunemesh.operators.tracks import deduplicate_tracks
from tunemesh.schemas import TABLE_SCHEMAS
from tunemesh.sources.exports import read_exports
from tunemesh.sources.keyed import MergedTable
from tunemesh.sources.stored import publish_table
from tunemesh.sources.tables import read_table
from tunemesh.workspace import (
    run_concurrently,
    literal_table,
    materialize,
    scratch_folder,
)


def _get_column_types(table: str) -> dict[str, str]:
    return dict(
        column.split()
        for column in TABLE_SCHEMAS[table].split(", ")
        if not column.startswith("row_no ")
    )


# Declared schema per export kind: the target table's columns plus any extras. The first column is the ID.
EXPORT_SCHEMAS = {
    "raw_tracks.csv": _get_column_types("raw_tracks"),
    "raw_artists.csv": _get_column_types("raw_artists")
    | {"artist_latitude": "double", "artist_active": "boolean"},
    "raw_albums.csv": {
        "album_id": "bigint",
        "album_title": "string",
        "artist_name": "string",
        "album_tracks": "bigint",
        "album_date_released": "date",
    },
    "raw_genres.csv": _get_column_types("raw_genres"),
    "genres.csv": {
        "genre_id": "bigint",
        "parent": "bigint",
        "title": "string",
        "top_level": "bigint",
    },
}
ID_COLUMNS = {
    file_name: next(iter(columns)) for file_name, columns in EXPORT_SCHEMAS.items()
}
TRACK_EXPORTS = ("raw_tracks.csv",)
CATALOG_EXPORTS = (*TRACK_EXPORTS, "raw_artists.csv", "raw_albums.csv")
MULTI_HEADER_EXPORTS = ("tracks.csv", "features.csv")
# Fields shown in track listings. Every table with a declared schema includes them, regardless of export kind.
LISTED_FIELDS = {
    "track_title": "string",
    "album_title": "string",
    "artist_name": "string",
    "track_listens": "bigint",
}
_LISTED_FIELDS_STRUCT = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in LISTED_FIELDS.items())}>"
MERGED_TRACK_COLUMNS = (
    f"track_id bigint, start {_LISTED_FIELDS_STRUCT}, "
    f"change struct<exported_at: timestamp_ntz, export_id: bigint, record_no: bigint, listed: {_LISTED_FIELDS_STRUCT}>"
)
CELL_COLUMNS = (
    "export_id bigint, record_no bigint, column_name string, file_name string, column_type string, "
    "bigint_value bigint, double_value double, boolean_value boolean, string_value string"
)


def _read_export_blocks(
    spark: SparkSession, data_dir: str, csv_root: str | None, kinds: tuple[str, ...]
) -> DataFrame:
    return single_header_blocks(
        read_exports(spark, data_dir, kinds, csv_root), ID_COLUMNS
    )


def table_name(file_name: str) -> str:
    """Derive a table name from an export file name: its stem if safe, otherwise a sanitised name with a hash suffix."""
    if stem_match := re.fullmatch(r"([a-z0-9][a-z0-9_]{0,99})\.csv", file_name):
        return f"{stem_match[1]}.parquet"
    digest = hashlib.sha256(file_name.encode()).hexdigest()[:16]
    return f"csv-{re.sub(r'[^A-Za-z0-9]+', '_', file_name)[:60]}-{digest}.parquet"


def read_metadata(
    spark: SparkSession, data_dir: str, table: str, csv_root: str | None = None
) -> DataFrame:
    """Read a metadata table, or its valid CSV records if `csv_root` is set, with `row_no` as their sort key."""
    if csv_root is None:
        return read_table(spark, data_dir, table)
    kind = f"{table}.csv"
    records = apply_declared_schema(
        _read_export_blocks(spark, data_dir, csv_root, (kind,)), EXPORT_SCHEMAS[kind]
    )
    return records.withColumn("row_no", struct(*RECORD_ORDER))


def _publish_by_kind(
    blocks: DataFrame, kinds, build_table, output: str, quarantine_name: str
) -> dict[str, DataFrame]:
    """Overwrite the quarantine table and one `build_table(kind, blocks)` table per kind; return the tables by kind."""

    def publish_kind(kind: str) -> DataFrame:
        return publish_table(
            build_table(kind, blocks.where(col("file_name") == kind)),
            f"{output}/{table_name(kind)}",
        )

    kinds, publish_quarantine = list(dict.fromkeys(kinds)), partial(
        publish_table, rejected(blocks), f"{output}/{quarantine_name}"
    )
    tables = run_concurrently(
        blocks.sparkSession,
        *(partial(publish_kind, kind) for kind in kinds),
        publish_quarantine,
    )
    return dict(zip(kinds, tables[:-1], strict=True))


def _metadata_table(kind: str, blocks: DataFrame) -> DataFrame:
    if kind not in EXPORT_SCHEMAS:
        return apply_inferred_schema(blocks, infer_column_types(blocks).get(kind, {}))
    records = apply_declared_schema(blocks, EXPORT_SCHEMAS[kind] | LISTED_FIELDS)
    if kind == "raw_genres.csv":
        # Keep the first record per genre so that each genre appears only once in the hierarchy.
        return first_per_key(records, ["genre_id"], ["export_id", "record_no"])
    return (
        with_row_numbers(records, ["export_id", "record_no"], "row_no")
        if kind in TRACK_EXPORTS
        else records
    )


def write_metadata_tables(
    spark: SparkSession,
    data_dir: str,
    output: str,
    csv_root: str | None,
    kinds: tuple[str, ...],
) -> dict[str, DataFrame]:
    """Overwrite `metadata_quarantine` and one table per export kind, so `output` can be used as a `data_dir`."""
    blocks = materialize(_read_export_blocks(spark, data_dir, csv_root, kinds))
    return _publish_by_kind(
        blocks, kinds, _metadata_table, output, "metadata_quarantine"
    )


def load_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    csv_root: str | None = None,
    kinds: tuple[str, ...] = CATALOG_EXPORTS,
) -> DataFrame:
    """Load the CSV exports into one typed table per kind, such as `raw_tracks`, `raw_artists` and `raw_albums`.

    Downstream jobs can use the output as their `data_dir`. Types are inferred for kinds without a declared schema.
    Truncated files and records with an invalid ID or the wrong field count go to `metadata_quarantine`.
    Returns the ID and `LISTED_FIELDS` of every stored record; these are null for kinds without a declared schema.
    """

    def select_listed_fields(kind: str, df: DataFrame) -> DataFrame:
        if kind in ID_COLUMNS:
            fields = col(ID_COLUMNS[kind]).alias("record_id"), *LISTED_FIELDS
        else:
            column_types = {"record_id": "bigint"} | LISTED_FIELDS
            fields = (
                lit(None).cast(data_type).alias(name)
                for name, data_type in column_types.items()
            )
        return df.select("export_id", lit(kind).alias("file_name"), *fields)

    tables = write_metadata_tables(
        spark, data_dir, output or scratch_folder(spark, "metadata"), csv_root, kinds
    )
    return reduce(DataFrame.union, map(select_listed_fields, tables, tables.values()))


def load_any_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    csv_root: str | None = None,
) -> DataFrame:
    """Load arbitrary CSV exports with headers into one table per file name under `csv_tables`, inferring schemas.

    Exports with the same file name are unioned by column name. Truncated files and records with the wrong field count
    go to `csv_tables/quarantine`. Returns one row per stored field, with the value in the column for its type.
    """
    output = f"{output or scratch_folder(spark, 'any-csv')}/csv_tables"
    blocks = materialize(
        single_header_blocks(read_exports(spark, data_dir, None, csv_root), {})
    )
    schemas = infer_column_types(blocks)
    tables = _publish_by_kind(
        blocks,
        schemas,
        lambda kind, kind_blocks: apply_inferred_schema(kind_blocks, schemas[kind]),
        output,
        "quarantine",
    )
    cells = (
        unpivot_typed_cells(df, schemas[kind]).withColumn("file_name", lit(kind))
        for kind, df in tables.items()
    )
    return reduce(DataFrame.unionByName, cells, literal_table(spark, [], CELL_COLUMNS))


def track_listing(
    spark: SparkSession, data_dir: str, *, csv_root: str | None = None
) -> DataFrame:
    """List the raw, unvalidated title, artist and album of every track record. Missing values become empty strings."""
    column_mapping = {
        "title": "track_title",
        "artist": "artist_name",
        "album": "album_title",
        "file_name": "track_id",
    }
    records = parse_records(
        _read_export_blocks(spark, data_dir, csv_root, TRACK_EXPORTS),
        list(column_mapping.values()),
    )
    select_exprs = (
        f"coalesce(texts[{i}], '') AS {name}" for i, name in enumerate(column_mapping)
    )
    return records.where("fields IS NOT NULL").selectExpr("export_id", *select_exprs)


def infer_metadata_types(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_root: str | None = None,
    kinds: tuple[str, ...] = CATALOG_EXPORTS,
) -> DataFrame:
    """Infer the narrowest type of each exported column, declared or not, and count its non-null and null values."""
    fields = unpivot_fields(
        _read_export_blocks(spark, data_dir, csv_root, kinds), "file_name"
    )
    return fields.groupBy("file_name", "column_name").agg(
        infer_narrowest_type("field").alias("inferred_type"),
        count("field").alias("filled"),
        count_if(isnull("field")).alias("blank"),
    )


def load_multi_header_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    csv_root: str | None = None,
    kinds: tuple[str, ...] = MULTI_HEADER_EXPORTS,
) -> DataFrame:
    """Load exports whose column names span several header records, such as `mfcc.mean.01`.

    Writes one wide table per kind, with inferred types, and `multi_header_quarantine`.
    Returns the accepted fields as text, one row each.
    """
    exports = read_exports(spark, data_dir, kinds, csv_root, header_end="track_id")
    blocks = materialize(multi_header_blocks(exports, "track_id"))
    schemas = infer_column_types(blocks, skip=1)

    def build_wide_table(kind: str, kind_blocks: DataFrame) -> DataFrame:
        return apply_inferred_schema(kind_blocks, schemas.get(kind, {}), "track_id")

    _publish_by_kind(
        blocks,
        kinds,
        build_wide_table,
        output or scratch_folder(spark, "multi-header"),
        "multi_header_quarantine",
    )
    return unpivot_fields(
        blocks, "export_id", col("record_id").alias("track_id"), skip=1
    )


def _merge_track_versions(versions: DataFrame) -> DataFrame:
    """Return each track's initial values and latest change, ordered by export time, export ID and record number."""
    return versions.groupBy("track_id").agg(
        F.max("start").alias("start"), F.max("change").alias("change")
    )


def metadata_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    csv_root: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert the track exports in batches into `merged_tracks`, which is initialised from `raw_tracks`.

    A track's latest change replaces all its fields, so the upsert is idempotent and order-independent. Returns each
    track with its action: inserted, updated or unchanged. Invalid records go to `track_export_quarantine`.
    """
    output = output or scratch_folder(spark, "track-upsert")
    target = MergedTable(
        spark, f"{output}/merged_tracks", MERGED_TRACK_COLUMNS, _merge_track_versions
    )

    def initialize_target() -> None:
        if target.is_new():
            tracks = deduplicate_tracks(read_table(spark, data_dir, "raw_tracks"))
            target.upsert(
                tracks.select("track_id", struct(*LISTED_FIELDS).alias("start")),
                has_distinct_keys=True,
            )

    def upsert_batches() -> None:
        change = struct(*RECORD_ORDER, struct(*LISTED_FIELDS).alias("listed")).alias(
            "change"
        )
        for batch in split_by_id_range(blocks, "export_id", batches):
            target.upsert(
                apply_declared_schema(
                    batch, {"track_id": "bigint"} | LISTED_FIELDS
                ).select("track_id", change)
            )

    blocks, _ = run_concurrently(
        spark,
        lambda: materialize(
            _read_export_blocks(spark, data_dir, csv_root, TRACK_EXPORTS)
        ),
        initialize_target,
    )
    run_concurrently(
        spark,
        upsert_batches,
        partial(publish_table, rejected(blocks), f"{output}/track_export_quarantine"),
    )
    merged = target.read().selectExpr("*", "coalesce(change.listed, start) AS current")
    action_expr = "CASE WHEN start IS NULL THEN 'inserted' WHEN current <=> start THEN 'unchanged' ELSE 'updated' END"
    return merged.selectExpr(
        "track_id", "current.*", "change.export_id", f"{action_expr} AS action"
    )


def metadata_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check tracks for duplicate IDs, invalid values, and artist and genre mismatches; write `metadata_faults`."""
    tracks = read_table(spark, data_dir, "raw_tracks").withColumn(
        "name", lower("artist_name")
    )
    artists = read_table(spark, data_dir, "raw_artists").withColumn(
        "name", lower("artist_name")
    )
    enriched = skew_aware_join(
        tracks,
        tracks.groupBy("track_id").agg(F.min("row_no").alias("first_row")),
        ["track_id"],
        "left",
    )
    for flag, lookup in {
        "has_artist": artists.select("artist_id"),
        "has_name": artists.select("artist_id", "name"),
        "has_genre": read_table(spark, data_dir, "raw_genres").select("genre_id"),
    }.items():
        enriched = skew_aware_join(
            enriched,
            lookup.distinct().withColumn(flag, lit(True)),
            lookup.columns,
            "left",
        )
    fault_conditions = {
        "no_id": isnull("track_id"),
        "repeated_id": expr("row_no > first_row"),
        "no_title": expr("coalesce(track_title, '') = ''"),
        "unknown_artist": expr("artist_id IS NOT NULL AND has_artist IS NULL"),
        "artist_name_differs": expr(
            "has_artist AND name IS NOT NULL AND has_name IS NULL"
        ),
        "unknown_genre": expr("genre_id IS NOT NULL AND has_genre IS NULL"),
        "bad_duration": isnotnull("track_duration")
        & duration_seconds("track_duration").isNull(),
        "negative_listens": expr("track_listens < 0"),
    }
    faults = enriched.select(
        "row_no", explode(all_matches(fault_conditions)).alias("fault"), "track_id"
    )
    return publish_table(
        faults, f"{output or scratch_folder(spark, 'metadata-audit')}/metadata_faults"
    )


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate track count, album count, listens and total duration per artist, ignoring invalid values."""
    tracks = deduplicate_tracks(read_table(spark, data_dir, "raw_tracks")).where(
        "artist_id IS NOT NULL"
    )
    totals = tracks.groupBy("artist_id").agg(
        count("*").alias("tracks"),
        count_distinct("album_id").alias("albums"),
        F.sum(greatest("track_listens", lit(0))).alias("listens"),
        F.sum(coalesce(duration_seconds("track_duration"), lit(0))).alias("seconds"),
    )
    artist_names = (
        read_table(spark, data_dir, "raw_artists")
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"))
    )
    return totals.join(artist_names, "artist_id", "left").select(
        "artist_id", "artist_name", *totals.columns[1:]
    )
