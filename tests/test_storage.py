"""Tests for stored tables, model persistence, and the auxiliary tables written by batch jobs."""

import csv
import io
import random
from datetime import date

import pytest

from tests.odd_rows import START_TIME
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    get_job_sql,
    read_table_rows,
    to_tuples,
)
from tunemesh import workspace
from tunemesh.plans import feature_store, metadata
from tunemesh.schemas import FEATURE_DOCS_SCHEMA
from tunemesh.sources import keyed
from tunemesh.sources.keyed import MergedTable, UpsertTable, hash_bucketing
from tunemesh.sources.stored import StoredTable, load_model, save_model
from tunemesh.sources.tables import read_table


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_append_is_idempotent_per_batch_and_replace_retains_old_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert ids(table) == []
    for batch_id in (0, 0, 1):
        table.append(spark.range(2), batch_id)
    assert ids(table) == [0, 0, 1, 1]
    table.replace(spark.range(7, 8))
    table.append(spark.range(9, 10))
    assert ids(table) == [7, 9]
    assert table.superseded() == [f"{tmp_path}/batch=0", f"{tmp_path}/batch=1"]


def test_uncommitted_write_leaves_table_unchanged(spark, tmp_path, crash_before_commit):
    table = StoredTable(spark, f"{tmp_path}/numbers", "id bigint")
    table.replace(spark.range(2))
    with crash_before_commit("numbers"):
        table.replace(spark.range(5))
    assert ids(table) == [0, 1]


def test_latest_batch_overwrites_or_deletes_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint, note string", ["id"])
    table.update(spark.range(3).selectExpr("id", "'old' AS note"), 0)
    table.update(
        spark.range(1, 2).selectExpr("id", "'new' AS note"), 1, replacing=spark.range(2)
    )
    assert sorted(to_tuples(table.read())) == [(1, "new"), (2, "old")]


def test_compaction_merges_only_modified_buckets_and_rarely_rewrites_old_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "PARTS_PER_MERGE", 2)
    table = MergedTable(
        spark,
        str(tmp_path),
        "id bigint",
        lambda df: df.distinct(),
        hash_bucketing("id"),
    )
    table.upsert(spark.range(40))
    for _ in range(5):
        table.upsert(spark.range(7, 8))
    (bucket,) = table.buckets_of(spark.range(7, 8))
    assert {path.name for path in tmp_path.glob("merge=*/bucket=*")} == {
        f"bucket={bucket}"
    }
    assert spark.read.parquet(f"{tmp_path}/merge=5").count() == 1
    assert ids(table) == list(range(40))
    assert f"{tmp_path}/batch=0/bucket={bucket}" in table.superseded()
    assert not any(
        stale_path in file
        for stale_path in table.superseded()
        for file in table.read().inputFiles()
    )


def test_load_model_returns_latest_version(spark, tmp_path):
    for version in range(2):
        save_model(
            spark,
            str(tmp_path),
            {"bound": 0.1 + version},
            rows=spark.range(version + 1),
        )
    model = load_model(spark, str(tmp_path))
    assert (model.settings, model.table("rows").count()) == ({"bound": 1.1}, 2)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_folder(spark, "any")


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_documents_round_trip_losslessly_through_json_and_columnar_format(
    spark, odd, tmp_path, table_format
):
    for append in (False, False, True):
        feature_store.feature_store_roundtrip(
            spark, odd, output=str(tmp_path), table_format=table_format, append=append
        )
    stored_df = StoredTable(
        spark,
        f"{tmp_path}/feature_docs_{table_format}",
        FEATURE_DOCS_SCHEMA,
        table_format,
    ).read()
    assert sorted(map(repr, stored_df.toArrow().to_pylist())) == sorted(
        map(repr, read_table_rows(odd, "feature_docs") * 2)
    )


@pytest.mark.parametrize(
    "job", [feature_store.feature_store_upsert, metadata.metadata_upsert]
)
def test_upsert_is_idempotent_across_batch_counts(spark, odd, tmp_path, job):
    for num_batches in (1, 3):
        assert_matches_sql(
            job(spark, odd, output=str(tmp_path), batches=num_batches),
            odd,
            get_job_sql(job),
        )


def test_load_metadata_casts_or_quarantines_records_and_is_idempotent(
    spark, odd, tmp_path
):
    for _ in range(2):
        metadata.load_metadata(spark, odd, output=str(tmp_path))

    def read_output(table_name: str, *columns: str):
        return StoredTable(spark, f"{tmp_path}/{table_name}").read().select(*columns)

    assert_same_rows(
        read_output(
            "raw_artists.parquet", "artist_id", "artist_latitude", "artist_active"
        ),
        [(1, -1.5, True), (2, 3.0, False)],
    )
    albums_df = read_output("raw_albums.parquet", "album_id", "album_date_released")
    assert_same_rows(albums_df, [(4, date(2024, 2, 29)), (5, None)])
    reason_counts_df = (
        read_output("metadata_quarantine", "reason").groupBy("reason").count()
    )
    assert dict(to_tuples(reason_counts_df)) == {
        "bad_id": 3,
        "field_count": 3,
        "unclosed_quote": 1,
    }


def test_genre_and_custom_multi_header_exports_load_when_requested(spark, tmp_path):
    exports = [
        (
            1,
            "raw_genres.csv",
            START_TIME,
            "genre_id,genre_parent_id,genre_title\n3,,Blues\n",
        ),
        (2, "moods.csv", START_TIME, ",audio\n,energy\ntrack_id,\n2,0.5\n"),
    ]
    data_dir = add_rows(tmp_path, "metadata_files", exports)
    output = f"{tmp_path}/out"
    metadata.load_metadata(spark, data_dir, output=output, kinds=("raw_genres.csv",))
    assert to_tuples(read_table(spark, output, "raw_genres")) == [(3, None, "Blues")]
    assert to_tuples(
        metadata.load_multi_header_csv(spark, data_dir, kinds=("moods.csv",))
    ) == [(2, 2, "audio.energy", "0.5")]


def test_multi_header_exports_load_as_wide_typed_tables(spark, odd, tmp_path):
    metadata.load_multi_header_csv(spark, odd, output=str(tmp_path))
    features_df = StoredTable(spark, f"{tmp_path}/features.parquet").read()
    assert_same_rows(
        features_df.select("track_id", "`mfcc.mean.01`", "`zcr.mean.01`"),
        [(2, -150.0, 0.1), (2, 3.0, None)],
    )
    assert (
        dict(StoredTable(spark, f"{tmp_path}/tracks.parquet").read().dtypes)[
            "track.listens"
        ]
        == "bigint"
    )


def test_stdlib_written_csv_round_trips_from_table_or_directory(spark, tmp_path):
    rng = random.Random(4)
    records = [
        ["".join(rng.choices('ab ,"\n\r\\é😀', k=rng.randrange(6))) for _ in range(4)]
        for _ in range(2300)
    ]
    records.append(['"' * 50_000, "x," * 50_000, "", ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["track_title", "artist_name", "album_title", "track_id"], *records]
    )
    data_dir = add_rows(
        tmp_path,
        "metadata_files",
        [(1, "raw_tracks.csv", START_TIME, buffer.getvalue())],
    )
    (tmp_path / "exports" / "march").mkdir(parents=True)
    (tmp_path / "exports" / "march" / "raw_tracks.csv").write_bytes(
        buffer.getvalue().encode()
    )
    for csv_root in (None, f"{tmp_path}/exports"):
        assert_same_rows(
            metadata.track_listing(spark, data_dir, csv_root=csv_root).drop(
                "export_id"
            ),
            records,
        )
