"""Tests for chunked CSV reads and loading exports into tables for downstream jobs. All test data is synthetic."""

import csv
import io
import random
import re
from collections import defaultdict

import pytest

from tests.odd_rows import START_TIME
from tests.support import add_rows, assert_same_rows, read_table_rows, to_tuples
from tunemesh.operators.csv_records import (
    multi_header_blocks,
    parse_records,
    single_header_blocks,
)
from tunemesh.plans import catalog, genres, metadata, similarity
from tunemesh.sources import exports
from tunemesh.sources.stored import StoredTable

TRACKS_CSV = """tags,track_id,genre_id,artist_id,track_title
"rock, pop",2,7,1,Dawn
rock,3,x,1,Dusk
jazz,2,7,1,Again
,y,,,
"""
PARSERS = {
    "bigint": (r"-?[0-9]{1,18}", int),
    "double": (r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", float),
    "boolean": ("(?i)true|false", lambda text: text.lower() == "true"),
    "string": ("(?s).*", str),
}


def reference_cells(rows: list[dict]) -> list[tuple]:
    """Return the expected typed cells for the given exports, parsed with the standard library's csv module."""
    columns = defaultdict(list)
    for row in rows:
        text = row["content"].lstrip("\ufeff") + "\nend"
        *records, last_record = filter(None, csv.reader(io.StringIO(text, newline="")))
        header = []
        for index, name in enumerate(
            records[0] if records and last_record == ["end"] else []
        ):
            name = name or f"Unnamed: {index}"
            header.append(
                next(
                    alias
                    for alias in [name, *(f"{name}.{n}" for n in range(1, 999))]
                    if alias not in header
                )
            )
        for record_no, fields in enumerate(records[1:], 1):
            for name, field in (
                zip(header, fields, strict=True) if len(fields) == len(header) else ()
            ):
                columns[name, row["file_name"]].append(
                    (row["export_id"], record_no, field)
                )
    cells = []
    for column, fields in columns.items():
        non_empty = [text for *_, text in fields if text] or ["none"]
        dtype = next(
            name
            for name, (regex, _) in PARSERS.items()
            if all(re.fullmatch(regex, text) for text in non_empty)
        )
        for *key, text in fields:
            values = (
                parse(text) if text and name == dtype else None
                for name, (_, parse) in PARSERS.items()
            )
            cells.append((*key, *column, dtype, *values))
    return cells


@pytest.mark.parametrize(
    ("piece_bytes", "header_end"), [(2, None), (9, None), (7, "a")]
)
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, piece_bytes, header_end
):
    rng = random.Random(piece_bytes)
    texts = [
        "\ufeff" * (n % 3) + "".join(rng.choices('aaé,,""\n\n\r', k=rng.randrange(50)))
        for n in range(300)
    ]
    (root := tmp_path / "exports").mkdir()
    for export_id, text in enumerate(texts):
        (root / f"{export_id}.csv").write_bytes(text.encode())
    data_dir = add_rows(
        tmp_path,
        "metadata_files",
        [(n, f"{n}.csv", START_TIME, text) for n, text in enumerate(texts)],
    )
    monkeypatch.setattr(exports, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(exports, "SEARCH_BYTES", 4)

    def parse_exports(df):
        blocks_df = (
            multi_header_blocks(df, header_end)
            if header_end
            else single_header_blocks(df, {})
        )
        record_expr = "if(reason = 'unclosed_quote', NULL, to_json(struct(record_no, header, record, fields)))"
        return parse_records(blocks_df).selectExpr("file_name", "reason", record_expr)

    chunks_df, files_df = (
        exports.read_exports(spark, data_dir, None, path, header_end)
        for path in (str(root), None)
    )
    assert chunks_df.count() > 1.5 * len(texts)
    assert_same_rows(parse_exports(chunks_df), parse_exports(files_df))


def test_wide_export_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "PIECE_BYTES", 1 << 18)
    header = [
        ["feature", *["mfcc"] * 519],
        ["number", *map(str, range(519))],
        ["track_id", *[""] * 519],
    ]
    records = [
        [str(row), *(f"{row}.{column}" for column in range(519))] for row in range(600)
    ]
    (tmp_path / "features.csv").write_text("\n".join(map(",".join, header + records)))
    chunks_df = exports.read_exports(spark, ".", None, str(tmp_path), "track_id")
    num_partitions, max_chunk_length = (
        chunks_df.selectExpr("spark_partition_id() task", "content")
        .selectExpr("count(DISTINCT task)", "max(length(content))")
        .first()
    )
    assert num_partitions > 1 and max_chunk_length < 300_000
    assert (
        metadata.load_multi_header_csv(
            spark, ".", csv_root=str(tmp_path), output=f"{tmp_path}/o"
        ).count()
        == 311_400
    )
    features_df = StoredTable(spark, f"{tmp_path}/o/features.parquet").read()
    assert_same_rows(
        features_df.select("track_id", "`mfcc.518`"),
        [(row, row + 0.518) for row in range(600)],
    )


def test_loaded_metadata_feeds_the_catalog_tag_artist_and_genre_jobs(spark, tmp_path):
    (root := tmp_path / "archive").mkdir()
    (root / "000002.mp3").touch()
    (root / "raw_tracks.csv").write_text(TRACKS_CSV)
    (root / "raw_artists.csv").write_text("artist_id,artist_name\n1,Ether\n")
    (root / "raw_genres.csv").write_text("genre_id,genre_title\n7,Rock\n7,Twice\n")
    output, folder = f"{tmp_path}/out", str(root)
    metadata.load_metadata(spark, ".", csv_root=folder, output=output)
    assert to_tuples(
        catalog.build_catalog(spark, output, audio_root=folder)[
            "track_id", "track_title"
        ]
    ) == [(2, "Dawn")]
    assert {
        row[:3] for row in to_tuples(similarity.tag_similar_tracks(spark, output))
    } == {(2, 1, 3), (3, 1, 2)}
    catalog_df = catalog.csv_to_catalog(
        spark, ".", csv_root=folder, audio_root=folder, output=output
    )
    first_record = 1, 2, "Dawn", None, None, 1, None, 7, "rock, pop", None, None
    assert to_tuples(catalog_df) == [("000002.mp3", "000002.mp3", *first_record)]
    assert to_tuples(metadata.artist_summary(spark, output)) == [
        (1, "Ether", 2, 0, 0, 0)
    ]
    assert to_tuples(genres.genre_tree(spark, output).select("genre_id", "status")) == [
        (7, "ok")
    ]


def test_export_without_declared_schema_loads_with_inferred_types(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        "metadata_files",
        [(4, "raw_moods.csv", START_TIME, "id,energy\n2,0.5\n")],
    )
    result_df = metadata.load_metadata(
        spark, data_dir, output=f"{tmp_path}/out", kinds=("raw_moods.csv",)
    )
    assert to_tuples(result_df) == [(4, "raw_moods.csv", None, None, None, None, None)]
    assert to_tuples(
        StoredTable(spark, f"{tmp_path}/out/raw_moods.parquet").read()["id", "energy"]
    ) == [(2, 0.5)]


def test_edge_case_file_and_column_names_do_not_collide(spark, tmp_path):
    files = [
        (
            1,
            "../a b.csv",
            START_TIME,
            "x,X,,x,x.1,export_id,`'\n1,TRUE,1e3,NA,,7, \nshort\n2,false,2,,,8,\n",
        ),
        (2, "../a b.csv", START_TIME, "new,x\n5,0.5\n"),
        (3, "../A b.csv", START_TIME, "x\n\n9\n"),
        (4, "", START_TIME, 'x\n"cut'),
    ]
    data_dir = add_rows(tmp_path, "metadata_files", files)
    for _ in range(2):
        cells_df = metadata.load_any_csv(spark, data_dir, output=f"{tmp_path}/out")
    assert_same_rows(
        cells_df, reference_cells(read_table_rows(data_dir, "metadata_files"))
    )
    column_types_df = cells_df.where("export_id = 1 AND record_no = 3").select(
        "column_name", "column_type"
    )
    assert dict(to_tuples(column_types_df)) == {
        "x": "double",
        "X": "boolean",
        "Unnamed: 2": "double",
        "x.1": "string",
        "x.1.1": "string",
        "export_id": "bigint",
        "`'": "string",
    }
    quarantine_df = StoredTable(spark, f"{tmp_path}/out/csv_tables/quarantine").read()
    assert_same_rows(
        quarantine_df.select("export_id", "reason"),
        [(1, "field_count"), (4, "unclosed_quote")],
    )
    assert len(list((tmp_path / "out" / "csv_tables").glob("*.parquet"))) == 2


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_load_any_csv_matches_stdlib(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        metadata.load_any_csv(spark, data_dir),
        reference_cells(read_table_rows(data_dir, "metadata_files")),
    )
