"""Test the command-line interface."""

import inspect

import pytest

from tests.support import to_tuples
from tunemesh import cli
from tunemesh.jobs import JOBS
from tunemesh.sources.stored import StoredTable


def test_every_job_has_a_subcommand_with_matching_defaults(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        assert cli.job_settings(parser.parse_args([job.__name__])) == (
            job.__kwdefaults__ or {}
        )
        with pytest.raises(SystemExit):
            parser.parse_args([job.__name__, "--help"])
        assert inspect.getdoc(job).split()[0] in capsys.readouterr().out


def test_recommends_for_single_path_from_saved_index_without_feature_store(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    (tmp_path / "music").mkdir()
    (tmp_path / "music" / "000007.mp3").touch()
    cli.main(["build_knn_index", "--data", odd, "--output", str(tmp_path)])
    options = (
        f"--index-path {tmp_path}/knn_index --audio-root {tmp_path}/music "
        f"--path x/000007.wav --result {tmp_path}/answer"
    )
    cli.main(["recommend_tracks", *options.split()])
    assert to_tuples(StoredTable(spark, f"{tmp_path}/answer").read()) == [
        (0, 1, "000007.mp3", False, "000007.mp3", "000007.mp3", 0.0)
    ]


def test_catalog_artist_lookup_and_playback_run_from_raw_files(
    spark, tmp_path, monkeypatch
):
    def run_job(job: str, options: str) -> list[tuple]:
        cli.main([job, *options.split(), "--result", f"{tmp_path}/{job}"])
        return sorted(to_tuples(StoredTable(spark, f"{tmp_path}/{job}").read()))

    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    root = tmp_path / "archive"
    root.mkdir()
    (root / "000002.mp3").write_bytes(b"abc")
    (root / "raw_tracks.csv").write_text("track_id,track_title\n2,Dawn\n2,Dawn Again\n")
    (root / "raw_artists.csv").write_text("artist_id,artist_name\n1,Ether\n")
    catalog_rows = run_job("build_catalog", f"--audio-root {root} --csv-root {root}")
    assert catalog_rows == [("000002.mp3", "000002.mp3", 2, None, None, "Dawn")]
    assert run_job("artist_exists", f"--csv-root {root} --name ETHER") == [
        (0, "ETHER", True)
    ]
    chunks = run_job(
        "playback_chunks",
        f"--audio-root {root} --path 000002.mp3 --chunk-size 2 --with-bytes",
    )
    assert [row[-1] for row in chunks] == [b"ab", b"c"]
