"""Tests that scratch tables are cleaned up when their scope exits and that nothing else is deleted."""

import pytest

from tests.odd_rows import make_edge_case_tables, write_tables
from tests.support import add_rows, assert_matches_sql, get_job_sql
from tunemesh import cli, workspace
from tunemesh.sources.stored import StoredTable
from tunemesh.streaming.listening import listening_sessions
from tunemesh.streaming.runner import SourceOptions
from tunemesh.workspace import (
    run_concurrently,
    cache_with_scratch_tables,
    materialize,
    materialize_step,
    temporary_tables,
)


@pytest.fixture
def new_tables(tmp_path_factory, monkeypatch):
    """Point the shared folder at a per-test directory and return a function that counts its scratch tables."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(shared_dir))
    return lambda: len(list(shared_dir.rglob("stage-*")))


def test_scope_cleans_up_own_and_child_thread_tables(spark, new_tables):
    unscoped_df = materialize(spark.range(3))
    with temporary_tables(spark):
        outer_df = materialize(unscoped_df)
        with pytest.raises(ZeroDivisionError), temporary_tables(spark):
            run_concurrently(
                spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
            )
            assert new_tables() == 4
            raise ZeroDivisionError
        assert (new_tables(), outer_df.count()) == (2, 3)
    assert (new_tables(), unscoped_df.count()) == (1, 3)


def test_materialize_step_cleans_up_intermediate_tables(spark, new_tables):
    result_df = materialize_step(
        spark, lambda: materialize(materialize(spark.range(5)).where("id > 1"))
    )
    assert (new_tables(), result_df.count()) == (1, 3)


def test_cached_table_persists_after_scope_exits(spark, new_tables):
    cached_range = cache_with_scratch_tables(
        spark, lambda size: materialize(spark.range(size))
    )
    for _ in range(2):
        with temporary_tables(spark):
            assert cached_range(4).count() == 4
    assert new_tables() == 1


def test_streaming_job_cleans_up_scratch_tables(spark, tmp_path, new_tables):
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path, tables | {"plays": tables["plays"][::2]})
    add_rows(tmp_path, "plays", tables["plays"][1::2])
    sessions_df = listening_sessions(
        spark, data_dir, intake=SourceOptions(files_per_batch=1)
    )
    assert new_tables() == 0
    assert_matches_sql(sessions_df, data_dir, get_job_sql(listening_sessions))


def test_cli_writes_result_and_cleans_up_scratch_tables(
    spark, odd, tmp_path, monkeypatch, new_tables
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["neighbor_components", "--data", odd, "--result", str(tmp_path)])
    assert new_tables() == 0 and StoredTable(spark, str(tmp_path)).read().count() > 0
