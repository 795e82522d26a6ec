"""Shared fixtures, including the local Spark session and the sample dataset paths."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.odd_rows import make_edge_case_tables, write_tables
from tunemesh.session import build_session
from tunemesh.sources.filesystem import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        # Tests are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST transition within the eight weeks of sample data, which must not affect any result.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("tunemesh-tests", "local[4]", settings)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables on a cluster."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Return a context manager that simulates a crash between writing and committing to the given table."""

    @contextmanager
    def simulate_crash(table: str):
        original_adopt = Folder.adopt

        def failing_adopt(folder: Folder, source: str, name: str) -> None:
            if folder.path.endswith(f"/{table}"):
                raise OSError("simulated crash")
            original_adopt(folder, source, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Folder, "adopt", failing_adopt)
            yield

    return simulate_crash
