"""Helpers for building small test datasets and comparing results."""

import importlib
import importlib.util
import math
import tracemalloc
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemesh.schemas import TABLE_SCHEMAS


def add_rows(data_dir: Path, table: str, rows: list) -> str:
    """Append tuples or dicts to a table as a Parquet file. Dicts may omit columns. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )
    return str(data_dir)


def read_table_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(conn.sql(sql).arrow())


def to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def _order(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.5e}" for value in row if isinstance(value, float)]


def _approx_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1.5e-9) -> None:
    """Assert that rows match in any order. By default doubles may differ by 1e-9, as results are rounded to 9 places."""
    actual = sorted(to_tuples(actual), key=_order)
    expected = sorted(to_tuples(expected), key=_order)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _approx_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def measure_peak_memory_mb(results: Iterable) -> float:
    """Return peak NumPy, Python and Arrow memory usage in MB while consuming and discarding the results."""
    arrow_peak = arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for _ in results:
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes())
        return (tracemalloc.get_traced_memory()[1] + arrow_peak - arrow_baseline) / 1e6
    finally:
        tracemalloc.stop()


def measure_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Collect the DataFrame and sum a metric across all shuffle exchanges in its executed plan."""

    def sum_metric(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        children = node.children()
        return node_value + sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan().executedPlan())


def get_job_sql(job: Callable) -> str | None:
    """Return the job's equivalent SQL query from its sibling `_sql` module, or None if there is none."""
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


def assert_matches_sql(result_df: DataFrame, data_dir: Path, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
