"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tollbook.schemas import TABLES
from tollbook.statements import load_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a directory."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def query_reference_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's SQL statements on the tables in a directory and return its rows."""
    return (
        connect(data_dir).sql(load_statement(query_name)).to_arrow_table().to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    # Same output as `explain`, but avoids capturing stdout, which is not thread-safe.
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a small DataFrame into a multiset of row tuples."""
    return Counter(tuple(row) for row in df.collect())


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a DataFrame matches a reference query's schema and rows, ignoring row order."""
    assert_same_table(
        df.toArrow(), connect(data_dir).sql(load_statement(query_name)).to_arrow_table()
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} surplus rows such as {extra[:3]}, "
        f"{len(missing)} missing rows such as {missing[:3]}"
    )


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    def round_if_float(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        zip(*(map(round_if_float, column.to_pylist()) for column in table.columns))
    )
