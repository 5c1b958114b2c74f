"""Compare a DataFrame with the result of DuckDB SQL over the same dataset."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table of the dataset registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(sql).arrow().read_all()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return _to_records(df.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the SQL result in column names, order and types, and in rows (in any order)."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        *(sorted(_to_records(t), key=_sort_key) for t in (actual, expected)),
        strict=True,
    ):
        assert all(
            map(_values_equal, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _to_records(table: pa.Table) -> list[dict]:
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def _sort_key(row: dict) -> tuple:
    """Build a sort key with float columns last, so rounding errors cannot reorder otherwise different rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row.values()
    ]
    return exact_values, [
        float(f"{value:.9g}") for value in row.values() if isinstance(value, float)
    ]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
