"""Helpers for comparing Spark results with DuckDB reference queries and with each other."""

import importlib
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa


def get_reference_sql(job: Callable) -> str | None:
    """Return the DuckDB query from a job's companion ``_sql`` module, or None if it has none."""
    try:
        module = importlib.import_module(f"{job.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, job.__name__.upper(), None)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(value):
        rounded = float(f"{value:.6g}") if isinstance(value, float) else value
        return (value is None, rounded if value is not None else 0)

    rows = zip(*(table[name].to_pylist() for name in columns), strict=True)
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _type_names(table: pa.Table) -> dict[str, str]:
    return {
        f.name: str(f.type).partition("[")[0].removeprefix("large_")
        for f in table.schema
    }


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match in any order, with doubles within ``tolerance``."""
    types = _type_names(actual)
    assert types == _type_names(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = sorted(types, key=lambda name: types[name] == "double")
    row_pairs = zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns), strict=True
    )
    for actual_row, expected_row in row_pairs:
        for name, a, b in zip(columns, actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                is_match = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            else:
                is_match = a == b
            assert (
                is_match
            ), f"{name} is {a!r}, expected {b!r}, in {actual_row} against {expected_row}"
