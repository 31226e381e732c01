"""Test helpers for inspecting results and comparing them with independent reference results."""

import csv
import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lookalike.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_indexed_pandas(df: DataFrame, key: str | list[str]) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``key``, which must be unique."""
    return df.toPandas().set_index(key, verify_integrity=True).sort_index()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every path under a directory."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def to_numpy_matrix(vectors) -> np.ndarray:
    """Convert a column of equal-length vectors to a NumPy matrix."""
    return np.array([list(vector) for vector in vectors])


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(np.square(right - row).sum(axis=1)) for row in left])


def read_csv_folder(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and records of a directory of CSV part files, parsed with Python's ``csv`` module."""
    headers, records = set(), []
    for path in sorted(folder.rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [value for value in row if not isinstance(value, float | list)]
        return repr(exact_values), repr(row)

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
