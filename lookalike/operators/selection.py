"""Column selection and row filtering."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.functions.columns import has_valid_values, quoted
from lookalike.sources.tables import require_columns


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by their exact names, which may contain dots and spaces."""
    require_columns(df, columns, "the table")
    return df.selectExpr(*map(quoted, columns))


def drop_by_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns by name. Unlike ``DataFrame.drop``, raises an error if a column does not exist."""
    require_columns(df, columns, "the table")
    return select_columns(df, [name for name in df.columns if name not in columns])


def drop_by_position(df: DataFrame, positions: range) -> DataFrame:
    """Drop the columns at the given zero-based positions."""
    return select_columns(
        df,
        [name for position, name in enumerate(df.columns) if position not in positions],
    )


def drop_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop the columns whose names start with ``prefix`` (case-sensitive)."""
    return select_columns(
        df, [name for name in df.columns if not name.startswith(prefix)]
    )


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Raises an error if a column does not exist."""
    require_columns(df, new_names, "the table")
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a condition that is true where none of the columns is null, NaN or infinite."""
    require_columns(df, columns, "the table")
    return has_valid_values(df, *columns)


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns`` (all columns by default)."""
    return df.filter(is_complete(df, df.columns if columns is None else columns))


def split_by_time(
    df: DataFrame, time_col: str, start_dates: Sequence[date]
) -> Iterator[DataFrame]:
    """Split rows into consecutive batches by ``time_col``, starting a new batch on each of ``start_dates``.

    Rows with a null timestamp go in the first batch.
    """
    timestamp = F.col(time_col)
    for start, end in pairwise([None, *sorted(start_dates), None]):
        before_end = F.lit(True) if end is None else timestamp < end
        yield df.filter(
            timestamp.isNull() | before_end
            if start is None
            else (timestamp >= start) & before_end
        )
