"""Helpers for column references, missing values and deterministic random numbers."""

import sys
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

ColumnOrName = Column | str

# Sums and squares of values above HUGE may overflow. SHRINK is a power of two, so scaling by it loses no precision.
HUGE, SHRINK = 2.0**400, 2.0**-600


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column. Column inputs are returned unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def cast(value: ColumnOrName, sql_type: str) -> Column:
    """Cast like ``Column.cast``, but with a single JVM call for a column name, which speeds up wide projections."""
    return (
        F.expr(f"CAST({quoted(value)} AS {sql_type})")
        if isinstance(value, str)
        else value.cast(sql_type)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(value)
    return F.when(number.between(-sys.float_info.max, sys.float_info.max), number)


def has_valid_values(df: DataFrame, *columns: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite. Empty strings count as valid."""
    float_columns = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, DoubleType | FloatType)
    ]
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [f"abs({quoted(name)}) < double('inf')" for name in float_columns]
    return F.expr(" AND ".join(predicates) or "true")


def map_lookup(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the value in a small literal map, returning null if the key is missing."""
    map_column = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_column, as_column(value))


def deterministic_uniform(
    seed: int | Column, salt: str, *key_columns: ColumnOrName
) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed, the salt and the key columns.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), *key_columns)
    return F.shiftrightunsigned(row_hash, 11) * 2.0**-53
