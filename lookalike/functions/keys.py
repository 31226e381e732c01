"""Column expressions that normalise account numbers, enterprise keys and industry codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName, as_column, cast, quoted

UNKNOWN_CODE = "nan"


def cast_text(value: ColumnOrName, length: int | None = None) -> Column:
    """Cast to string, optionally truncating to ``length`` characters. Spark's varchar cast does not truncate."""
    text = cast(value, "string")
    return text if length is None else F.substring(text, 1, length)


def zero_pad(value: ColumnOrName, width: int = 6) -> Column:
    """Left-pad with zeros after any leading sign. Unlike ``lpad``, this does not truncate longer values."""
    text = cast_text(value)
    sign = F.regexp_extract(text, r"\A[+-]?", 0)
    zeros = F.repeat(F.lit("0"), width - F.length(text))
    return F.concat(sign, zeros, F.substr(text, F.length(sign) + 1))


def strip_leading_zeros(value: ColumnOrName) -> Column:
    """Strip leading zeros from a numeric string, keeping at least one digit."""
    return F.regexp_replace(as_column(value), r"\A0+(?=[0-9])", "")


def normalise_code(column: str) -> Column:
    """Cast a code column to string and drop any decimal suffix, such as the ``.0`` that spreadsheets append.

    Floating-point columns are cast to decimal first because Spark formats large values in scientific notation.
    """
    code = quoted(column)
    text = f"if(typeof({code}) IN ('float', 'double'), string(try_cast({code} AS decimal(38, 9))), string({code}))"
    return F.expr(f"substring_index({text}, '.', 1)")


def enterprise_key(column: str, prefix: str = "A") -> Column:
    """Build the attribute vendor's join key from an enterprise number. Nulls are preserved."""
    return F.concat(F.lit(prefix), normalise_code(column))


def truncate_code(column: str, width: int) -> Column:
    """Roll an industry code up to its first ``width`` characters, mapping null to ``UNKNOWN_CODE``."""
    return F.coalesce(
        F.substring(normalise_code(column), 1, width), F.lit(UNKNOWN_CODE)
    )
