"""Column expressions for string matching, case conversion and export formatting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName, as_column
from lookalike.functions.keys import cast_text

NOT_AVAILABLE = "Not Available"


def matches_fully(value: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches the regex. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(value).rlike(rf"\A(?:{pattern})\z")


def is_one_of(
    value: ColumnOrName, choices: Sequence[str], ignore_case: bool = False
) -> Column:
    """Return true if the value is in ``choices``. ``ignore_case`` also ignores trailing spaces, as SQL databases do.

    Case folding is ASCII-only, so non-ASCII characters cannot accidentally match a code.
    """
    if ignore_case:
        return matches_fully(value, f"(?i:{'|'.join(map(re.escape, choices))}) *")
    return as_column(value).isin(*choices)


def contains(value: ColumnOrName, part: str, ignore_case: bool = False) -> Column:
    """Return true if the string contains the substring ``part``, optionally ignoring ASCII case."""
    text = as_column(value)
    return text.rlike(f"(?i){re.escape(part)}") if ignore_case else text.contains(part)


def pattern_flag(value: ColumnOrName, part: str, ignore_case: bool = False) -> Column:
    """Return 1 if the string contains ``part``, and 0 if it does not or is null."""
    return F.when(contains(value, part, ignore_case), 1).otherwise(0)


def blank_to_null(value: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace is not trimmed."""
    return F.nullif(as_column(value), F.lit(""))


def fill_missing(value: ColumnOrName, filler: str = NOT_AVAILABLE) -> Column:
    """Cast a value of any type to string and replace nulls with ``filler``."""
    return F.coalesce(cast_text(value), F.lit(filler))


def title_case(value: ColumnOrName) -> Column:
    """Capitalise each sequence of letters, including those after hyphens and digits, which ``initcap`` misses."""

    def capitalise(token: Column) -> Column:
        return F.when(token.rlike(r"\A\p{L}"), F.initcap(token)).otherwise(token)

    tokens = F.regexp_extract_all(as_column(value), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def spreadsheet_text(value: ColumnOrName) -> Column:
    """Wrap a value as ``="value"`` to preserve leading zeros and prevent formula injection in spreadsheets."""
    return F.concat(
        F.lit('="'), F.replace(cast_text(value), F.lit('"'), F.lit('""')), F.lit('"')
    )
