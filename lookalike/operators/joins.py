"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.functions.columns import quoted
from lookalike.operators.selection import select_columns, rename_columns

# Gives a Bloom filter false positive rate of about 1%.
_BLOOM_BITS_PER_KEY = 10


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both inputs come directly from the join's own shuffle
    and no downstream operator relies on its partitioning. An upstream aggregation on the join key
    violates the first condition and a downstream one violates the second; either way the hot key
    would silently stay in one task. Wrapping the keys in a no-op expression before and after the
    join satisfies both. Only an inner join can also split its right side. A side that turns out
    to be small is still broadcast.
    """
    keys = _as_list(on)
    # Spark cannot infer null filters through the wrapped keys, so add them explicitly for pushdown to the scans.
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    left = left.filter(keys_not_null) if how in ("inner", "left_semi") else left
    right = (
        right.filter(keys_not_null)
        if how == "inner" or how.startswith("left")
        else right
    )
    wrapped_keys = {
        key: F.expr(f"greatest({quoted(key)}, {quoted(key)})") for key in keys
    }
    return (
        left.withColumns(wrapped_keys)
        .join(right.withColumns(wrapped_keys), keys, how)
        .withColumns(wrapped_keys)
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` as a sort-merge join, for inputs whose size Spark greatly underestimates.

    Spark estimates size from compressed files, ignores the rows added by an explode, and counts an array
    as one element, so it could otherwise broadcast a table hundreds of times larger than the threshold.
    """
    return skew_join(left, right.hint("merge"), on, how)


def left_join_attributes(
    df: DataFrame,
    attributes: DataFrame,
    on: str | Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left-join ``attributes``, appending ``suffixes`` to non-key columns that exist on both sides.

    Keys may be duplicated or skewed on either side, because the result is the union of an inner join
    and the unmatched left rows. Null keys never match.
    """
    overlapping_columns = set(df.columns) & set(attributes.columns) - set(_as_list(on))
    left, right = (
        rename_columns(side, {name: name + suffix for name in overlapping_columns})
        for side, suffix in zip((df, attributes), suffixes, strict=True)
    )
    return skew_join(left, right, on).unionByName(
        anti_join(left, right, on), allowMissingColumns=True
    )


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, which may be of any size and contain duplicates."""
    return skew_join(
        left, select_columns(right, _as_list(on)).distinct(), on, "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``, including rows with a null key."""
    return skew_join(
        left, select_columns(right, _as_list(on)).distinct(), on, "left_anti"
    )


def bloom_filter_settings(key_count: int) -> dict[str, str]:
    """Return Spark settings for a runtime Bloom filter of ``key_count`` join keys that drops unmatched rows at the scan.

    Spark builds the filter only from a stored table with a comparison predicate, and by default only if
    that table is small and the other side is very large. These settings remove both size thresholds. The
    filter is still capped by Spark's ``maxNumBits``, 8 MB by default; above roughly 7 million keys, more
    false positives reach the join. Matching rows are never dropped.
    """
    num_items = max(key_count, 1)
    settings = {
        "creationSideThreshold": 2**63 - 1,
        "applicationSideScanSizeThreshold": 0,
        "expectedNumItems": num_items,
        "maxNumItems": num_items,
        "numBits": num_items * _BLOOM_BITS_PER_KEY,
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value)
        for name, value in settings.items()
    }


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
