"""Multi-column data profiling (fill rates, value counts and histograms) and ROC AUC."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.functions.columns import (
    HUGE,
    SHRINK,
    finite,
    has_valid_values,
    map_lookup,
)
from lookalike.operators.ordering import with_running_total
from lookalike.sources.tables import broadcast_bounded, require_columns

MAX_HISTOGRAMS = 100_000


def min_rows_for_share(share: float, total_rows: int) -> int:
    """Return the minimum row count that reaches ``share``. Uses exact arithmetic, as 0.07 * 100 > 7 in floating point."""
    return math.ceil(Fraction(str(share)) * total_rows)


@dataclass(frozen=True)
class NullProfile:
    """A table's total row count and the number of non-missing values in each column."""

    total_rows: int
    filled_rows: Mapping[str, int]

    def sparse_columns(self, min_share: float) -> list[str]:
        """Return the columns whose fill rate is below ``min_share``."""
        min_rows = min_rows_for_share(min_share, self.total_rows)
        return [
            name
            for name, filled_count in self.filled_rows.items()
            if filled_count < min_rows
        ]


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> NullProfile:
    """Count the total rows and, for each column, the values that are not null, NaN or infinite."""
    columns = df.columns if columns is None else columns
    require_columns(df, columns, "the table")
    total, *filled_counts = df.agg(
        F.count(F.lit(1)), *(F.count_if(has_valid_values(df, name)) for name in columns)
    ).first()
    return NullProfile(total, dict(zip(columns, filled_counts, strict=True)))


def unpivot_columns(
    df: DataFrame, exprs: Mapping[str, Column], value_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions to long format, with the ``keep`` columns, ``column_name`` and ``value_col``."""
    exploded_df = df.select(
        *keep, F.posexplode(F.array(*exprs.values())).alias("_place", value_col)
    )
    return exploded_df.select(
        *keep, F.get(F.lit(list(exprs)), "_place").alias("column_name"), value_col
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``column_name`` and a double ``value``, keeping only finite values."""
    exprs = {name: finite(F.col(name).cast("double")) for name in columns}
    return unpivot_columns(df, exprs, "value", keep).filter("value IS NOT NULL")


def value_counts(
    df: DataFrame, exprs: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows by ``column_name`` and ``level`` for several string expressions, including nulls."""
    levels = unpivot_columns(df, exprs, "level", by)
    return levels.groupBy(*by, "column_name", "level").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def is_rare(min_shares: Mapping[str, float], total_rows: int) -> Column:
    """Return whether a ``value_counts`` level is below its column's minimum share of ``total_rows``."""
    min_rows = {
        name: min_rows_for_share(share, total_rows)
        for name, share in min_shares.items()
    }
    return F.col("row_count") < map_lookup("column_name", min_rows)


def histogram(df: DataFrame, value_col: str, by: str, bins: int = 10) -> DataFrame:
    """Count each group's finite values in equal-width bins from its minimum to its maximum.

    Each bin includes ``bin_low``; the last also includes ``bin_high``. Empty bins are returned, and a
    zero-width range is padded by 0.5 on each side. ``df`` is read twice: for the ranges, then the counts.
    """
    values = df.select(by, finite(value_col).alias("x")).filter("x IS NOT NULL")
    group_stats = values.groupBy(by).agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.count("x").alias("n")
    )
    scale = F.when(F.greatest(-F.col("low"), "high") > HUGE, SHRINK).otherwise(1.0)
    padded = group_stats.withColumns(
        {"scale": scale, "pad": F.expr("if(low = high, 0.5D, 0)")}
    )
    bounds = padded.selectExpr(
        f"{by} AS _group",
        "(low - pad) * scale AS lo",
        "(high + pad) * scale AS hi",
        "scale",
        "n",
    )
    ranges = broadcast_bounded(bounds, MAX_HISTOGRAMS, "histograms")
    # If a constant is so large that the 0.5 padding is lost to rounding, fall back to the middle bin.
    bin_position = (
        f"coalesce(try_divide({bins} * (x * scale - lo), hi - lo), {bins} / 2)"
    )
    binned = values.join(ranges, F.expr(f"{by} <=> _group")).selectExpr(
        *ranges.columns,
        f"int(least(1 + floor({bin_position}), {bins})) AS bin",
        "1 AS hit",
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin", "0 AS hit"
    )
    return (
        binned.unionByName(all_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("hit").alias("row_count"))
        .selectExpr(
            f"_group AS {by}",
            "bin",
            f"(lo + (hi - lo) * (bin - 1) / {bins}) / scale AS bin_low",
            f"if(bin = {bins}, hi, lo + (hi - lo) * bin / {bins}) / scale AS bin_high",
            "row_count",
            "n AS group_rows",
        )
    )


def compute_roc_auc(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ROC ``auc`` for each group, counting ties as half.

    ``auc`` is null unless both classes are present. Avoids sorting a whole group in a single task.
    """
    counts = F.count_if(F.col(label_col)).alias("positives"), F.count_if(
        ~F.col(label_col)
    ).alias("negatives")
    ranked = with_running_total(
        df.groupBy(*by, score_col).agg(*counts), by, [score_col], "negatives", "below"
    )
    return ranked.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.expr(
            "try_divide(sum(positives * (below + negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )
