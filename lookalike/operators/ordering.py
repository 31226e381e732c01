"""Top-N per group, deduplication, row indexes and running totals, using an explicit sort order rather than file order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName
from lookalike.sources.tables import drop_materialized, materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1. Null is treated as a regular key value.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows
    per task, provided ``n`` does not exceed ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. ``dropDuplicates`` would keep an arbitrary row."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "row_index"
) -> DataFrame:
    """Prepend a consecutive zero-based index column, ordered by ``order_by``, which must have no ties.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    The numbered rows are materialized first, so the sizes remain valid if a task is retried.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright(_slot, {_ROW_OFFSET_BITS}) AS int)"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    index = F.expr(
        f"array({', '.join(map(str, offsets))})[{partition_id}] + _slot % {2**_ROW_OFFSET_BITS}"
    )
    return sorted_df.select(index.alias(output_col), "*").drop("_slot")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: ColumnOrName,
    output_col: str,
    *,
    split_ties: bool = False,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group. Null is treated as a regular key value.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned and
    summed within each partition, and only one subtotal per partition is combined across the group.
    The partitions are materialized first, so the totals remain valid if a task is retried.

    Tied rows always land in the same partition. If there may be many ties, use ``split_ties`` to
    materialize the rows with a unique tiebreaker first.
    """
    if split_ties:
        tiebreak_df = materialize(
            df.withColumn("_tie", F.monotonically_increasing_id())
        )
        result_df = with_running_total(
            tiebreak_df, keys, [*order_by, "_tie"], value_col, output_col
        )
        drop_materialized(tiebreak_df)
        return result_df.drop("_tie")
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    tagged_df = materialize(
        partitioned_df.withColumn(
            "_cell", F.struct(*keys, F.spark_partition_id().alias("_range"))
        )
    )

    def sum_preceding(value: ColumnOrName, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    group_window = Window.partitionBy(*(F.col("_cell")[key] for key in keys)).orderBy(
        "_cell._range"
    )
    subtotals = tagged_df.groupBy("_cell").agg(F.sum(value_col).alias("_total"))
    offsets = subtotals.select(
        "_cell", sum_preceding("_total", group_window).alias("_carried")
    )
    running_total = F.col("_carried") + sum_preceding(
        value_col, Window.partitionBy("_cell").orderBy(*order_by)
    )
    return (
        tagged_df.join(offsets, "_cell")
        .withColumn(output_col, running_total)
        .drop("_cell", "_carried")
    )
