"""Incremental loading of sales lines into a table partitioned by invoice month."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import map_lookup
from lookalike.functions.dates import month_key
from lookalike.operators.selection import split_by_time
from lookalike.plans.cohort import LINE_COLUMNS, invoice_day, revenue_sum
from lookalike.sources.folders import exists, resolve_output_folder
from lookalike.sources.schemas import FACT_SALES_SCHEMA, to_ddl
from lookalike.sources.tables import conform, create_empty_df, read_table

MONTHLY_SALES_SCHEMA = {**FACT_SALES_SCHEMA, "invoice_month": "int"}
UNKNOWN_MONTH = -1
ROWS_PER_FILE = 250_000


def read_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales table partitioned by ``invoice_month``, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_empty_df(spark, MONTHLY_SALES_SCHEMA)
    return spark.read.schema(to_ddl(MONTHLY_SALES_SCHEMA)).parquet(path)


def merge_sales_delivery(delivery: DataFrame, folder: str) -> None:
    """Merge sales rows into ``sales``, or into ``sales_quarantine`` if their invoice date is invalid.

    Lines are deduplicated, keeping the earliest ``loaded_at``. Only the month partitions present in the
    delivery are read and overwritten; the range of valid years bounds their number.
    """
    spark = delivery.sparkSession
    incoming_df = delivery.withColumn(
        "invoice_month", F.coalesce(month_key(invoice_day()), F.lit(UNKNOWN_MONTH))
    )
    incoming_counts = _count_rows_by_month(incoming_df)
    affected_months = set(incoming_counts)
    for table, months in (
        ("sales", affected_months - {UNKNOWN_MONTH}),
        ("sales_quarantine", affected_months & {UNKNOWN_MONTH}),
    ):
        if months:
            month_filter = F.col("invoice_month").isin(months)
            existing_df = read_monthly_sales(spark, f"{folder}/{table}").filter(
                month_filter
            )
            row_counts = incoming_counts + _count_rows_by_month(existing_df)
            merged_df = _deduplicate_lines(
                incoming_df.filter(month_filter).unionByName(existing_df),
                {month: row_counts[month] for month in months},
            )
            writer = merged_df.write.partitionBy("invoice_month")
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(f"{folder}/{table}")


def _count_rows_by_month(rows: DataFrame) -> Counter[int]:
    return Counter(dict(rows.groupBy("invoice_month").count().collect()))


def _deduplicate_lines(rows: DataFrame, row_counts: Mapping[int, int]) -> DataFrame:
    """Deduplicate lines, keeping the earliest ``loaded_at``, in single-month partitions of about ``ROWS_PER_FILE`` rows.

    Duplicates hash to the same partition, so one shuffle handles both deduplication and file layout.
    Lines of the same invoice are also co-located, which improves compression because they share a customer.
    """
    files_per_month = {
        month: math.ceil(row_count / ROWS_PER_FILE)
        for month, row_count in row_counts.items()
    }
    partition_offsets = dict(
        zip(files_per_month, accumulate(files_per_month.values(), initial=0))
    )
    invoice_hash = F.xxhash64("invoice_no", "invoice_date_key", "customer_key")
    partition_id = map_lookup("invoice_month", partition_offsets) + F.pmod(
        invoice_hash, map_lookup("invoice_month", files_per_month)
    )
    partitioned_df = rows.withColumn("file", partition_id.cast("int")).repartitionById(
        sum(files_per_month.values()), "file"
    )
    grouped = partitioned_df.groupBy("file", *LINE_COLUMNS, "invoice_month")
    return conform(
        grouped.agg(F.min("loaded_at").alias("loaded_at")), MONTHLY_SALES_SCHEMA
    )


def sales_month_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery_starts: Sequence[date] = (date(2019, 1, 1),),
) -> DataFrame:
    """Load sales rows by invoice month, handling late-arriving and duplicate lines, and return a monthly summary.

    Each date in ``delivery_starts`` begins a new delivery. Writes ``sales`` and
    ``sales_quarantine``; quarantined rows are reported as month -1.
    """
    folder = resolve_output_folder(spark, output_dir)
    for delivery in split_by_time(
        read_table(spark, data_dir, "fact_sales"), "loaded_at", delivery_starts
    ):
        merge_sales_delivery(delivery, folder)
    return (
        read_monthly_sales(spark, f"{folder}/sales")
        .unionByName(read_monthly_sales(spark, f"{folder}/sales_quarantine"))
        .groupBy("invoice_month")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            revenue_sum().alias("revenue"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
