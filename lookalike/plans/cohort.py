"""Buyer cohort definition and reports: the sales lines that qualify an account as a buyer of the product."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.columns import all_of
from lookalike.functions.dates import date_key, date_key_offset, key_to_date, month_end
from lookalike.functions.keys import cast_text, strip_leading_zeros
from lookalike.functions.text import contains, is_one_of, matches_fully, pattern_flag
from lookalike.sources.csv_files import write_csv
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.schemas import FACT_SALES_SCHEMA
from lookalike.sources.tables import materialize, read_table, register_view, read_view

# Substring of product_category that identifies the branded product.
BRAND_MARKER = "MOB"

LUBRICANTS = "LUBES"

# The secondary source system, whose buyers' sales are not in the sales view, and the buyer list's CSV headers.
SECONDARY_SOURCE_SYSTEM = "Lubes"
BUYER_LIST_HEADERS = {"source_system": "source", "source_system_id": "sourcesystemid"}

# A line may be reloaded later, so its deduplication key is every column except the load timestamp.
LINE_COLUMNS = tuple(name for name in FACT_SALES_SCHEMA if name != "loaded_at")


class Condition(NamedTuple):
    """A predicate on one column of a sales line; evaluates to null when that column is null."""

    column: str
    test: Column


@dataclass(frozen=True)
class Cohort:
    """Criteria for qualifying sales. The defaults exclude the distributor's own account and two kinds of product group.

    A group is excluded if it is one of ``excluded_groups`` or contains one of ``excluded_group_parts``.
    """

    product_lines: Sequence[str] = (presets.PRODUCT_LINE,)
    warehouses: Sequence[int] = (2, 9, 19, 23, 37, 55)
    excluded_accounts: Sequence[int] = (6559,)
    excluded_groups: Sequence[str] = ("LBTY",)
    excluded_group_parts: Sequence[str] = ("TE",)


def cohort_conditions(
    as_of: date | None, cohort: Cohort = Cohort(), ignore_case: bool = False
) -> list[Condition]:
    """Return the filters for lubricants trucked from a warehouse to an open, non-national account, restricted by ``cohort``.

    If ``as_of`` is given, the invoice must also be dated at most a year before it; later invoices are included.
    """

    def text_condition(column: str, *allowed_values: str) -> Condition:
        return Condition(column, is_one_of(column, allowed_values, ignore_case))

    date_conditions = [Condition("invoice_date_key", is_recent(as_of))] if as_of else []
    excluded_substrings = cohort.excluded_group_parts
    return [
        text_condition("product_segmentation", LUBRICANTS),
        Condition(
            "customer_key", ~F.col("customer_key").isin(*cohort.excluded_accounts)
        ),
        Condition("is_closed", F.col("is_closed") == 0),
        text_condition("is_national_account", "N"),
        text_condition("mode_of_transport_code", "TRK"),
        text_condition("warehouse_type", "Warehouse"),
        Condition("warehouse_key", F.col("warehouse_key").isin(*cohort.warehouses)),
        *date_conditions,
        text_condition("product_sub_category", *cohort.product_lines),
        Condition(
            "product_group",
            ~is_one_of("product_group", cohort.excluded_groups, ignore_case),
        ),
        *(
            Condition(
                "product_group", ~contains("product_group", substring, ignore_case)
            )
            for substring in excluded_substrings
        ),
    ]


def is_recent(as_of: date, key_column: str = "invoice_date_key") -> Column:
    """Return whether a date key is no earlier than one year before ``as_of``."""
    return F.col(key_column) >= date_key_offset(as_of)


def in_cohort(
    as_of: date | None, cohort: Cohort = Cohort(), ignore_case: bool = False
) -> Column:
    """Return whether a sales line meets all of ``cohort_conditions``."""
    return all_of(
        condition.test for condition in cohort_conditions(as_of, cohort, ignore_case)
    )


def is_purchase() -> Column:
    """Return whether a sales line is a purchase of the product, regardless of its date."""
    return in_cohort(as_of=None)


def invoice_day() -> Column:
    """Return the invoice date, or null for invalid date keys and sentinel values such as 99991231."""
    return key_to_date("invoice_date_key", 1900, 2099)


def is_branded(ignore_case: bool = False) -> Column:
    """Return the ``is_mob`` flag: 1 for a line of the branded product, otherwise 0."""
    return pattern_flag("product_category", BRAND_MARKER, ignore_case).alias("is_mob")


def line_digest() -> Column:
    """Return ``line_digest``, the SHA-256 hash of ``LINE_COLUMNS``, as a 32-byte deduplication key.

    Strings are cast to binary because JSON serialization would replace all invalid UTF-8 with the same character.
    """
    values = (
        (
            F.col(name).cast("binary")
            if FACT_SALES_SCHEMA[name] == "string"
            else F.col(name)
        )
        for name in LINE_COLUMNS
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("line_digest")


def revenue_sum(revenue: Column | str = "revenue") -> Column:
    """Sum revenue, returning 0 instead of null."""
    return F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(24,2)")


def sales_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = presets.AS_OF_DATE,
    cohort: Cohort = Cohort(),
    view: str | None = None,
) -> DataFrame:
    """Select the last year's qualifying sales lines, whose accounts are the product's known buyers.

    ``view`` names the sales view in the catalog; if omitted, the input table is registered as a view.
    """
    sales = read_view(
        spark, view or register_view(spark, data_dir, "fact_sales"), FACT_SALES_SCHEMA
    )
    return sales.filter(in_cohort(as_of, cohort)).select(
        F.lit(presets.SALES_SOURCE_SYSTEM).alias("source_system"),
        cast_text("customer_id").alias("source_system_id"),
        *(
            name
            for name in FACT_SALES_SCHEMA
            if name.startswith(("customer_addr", "product_"))
        ),
        is_branded(),
    )


def buyer_list_consolidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = presets.AS_OF_DATE,
    cohort: Cohort = Cohort(),
) -> DataFrame:
    """Rebuild the buyer list from the cohort and the secondary source system's buyers, flagging new entries.

    Writes ``buyer_list_csv``.
    """
    keys = list(BUYER_LIST_HEADERS)
    known_buyers = (
        read_table(spark, data_dir, "known_buyers")
        .filter(matches_fully("source_system_id", "[0-9]+"))
        .withColumn("source_system_id", strip_leading_zeros("source_system_id"))
        .select(
            *keys,
            (F.col("source_system") == SECONDARY_SOURCE_SYSTEM).alias("belongs"),
            F.lit(False).alias("is_new"),
        )
    )
    cohort_lines = sales_cohort(spark, data_dir, as_of=as_of, cohort=cohort)
    cohort_buyers = cohort_lines.selectExpr(*keys, "true AS belongs", "true AS is_new")
    grouped_buyers = cohort_buyers.dropna().unionByName(known_buyers).groupBy(*keys)
    flags = F.bool_or("belongs").alias("belongs"), F.bool_and("is_new").alias("is_new")
    buyers = materialize(grouped_buyers.agg(*flags).filter("belongs").drop("belongs"))
    write_csv(
        buyers.select(*keys),
        f"{resolve_output_folder(spark, output_dir)}/buyer_list_csv",
        headers=BUYER_LIST_HEADERS,
    )
    return buyers


def cohort_filter_funnel(
    spark: SparkSession, data_dir: str, *, as_of: date = presets.AS_OF_DATE
) -> DataFrame:
    """For each cohort condition, count the lines that pass it, remain after it, or fail only that condition."""
    conditions = cohort_conditions(as_of)
    failure_mask = sum(
        F.when(predicate, 0).otherwise(1 << step)
        for step, (_, predicate) in enumerate(conditions)
    )
    null_mask = sum(
        F.nvl2(column, F.lit(0), F.lit(1 << step))
        for step, (column, _) in enumerate(conditions)
    )
    # Grouping by bitmasks, with one bit per condition, reduces the table to a few failure patterns.
    mask_groups = read_table(spark, data_dir, "fact_sales").groupBy(
        failure_mask.alias("failed"), null_mask.alias("unknown")
    )

    def count_lines_sql(predicate: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {predicate}), 0)"

    step_exprs = (f"""struct(
            {step + 1} AS step_no,
            '{column}' AS column_name,
            {count_lines_sql(f"failed & {1 << step} = 0")} AS passing,
            {count_lines_sql(f"unknown & {1 << step} > 0")} AS null_rows,
            {count_lines_sql(f"failed % {2 << step} = 0")} AS remaining,
            {count_lines_sql(f"failed = {1 << step}")} AS only_failure
        )""" for step, (column, _) in enumerate(conditions))
    return (
        mask_groups.count()
        .agg(F.array(*map(F.expr, step_exprs)).alias("steps"))
        .select(F.inline("steps"))
    )


def sales_cohort_ignoring_case(
    spark: SparkSession, data_dir: str, *, as_of: date = presets.AS_OF_DATE
) -> DataFrame:
    """Compare cohort membership under exact matching and under a collation that ignores case and trailing spaces."""
    comparison = read_table(spark, data_dir, "fact_sales").select(
        "invoice_no",
        "line_no",
        "customer_key",
        "product_group",
        is_branded(ignore_case=True),
        in_cohort(as_of).alias("in_exact"),
        in_cohort(as_of, ignore_case=True).alias("in_relaxed"),
    )
    return comparison.filter("in_exact OR in_relaxed").fillna(
        False, ["in_exact", "in_relaxed"]
    )


def read_segment_lines(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Read the cohort's sales lines for all product lines, renaming ``product_sub_category`` to ``segment``."""
    cohort_lines = read_table(spark, data_dir, "fact_sales").filter(
        in_cohort(as_of, Cohort(presets.PRODUCT_LINES))
    )
    return cohort_lines.withColumnRenamed("product_sub_category", "segment")


def segment_buyers(
    spark: SparkSession, data_dir: str, *, as_of: date = presets.AS_OF_DATE
) -> DataFrame:
    """Aggregate the last year's sales by product line and account, including the share of branded lines."""
    return (
        read_segment_lines(spark, data_dir, as_of)
        .groupBy("segment", "customer_key")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.count_distinct("customer_address_key").alias("ship_tos"),
            revenue_sum().alias("revenue"),
            F.avg(is_branded()).alias("mob_share"),
            F.min("invoice_date_key").alias("first_date_key"),
            F.max("invoice_date_key").alias("last_date_key"),
        )
    )


def rolling_cohort_months(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = presets.AS_OF_DATE,
    months: int = 27,
) -> DataFrame:
    """Recompute the trailing-year cohort at each month end, counting the buyers who enter and lapse.

    Month 0 precedes the reporting period and is used only as the baseline for month 1.
    """
    month_ends = [month_end(as_of, month - months) for month in range(months + 1)]
    end_keys = F.lit([date_key(end) for end in month_ends])
    cutoff_keys = F.lit([date_key_offset(end) for end in month_ends])
    invoice_date_key = F.col("invoice_date_key")
    # Each line counts toward a contiguous range of months, so pre-aggregate by range before exploding into months.
    month_ranges = (
        read_table(spark, data_dir, "fact_sales")
        .filter(
            is_purchase()
            & invoice_date_key.between(
                date_key_offset(month_ends[0]), date_key(month_ends[-1])
            )
        )
        .select(
            "customer_key",
            F.size(
                F.filter(end_keys, lambda end_key: end_key < invoice_date_key)
            ).alias("first"),
            F.size(
                F.filter(cutoff_keys, lambda cutoff_key: cutoff_key <= invoice_date_key)
            ).alias("after"),
        )
        .groupBy("customer_key", "first", "after")
        .count()
    )
    account_months = (
        month_ranges.repartition("customer_key")
        .withColumn("month", F.explode(F.sequence("first", "after")))
        .groupBy("customer_key", "month")
        .agg(
            F.expr("sum(if(month < after, count, 0)) AS lines"),
            F.expr("bool_or(month > first) AS was_buyer"),
        )
    )
    month_spine = spark.range(months + 1).selectExpr(
        "int(id) AS month", "0L AS lines", "false AS was_buyer"
    )
    return (
        account_months.drop("customer_key")
        .unionByName(month_spine)
        .filter(F.col("month").between(1, months))
        .groupBy("month")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("count_if(lines > 0) AS buyers"),
            F.expr("count_if(lines > 0 AND NOT was_buyer) AS entered"),
            F.expr("count_if(lines = 0 AND was_buyer) AS lapsed"),
        )
        .select(
            F.get(F.lit(month_ends), "month").alias("as_of"),
            F.get(cutoff_keys, "month").alias("cutoff_key"),
            "*",
        )
        .drop("month")
    )
