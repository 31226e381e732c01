"""Sketch-based approximate aggregations, for metrics whose exact computation would shuffle every value."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.dates import month_key
from lookalike.operators.profiling import unpivot_numeric_columns
from lookalike.plans.cohort import invoice_day, is_purchase
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.schemas import CATEGORY_COLUMNS, MEASURE_COLUMNS
from lookalike.sources.tables import read_table, write_table

# HyperLogLog with 2^13 buckets has a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13
ALL_WAREHOUSES_KEY = -1

# Table-wide sketches are merged in two stages, so that no single task receives a sketch from every partition.
NUM_MERGE_TASKS = 512

LONG_TAILED_COLUMNS = (
    "be_abi_number",
    "be_web_address_url",
    "be_primary_sic_code",
    "be_naics_code8",
    "be_yellow_page_code",
)


def approx_level_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality per state and overall, to flag those too large to encode."""
    # Hash the values first, because the HLL sketch ignores empty strings.
    hash_exprs = (
        f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
        for name in CATEGORY_COLUMNS
    )
    sketch_aggs = (
        F.expr(
            f"struct(count({name}) AS filled, hll_sketch_agg({name}, {HLL_LG_CONFIG_K}) AS sketch) AS {name}"
        )
        for name in CATEGORY_COLUMNS
    )
    return (
        read_table(spark, data_dir, "firmographics")
        .selectExpr("be_primary_state_abbreviation AS state", *hash_exprs)
        .groupBy("state")
        .agg(*sketch_aggs)
        .unpivot("state", list(CATEGORY_COLUMNS), "column_name", "summary")
        .groupingSets(
            [["column_name", "state"], ["column_name"]], "column_name", "state"
        )
        .agg(
            (F.grouping("state") == 1).alias("all_states"),
            F.sum("summary.filled").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("summary.sketch")).alias(
                "distinct_estimate"
            ),
        )
        .select(
            "column_name", "all_states", "state", "filled_rows", "distinct_estimate"
        )
    )


def approx_frequent_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = LONG_TAILED_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values frequent enough to be category levels, without exact counts of the long tail.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count, here under
    a tenth of ``min_share``. A reporting threshold of 0.75 * ``min_share`` therefore includes every value
    that reaches ``min_share`` and excludes every value below half of it.
    """
    num_counters = math.ceil(40 / min_share)
    report_threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    values_df = read_table(spark, data_dir, "firmographics").select(
        *(presets.CATEGORY_BY_COLUMN[name].value().alias(name) for name in columns)
    )
    sketch_aggs = (
        F.expr(f"approx_top_k_accumulate({name}, {num_counters}) AS {name}")
        for name in columns
    )
    top_k_aggs = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {num_counters}), {top_k}) AS {name}"
        )
        for name in columns
    )
    return (
        values_df.groupBy(F.spark_partition_id() % NUM_MERGE_TASKS)
        .agg(F.count(F.lit(1)).alias("rows"), *sketch_aggs)
        .groupBy(F.lit("table"))
        .agg(F.sum("rows").alias("total_rows"), *top_k_aggs)
        .unpivot("total_rows", list(columns), "column_name", "top")
        .select("column_name", "total_rows", F.inline("top"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= report_threshold * F.col("total_rows"))
        )
        .selectExpr(
            "column_name", "item AS level", "count AS count_estimate", "total_rows"
        )
    )


def approx_measure_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate percentiles of the prospects' numeric columns by group, with a rank error of about 1 / ``accuracy``."""
    prospects = read_table(spark, data_dir, "prospects")
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        unpivot_numeric_columns(
            prospects, [*MEASURE_COLUMNS, "total_rev"], keep=["customer_group"]
        )
        .groupBy("customer_group", "column_name")
        .agg(F.count("value").alias("value_count"), estimates.alias("estimates"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates")).alias(
                "percent", "estimate"
            ),
        )
        .select("customer_group", "column_name", "percent", "value_count", "estimate")
    )


def estimate_buyer_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing-year distinct buyers, per warehouse and overall, from the monthly sketches."""
    current_month_filter = "FILTER (WHERE age = 0)"
    return (
        monthly_sketches.withColumn(
            "warehouse_key",
            F.explode(F.array("warehouse_key", F.lit(ALL_WAREHOUSES_KEY))),
        )
        .withColumn("age", F.expr("explode(sequence(0, 11))"))
        .groupBy(
            "warehouse_key",
            month_key(F.add_months("month_start", "age")).alias("invoice_month"),
        )
        .agg(
            F.expr(f"sum(line_count) {current_month_filter} AS line_count"),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(buyers) {current_month_filter}) AS month_buyers"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS year_buyers"),
        )
        .filter("line_count > 0")
    )


def approx_buyer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct buying accounts of each warehouse, by month and by trailing year.

    Writes one sketch per warehouse and month to ``monthly_buyer_sketches``.
    """
    monthly_sketches = (
        read_table(spark, data_dir, "fact_sales")
        .filter(is_purchase() & invoice_day().isNotNull())
        .groupBy("warehouse_key", F.trunc(invoice_day(), "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.hll_sketch_agg("customer_key", HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    return estimate_buyer_reach(
        write_table(
            monthly_sketches,
            f"{resolve_output_folder(spark, output_dir)}/monthly_buyer_sketches",
        )
    )
