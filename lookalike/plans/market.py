"""Reports that compare buyers with the overall market and with prospects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.dates import month_key
from lookalike.operators.encoding import assign_levels, count_categories, count_levels
from lookalike.operators.profiling import histogram, unpivot_numeric_columns
from lookalike.operators.selection import select_columns
from lookalike.plans.features import materialise_profiles
from lookalike.plans.linking import (
    read_buyer_enterprises,
    link_buyers,
    read_deduped_firmographics,
)
from lookalike.sources.schemas import CATEGORY_COLUMNS, MEASURE_COLUMNS
from lookalike.sources.tables import materialize, read_table

INDUSTRY_CATEGORY = presets.CATEGORY_BY_COLUMN["be_primary_sic_code"]


def read_market_with_buyer_flag(
    spark: SparkSession, data_dir: str, buyers: DataFrame
) -> DataFrame:
    """Read the deduplicated firmographics, with ``is_buyer`` true for enterprises in ``buyers`` and null otherwise."""
    buyer_flags = buyers.selectExpr("enterprise_key", "true AS is_buyer")
    return read_deduped_firmographics(spark, data_dir).join(
        buyer_flags, "enterprise_key", "left"
    )


def buyer_industry_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of existing buyers by industry, grouping rare industries under one label."""
    sic_codes = materialize(
        link_buyers(spark, data_dir).select(INDUSTRY_CATEGORY.column)
    )
    buyer_count = sic_codes.count()
    return count_levels(sic_codes, [INDUSTRY_CATEGORY], buyer_count).selectExpr(
        "level AS sic_level",
        "row_count AS buyers",
        "value_count AS code_count",
        f"row_count / {buyer_count} AS share",
    )


def industry_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market penetration (buyers / enterprises) by state and industry, with subtotals."""
    counts_df = (
        read_market_with_buyer_flag(
            spark, data_dir, read_buyer_enterprises(spark, data_dir)
        )
        .groupBy(
            F.col("be_primary_state_abbreviation").alias("state"),
            INDUSTRY_CATEGORY.value().alias("sic4"),
        )
        .agg(
            F.count(F.lit(1)).alias("enterprises"), F.count("is_buyer").alias("buyers")
        )
    )
    grain = F.get(
        F.lit(["both", "state", "industry", "all"]), F.grouping_id().cast("int")
    )
    return (
        counts_df.cube("state", "sic4")
        .agg(
            grain.alias("grain"),
            F.sum("enterprises").alias("enterprises"),
            F.sum("buyers").alias("buyers"),
        )
        .selectExpr("grain", *counts_df.columns, "buyers / enterprises AS penetration")
    )


def level_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each category level: its share of buyers divided by its share of the market."""
    profiles = materialise_profiles(spark, data_dir)
    levels = materialize(
        count_levels(profiles, presets.CATEGORIES, profiles.count())
    ).select("column_name", "level")
    market_df = materialize(
        select_columns(
            read_market_with_buyer_flag(spark, data_dir, profiles),
            ["is_buyer", *CATEGORY_COLUMNS],
        )
    )
    enterprise_count, buyer_count = market_df.agg(
        F.count(F.lit(1)), F.count("is_buyer")
    ).first()
    counts_df = assign_levels(
        count_categories(market_df, presets.CATEGORIES, ["is_buyer"]),
        levels,
        presets.CATEGORIES,
    )
    lift_sql = f"try_divide(try_divide(buyer_rows, {buyer_count}), try_divide(market_rows, {enterprise_count}))"
    return (
        counts_df.selectExpr(
            "column_name", "assigned AS level", "is_buyer", "row_count"
        )
        .groupBy("column_name", "level")
        .agg(
            F.expr("sum(row_count) AS market_rows"),
            F.expr("sum(row_count) FILTER (WHERE is_buyer) AS buyer_rows"),
        )
        .join(levels, ["column_name", "level"], "right")
        .fillna(0)
        .withColumn("lift", F.expr(lift_sql))
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between the prospect and buyer category distributions, by listing month.

    The metric is the total variation distance over the buyers' levels, plus one bucket for unseen values
    and one for null. It is 0 for identical distributions and 1 for disjoint ones.
    """
    profiles = materialise_profiles(spark, data_dir)
    buyer_count = profiles.count()
    levels = materialize(count_levels(profiles, presets.CATEGORIES, buyer_count))

    def count_by_bucket(df: DataFrame, *group_cols: str) -> DataFrame:
        assigned_df = assign_levels(
            count_categories(df, presets.CATEGORIES, group_cols),
            levels,
            presets.CATEGORIES,
        )
        bucket = F.expr(
            "if(level IS NULL, 'null', coalesce('level ' || assigned, 'unseen')) AS bucket"
        )
        return assigned_df.groupBy(*group_cols, "column_name", bucket).agg(
            F.sum("row_count").alias("rows")
        )

    prospects = read_table(spark, data_dir, "prospects").withColumn(
        "listed_month", month_key("listed_at")
    )
    month_window = Window.partitionBy("column_name", "listed_month")
    baseline_df = count_by_bucket(profiles).withColumnRenamed("rows", "buyer_rows")
    # Buckets with no prospects in a month have no row, so the second term adds their combined share of buyers.
    distance_sql = f"(sum(abs(buyer_rows / {buyer_count} - rows / prospect_rows)) + ({buyer_count} - sum(buyer_rows)) / {buyer_count}) / 2"
    return (
        count_by_bucket(prospects.filter(F.lit(buyer_count > 0)), "listed_month")
        .join(baseline_df, ["column_name", "bucket"], "left")
        .fillna(0, "buyer_rows")
        .withColumn("prospect_rows", F.sum("rows").over(month_window))
        .groupBy("column_name", "listed_month", "prospect_rows")
        .agg(F.expr(f"least({distance_sql}, 1) AS distance"))
    )


def measure_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram for each numeric attribute in the firmographics table."""
    unpivoted_df = unpivot_numeric_columns(
        read_table(spark, data_dir, "firmographics"), list(MEASURE_COLUMNS)
    )
    return histogram(unpivoted_df, "value", "column_name", bins).drop("group_rows")
