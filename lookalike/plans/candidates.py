"""Candidate list generation, suppression and conversion tracking based on sales lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.dates import key_to_date
from lookalike.operators.joins import bloom_filter_settings, semi_join, skew_join
from lookalike.plans.cohort import (
    LUBRICANTS,
    in_cohort,
    is_purchase,
    is_recent,
    line_digest,
    revenue_sum,
)
from lookalike.plans.linking import (
    read_buyer_enterprises,
    read_links,
    read_deduped_firmographics,
    read_memberships,
)
from lookalike.session import session_settings
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.schemas import ATTRIBUTE_COLUMNS
from lookalike.sources.tables import (
    drop_materialized,
    materialize,
    read_table,
    write_table,
)


def prospect_suppression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = presets.AS_OF_DATE,
) -> DataFrame:
    """Flag candidates that are existing buyers or duplicates, to avoid unnecessary calls.

    Writes the unsuppressed rows, with all their columns, to ``open_prospects``.
    """
    prospects = read_table(spark, data_dir, "prospects")
    cohort_lines = read_table(spark, data_dir, "fact_sales").filter(in_cohort(as_of))
    known_buyers = read_buyer_enterprises(spark, data_dir).selectExpr(
        "enterprise_key", "true AS known"
    )
    recent_buyers = semi_join(read_links(spark, data_dir), cohort_lines, "customer_key")
    enterprise_flags = (
        prospects.select("enterprise_key", "row_ord")
        .unionByName(known_buyers, allowMissingColumns=True)
        .unionByName(
            recent_buyers.selectExpr("enterprise_key", "true AS recent"),
            allowMissingColumns=True,
        )
        .groupBy("enterprise_key")
        .agg(
            F.min("row_ord").alias("first_row"),
            F.some("known").alias("known"),
            F.some("recent").alias("recent"),
        )
    )
    status_expr = """CASE
        WHEN enterprise_key IS NULL THEN 'no_key'
        WHEN known THEN 'known_buyer'
        WHEN recent THEN 'recent_buyer'
        WHEN row_ord > first_row THEN 'repeat'
        ELSE 'open'
    END AS status"""
    flagged_prospects = skew_join(
        prospects.select("row_ord", "enterprise_key"),
        enterprise_flags,
        "enterprise_key",
        "left",
    )
    statuses = materialize(
        flagged_prospects.selectExpr("row_ord", "enterprise_key", status_expr)
    )
    open_prospects = prospects.join(
        statuses.filter("status = 'open'"), "row_ord", "left_semi"
    )
    write_table(
        open_prospects, f"{resolve_output_folder(spark, output_dir)}/open_prospects"
    )
    return statuses


def enterprise_sales_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = tuple(range(presets.AS_OF_YEAR - 3, presets.AS_OF_YEAR)),
) -> DataFrame:
    """Sum each enterprise's lubricant and other revenue by year, over deduplicated sales lines.

    Each account is attributed to its first linked enterprise; unlinked lines are grouped under a null key. Lines are
    deduplicated by ``line_digest`` to avoid shuffling address and product text. Writes ``sales_history``.
    """
    year = F.expr("invoice_date_key DIV 10000")
    is_lubes = F.col("product_segmentation").eqNullSafe(LUBRICANTS)
    revenue_columns = {
        f"{category}_yr{target_year % 100:02}": F.when(
            condition & (F.col("year") == target_year), F.col("revenue")
        )
        for category, condition in (
            ("lubes", F.col("is_lubes")),
            ("other", ~F.col("is_lubes")),
        )
        for target_year in years
    }
    account_revenue = (
        read_table(spark, data_dir, "fact_sales")
        .filter(
            F.col("invoice_date_key").between(
                min(years) * 10_000 + 101, max(years) * 10_000 + 1231
            )
        )
        .filter(year.isin(*years))
        .select(
            "customer_key",
            year.alias("year"),
            is_lubes.alias("is_lubes"),
            "revenue",
            line_digest(),
        )
        .distinct()
        .groupBy("customer_key")
        .agg(*(F.sum(revenue).alias(name) for name, revenue in revenue_columns.items()))
    )
    first_links = (
        read_links(spark, data_dir)
        .dropna()
        .groupBy("customer_key")
        .agg(F.min_by("enterprise_key", "link_row").alias("enterprise_key"))
    )
    history = (
        account_revenue.join(first_links, "customer_key", "left")
        .groupBy("enterprise_key")
        .agg(
            F.count("customer_key").alias("accounts"),
            *(revenue_sum(name).alias(name) for name in revenue_columns),
        )
        .withColumn(
            "total_rev", F.expr(" + ".join(revenue_columns)).cast("decimal(24,2)")
        )
    )
    return write_table(
        history, f"{resolve_output_folder(spark, output_dir)}/sales_history"
    )


def cross_sell_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = presets.AS_OF_DATE,
) -> DataFrame:
    """List enterprises with purchases in the last year, but no lubricant purchases on any of their accounts.

    Sales lines are not deduplicated. Writes ``cross_sell_candidates`` with all attributes.
    """
    account_sales = (
        read_table(spark, data_dir, "fact_sales")
        .filter(is_recent(as_of))
        .groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("revenue").alias("revenue"),
            F.max("invoice_date_key").alias("last_date_key"),
            F.bool_or(F.col("product_segmentation").eqNullSafe(LUBRICANTS)).alias(
                "buys_lubes"
            ),
        )
    )
    active_enterprises = materialize(
        skew_join(read_memberships(spark, data_dir), account_sales, "customer_key")
        .groupBy("enterprise_key")
        .agg(
            F.count(F.lit(1)).alias("active_accounts"),
            F.sum("line_count").alias("line_count"),
            revenue_sum().alias("revenue"),
            F.max("last_date_key").alias("last_date_key"),
            F.count_if("buys_lubes").alias("lubes_accounts"),
        )
    )
    # Filtering a materialized table lets Spark inject a Bloom filter that drops non-candidate firmographics before the shuffle.
    candidates = active_enterprises.filter("lubes_accounts = 0").drop("lubes_accounts")
    enriched_candidates = candidates.join(
        read_deduped_firmographics(spark, data_dir), "enterprise_key", "left"
    )
    path = f"{resolve_output_folder(spark, output_dir)}/cross_sell_candidates"
    with session_settings(spark, bloom_filter_settings(candidates.count())):
        stored_candidates = write_table(
            enriched_candidates.select(*candidates.columns, *ATTRIBUTE_COLUMNS), path
        )
    drop_materialized(active_enterprises)
    return stored_candidates.select(
        *candidates.columns, "be_company_name", "be_primary_sic_code"
    )


def prospect_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = presets.CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Track which listed enterprises purchased the product within ``window_days`` after their first listing.

    Sales lines are not deduplicated.
    """
    first_listings = (
        read_table(spark, data_dir, "prospects")
        .filter("enterprise_key IS NOT NULL")
        .groupBy("enterprise_key")
        .agg(F.min("listed_at").cast("date").alias("listed_on"))
    )
    daily_purchases = (
        read_table(spark, data_dir, "fact_sales")
        .filter(is_purchase())
        .groupBy("customer_key", "invoice_date_key")
        .count()
        .withColumn("day", key_to_date("invoice_date_key"))
    )
    listed_accounts = skew_join(
        read_memberships(spark, data_dir), first_listings, "enterprise_key"
    )
    listing_keys = ["customer_key", "listed_on"]
    window_filter = f"FILTER (WHERE wait BETWEEN 1 AND {window_days})"
    # Both sides have one row per account and day, which bounds the join fan-out regardless of an account's line and link counts.
    outcomes = (
        listed_accounts.select(*listing_keys)
        .distinct()
        .join(daily_purchases, "customer_key")
        .withColumn("wait", F.datediff("day", "listed_on"))
        .groupBy(*listing_keys)
        .agg(
            F.expr(f"sum(count) {window_filter} AS lines"),
            F.expr(f"min(wait) {window_filter} AS first_wait"),
            F.expr("min(wait) <= 0 AS was_buying"),
        )
    )
    status_expr = "CASE WHEN bool_or(was_buying) THEN 'already_buying' WHEN sum(lines) > 0 THEN 'converted' ELSE 'open' END"
    return (
        first_listings.unionByName(
            skew_join(listed_accounts, outcomes, listing_keys), allowMissingColumns=True
        )
        .groupBy("enterprise_key", "listed_on")
        .agg(
            F.expr("coalesce(sum(lines), 0) AS window_lines"),
            F.min("first_wait").alias("days_to_purchase"),
            F.expr(status_expr).alias("status"),
        )
    )
