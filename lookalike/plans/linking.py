"""Linking buyers to accounts, accounts to enterprises, and enterprises to their firmographic attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.keys import enterprise_key, zero_pad
from lookalike.operators.encoding import roll_up_codes
from lookalike.operators.graphs import (
    connected_components,
    find_hierarchy_roots,
    build_shared_value_edges,
)
from lookalike.operators.joins import (
    left_join_attributes,
    semi_join,
    shuffle_join,
    skew_join,
)
from lookalike.operators.ordering import dedupe_keep_first
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.schemas import ATTRIBUTE_COLUMNS
from lookalike.sources.tables import materialize, read_table, write_table

ACCOUNT_NUMBER_COLUMNS = ("source_system", "source_system_id")
PROFILE_KEYS = (
    "enterprise_key",
    "buyer_row",
    *ACCOUNT_NUMBER_COLUMNS,
    "customer_key",
    "attribute_row",
)


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crosswalk as ``link_row``, ``customer_key`` and ``enterprise_key``; either key may be null."""
    return read_table(spark, data_dir, "crosswalk").select(
        F.col("row_ord").alias("link_row"),
        "customer_key",
        enterprise_key("enterprise_no").alias("enterprise_key"),
    )


def read_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct, non-null ``customer_key`` and ``enterprise_key`` pairs from the crosswalk."""
    return (
        read_links(spark, data_dir)
        .select("customer_key", "enterprise_key")
        .dropna()
        .distinct()
    )


def get_primary_accounts(links: DataFrame, enterprises: DataFrame) -> DataFrame:
    """Return the ``customer_key`` of each given enterprise's first link, even if null; omit unlinked enterprises."""
    matched_links = semi_join(links, enterprises, "enterprise_key")
    return matched_links.groupBy("enterprise_key").agg(
        F.min_by("customer_key", "link_row").alias("customer_key")
    )


def dedupe_firmographics(firmographics: DataFrame) -> DataFrame:
    """Keep the first row per non-null ``enterprise_key``, renaming its ``row_ord`` to ``attribute_row``."""
    keyed_firmographics = firmographics.filter("enterprise_key IS NOT NULL")
    return dedupe_keep_first(
        keyed_firmographics, ["enterprise_key"], ["row_ord"]
    ).withColumnRenamed("row_ord", "attribute_row")


def read_deduped_firmographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the firmographics table, deduplicated to one row per enterprise by ``dedupe_firmographics``."""
    return dedupe_firmographics(read_table(spark, data_dir, "firmographics"))


def pad_account_numbers(buyer_list: DataFrame) -> DataFrame:
    """Zero-pad a buyer list's account numbers to match the format in ``dim_customer``."""
    return buyer_list.withColumn("source_system_id", zero_pad("source_system_id"))


def resolve_enterprises(
    buyer_list: DataFrame, accounts: DataFrame, links: DataFrame
) -> DataFrame:
    """Resolve buyers to enterprises, keeping the first buyer row for each. Unlinked accounts share a null key.

    Buyer rows are deduplicated before each join to avoid many-to-many fan-out. Neither the buyer list nor the
    links are broadcast: their files compress so well that Spark would underestimate the size of millions of keys.
    """
    deduped_buyers = (
        pad_account_numbers(buyer_list)
        .groupBy(*ACCOUNT_NUMBER_COLUMNS)
        .agg(F.min("row_ord").alias("buyer_row"))
    )
    buyer_accounts = shuffle_join(
        accounts, deduped_buyers, ACCOUNT_NUMBER_COLUMNS
    ).select("buyer_row", *ACCOUNT_NUMBER_COLUMNS, "customer_key")
    linked = left_join_attributes(buyer_accounts, links.hint("merge"), "customer_key")
    return dedupe_keep_first(linked, ["enterprise_key"], ["buyer_row", "customer_key"])


def read_buyer_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known buyers and map them to enterprises with ``resolve_enterprises``."""
    buyer_list, accounts = (
        read_table(spark, data_dir, name) for name in ("known_buyers", "dim_customer")
    )
    return resolve_enterprises(buyer_list, accounts, read_links(spark, data_dir))


def build_profiles(enterprises: DataFrame, firmographics: DataFrame) -> DataFrame:
    """Left-join deduplicated firmographics to rows with a unique ``enterprise_key``, and roll up industry codes.

    ``enterprises`` is materialised first, so that the wide firmographics table is filtered to its keys before any sort.
    """
    target_enterprises = materialize(enterprises)
    attributes = dedupe_firmographics(
        skew_join(firmographics, target_enterprises, "enterprise_key", "left_semi")
    )
    return roll_up_codes(
        target_enterprises.join(attributes, "enterprise_key", "left"),
        presets.CATEGORIES,
    )


def link_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the buyer profiles: one row per buying enterprise with all its attributes."""
    profiles = build_profiles(
        read_buyer_enterprises(spark, data_dir),
        read_table(spark, data_dir, "firmographics"),
    )
    return profiles.selectExpr(*PROFILE_KEYS, *ATTRIBUTE_COLUMNS)


def buyer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one row of firmographic attributes for each enterprise linked to a known buyer.

    Writes ``buyer_profiles`` with all attributes, and returns the keys and the main attributes.
    """
    profiles = write_table(
        link_buyers(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/buyer_profiles",
    )
    return profiles.select(
        *PROFILE_KEYS,
        "be_company_name",
        "be_primary_sic_code",
        "be_naics_code8",
        "be_location_employees",
    )


def buyer_link_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the link status of every row in the buyer list, so that unmatched buyers can be fixed.

    Writes the rows whose status is not 'linked' to ``link_review``.
    """
    buyer_list = pad_account_numbers(read_table(spark, data_dir, "known_buyers"))
    accounts = semi_join(
        read_table(spark, data_dir, "dim_customer"), buyer_list, ACCOUNT_NUMBER_COLUMNS
    )
    accounts = accounts.select(*ACCOUNT_NUMBER_COLUMNS, "customer_key")
    firmographic_keys = (
        read_table(spark, data_dir, "firmographics")
        .selectExpr("enterprise_key", "1 AS described")
        .distinct()
    )
    enterprises = skew_join(
        read_links(spark, data_dir).dropna(), accounts, "customer_key"
    )
    linked_enterprises = skew_join(
        enterprises.select(*ACCOUNT_NUMBER_COLUMNS, "enterprise_key").distinct(),
        firmographic_keys,
        "enterprise_key",
        "left",
    )
    count_columns = {
        "account_count": "customer_key",
        "enterprise_count": "enterprise_key",
        "described_count": "described",
    }
    counts = (
        accounts.unionByName(linked_enterprises, allowMissingColumns=True)
        .groupBy(*ACCOUNT_NUMBER_COLUMNS)
        .agg(*(F.count(column).alias(name) for name, column in count_columns.items()))
    )
    status_sql = """CASE
        WHEN account_count = 0 THEN 'no_account'
        WHEN enterprise_count = 0 THEN 'no_enterprise'
        WHEN described_count = 0 THEN 'no_attributes'
        WHEN enterprise_count > 1 THEN 'ambiguous'
        ELSE 'linked'
    END AS status"""
    audit = materialize(
        skew_join(buyer_list, counts, ACCOUNT_NUMBER_COLUMNS, "left")
        .fillna(0, list(count_columns))
        .selectExpr(
            "row_ord",
            "source_system",
            "source_system_id AS padded_id",
            *count_columns,
            status_sql,
        )
    )
    write_table(
        audit.filter("status <> 'linked'"),
        f"{resolve_output_folder(spark, output_dir)}/link_review",
    )
    return audit


def account_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each account to all its links and firmographic rows, keeping both tables' phone numbers."""
    attributes = read_table(spark, data_dir, "firmographics").withColumnRenamed(
        "row_ord", "attribute_row"
    )
    linked = left_join_attributes(
        read_table(spark, data_dir, "dim_customer"),
        read_links(spark, data_dir),
        "customer_key",
    )
    return left_join_attributes(linked, attributes, "enterprise_key").select(
        "customer_key",
        "link_row",
        "attribute_row",
        "enterprise_key",
        "customer_name",
        "customer_phone_x",
        "customer_phone_y",
        "be_company_name",
        "be_primary_sic_code",
        "be_location_employees",
    )


def enterprise_primary_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enterprise's primary contact account, with its link and distinct account counts."""
    enterprises = (
        read_links(spark, data_dir)
        .filter("enterprise_key IS NOT NULL")
        .groupBy("enterprise_key")
        .agg(
            F.min_by("customer_key", "link_row").alias("customer_key"),
            F.count(F.lit(1)).alias("link_count"),
            F.count_distinct("customer_key").alias("account_count"),
        )
    )
    customer_names = read_table(spark, data_dir, "dim_customer").selectExpr(
        "customer_key", "customer_name", "1 AS found"
    )
    return skew_join(enterprises, customer_names, "customer_key", "left").selectExpr(
        "enterprise_key",
        "customer_key",
        "found IS NOT NULL AS in_dimension",
        "customer_name",
        "link_count",
        "account_count",
    )


def enterprise_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster enterprises into connected components by shared accounts; each cluster is probably one business."""
    links = read_links(spark, data_dir).filter("enterprise_key IS NOT NULL")
    components = connected_components(
        build_shared_value_edges(links, "enterprise_key", "customer_key")
    )
    # An account's enterprises are all in one cluster, so assign it to the lowest key to avoid double counting.
    account_assignments = (
        links.dropna()
        .groupBy("customer_key")
        .agg(F.min("enterprise_key").alias("enterprise_key"))
    )
    enterprises = (
        links.select("enterprise_key")
        .unionByName(account_assignments, allowMissingColumns=True)
        .groupBy("enterprise_key")
        .agg(F.count("customer_key").alias("accounts"))
    )
    cluster_members = materialize(
        enterprises.join(
            components, F.expr("enterprise_key = node"), "left"
        ).selectExpr(
            "enterprise_key",
            "coalesce(component, enterprise_key) AS cluster_key",
            "accounts",
        )
    )
    cluster_sizes = cluster_members.groupBy("cluster_key").agg(
        F.count(F.lit(1)).alias("cluster_enterprises"),
        F.sum("accounts").alias("cluster_accounts"),
    )
    return skew_join(cluster_members, cluster_sizes, "cluster_key").select(
        "enterprise_key", *cluster_sizes.columns
    )


def corporate_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each business to its ultimate parent, to find corporate families that already include a buyer."""
    businesses = (
        read_table(spark, data_dir, "firmographics")
        .filter("be_abi_number IS NOT NULL")
        .groupBy(F.col("be_abi_number").alias("node"))
        .agg(F.min_by("be_parent_number", "row_ord").alias("parent"))
    )
    hierarchy = find_hierarchy_roots(businesses)
    buyer_counts = (
        link_buyers(spark, data_dir)
        .groupBy(F.col("be_abi_number").alias("node"))
        .count()
    )
    families = (
        hierarchy.join(buyer_counts, "node", "left")
        .groupBy("root")
        .agg(
            F.count(F.lit(1)).alias("family_size"),
            F.expr("coalesce(sum(count), 0) AS family_buyers"),
        )
    )
    return skew_join(hierarchy, families, "root", "left").selectExpr(
        "node AS be_abi_number",
        "root AS root_number",
        "depth",
        "family_size",
        "family_buyers",
    )
