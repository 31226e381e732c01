"""Contact cleaning, data quality reports and contact list exports for the sales teams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.contact import (
    PHONE_DIGITS,
    format_phone,
    extract_phone_digits,
    scrub_phone,
)
from lookalike.functions.text import NOT_AVAILABLE, matches_fully
from lookalike.operators.contacts import (
    ADDRESS_FIELDS,
    CONTACT_FIELDS,
    clean_contacts,
    format_for_spreadsheets,
    is_contactable,
    standardise_addresses,
)
from lookalike.operators.graphs import connected_components, build_shared_value_edges
from lookalike.operators.joins import semi_join, skew_join
from lookalike.operators.ordering import with_row_index
from lookalike.plans.features import encode_buyers
from lookalike.plans.linking import get_primary_accounts, read_links
from lookalike.plans.merging import (
    to_account_versions,
    latest_versions,
    drop_tombstones,
)
from lookalike.plans.scoring import write_scores
from lookalike.plans.training import fit_model
from lookalike.sources.csv_files import read_csv, write_csv
from lookalike.sources.folders import resolve_output_folder, report_metrics
from lookalike.sources.tables import materialize, read_table, write_table

OTHER_TERRITORY = "OTHER"


def phone_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrub and format every account's phone number."""
    return read_table(spark, data_dir, "dim_customer").select(
        "customer_key",
        scrub_phone("customer_phone").alias("scrubbed"),
        format_phone("customer_phone").alias("formatted"),
    )


def address_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every account's name, address, state, country and postal code."""
    accounts = standardise_addresses(read_table(spark, data_dir, "dim_customer"))
    return accounts.select(
        "customer_key", "customer_name", *ADDRESS_FIELDS, "country_inferred"
    )


def contact_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned contact table, dropping uncontactable accounts.

    Writes ``contacts``, and the number of dropped accounts to ``contacts.json``.
    """
    folder = resolve_output_folder(spark, output_dir)
    accounts = read_table(spark, data_dir, "dim_customer")
    contacts = write_table(clean_contacts(accounts), f"{folder}/contacts")
    account_count = accounts.count()
    report_metrics(
        spark,
        f"{folder}/contacts.json",
        {"accounts": account_count, "dropped": account_count - contacts.count()},
    )
    return contacts


def build_enterprise_contacts(
    enterprises: DataFrame, links: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the cleaned contact details of each given enterprise's primary account. Only those accounts are cleaned."""
    primary_accounts = skew_join(
        get_primary_accounts(links, enterprises), accounts, "customer_key"
    )
    return clean_contacts(primary_accounts, keep=["enterprise_key"]).select(
        "enterprise_key", "customer_key", *CONTACT_FIELDS
    )


def read_contacts(
    spark: SparkSession, data_dir: str, enterprises: DataFrame
) -> DataFrame:
    """Run ``build_enterprise_contacts`` with the links and accounts read from ``data_dir``."""
    return build_enterprise_contacts(
        enterprises,
        read_links(spark, data_dir),
        read_table(spark, data_dir, "dim_customer"),
    )


def write_contact_list(
    scores: DataFrame, contacts: DataFrame, folder: str
) -> DataFrame:
    """Join stored scores to the output of ``build_enterprise_contacts``, and write ``contact_list`` and ``contact_list_csv``."""
    scored_contacts = skew_join(scores.drop("customer_key"), contacts, "enterprise_key")
    output_df = scored_contacts.selectExpr(
        "row_ord AS prospect_row",
        "enterprise_key",
        "score",
        "customer_key",
        *CONTACT_FIELDS,
    )
    stored_contacts = write_table(
        format_for_spreadsheets(output_df, numeric=["prospect_row", "score"]),
        f"{folder}/contact_list",
    )
    write_csv(stored_contacts, f"{folder}/contact_list_csv")
    return stored_contacts


def contact_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scores_dir: str | None = None,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Build the contact list by joining scored candidates to their enterprise's cleaned contact details.

    Reads scores from ``scores_dir`` if given; otherwise fits a model and writes the scores for ``group``. Writes
    ``contact_list`` and ``contact_list_csv``, with text escaped for spreadsheets.
    """
    folder = resolve_output_folder(spark, output_dir)
    if scores_dir is None:
        model = fit_model(encode_buyers(spark, data_dir))
        scores = write_scores(
            read_table(spark, data_dir, "prospects"), model, group, folder
        )
    else:
        scores = spark.read.parquet(scores_dir)
    return write_contact_list(scores, read_contacts(spark, data_dir, scores), folder)


def spreadsheet_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned contacts with a row index, escaped so that spreadsheets display the values verbatim.

    Writes ``contacts_csv`` and returns the rows read back from it.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/contacts_csv"
    contactable_accounts = read_table(spark, data_dir, "dim_customer").filter(
        is_contactable()
    )
    contacts = clean_contacts(
        with_row_index(contactable_accounts, ["customer_key"]), keep=["row_index"]
    )
    export_df = format_for_spreadsheets(
        contacts.select("row_index", "customer_key", *CONTACT_FIELDS),
        numeric=["row_index"],
    )
    headers = {"row_index": ""}
    write_csv(export_df, path, headers=headers)
    return read_csv(
        spark,
        path,
        dict(export_df.dtypes),
        headers=headers,
        null_tokens=(),
        line_end="\n",
    )


def territory_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Export the candidates' contacts partitioned by country and state, and return counts per territory.

    Overwrites all of ``territories_csv``, so no stale partitions remain from earlier runs.
    """

    def to_territory_code(column: str, code_length: int) -> Column:
        return F.when(
            matches_fully(column, f"[A-Z]{{{code_length}}}"), F.col(column)
        ).otherwise(OTHER_TERRITORY)

    path = f"{resolve_output_folder(spark, output_dir)}/territories_csv"
    candidates = read_table(spark, data_dir, "prospects").filter(
        F.col("customer_group") == group
    )
    contacts = read_contacts(spark, data_dir, candidates).withColumns(
        {
            "country": to_territory_code("mailing_country", 3),
            "state": to_territory_code("mailing_state", 2),
        }
    )
    write_csv(
        contacts.hint("rebalance", "country", "state"),
        path,
        partition_by=["country", "state"],
    )
    return (
        read_csv(spark, path, dict(contacts.dtypes), null_tokens=(), line_end="\n")
        .groupBy("country", "state")
        .agg(
            F.count(F.lit(1)).alias("enterprises"),
            F.count_distinct("customer_key").alias("accounts"),
            F.count_if(F.col("customer_phone") != NOT_AVAILABLE).alias("with_phone"),
        )
    )


def contact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts with missing or invalid contact details, by source system and state."""
    accounts = read_table(spark, data_dir, "dim_customer").withColumns(
        {
            "reachable": is_contactable(),
            "digits": extract_phone_digits(format_phone("customer_phone")),
        }
    )
    return (
        standardise_addresses(accounts)
        .groupBy("source_system", "mailing_state")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(~F.col("reachable")).alias("uncontactable"),
            F.count_if(F.col("digits") == "").alias("no_phone"),
            F.count_if(~matches_fully("digits", f"|1?[0-9]{{{PHONE_DIGITS}}}")).alias(
                "odd_phone"
            ),
            F.count_if(
                F.isnull("zip_code") | ~matches_fully("zip_code", "[0-9]{5}")
            ).alias("no_zip5"),
            F.count_if("country_inferred").alias("country_inferred"),
        )
    )


def duplicate_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share a phone number or mailing address, so that each business is contacted only once."""

    def is_populated(column: str) -> Column:
        return ~matches_fully(column, f"{NOT_AVAILABLE}| *")

    has_phone = F.length(extract_phone_digits("customer_phone")) >= PHONE_DIGITS
    has_address = is_populated("mailing_address") & is_populated("zip_code")
    contacts = materialize(
        clean_contacts(read_table(spark, data_dir, "dim_customer")).select(
            "customer_key",
            F.when(has_phone, F.array("customer_phone")).alias("phone"),
            F.when(has_address, F.array("mailing_address", "zip_code")).alias("place"),
        )
    )
    match_keys = contacts.select(
        "customer_key", F.explode(F.array("phone", "place")).alias("detail")
    )
    components = connected_components(
        build_shared_value_edges(match_keys, "customer_key", "detail")
    )
    return contacts.join(
        components.withColumnRenamed("node", "customer_key"), "customer_key", "left"
    ).selectExpr(
        "customer_key",
        "coalesce(component, customer_key) AS group_key",
        "coalesce(size, 1) AS group_size",
        "coalesce(component = customer_key, true) AS is_primary",
    )


def contact_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the contacts added, removed or modified by the change feed, so that existing lists can be refreshed.

    Only accounts in the feed are cleaned, and updates that leave the cleaned values unchanged are ignored. Writes
    ``contact_changes_csv`` with the new values.
    """
    updates = read_table(spark, data_dir, "customer_updates")
    old_contacts, new_contacts = (
        clean_contacts(accounts).select(
            "customer_key", F.struct(*CONTACT_FIELDS).alias(side)
        )
        for side, accounts in (
            (
                "old",
                semi_join(
                    read_table(spark, data_dir, "dim_customer"), updates, "customer_key"
                ),
            ),
            ("new", drop_tombstones(latest_versions(to_account_versions(updates)))),
        )
    )
    changed_columns_sql = ", ".join(
        f"if(old.{name} <> new.{name}, '{name}', NULL)"
        for name in sorted(CONTACT_FIELDS)
    )
    diff_df = materialize(
        old_contacts.join(new_contacts, "customer_key", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "customer_key",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            f"nullif(concat_ws(',', {changed_columns_sql}), '') AS changed_columns",
            "old.customer_phone AS old_phone",
            "new",
        )
    )
    write_csv(
        diff_df.select("*", "new.*").drop("new"),
        f"{resolve_output_folder(spark, output_dir)}/contact_changes_csv",
    )
    return diff_df.withColumn("new_phone", F.col("new.customer_phone")).drop("new")
