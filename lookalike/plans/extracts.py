"""Extracts from the customer database."""

from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.operators.joins import semi_join
from lookalike.sources.database import Database
from lookalike.sources.folders import resolve_output_folder, report_metrics
from lookalike.sources.schemas import DIM_CUSTOMER_SCHEMA
from lookalike.sources.tables import conform, read_table, register_view, write_table

ACCOUNT_QUERY_FILE = resources.files(__package__) / "sql" / "account_numbers.sql"


def get_customer_database(spark: SparkSession, data_dir: str) -> Database:
    """Return the configured JDBC database, or fall back to the Spark catalog with a ``dim_customer`` view."""
    database = Database.from_session(spark)
    if not database.is_jdbc:
        register_view(spark, data_dir, "dim_customer")
    return database


def stored_query_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    query_file: Path = ACCOUNT_QUERY_FILE,
) -> DataFrame:
    """Run a SQL file against the customer database, partitioning the read by ``customer_key`` range.

    Writes ``account_extract``.
    """
    extract = get_customer_database(spark, data_dir).sql_scan(
        query_file, split_by="customer_key"
    )
    return write_table(
        extract, f"{resolve_output_folder(spark, output_dir)}/account_extract"
    )


def dimension_key_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Look up the ``dim_customer`` rows for a business unit's prospects, with no limit on the number of keys.

    Writes ``looked_up_accounts``, and reports the number of unmatched keys in ``lookup.json``.
    """
    folder = resolve_output_folder(spark, output_dir)
    prospects = read_table(spark, data_dir, "prospects")
    lookup_keys = (
        prospects.filter(F.col("customer_group") == group)
        .select("customer_key")
        .dropna()
    )
    dim_customer = conform(
        get_customer_database(spark, data_dir).table_scan(
            "dim_customer", "customer_key"
        ),
        DIM_CUSTOMER_SCHEMA,
    )
    matched = write_table(
        semi_join(dim_customer, lookup_keys, "customer_key"),
        f"{folder}/looked_up_accounts",
    )
    key_count = lookup_keys.distinct().count()
    report_metrics(
        spark,
        f"{folder}/lookup.json",
        {"wanted_keys": key_count, "not_found": key_count - matched.count()},
    )
    return matched
