"""Incremental merges into the customer dimension and the enterprise attribute table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import finite
from lookalike.operators.joins import semi_join, anti_join
from lookalike.operators.ordering import dedupe_keep_first
from lookalike.plans.linking import read_deduped_firmographics
from lookalike.sources.batch_table import BatchTable
from lookalike.sources.deliveries import (
    ATTRIBUTE_DELIVERY_FORMAT,
    STATUS_OK,
    parse_lines,
)
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.schemas import FIRMOGRAPHICS_SCHEMA
from lookalike.sources.tables import materialize, read_table

DELETE_CHANGE_TYPE = "D"

# Change data capture (CDC) metadata stored with each account. A deleted account is kept as a
# tombstone so that an older, late-arriving change cannot restore it.
VERSION_COLUMNS = {"last_change_seq": "bigint", "removed": "boolean"}


def to_account_versions(changes: DataFrame) -> DataFrame:
    """Convert change feed rows to account versions by adding the CDC metadata columns."""
    return changes.withColumns(
        {
            "last_change_seq": F.col("change_seq"),
            "removed": F.col("change_type") == DELETE_CHANGE_TYPE,
        }
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each account's version with the highest change sequence number, regardless of arrival order."""
    return dedupe_keep_first(
        versions, ["customer_key"], [F.desc_nulls_last("last_change_seq")]
    )


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Filter out the tombstones of deleted accounts and drop the ``removed`` column."""
    return versions.filter("NOT removed").drop("removed")


def open_versioned_table(path: str, accounts: DataFrame) -> BatchTable:
    """Open a table that resolves each account to its latest version, initializing it from ``accounts`` if new."""
    schema = {**dict(accounts.dtypes), **VERSION_COLUMNS}
    table = BatchTable(
        accounts.sparkSession, path, schema, ["customer_key"], latest_versions
    )
    if table.last_batch() < 0:
        table.replace(
            accounts.withColumns(
                {"last_change_seq": F.lit(None), "removed": F.lit(False)}
            )
        )
    return table


def dimension_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes to the stored customer dimension.

    Writes ``dimension``, initializing it from the input table on the first run. The merge tolerates
    late and duplicate changes, so a feed can be safely replayed.
    """
    accounts = read_table(spark, data_dir, "dim_customer")
    table = open_versioned_table(
        f"{resolve_output_folder(spark, output_dir)}/dimension", accounts
    )
    table.write(
        latest_versions(
            to_account_versions(read_table(spark, data_dir, "customer_updates"))
        )
    )
    return drop_tombstones(table.read())


def open_enterprise_table(spark: SparkSession, folder: str) -> BatchTable:
    """Open the enterprise attribute table, where ``refresh`` is the number of the batch that last changed each row."""
    return BatchTable(
        spark,
        f"{folder}/enterprises",
        {**FIRMOGRAPHICS_SCHEMA, "refresh": "bigint"},
        ["enterprise_key"],
        lambda df: dedupe_keep_first(df, ["enterprise_key"], [F.desc("refresh")]),
    )


def merge_attributes(enterprises: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the upserted row for each enterprise in ``updates``, keeping the stored values if the update is older.

    ``updates`` must have one record per enterprise. ``action`` is ``inserted``, ``updated`` or ``stale``, and
    ``differs`` indicates whether the upsert changes the table.
    """
    attribute_cols = [
        name for name in ATTRIBUTE_DELIVERY_FORMAT.schema if name != "enterprise_key"
    ]
    incoming_df = updates.select(
        "enterprise_key", F.struct(*attribute_cols).alias("offer")
    )
    matched_df = semi_join(enterprises, incoming_df, "enterprise_key").withColumn(
        "stored", F.struct(*attribute_cols)
    )
    action_sql = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN coalesce(offer.be_production_date < be_production_date, be_production_date IS NOT NULL) THEN 'stale'
        ELSE 'updated'
    END"""
    return (
        incoming_df.join(matched_df, "enterprise_key", "left")
        .withColumn("action", F.expr(action_sql))
        .withColumn(
            "differs", F.expr("action <> 'stale' AND offer IS DISTINCT FROM stored")
        )
        .withColumns(
            {
                name: F.expr(f"if(action = 'stale', {name}, offer.{name})")
                for name in attribute_cols
            }
        )
        .drop("stored", "offer")
    )


def attribute_refresh_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the attribute deliveries into the enterprise table, ignoring stale records.

    The first run initializes ``enterprises`` from the input table. After that, only new or changed rows are written.
    """
    table = open_enterprise_table(spark, resolve_output_folder(spark, output_dir))
    if table.last_batch() < 0:
        table.replace(
            read_deduped_firmographics(spark, data_dir).selectExpr(
                "*", "attribute_row AS row_ord", "0 AS refresh"
            )
        )
    parsed_df = parse_lines(
        read_table(spark, data_dir, "attribute_file_lines"), ATTRIBUTE_DELIVERY_FORMAT
    )
    latest_first = [F.desc_nulls_last("be_production_date"), F.desc("row_ord")]
    updates = dedupe_keep_first(
        parsed_df.filter(F.col("status") == STATUS_OK), ["enterprise_key"], latest_first
    )
    (key_col, *attribute_cols), existing_df = (
        ATTRIBUTE_DELIVERY_FORMAT.schema,
        table.read(),
    )
    merged_df = materialize(
        merge_attributes(
            existing_df, materialize(updates.select(key_col, *attribute_cols))
        )
    )
    table.write(
        merged_df.filter("differs").withColumn("refresh", F.lit(table.last_batch() + 1))
    )
    unmatched_df = anti_join(existing_df, merged_df, key_col).select(
        key_col, F.lit("untouched").alias("action"), *attribute_cols
    )
    result_df = merged_df.select(*unmatched_df.columns).union(unmatched_df)
    return result_df.withColumn("be_white_collar_pct", finite("be_white_collar_pct"))
