"""Maintain the cleaned contact table from the customer dimension's change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators.contacts import (
    clean_contact_fields,
    clean_contacts,
    is_contactable,
)
from lookalike.plans.merging import (
    VERSION_COLUMNS,
    to_account_versions,
    latest_versions,
    drop_tombstones,
    open_versioned_table,
)
from lookalike.sources.tables import read_table
from lookalike.streaming.job import TableStream


class ContactStream(TableStream):
    """Applies upserts and deletes to ``contacts``, keeping each account's highest ``change_seq`` regardless of arrival order.

    ``accounts`` is the initial snapshot of the dimension; it is only read if the table is new.
    """

    inputs = ("customer_updates",)

    def __init__(
        self, spark: SparkSession, accounts: DataFrame, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.table = open_versioned_table(
            f"{self.folder}/contacts", clean_contacts(accounts)
        )

    def prepare(self, changes_df: DataFrame) -> DataFrame:
        return to_account_versions(changes_df).withColumn(
            "removed", F.col("removed") | ~is_contactable()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Offset the batch ID, because the table's batch 0 holds the initial snapshot.
        self.table.write(
            clean_contact_fields(latest_versions(batch_df), keep=list(VERSION_COLUMNS)),
            batch_id + 1,
        )

    def result(self) -> DataFrame:
        return drop_tombstones(self.table.read())


def stream_contact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream customer dimension changes into the cleaned contact table."""
    return ContactStream(
        spark, read_table(spark, data_dir, "dim_customer"), output_dir
    ).backfill(data_dir)
