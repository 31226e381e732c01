"""Streaming jobs that incrementally update tables as sales lines are loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.dates import month_key
from lookalike.functions.keys import cast_text
from lookalike.operators.joins import skew_join, anti_join
from lookalike.plans.cohort import (
    LINE_COLUMNS,
    in_cohort,
    invoice_day,
    is_branded,
    is_purchase,
    is_recent,
    revenue_sum,
)
from lookalike.plans.linking import (
    read_buyer_enterprises,
    read_deduped_firmographics,
    read_memberships,
)
from lookalike.sources.batch_table import BatchTable
from lookalike.sources.tables import collect_bounded, materialize
from lookalike.streaming.job import AggregateStream, TableStream

LATE_THRESHOLD_DAYS = 7
_INVALID_DAY = 0
_CALENDAR_DAYS = 200 * 366


class CohortStream(TableStream):
    """Appends qualifying sales lines to ``cohort``, deduplicating them no matter how late a duplicate arrives.

    Duplicates share an invoice date. The table is partitioned by invoice month, and each batch is compared only
    with existing lines for the same dates, so the cost per batch does not grow with the length of the history.
    """

    inputs = ("fact_sales",)
    schema = {
        "line_id": "binary",
        "invoice_no": "bigint",
        "line_no": "int",
        "invoice_date_key": "int",
        "customer_key": "bigint",
        "source_system_id": "string",
        "product_desc": "string",
        "revenue": "decimal(14,2)",
        "is_mob": "int",
        "invoice_month": "int",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        as_of: date = presets.AS_OF_DATE,
    ) -> None:
        super().__init__(spark, folder)
        self.as_of = as_of
        self.table = BatchTable(
            spark, f"{self.folder}/cohort", self.schema, partition_by=["invoice_month"]
        )

    def prepare(self, sales: DataFrame) -> DataFrame:
        derived_columns = {
            "line_id": F.unhex(F.sha2(F.to_json(F.struct(*LINE_COLUMNS)), 256)),
            "source_system_id": cast_text("customer_id"),
            "is_mob": is_branded(),
            "invoice_month": F.coalesce(month_key(invoice_day()), F.lit(_INVALID_DAY)),
        }
        return (
            sales.filter(in_cohort(self.as_of))
            .withColumns(derived_columns)
            .select(*self.schema)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(batch_df.distinct())
        day = F.when(
            F.col("invoice_month") != _INVALID_DAY, F.col("invoice_date_key")
        ).alias("day")
        batch_dates = collect_bounded(
            lines.select("invoice_month", day).distinct(), _CALENDAR_DAYS, "days"
        ).to_pydict()
        date_filter = F.col("invoice_date_key").isin(batch_dates["day"]) | (
            F.col("invoice_month") == _INVALID_DAY
        )
        existing = self.table.read().filter(
            F.col("invoice_month").isin(set(batch_dates["invoice_month"])) & date_filter
        )
        self.table.write(lines.join(existing, "line_id", "left_anti"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("line_id", "invoice_month")


class BuyerRegistryStream(AggregateStream):
    """Tracks each buyer account's first and last purchase in ``buyer_registry``."""

    inputs = ("fact_sales",)
    name = "buyer_registry"
    keys = ("customer_key",)
    schema = {
        "customer_key": "bigint",
        "line_count": "bigint",
        "first_date_key": "int",
        "last_date_key": "int",
        "last_warehouse_key": "int",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        as_of: date = presets.AS_OF_DATE,
        *,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(spark, folder, state_partitions=state_partitions)
        self.as_of = as_of

    def prepare(self, sales: DataFrame) -> DataFrame:
        last_purchase = F.max(
            F.struct("invoice_date_key", "invoice_no", "warehouse_key")
        )
        return (
            sales.filter(is_purchase() & F.isnotnull("invoice_date_key"))
            .groupBy("customer_key")
            .agg(
                F.count(F.lit(1)).alias("line_count"),
                F.min("invoice_date_key").alias("first_date_key"),
                last_purchase["invoice_date_key"].alias("last_date_key"),
                last_purchase["warehouse_key"].alias("last_warehouse_key"),
            )
        )

    def result(self) -> DataFrame:
        """Return the registry with ``is_active`` computed at read time, since accounts can lapse without new rows."""
        return (
            super()
            .result()
            .withColumn("is_active", is_recent(self.as_of, "last_date_key"))
        )


class WeeklyCohortStream(AggregateStream):
    """Aggregates the product's sales by invoice week and warehouse into ``weekly_cohort``."""

    inputs = ("fact_sales",)
    name = "weekly_cohort"
    keys = ("week_start", "warehouse_key")
    schema = {
        "week_start": "date",
        "warehouse_key": "int",
        "line_count": "bigint",
        "revenue": "decimal(24,2)",
        "late_lines": "bigint",
    }

    def prepare(self, sales: DataFrame) -> DataFrame:
        return (
            sales.withColumn("day", invoice_day())
            .filter(is_purchase() & F.isnotnull("day"))
            .groupBy(F.trunc("day", "week").alias("week_start"), "warehouse_key")
            .agg(
                F.count(F.lit(1)).alias("line_count"),
                revenue_sum().alias("revenue"),
                F.count_if(F.datediff("loaded_at", "day") > LATE_THRESHOLD_DAYS).alias(
                    "late_lines"
                ),
            )
        )


class NewBuyerStream(TableStream):
    """Tracks enterprises that buy the product but are missing from the buyer list in ``new_buyers``.

    Account memberships, the buyer list and company names are read from ``data_dir`` once, at initialization.
    """

    inputs = ("fact_sales",)
    schema = {
        "enterprise_key": "string",
        "line_count": "bigint",
        "first_date_key": "int",
        "first_customer_key": "bigint",
        "be_company_name": "string",
    }

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        as_of: date = presets.AS_OF_DATE,
    ) -> None:
        super().__init__(spark, folder)
        self.as_of = as_of
        self.table = BatchTable(
            spark,
            f"{self.folder}/new_buyers",
            self.schema,
            ["enterprise_key"],
            self._add_up,
        )
        known_buyers = read_buyer_enterprises(spark, data_dir)
        unlisted = anti_join(
            read_memberships(spark, data_dir), known_buyers, "enterprise_key"
        )
        company_names = read_deduped_firmographics(spark, data_dir).select(
            "enterprise_key", "be_company_name"
        )
        self.unlisted = materialize(
            skew_join(unlisted, company_names, "enterprise_key", "left")
        )

    def prepare(self, sales: DataFrame) -> DataFrame:
        return sales.filter(in_cohort(self.as_of)).select(
            "customer_key", "invoice_date_key"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        accounts = batch_df.groupBy("customer_key").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("invoice_date_key").alias("first_date_key"),
        )
        joined = skew_join(accounts, self.unlisted, "customer_key")
        self.table.write(
            self._add_up(
                joined.withColumnRenamed("customer_key", "first_customer_key")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        first_purchase = F.min(
            F.struct("first_date_key", "first_customer_key", "be_company_name")
        ).alias("first")
        aggregated = df.groupBy("enterprise_key").agg(
            F.sum("line_count").alias("line_count"), first_purchase
        )
        return aggregated.select("enterprise_key", "line_count", "first.*")


def stream_sales_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = presets.AS_OF_DATE,
) -> DataFrame:
    """Stream sales into the cohort table, writing each line exactly once despite duplicates and restarts."""
    return CohortStream(spark, output_dir, as_of).backfill(data_dir)


def stream_buyer_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = presets.AS_OF_DATE,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream sales into a registry of buyer accounts, flagging each as active or lapsed."""
    return BuyerRegistryStream(
        spark, output_dir, as_of, state_partitions=state_partitions
    ).backfill(data_dir)


def stream_weekly_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream sales into weekly aggregates per warehouse, including a count of late-arriving lines."""
    return WeeklyCohortStream(
        spark, output_dir, state_partitions=state_partitions
    ).backfill(data_dir)


def stream_new_buyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = presets.AS_OF_DATE,
) -> DataFrame:
    """Stream sales to detect buyers missing from the buyer list, for use in the next training run."""
    return NewBuyerStream(spark, data_dir, output_dir, as_of).backfill(data_dir)
