"""Streaming jobs that update tables as new prospects are listed."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.dates import key_to_date
from lookalike.operators.encoding import count_categories
from lookalike.operators.joins import skew_join
from lookalike.operators.model import LookalikeModel
from lookalike.operators.profiling import is_rare
from lookalike.plans.cohort import is_purchase
from lookalike.plans.features import exclusion_reason
from lookalike.plans.scoring import scored_prospects
from lookalike.plans.training import get_or_train_model_dir
from lookalike.sources.batch_table import BatchTable
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.schemas import PROSPECTS_SCHEMA
from lookalike.sources.tables import collect_bounded
from lookalike.streaming.job import AggregateStream, TableStream

STATUS_SCORED = "scored"
SEASON_DAYS = 91
_MAX_SEASONS = 100_000


class ScoringStream(TableStream):
    """Scores incoming prospects with a saved model into ``scores``; excluded prospects go to ``quarantine``."""

    inputs = ("prospects",)
    schema = {
        "row_ord": "bigint",
        "enterprise_key": "string",
        "status": "string",
        "score": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        folder: str | None = None,
        group: str = presets.CUSTOMER_GROUP,
    ) -> None:
        super().__init__(spark, folder)
        self.model = LookalikeModel.load(spark, model_dir)
        self.group = group
        self.scores = BatchTable(spark, f"{self.folder}/scores", self.schema)
        self.quarantine = BatchTable(
            spark, f"{self.folder}/quarantine", {**PROSPECTS_SCHEMA, "status": "string"}
        )

    def prepare(self, prospects_df: DataFrame) -> DataFrame:
        status = F.coalesce(
            exclusion_reason(prospects_df, self.model.encoder, self.group),
            F.lit(STATUS_SCORED),
        )
        return prospects_df.withColumn("status", status).filter(
            F.lit(self.model.forest.has_trees)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.write(scored_prospects(batch_df, self.model, self.group), batch_id)
        self.quarantine.write(
            batch_df.filter(F.col("status") != STATUS_SCORED), batch_id
        )

    def result(self) -> DataFrame:
        return (
            self.scores.read()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .select(*self.schema)
        )


class LevelCountStream(AggregateStream):
    """Counts every categorical level in ``level_counts``, including rare levels, which may later become frequent."""

    inputs = ("prospects",)
    name = "level_counts"
    keys = ("column_name", "level")
    schema = {"column_name": "string", "level": "string", "row_count": "bigint"}
    categories = presets.MERGED_MARKET_CATEGORIES

    def prepare(self, prospects_df: DataFrame) -> DataFrame:
        return count_categories(prospects_df, self.categories)

    def result(self) -> DataFrame:
        """Return the currently frequent levels. Nulls are counted too, so any column's counts sum to the total row count."""
        counts_df = super().result()
        single_column_df = counts_df.filter(
            F.col("column_name") == self.categories[-1].column
        )
        total_rows = single_column_df.agg(F.sum("row_count")).first()[0] or 0
        is_rare_level = is_rare(
            {category.column: category.min_share for category in self.categories},
            total_rows,
        )
        return counts_df.filter(F.isnotnull("level") & ~is_rare_level).withColumn(
            "total_rows", F.lit(total_rows).cast("bigint")
        )


class ListingPurchaseStream(TableStream):
    """Joins each listing to its account's purchases within the conversion window, writing to ``credited_sales``.

    Either side can arrive arbitrarily late, so both are stored as tables rather than as stream-stream join state,
    which could neither expire nor spread a skewed account across tasks. Both are partitioned by ``season``, a bucket
    of ``SEASON_DAYS`` days, so each micro-batch reads only the partitions that can match its rows.
    """

    inputs = ("prospects", "fact_sales")
    listing = {
        "prospect_row": "bigint",
        "enterprise_key": "string",
        "customer_key": "bigint",
        "listed_on": "date",
    }
    purchase = {
        "customer_key": "bigint",
        "invoice_no": "bigint",
        "line_no": "int",
        "revenue": "decimal(14,2)",
        "bought_on": "date",
    }
    schema = {
        "prospect_row": "bigint",
        "enterprise_key": "string",
        "customer_key": "bigint",
        "invoice_no": "bigint",
        "line_no": "int",
        "days_after": "int",
        "revenue": "decimal(14,2)",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        window_days: int = presets.CONVERSION_WINDOW_DAYS,
    ) -> None:
        super().__init__(spark, folder)
        self.window_days = window_days
        self.listings, self.purchases = (
            BatchTable(
                spark,
                f"{self.folder}/{name}",
                {**schema, "season": "int"},
                partition_by=["season"],
            )
            for name, schema in (
                ("listings", self.listing),
                ("purchases", self.purchase),
            )
        )
        self.pairs = BatchTable(spark, f"{self.folder}/credited_sales", self.schema)

    def prepare(self, prospects_df: DataFrame, sales_df: DataFrame) -> DataFrame:
        listings_df = prospects_df.withColumns(
            {"prospect_row": F.col("row_ord"), "listed_on": F.to_date("listed_at")}
        )
        purchases_df = sales_df.filter(is_purchase()).withColumn(
            "bought_on", key_to_date("invoice_date_key")
        )
        events_df = listings_df.select(*self.listing).unionByName(
            purchases_df.select(*self.purchase), allowMissingColumns=True
        )
        season = F.floor(
            F.unix_date(F.coalesce("listed_on", "bought_on")) / SEASON_DAYS
        )
        return events_df.filter("customer_key IS NOT NULL").withColumn("season", season)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.listings.write(batch_df.filter("listed_on IS NOT NULL"), batch_id)
        self.purchases.write(batch_df.filter("bought_on IS NOT NULL"), batch_id)
        new_listings_df = self.listings.read_batch(batch_id)
        new_purchases_df = self.purchases.read_batch(batch_id)
        new_listing_matches_df = self._pair(
            new_listings_df,
            self.purchases.read().filter(self._within_window(new_listings_df, 1)),
        )
        old_listing_matches_df = self._pair(
            self.listings.read(batch_id).filter(
                self._within_window(new_purchases_df, -1)
            ),
            new_purchases_df,
        )
        self.pairs.write(
            new_listing_matches_df.unionByName(old_listing_matches_df), batch_id
        )

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _within_window(self, events_df: DataFrame, direction: int) -> Column:
        """Build a partition filter for seasons up to one window after (``direction`` 1) or before (-1) the events' seasons."""
        seasons = collect_bounded(
            events_df.select("season").distinct(), _MAX_SEASONS, "seasons"
        )["season"].to_pylist()
        offsets = range(math.ceil(self.window_days / SEASON_DAYS) + 1)
        return F.col("season").isin(
            {season + direction * offset for season in seasons for offset in offsets}
        )

    def _pair(self, listings_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
        """Range join on account and time bucket. Buckets are ``window_days`` long, so a listing's window spans at most two."""
        listing_period = F.floor(F.unix_date("listed_on") / self.window_days)
        return (
            skew_join(
                listings_df.withColumn(
                    "period", F.explode(F.array(listing_period, listing_period + 1))
                ),
                purchases_df.withColumn(
                    "period", F.floor(F.unix_date("bought_on") / self.window_days)
                ),
                ["customer_key", "period"],
            )
            .withColumn("days_after", F.datediff("bought_on", "listed_on"))
            .filter(F.col("days_after").between(1, self.window_days))
            .select(*self.schema)
        )


def stream_prospect_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Score the prospect stream with the model in ``model_dir``, training a model first if none is given."""
    folder = resolve_output_folder(spark, output_dir)
    return ScoringStream(
        spark, get_or_train_model_dir(spark, data_dir, folder, model_dir), folder, group
    ).backfill(data_dir)


def stream_level_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream prospects into the encoder's level counts, so that it can be refitted without a full rescan."""
    return LevelCountStream(
        spark, output_dir, state_partitions=state_partitions
    ).backfill(data_dir)


def stream_listing_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = presets.CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Stream prospects and sales, attributing to each listing its account's purchases in the next ``window_days`` days."""
    return ListingPurchaseStream(spark, output_dir, window_days).backfill(data_dir)
