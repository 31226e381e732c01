"""Variants of the standard campaign that use a custom buyer cohort, account source or feature set."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.operators.encoding import (
    CategoricalSpec,
    FeatureEncoder,
    infer_numeric_specs,
)
from lookalike.operators.joins import skew_join
from lookalike.operators.model import LookalikeModel
from lookalike.plans.cohort import BUYER_LIST_HEADERS, Cohort, sales_cohort
from lookalike.plans.contacts import (
    build_enterprise_contacts,
    read_contacts,
    write_contact_list,
)
from lookalike.plans.extracts import ACCOUNT_QUERY_FILE
from lookalike.plans.features import encode_profiles, build_feature_encoder
from lookalike.plans.linking import (
    read_buyer_enterprises,
    resolve_enterprises,
    build_profiles,
    read_links,
)
from lookalike.plans.scoring import write_scores
from lookalike.plans.training import fit_model
from lookalike.sources.csv_files import write_csv
from lookalike.sources.database import Database
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.schemas import DESCRIPTIVE_COLUMNS, DIM_CUSTOMER_SCHEMA
from lookalike.sources.tables import conform, materialize, read_table, write_table

NON_FEATURE_COLUMNS = ("row_ord", "customer_phone", *DESCRIPTIVE_COLUMNS)


def train_and_save_model(
    buyers: DataFrame, firmographics: DataFrame, encoder: FeatureEncoder, model_dir: str
) -> LookalikeModel:
    """Fit the encoder and an isolation forest on the given buyer enterprises, and save the model."""
    profiles = build_profiles(
        buyers.select("enterprise_key", "buyer_row"), firmographics
    )
    model = fit_model(encode_profiles(profiles, encoder))
    model.save(buyers.sparkSession, model_dir)
    return model


def training_rows(model: LookalikeModel, name: str = "training_rows") -> Column:
    """Return the number of complete buyer profiles the model was trained on, as a literal column."""
    return F.lit(model.forest.training_rows).cast("bigint").alias(name)


def product_line_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort = Cohort(product_lines=("COMMERCIAL",)),
    as_of: date = presets.AS_OF_DATE,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Run a campaign for one product line: select its buyers, train a model on them and build the call list.

    Writes ``buyer_list_csv``, ``model``, ``scores`` and the call list to a folder named after the product
    line, so that the outputs of other product lines are not overwritten.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/{quote(' and '.join(cohort.product_lines), safe=' ')}"
    account_numbers = (
        sales_cohort(spark, data_dir, as_of=as_of, cohort=cohort)
        .select(*BUYER_LIST_HEADERS)
        .dropna()
    )
    buyer_list = materialize(
        account_numbers.distinct().withColumn(
            "row_ord", F.col("source_system_id").cast("bigint")
        )
    )
    write_csv(
        buyer_list.drop("row_ord"),
        f"{folder}/buyer_list_csv",
        headers=BUYER_LIST_HEADERS,
    )
    buyers = resolve_enterprises(
        buyer_list,
        read_table(spark, data_dir, "dim_customer"),
        read_links(spark, data_dir),
    )
    model = train_and_save_model(
        buyers,
        read_table(spark, data_dir, "firmographics"),
        build_feature_encoder(),
        f"{folder}/model",
    )
    scores = write_scores(
        read_table(spark, data_dir, "prospects"),
        model,
        group,
        folder,
        also=["features"],
    )
    contacts = materialize(read_contacts(spark, data_dir, scores))
    write_contact_list(scores, contacts, folder)
    return skew_join(
        scores.drop("customer_key"), contacts, "enterprise_key", "left"
    ).select(
        "row_ord",
        "enterprise_key",
        "features",
        "score",
        F.col("customer_key").alias("contact_key"),
        "customer_name",
        "customer_phone",
        F.lit(buyer_list.count()).cast("bigint").alias("listed_buyers"),
        training_rows(model),
    )


def database_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    query_file: Path = ACCOUNT_QUERY_FILE,
    dimension_table: str = "dim_customer",
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Run the campaign on the current accounts in the customer database, and return the call list.

    Uses the configured database, falling back to the session catalog; the dimension table's files are not read.
    Writes ``account_extract`` (used to link buyers to enterprises), ``model``, ``scores`` and the call list.
    """
    folder = resolve_output_folder(spark, output_dir)
    database = Database.from_session(spark)
    links = read_links(spark, data_dir)
    account_extract = write_table(
        database.sql_scan(query_file, split_by="customer_key"),
        f"{folder}/account_extract",
    )
    buyers = resolve_enterprises(
        read_table(spark, data_dir, "known_buyers"), account_extract, links
    )
    model = train_and_save_model(
        buyers,
        read_table(spark, data_dir, "firmographics"),
        build_feature_encoder(),
        f"{folder}/model",
    )
    scores = write_scores(
        read_table(spark, data_dir, "prospects"), model, group, folder
    )
    accounts = conform(
        database.table_scan(dimension_table, split_by="customer_key"),
        DIM_CUSTOMER_SCHEMA,
    )
    call_list = write_contact_list(
        scores, build_enterprise_contacts(scores, links, accounts), folder
    )
    return call_list.select("*", training_rows(model))


def train_and_score_with_exclusions(
    buyers: DataFrame,
    firmographics: DataFrame,
    prospects: DataFrame,
    folder: str,
    *,
    set_aside: Sequence[str] = NON_FEATURE_COLUMNS,
    categories: Sequence[CategoricalSpec] = presets.CATEGORIES,
    year: int = presets.AS_OF_YEAR,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Train on the categorical features and all numeric columns not in ``set_aside``, then score the prospects.

    Raises an error naming the missing column if the prospects lack one that the model uses.
    """
    numeric_specs = infer_numeric_specs(
        firmographics, set_aside, categories, [presets.build_listing_age_measure(year)]
    )
    model = train_and_save_model(
        buyers,
        firmographics,
        FeatureEncoder(numeric_specs, categories),
        f"{folder}/model",
    )
    numeric_names = F.lit(
        model.encoder.feature_names[: len(model.encoder.measures)]
    ).cast("array<string>")
    return write_scores(prospects, model, group, folder, also=["features"]).select(
        "row_ord",
        "enterprise_key",
        numeric_names.alias("numeric_features"),
        "features",
        training_rows(model),
        "score",
    )


def score_all_attributes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    set_aside: Sequence[str] = NON_FEATURE_COLUMNS,
    year: int = presets.AS_OF_YEAR,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Train and score on all attributes in the input tables, so that a new numeric column needs no code change.

    Writes ``model``, which includes the feature names and the pruned columns, and ``scores``.
    """
    tables = (
        read_table(spark, data_dir, name, further_columns=True)
        for name in ("firmographics", "prospects")
    )
    buyers = read_buyer_enterprises(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return train_and_score_with_exclusions(
        buyers, *tables, folder, set_aside=set_aside, year=year, group=group
    )
