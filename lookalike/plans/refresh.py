"""Model retraining on new deliveries, with a comparison of old and new prospect scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.keys import cast_text
from lookalike.operators.model import LookalikeModel
from lookalike.plans.contacts import build_enterprise_contacts, write_contact_list
from lookalike.plans.features import build_feature_encoder
from lookalike.plans.linking import (
    ACCOUNT_NUMBER_COLUMNS,
    resolve_enterprises,
    read_links,
)
from lookalike.plans.loading import (
    get_accepted_table,
    attribute_file_load,
    buyer_file_load,
)
from lookalike.plans.merging import (
    attribute_refresh_merge,
    dimension_merge,
    open_enterprise_table,
)
from lookalike.plans.scoring import scored_prospects, write_scores
from lookalike.plans.tailored import train_and_save_model, training_rows
from lookalike.plans.training import get_or_train_model_dir
from lookalike.sources.deliveries import BUYER_LIST_FORMAT
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.tables import materialize, read_table, write_table


def campaign_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Ingest new buyers, attributes and account changes, retrain, and report which prospects are gained or lost.

    The old model is loaded from ``model_dir``, or first trained and saved to ``model``. Writes the ingested
    deliveries, ``buyers``, ``dimension``, ``enterprises``, ``refreshed_model``, ``scores`` and the contact list.
    The job is idempotent: rerunning it with the same deliveries leaves the output rows unchanged.
    """
    folder = resolve_output_folder(spark, output_dir)
    links = read_links(spark, data_dir)
    old_model = LookalikeModel.load(
        spark, get_or_train_model_dir(spark, data_dir, folder, model_dir)
    )
    accounts = materialize(dimension_merge(spark, data_dir, folder))
    attribute_file_load(spark, data_dir, folder)
    attribute_refresh_merge(spark, data_dir, folder)
    buyers = resolve_enterprises(
        _refresh_buyers(spark, data_dir, folder), accounts, links
    )
    new_model = train_and_save_model(
        buyers,
        open_enterprise_table(spark, folder).read(),
        build_feature_encoder(),
        f"{folder}/refreshed_model",
    )

    prospects = read_table(spark, data_dir, "prospects")
    join_keys = ["row_ord", "enterprise_key"]
    scores = write_scores(prospects, new_model, group, folder, also=["features"])
    write_contact_list(
        scores, build_enterprise_contacts(scores, links, accounts), folder
    )
    old_scores = scored_prospects(prospects, old_model, group).selectExpr(
        *join_keys, "score AS old_score"
    )
    new_scores = scores.selectExpr(
        *join_keys, "features AS new_features", "score AS new_score"
    )
    movement_sql = """CASE
        WHEN old_score > 0 AND new_score > 0 THEN 'kept'
        WHEN new_score > 0 THEN 'gained'
        WHEN old_score > 0 THEN 'lost'
        ELSE 'out'
    END AS movement"""
    training_size_cols = training_rows(old_model, "old_training_rows"), training_rows(
        new_model, "new_training_rows"
    )
    return old_scores.join(new_scores, join_keys, "full").select(
        "*", F.expr(movement_sql), *training_size_cols
    )


def _refresh_buyers(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the deduplicated union of known and delivered buyers. ``row_ord`` is null for delivery-only buyers."""
    buyer_file_load(spark, data_dir, folder)
    accepted_df = get_accepted_table(
        spark, f"{folder}/buyer_files", BUYER_LIST_FORMAT
    ).read()
    delivered_buyers = accepted_df.select(
        "source_system", cast_text("source_system_id").alias("source_system_id")
    )
    all_buyers = read_table(spark, data_dir, "known_buyers").unionByName(
        delivered_buyers, allowMissingColumns=True
    )
    return write_table(
        all_buyers.groupBy(*ACCOUNT_NUMBER_COLUMNS).agg(
            F.min("row_ord").alias("row_ord")
        ),
        f"{folder}/buyers",
    )
