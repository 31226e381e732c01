"""Backtesting: train on the data available at a past date and evaluate against subsequent purchases."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.dates import key_to_date
from lookalike.operators.joins import skew_join
from lookalike.operators.profiling import compute_roc_auc
from lookalike.operators.selection import drop_incomplete_rows, select_columns
from lookalike.plans.cohort import is_purchase, is_recent
from lookalike.plans.features import EncodedBuyers, build_feature_encoder
from lookalike.plans.linking import read_deduped_firmographics, read_memberships
from lookalike.plans.training import fit_model
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.tables import (
    broadcast_bounded,
    materialize,
    read_table,
    write_table,
)


def sales_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dates: Sequence[date] = (date(2018, 6, 30), date(2018, 9, 30), date(2018, 12, 31)),
    window_days: int = presets.CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Train a model as of each past date and measure how well it ranks the enterprises that purchased afterwards.

    Each date's buyers come from the trailing year of sales loaded by that date. All other scorable enterprises are
    scored, and ``auc`` is the probability that one that ``bought`` in the window outranks one that did not. Writes
    one row per date to ``backtest_summary``.
    """
    dates = sorted(set(dates))
    encoder = build_feature_encoder()
    attributes = select_columns(
        read_deduped_firmographics(spark, data_dir),
        ["enterprise_key", "be_company_name", *encoder.columns],
    )
    histories = _build_purchase_histories(spark, data_dir, dates, window_days)
    enterprises = materialize(
        attributes.withColumn("described", F.lit(True)).join(
            histories, "enterprise_key", "full"
        )
    )
    score_dfs, training_counts = [], []
    for index, as_of in enumerate(dates):
        was_buyer, bought = (
            F.coalesce(f"{name}{index}", F.lit(False)) for name in ("buyer", "bought")
        )
        profiles = enterprises.filter(was_buyer).withColumn("buyer_row", F.lit(None))
        model = fit_model(EncodedBuyers(profiles, encoder.fit(profiles)))
        non_buyers = drop_incomplete_rows(
            enterprises.filter(F.col("described") & ~was_buyer),
            model.encoder.measure_columns,
        )
        columns = (
            F.lit(as_of).alias("as_of"),
            "enterprise_key",
            "score",
            bought.alias("bought"),
        )
        score_dfs.append(model.transform(non_buyers).select(*columns))
        training_counts.append((as_of, model.forest.training_rows))
    scores = materialize(reduce(DataFrame.union, score_dfs))
    summary = (
        spark.createDataFrame(training_counts, "as_of date, training_rows bigint")
        .join(compute_roc_auc(scores, "score", "bought", ["as_of"]), "as_of", "left")
        .fillna(0, ["positives", "negatives"])
        .selectExpr(
            "as_of",
            "training_rows",
            "positives + negatives AS scored_rows",
            "positives AS bought_rows",
            "auc",
        )
    )
    stored_summary = write_table(
        summary, f"{resolve_output_folder(spark, output_dir)}/backtest_summary"
    )
    scores_with_metrics = scores.join(
        broadcast_bounded(stored_summary, len(dates), "dates"), "as_of"
    )
    return scores_with_metrics.select(
        "as_of", "enterprise_key", "training_rows", "score", "bought", "auc"
    )


def _build_purchase_histories(
    spark: SparkSession, data_dir: str, dates: Sequence[date], window_days: int
) -> DataFrame:
    """Return purchase flags for each enterprise with purchases.

    ``buyer<n>`` marks a buyer as of the n-th date, and ``bought<n>`` marks a purchase in the window after it.
    """
    flags = {}
    for index, as_of in enumerate(dates):
        days_after = F.datediff(key_to_date("invoice_date_key"), F.lit(as_of))
        flags[f"buyer{index}"] = (
            is_recent(as_of) & (days_after <= 0) & (F.to_date("loaded_at") <= as_of)
        )
        flags[f"bought{index}"] = days_after.between(1, window_days)
    purchases = read_table(spark, data_dir, "fact_sales").filter(is_purchase())
    account_flags = purchases.groupBy("customer_key").agg(
        *(F.bool_or(flag).alias(name) for name, flag in flags.items())
    )
    linked_flags = skew_join(
        read_memberships(spark, data_dir), account_flags, "customer_key"
    )
    return linked_flags.groupBy("enterprise_key").agg(
        *(F.bool_or(name).alias(name) for name in flags)
    )
