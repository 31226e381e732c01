"""Tests for candidate scoring, the lists derived from the scores, and model evaluation reports."""

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lookalike import plans
from lookalike.definitions import load_sql_definitions, prepend_dependencies
from lookalike.operators.model import LookalikeModel
from lookalike.plans.scoring import ScoreTable, scored_prospects
from lookalike.sources.tables import read_table
from tests.comparison import (
    assert_same_rows,
    to_indexed_pandas,
    executed_plan,
    to_numpy_matrix,
    read_csv_folder,
    run_sql,
)
from tests.plain_forest import (
    compute_mean_path_length,
    compute_reference_scores,
    score_from_mean_path,
)
from tests.tables import read_tables, write_tables


@pytest.fixture(scope="module")
def holdout(spark, data_dir):
    return to_indexed_pandas(plans.holdout_scores(spark, data_dir), "enterprise_key")


def test_candidate_scores_match_reference_forest(
    spark, data_dir, campaign, buyers, candidates
):
    assert_same_rows(
        plans.score_prospects(spark, data_dir), pq.read_table(campaign / "scores")
    )
    expected = compute_reference_scores(
        to_numpy_matrix(buyers.features), to_numpy_matrix(candidates.features)
    )
    assert np.abs(candidates.score - expected).mean() < 0.02
    assert (candidates.prediction == np.where(candidates.score < 0, -1, 1)).all()


def test_scoring_runs_in_one_stage_with_column_pruning(spark, data_dir, campaign):
    model = LookalikeModel.load(spark, f"{campaign}/model")
    plan = executed_plan(
        scored_prospects(read_table(spark, data_dir, "prospects"), model).select(
            "row_ord", "score"
        )
    )
    assert (
        "Exchange" not in plan
        and "be_company_name" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


def test_market_scoring_needs_only_saved_model_and_firmographics(
    spark, data_dir, campaign, tmp_path
):
    market_only_dir = write_tables(
        tmp_path, firmographics=read_tables(data_dir)["firmographics"]
    )
    result = to_indexed_pandas(
        plans.saved_model_market_scores(
            spark, market_only_dir, model_dir=f"{campaign}/model"
        ),
        "enterprise_key",
    )
    query = "-- uses: encoded_rows\nFROM encoded_rows WHERE population = 'market'"
    vectors = (
        run_sql(data_dir, prepend_dependencies(query))
        .to_pandas()
        .set_index("row_id")
        .features.sort_index()
    )
    assert (
        result.index[result.scorable].tolist()
        == result.score.dropna().index.tolist()
        == vectors.index.tolist()
    )
    nodes = pq.read_table(campaign / "model" / "forest" / "nodes").to_pylist()
    path_lengths = np.array(
        [compute_mean_path_length(nodes, vector) for vector in vectors[:50]]
    )
    assert np.allclose(
        result.score[vectors.index[:50]], score_from_mean_path(path_lengths, 100)
    )


def test_score_table_upsert_is_idempotent_and_order_independent(
    spark, data_dir, campaign, candidates, tmp_path
):
    listings = (
        candidates.reset_index()
        .sort_values(["listed_at", "row_ord"])
        .groupby("enterprise_key")
    )
    expected = (
        listings[["row_ord", "listed_at", "score"]]
        .last()
        .assign(times_scored=listings.size())
    )
    result = to_indexed_pandas(
        plans.score_table_upsert(spark, data_dir, model_dir=f"{campaign}/model"),
        "enterprise_key",
    )
    pd.testing.assert_frame_equal(result, expected, check_dtype=False)

    table = ScoreTable(spark, str(tmp_path))
    model = LookalikeModel.load(spark, f"{campaign}/model")
    prospects = read_table(spark, data_dir, "prospects")
    for batch in (prospects.where("month(listed_at) = 3"), prospects, prospects):
        table.upsert(batch, model)
    pd.testing.assert_frame_equal(
        to_indexed_pandas(table.current.read(), "enterprise_key"), result
    )

    # Next year's list reuses the same row_ord values, but its rows must count as new listings.
    table.upsert(
        prospects.withColumn("listed_at", prospects.listed_at + timedelta(days=365)),
        model,
    )
    assert to_indexed_pandas(
        table.current.read(), "enterprise_key"
    ).times_scored.equals(2 * result.times_scored)


def test_top_prospects_are_ranked_by_score_within_state(spark, data_dir, candidates):
    first_listings = (
        candidates[~candidates.is_buyer].reset_index().drop_duplicates("enterprise_key")
    )
    ranked = first_listings.sort_values(["score", "row_ord"], ascending=[False, True])
    by_state = ranked.groupby("be_primary_state_abbreviation", dropna=False)
    ranked = ranked.assign(
        state=ranked.be_primary_state_abbreviation,
        state_rank=by_state.cumcount() + 1,
        candidates=by_state.score.transform("size"),
        above_cutoff=ranked.score >= 0.08,
    )
    result = to_indexed_pandas(plans.top_prospects_by_state(spark, data_dir), "row_ord")
    expected = (
        ranked[ranked.state_rank <= 25]
        .set_index("row_ord")
        .sort_index()[result.columns]
    )
    pd.testing.assert_frame_equal(result, expected, check_dtype=False)


def test_tiers_are_ordered_and_roughly_equal_in_size(
    spark, data_dir, candidates, tmp_path
):
    result = to_indexed_pandas(
        plans.approx_score_tiers(spark, data_dir, tmp_path), "row_ord"
    )
    tier_scores = result.groupby("tier").score
    assert (
        result.score.equals(candidates.score)
        and (result.tier_floor == tier_scores.transform("min")).all()
    )
    assert (tier_scores.min().to_numpy()[:-1] > tier_scores.max().to_numpy()[1:]).all()
    tolerance = 0.01 * len(result) + result.score.value_counts().max()
    assert all(
        abs((result.tier <= tier).sum() - tier * len(result) / 10) <= tolerance
        for tier in range(1, 11)
    )
    floors = json.loads((tmp_path / "tier_floors.json").read_text())["floors"]
    assert len(floors) == 10 and all(
        floors[tier - 1] == min_score for tier, min_score in tier_scores.min().items()
    )


def test_segment_scores_trains_one_forest_per_segment(
    spark, data_dir, candidates, tmp_path
):
    query = """-- uses: segment_buyers, memberships, encoded_rows
        SELECT DISTINCT segment, enterprise_key, features
        FROM segment_buyers JOIN memberships USING (customer_key)
        JOIN encoded_rows ON population = 'market' AND row_id = enterprise_key"""
    result = (
        plans.segment_scores(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values(["row_ord", "segment"])
    )
    for segment, training in (
        run_sql(data_dir, prepend_dependencies(query)).to_pandas().groupby("segment")
    ):
        segment_rows = result[result.segment == segment]
        assert set(segment_rows.training_rows) == {len(training)}
        expected = compute_reference_scores(
            to_numpy_matrix(training.features), to_numpy_matrix(candidates.features)
        )
        assert np.abs(segment_rows.score - expected).mean() < 0.02
        assert LookalikeModel.load(
            spark, f"{tmp_path}/segments/{segment}"
        ).forest.training_rows == len(training)
    assert (
        result.index[result.is_best].tolist()
        == result.groupby("row_ord").score.idxmax().tolist()
    )


def test_score_reasons_identify_anomalous_attributes(
    spark, data_dir, buyers, candidates, tmp_path
):
    tables = read_tables(data_dir)
    baseline = next(
        row
        for row in tables["prospects"]
        if row["row_ord"] == candidates.score.idxmax()
    )
    anomalies = {
        "be_big_business_indicator": "Y",
        "be_high_tech_business_indicator": "Y",
        "be_location_employees": 90_000,
    }
    anomalous_rows = [
        {**baseline, "row_ord": i, name: value}
        for i, (name, value) in enumerate(anomalies.items())
    ]
    result = plans.score_reasons(
        spark, write_tables(tmp_path, **{**tables, "prospects": anomalous_rows})
    )
    reasons = result.toPandas().sort_values(["row_ord", "reason_rank"])
    assert (
        reasons.reason_rank == reasons.groupby("row_ord").cumcount() + 1
    ).all() and reasons.reason_rank.max() <= 3
    assert reasons.groupby("row_ord").path_effect.is_monotonic_increasing.all()
    top_reasons = reasons[reasons.reason_rank == 1]
    assert top_reasons.column_name.tolist() == list(
        anomalies
    ) and top_reasons.candidate_value.tolist() == ["Y", "Y", "90000"]
    assert top_reasons.typical_value.tolist()[:2] == ["N", "N"]
    assert int(top_reasons.typical_value.iloc[2]) == pytest.approx(
        buyers.be_location_employees.median(), abs=1
    )
    assert (top_reasons.path_effect < 0).all() and (
        top_reasons.score < candidates.score.max()
    ).all()


def test_score_reasons_include_only_negative_effects(spark, data_dir, candidates):
    result = plans.score_reasons(spark, data_dir).toPandas()
    unexplained = result[result.column_name.isna()]
    assert (
        set(result.row_ord) == set(candidates.index)
        and (result.path_effect.dropna() < 0).all()
    )
    assert len(result) < 3 * len(candidates) and result.row_ord.isin(
        unexplained.row_ord
    ).sum() == len(unexplained)


def test_holdout_trains_on_first_buyers_and_matches_reference_scores(buyers, holdout):
    training = buyers.sort_values("buyer_row", kind="stable")[:700]
    assert (
        set(holdout.index[holdout.split == "train"]) == set(training.index)
        and len(holdout) == len(buyers) > 700
    )
    assert (
        np.abs(
            holdout.score
            - compute_reference_scores(
                to_numpy_matrix(training.features), to_numpy_matrix(buyers.features)
            )
        ).mean()
        < 0.02
    )


def test_score_histograms_match_numpy_per_population(
    spark, data_dir, buyers, candidates, holdout
):
    result = to_indexed_pandas(
        plans.score_histograms(spark, data_dir), ["population", "bin"]
    )
    for population, scores in (
        ("prospects", candidates.score),
        ("holdout", holdout.score[holdout.split == "holdout"]),
    ):
        counts, edges = np.histogram(scores)
        assert result.row_count[population].tolist() == counts.tolist()
        assert np.allclose(result.bin_low[population], edges[:-1])
    assert (
        set(result.population_rows["buyers"])
        == {result.row_count["buyers"].sum()}
        == {len(buyers)}
    )


def test_cumulative_gains_match_reference_forest(spark, data_dir, buyers, candidates):
    is_holdout = buyers.buyer_row % 5 == 0
    pool = to_numpy_matrix(
        [*buyers.features[is_holdout], *candidates.features[~candidates.is_buyer]]
    )
    is_buyer = (
        np.argsort(
            -compute_reference_scores(
                to_numpy_matrix(buyers.features[~is_holdout]), pool
            )
        )
        < is_holdout.sum()
    )
    decile = 10 * np.arange(len(pool)) // len(pool)
    result = to_indexed_pandas(plans.score_gains(spark, data_dir), "decile")
    assert result.pool_rows.tolist() == np.bincount(decile).tolist() and set(
        result.total_buyers
    ) == {is_holdout.sum()}
    assert (result.min_score.to_numpy()[:-1] >= result.max_score.to_numpy()[1:]).all()
    assert (result.captured == result.buyers.cumsum() / is_holdout.sum()).all()
    assert (
        np.abs(
            result.captured - np.bincount(decile, is_buyer).cumsum() / is_holdout.sum()
        ).max()
        < 0.15
    )


def test_stability_compares_five_different_forests(spark, data_dir, candidates):
    result = to_indexed_pandas(plans.score_stability(spark, data_dir), "row_ord")
    scores = to_numpy_matrix(result.scores)
    assert np.array_equal(scores[:, 0], candidates.score) and len(set(scores[0])) == 5
    assert np.allclose(result.mean_score, scores.mean(axis=1)) and np.allclose(
        result.spread, np.ptp(scores, axis=1)
    )
    assert np.array_equal(result.votes, (scores > 0).sum(axis=1))
    assert np.abs(scores - scores.mean(axis=1)[:, None]).mean(axis=0).max() < 0.02


def test_score_cutoffs_count_rows_at_or_above_threshold(
    spark, data_dir, campaign, candidates
):
    result = to_indexed_pandas(plans.score_cutoffs(spark, data_dir), "cutoff")
    assert result.prospects_passing.tolist() == [
        (candidates.score >= cutoff).sum() for cutoff in result.index
    ]
    assert np.allclose(
        result.prospects_share, result.prospects_passing / len(candidates)
    )
    labels = (
        pd.read_parquet(campaign / "balanced_training_set").query("gap.isna()").result
    )
    assert (result.buyers_passing[0.0], result.buyers_share[0.0]) == (
        labels.sum(),
        labels.mean(),
    )


def test_attribute_importance_identifies_shifted_attribute(spark, data_dir, tmp_path):
    tables = read_tables(data_dir)
    shifted_rows = [
        {**row, "be_big_business_indicator": "Y"} for row in tables["prospects"]
    ]
    result = plans.attribute_importance(
        spark, write_tables(tmp_path, **{**tables, "prospects": shifted_rows})
    )
    effects = to_indexed_pandas(result, ["population", "column_name"])
    assert effects.mean_effect["prospects"].idxmin() == "be_big_business_indicator"
    assert (
        effects.mean_effect["buyers"].abs().max()
        < -effects.mean_effect["prospects"].min() / 5
    )
    assert (effects.mean_size >= effects.mean_effect.abs()).all()


def test_conversions_are_attributed_to_tier_of_first_listing(
    spark, data_dir, candidates
):
    result = to_indexed_pandas(plans.conversion_by_tier(spark, data_dir), "tier")
    outcomes = run_sql(
        data_dir, load_sql_definitions()["prospect_conversion"]
    ).to_pandas()
    first_listings = candidates.drop_duplicates("enterprise_key").merge(outcomes)
    tiers = [
        result.index[result.tier_floor <= score].min() for score in first_listings.score
    ]
    counts = pd.crosstab(pd.Series(tiers), first_listings.status)
    assert result.enterprises.tolist() == counts.sum(axis=1).tolist()
    assert result.converted.tolist() == counts.converted.tolist()
    assert np.allclose(
        result.conversion_rate,
        counts.converted / (counts.converted + counts.open),
        equal_nan=True,
    )


def test_external_scores_join_back_to_candidates(
    spark, data_dir, campaign, candidates, tmp_path
):
    plans.prospect_matrix_export(
        spark, data_dir, tmp_path, model_dir=f"{campaign}/model"
    )
    header, records = read_csv_folder(tmp_path / "prospect_matrix_csv")
    assert header == [
        "row_index",
        *read_csv_folder(campaign / "balanced_training_set_csv")[0][:-1],
    ]
    # Simulate an external scoring tool that returns each row's credit score, in reverse row order.
    external_scores = pd.DataFrame(records[::-1], columns=header)[
        ["be_credit_score", "row_index"]
    ]
    external_scores.rename(columns={"be_credit_score": "P. of sale"}).to_csv(
        tmp_path / "answers.csv", index=False
    )
    scores = plans.import_outside_scores(
        spark, f"{tmp_path}/answers.csv", tmp_path, score_column="P. of sale"
    )
    assert (
        to_indexed_pandas(scores, "row_ord").score == candidates.be_credit_score
    ).all()
    contacts = to_indexed_pandas(
        plans.contact_list(spark, data_dir, scores_dir=f"{tmp_path}/outside_scores"),
        "prospect_row",
    )
    assert (
        contacts.score.tolist()
        == candidates.be_credit_score[contacts.index].tolist()
        != []
    )


def test_split_histograms_match_numpy(spark, data_dir, tmp_path):
    scores = plans.holdout_scores(spark, data_dir, tmp_path).toPandas()
    histograms = pd.read_parquet(tmp_path / "split_histograms").sort_values("bin")
    assert histograms.split.nunique() == 2
    for split, split_rows in scores.groupby("split"):
        counts, edges = np.histogram(split_rows.score, 10)
        assert (
            histograms.row_count[histograms.split == split].tolist() == counts.tolist()
        )
        assert np.allclose(histograms.bin_low[histograms.split == split], edges[:-1])
