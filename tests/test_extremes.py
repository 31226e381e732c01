"""Tests for valid but extreme synthetic inputs: doubles near overflow and columns that exceed the vector level limit."""

import numpy as np
import pytest

from lookalike import plans
from lookalike.definitions import load_sql_definitions
from lookalike.operators.encoding import MAX_LEVELS_SETTING
from lookalike.session import session_settings
from tests.comparison import assert_same_rows, to_indexed_pandas, run_sql
from tests.market import generate_synthetic_market
from tests.tables import write_tables

MEASURE_COLUMN = "be_white_collar_pct"
EXTREME_SCALE = 2.0**1023


@pytest.fixture(scope="module")
def markets(tmp_path_factory) -> list[str]:
    """Write two copies of a market, with one measure in [-1.5, 1.5] scaled by 1 and by ``EXTREME_SCALE``."""
    data_dirs = []
    for scale in (1, EXTREME_SCALE):
        tables = generate_synthetic_market(enterprises=150, buyers=100, listings=60)
        for row in tables["firmographics"] + tables["prospects"]:
            row[MEASURE_COLUMN] = (row[MEASURE_COLUMN] - 50) * 0.03 * scale
        data_dirs.append(write_tables(tmp_path_factory.mktemp("scaled"), **tables))
    return data_dirs


def test_histogram_bins_scale_with_input(spark, markets):
    baseline, scaled = (
        to_indexed_pandas(
            plans.measure_histograms(spark, data_dir), ["column_name", "bin"]
        ).loc[MEASURE_COLUMN]
        for data_dir in markets
    )
    assert scaled.row_count.equals(baseline.row_count)
    assert scaled[["bin_low", "bin_high"]].equals(
        baseline[["bin_low", "bin_high"]] * EXTREME_SCALE
    )


def test_summary_statistics_scale_with_input(spark, markets):
    baseline, scaled = (
        to_indexed_pandas(
            plans.feature_summary(spark, data_dir), ["feature", "population"]
        ).loc[MEASURE_COLUMN]
        for data_dir in markets
    )
    assert np.allclose(
        scaled.filter(like="_value") / EXTREME_SCALE, baseline.filter(like="_value")
    )


@pytest.mark.parametrize(
    ("job", "key", "figure"),
    [
        (plans.feature_correlation, ["position_a", "position_b"], "correlation"),
        (plans.buyer_clusters, ["k", "enterprise_key"], "distance"),
        (plans.approx_nearest_buyer, "row_ord", "distance"),
    ],
)
def test_dimensionless_metrics_are_scale_invariant(spark, markets, job, key, figure):
    baseline, scaled = (
        to_indexed_pandas(job(spark, data_dir), key)[figure] for data_dir in markets
    )
    assert np.allclose(baseline, scaled) and np.isfinite(scaled).all()


def test_nearest_buyer_distance_is_accurate_for_extreme_outlier(spark, tmp_path):
    tables = generate_synthetic_market(enterprises=100, buyers=100, listings=1)
    tables["prospects"][0] |= {MEASURE_COLUMN: -EXTREME_SCALE, "customer_group": "AF"}
    (row,) = plans.approx_nearest_buyer(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert row.distance == pytest.approx(
        EXTREME_SCALE / np.ptp([row[MEASURE_COLUMN] for row in tables["firmographics"]])
    )


def test_sparse_encoding_supports_high_cardinality(spark, tmp_path):
    prospects = [
        {"row_ord": n, "be_big_business_indicator": f"v{n}", "be_abi_number": 9 + n % 3}
        for n in range(10_500)
    ]
    data_dir = write_tables(tmp_path, prospects=prospects)
    expected = run_sql(data_dir, load_sql_definitions()["prospect_refit_encoding"])
    assert len(expected["feature"].unique()) == 10_499 + 2
    assert_same_rows(plans.prospect_refit_encoding(spark, data_dir), expected)


def test_max_levels_is_configurable(spark, markets):
    with session_settings(spark, {MAX_LEVELS_SETTING: "5"}), pytest.raises(
        ValueError, match=MAX_LEVELS_SETTING
    ):
        plans.encoder_fit(spark, markets[0])
