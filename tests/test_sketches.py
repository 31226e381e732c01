"""Tests that compare sketch-based estimates with exact counts and ranks."""

import numpy as np
import pandas as pd

from lookalike import plans
from lookalike.definitions import prepend_dependencies
from lookalike.plans.sketches import LONG_TAILED_COLUMNS
from lookalike.sources.schemas import CATEGORY_COLUMNS, MEASURE_COLUMNS
from tests.comparison import to_indexed_pandas, run_sql
from tests.tables import write_tables


def assert_close_counts(estimates, exact):
    assert (
        np.abs(np.array(estimates) - exact) <= np.maximum(0.05 * np.array(exact), 2)
    ).all()


def test_approx_distinct_counts_per_state(spark, odd_dir):
    firmographics = pd.read_parquet(f"{odd_dir}/firmographics.parquet")
    state = firmographics.be_primary_state_abbreviation
    result = plans.approx_level_cardinality(spark, odd_dir).collect()
    assert len(result) == len(CATEGORY_COLUMNS) * (state.nunique(dropna=False) + 1)
    for row in result:
        values = firmographics[row.column_name][
            (state.isna() if row.state is None else state == row.state) | row.all_states
        ]
        assert row.filled_rows == values.count() and (row.distinct_estimate == 0) == (
            row.filled_rows == 0
        )
        assert_close_counts(row.distinct_estimate, values.nunique())


def test_detects_heavy_hitters_in_long_tailed_columns(spark, tmp_path):
    urls = [f"site{i}.example" for i in range(30_000)] + [None] * 8_000
    urls += [""] * 1_401 + ["edge.example"] * 400 + ["rare.example"] * 199
    np.random.default_rng(0).shuffle(urls)
    rows = [
        {"row_ord": row, "be_abi_number": row, "be_web_address_url": url}
        for row, url in enumerate(urls)
    ]
    result = plans.approx_frequent_levels(
        spark, write_tables(tmp_path, firmographics=rows)
    ).collect()
    url_col, sic_col, naics_col = LONG_TAILED_COLUMNS[1:4]
    exact = {
        (url_col, ""): 1_401,
        (url_col, "edge.example"): 400,
        (sic_col, "nan"): 40_000,
        (naics_col, "nan"): 40_000,
    }
    assert sorted(row[:2] for row in result) == sorted(exact)
    assert all(
        row.total_rows == 40_000 and abs(row.count_estimate - exact[row[:2]]) <= 40
        for row in result
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, odd_dir):
    measures = pd.read_parquet(f"{odd_dir}/prospects.parquet").melt(
        "customer_group", [*MEASURE_COLUMNS, "total_rev"]
    )
    groups = (
        measures[np.isfinite(measures.value)]
        .fillna("none")
        .groupby(["customer_group", "variable"])
        .value
    )
    result = plans.approx_measure_quantiles(spark, odd_dir).fillna("none").collect()
    assert len(result) == 7 * groups.ngroups
    for row in result:
        values = groups.get_group((row.customer_group, row.column_name))
        min_rank = (values < row.estimate).sum() + 1
        max_rank = (values <= row.estimate).sum()
        tolerance = 0.005 * len(values) + 1
        assert row.value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percent * len(values) / 100
            <= max_rank + tolerance
        )


def test_approx_buyer_reach_by_month_and_trailing_year(spark, odd_dir):
    query = """-- uses: purchases
        WITH lines AS (
            SELECT unnest([warehouse_key, -1]) AS warehouse_key, invoice_date_key // 100 AS invoice_month, customer_key
            FROM purchases WHERE year(invoice_day) BETWEEN 1900 AND 2099
        )
        SELECT warehouse_key, invoice_month, count(*) AS line_count, count(DISTINCT customer_key) AS month_buyers, (
            SELECT count(DISTINCT customer_key) FROM lines y
            WHERE y.warehouse_key = m.warehouse_key AND m.invoice_month - y.invoice_month BETWEEN 0 AND 99
        ) AS year_buyers
        FROM lines m GROUP BY 1, 2"""
    key_cols = ["warehouse_key", "invoice_month"]
    exact = (
        run_sql(odd_dir, prepend_dependencies(query))
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )
    result = to_indexed_pandas(plans.approx_buyer_reach(spark, odd_dir), key_cols)
    assert result.line_count.equals(exact.line_count)
    assert_close_counts(result.month_buyers, exact.month_buyers)
    assert_close_counts(result.year_buyers, exact.year_buyers)
