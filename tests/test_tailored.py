"""Compare campaigns with custom buyers, accounts or attributes to the standard campaign on equivalently modified tables."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from lookalike import plans
from lookalike.operators.model import LookalikeModel
from lookalike.plans.cohort import Cohort
from lookalike.sources.tables import SchemaError, register_view
from tests.comparison import (
    assert_same_rows,
    to_indexed_pandas,
    get_file_mtimes,
    to_numpy_matrix,
    read_csv_folder,
    collect_sorted_tuples,
)
from tests.market import generate_synthetic_market
from tests.tables import (
    add_columns,
    make_change_record,
    make_file_lines,
    make_sale,
    write_tables,
)


@pytest.fixture
def tables() -> dict[str, list[dict]]:
    return generate_synthetic_market(enterprises=300, buyers=150, listings=120)


def test_product_line_campaign_uses_separate_buyers_model_and_output_dir(
    spark, tables, tmp_path
):
    commercial_sales = [
        make_sale(customer_id=key, product_sub_category="COMMERCIAL")
        for key in [*range(200, 260), 200, 999, None]
    ]
    data_dir = write_tables(
        tmp_path / "in", **tables | {"fact_sales": [*commercial_sales, make_sale()]}
    )
    actual_df = plans.product_line_campaign(spark, data_dir, tmp_path / "out")
    known_buyers = [
        {"row_ord": key, "source_system": "AF", "source_system_id": str(key)}
        for key in range(200, 260)
    ]
    expected_df = plans.score_prospects(
        spark,
        write_tables(tmp_path / "listed", **tables | {"known_buyers": known_buyers}),
    )
    assert_same_rows(
        actual_df.select("row_ord", "score"), expected_df.select("row_ord", "score")
    )
    summary_df = actual_df.selectExpr(
        "listed_buyers", "training_rows", "'A' || contact_key = enterprise_key"
    )
    assert set(collect_sorted_tuples(summary_df)) == {(61, 60, True)}
    output_dir = tmp_path / "out" / "COMMERCIAL"
    header, records = read_csv_folder(output_dir / "buyer_list_csv")
    assert header == ["source", "sourcesystemid"] and len(records) == 61
    assert len(read_csv_folder(output_dir / "contact_list_csv")[1]) == actual_df.count()
    mtimes_before = get_file_mtimes(output_dir)
    assert (
        plans.product_line_campaign(
            spark, data_dir, tmp_path / "out", cohort=Cohort()
        ).count()
        == 0
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_database_campaign_reads_customer_dimension_from_database(
    spark, tables, tmp_path
):
    current_customers = [
        {**row, "mailing_city": "moved"}
        for row in tables["dim_customer"]
        if row["customer_key"] % 3
    ]
    current_data_dir = write_tables(
        tmp_path / "current", **tables | {"dim_customer": current_customers}
    )
    register_view(spark, current_data_dir, "dim_customer")
    actual_df = plans.database_campaign(
        spark, write_tables(tmp_path / "in", **tables), tmp_path
    )
    assert_same_rows(
        actual_df.drop("training_rows"), plans.contact_list(spark, current_data_dir)
    )
    assert (
        actual_df.first().training_rows == 100
        and len(pd.read_parquet(tmp_path / "account_extract")) == 200
    )


def test_extra_numeric_column_becomes_feature_unless_sparse(spark, tables, tmp_path):
    data_dir = write_tables(tmp_path / "in", **tables)
    extra_columns = {
        "Bays (no.)": lambda row: None if row % 10 == 0 else row / 2,
        "rare": lambda row: None if row % 5 else 1,
    }
    add_columns(data_dir, "firmographics", **extra_columns, note=str)
    with pytest.raises(SchemaError, match=r"Bays \(no.\)"):
        plans.score_all_attributes(spark, data_dir)
    add_columns(data_dir, "prospects", **extra_columns)
    actual = to_indexed_pandas(
        plans.score_all_attributes(spark, data_dir, tmp_path), "row_ord"
    )
    baseline = to_indexed_pandas(
        plans.prospect_features(spark, data_dir).where("row_ord % 10 <> 0"), "row_ord"
    )
    *base_features, extra_feature = actual.numeric_features.iloc[0]
    assert (base_features[0], base_features[-1], extra_feature) == (
        "be_metro_micro_indicator",
        "be_yellow_pages_number_of_years",
        "Bays (no.)",
    )
    expected_features = np.insert(
        to_numpy_matrix(baseline.features),
        len(base_features),
        baseline.index / 2,
        axis=1,
    )
    assert np.array_equal(to_numpy_matrix(actual.features), expected_features)
    assert (actual.training_rows == 135).all()
    assert "rare" in LookalikeModel.load(spark, f"{tmp_path}/model").encoder.pruned


def test_refresh_matches_campaign_on_updated_tables(spark, tables, tmp_path):
    update_tables = {
        "buyer_file_lines": make_file_lines(
            "b.csv", ["header", "AF,4+", *(f"AF,{key}.0" for key in range(140, 200))]
        ),
        "attribute_file_lines": make_file_lines(
            "a.csv", [b"header", b"A1,NEW,,551102,,900,1.5,20190301"]
        ),
        "customer_updates": [
            make_change_record(key, key, "D") for key in range(10, 20)
        ],
    }
    data_dir = write_tables(tmp_path / "in", **tables, **update_tables)
    first_run, second_run = (
        plans.campaign_refresh(spark, data_dir, tmp_path / "out").toArrow()
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)

    tables["known_buyers"] = generate_synthetic_market(enterprises=300, buyers=200)[
        "known_buyers"
    ]
    tables["firmographics"][1] |= {
        "be_location_employees": 900,
        "be_white_collar_pct": 1.5,
    }
    tables["firmographics"][1] |= {
        "be_primary_sic_code": "551102",
        "be_location_sales_volume_description": None,
    }
    del tables["dim_customer"][10:20]
    old_scores = to_indexed_pandas(
        plans.score_prospects(spark, data_dir, model_dir=f"{tmp_path}/out/model"),
        "row_ord",
    ).score
    new_scores = to_indexed_pandas(
        plans.score_prospects(spark, write_tables(tmp_path / "edited", **tables)),
        "row_ord",
    ).score
    actual = first_run.to_pandas().set_index("row_ord").sort_index()
    assert actual.old_score.equals(old_scores) and actual.new_score.equals(new_scores)
    assert (
        actual.movement
        == np.array(["out", "gained", "lost", "kept"])[
            2 * (old_scores > 0) + (new_scores > 0)
        ]
    ).all()
    assert (actual.old_training_rows == 150).all() and (
        actual.new_training_rows == 190
    ).all()


def test_backtest_trains_only_on_data_loaded_by_as_of_date(spark, tables, tmp_path):
    def make_purchases(
        customer_keys: range, date_key: int, loaded_at: datetime
    ) -> list[dict]:
        return [
            make_sale(customer_key=key, invoice_date_key=date_key, loaded_at=loaded_at)
            for key in customer_keys
        ]

    on_time = datetime(2018, 6, 30, 23, 59)
    late = datetime(2018, 7, 1)
    sales = make_purchases(range(75), 20170630, on_time) + make_purchases(
        range(75, 150), 20180630, on_time
    )
    sales += make_purchases(range(150, 160), 20180630, late) + make_purchases(
        range(160, 170), 20170629, on_time
    )
    sales += make_purchases(range(140, 200), 20180928, late) * 2 + make_purchases(
        range(200, 220), 20180929, late
    )
    data_dir = write_tables(tmp_path / "in", **tables | {"fact_sales": sales})
    backtest_df = plans.sales_backtest(
        spark, data_dir, tmp_path, dates=[date(2016, 1, 1), date(2018, 6, 30)]
    )
    actual = to_indexed_pandas(backtest_df, "enterprise_key")
    market_scores = to_indexed_pandas(
        plans.saved_model_market_scores(spark, data_dir), "enterprise_key"
    )
    assert actual.bought.to_dict() == {f"A{key}": key < 200 for key in range(150, 300)}
    assert actual.score.equals(market_scores.score[actual.index])
    score_diffs = (
        actual.score[actual.bought].to_numpy()[:, None]
        - actual.score[~actual.bought].to_numpy()
    )
    expected_auc = (1 + np.sign(score_diffs).mean()) / 2
    assert np.allclose(actual.auc, expected_auc)
    summary = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/backtest_summary").drop("as_of")
    )
    assert summary == [(0, 0, 0, None), (150, 150, 50, pytest.approx(expected_auc))]
