"""Tests for the query plans used by input key validation."""

from lookalike.plans import validation
from tests.comparison import executed_plan, collect_sorted_tuples
from tests.tables import make_sale, write_tables


def test_unknown_accounts_are_counted_without_joining_sales_rows(
    spark, tmp_path, monkeypatch
):
    original_write = validation.write_table
    captured_plans = []

    def capture_plan_and_write(df, path):
        captured_plans.append(executed_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(validation, "write_table", capture_plan_and_write)
    sales = [make_sale(customer_key=key) for key in [1] * 50 + [9] * 3 + [None]]
    data_dir = write_tables(
        tmp_path,
        fact_sales=sales,
        dim_customer=[{"customer_key": key} for key in (1, 1, 2)],
    )
    checks_df = validation.input_key_validation(spark, data_dir).filter(
        "table_name = 'fact_sales'"
    )
    assert collect_sorted_tuples(checks_df) == [
        ("fact_sales", "unknown_account", 54, 3, False)
    ]
    assert ["Join" in plan for plan in captured_plans] == [False]
