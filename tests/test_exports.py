"""Tests for the cohort query plan and the files and tables written by export jobs. All accounts are synthetic."""

import json
from datetime import date

import pandas as pd

from lookalike import plans
from lookalike.operators.contacts import clean_contacts
from lookalike.plans.exchange import reattach_keys
from lookalike.session import session_settings
from lookalike.sources.schemas import PROSPECTS_SCHEMA
from lookalike.sources.tables import read_table
from tests.comparison import executed_plan, read_csv_folder, collect_sorted_tuples
from tests.tables import to_arrow_table, make_sale, write_tables


def test_cohort_filters_are_pushed_down(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = executed_plan(plans.sales_cohort(spark, small_dir))
    pushed_filters = plan.split("PushedFilters")[1]
    for condition in (
        "GreaterThanOrEqual(invoice_date_key,20180331)",
        "In(warehouse_key",
        "Not(StringContains(",
    ):
        assert condition in pushed_filters
    assert "Exchange" not in plan and "revenue" not in plan


def test_cohort_respects_as_of_date_and_source_view(spark):
    sales = [
        make_sale(customer_id=date_key, invoice_date_key=date_key)
        for date_key in (20190227, 20190228, 99991231, None)
    ]
    spark.createDataFrame(to_arrow_table("fact_sales", sales)).createOrReplaceTempView(
        "warehouse_sales"
    )
    cohort_df = plans.sales_cohort(
        spark, "unused", as_of=date(2020, 2, 29), view="warehouse_sales"
    )
    assert collect_sorted_tuples(cohort_df.select("source_system_id")) == [
        ("20190228",),
        ("99991231",),
    ]


def test_buyer_list_is_written_in_linking_input_format(spark, tmp_path):
    known_buyers = [{"row_ord": 1, "source_system": "Lubes", "source_system_id": "001"}]
    data_dir = write_tables(
        tmp_path / "in",
        fact_sales=[make_sale(), make_sale(), make_sale(customer_id=None)],
        known_buyers=known_buyers,
    )
    buyers_df = plans.buyer_list_consolidation(spark, data_dir, tmp_path)
    assert collect_sorted_tuples(buyers_df) == [
        ("AF", "1", True),
        ("Lubes", "1", False),
    ]
    header, records = read_csv_folder(tmp_path / "buyer_list_csv")
    assert (header, sorted(records)) == (
        ["source", "sourcesystemid"],
        [["AF", "1"], ["Lubes", "1"]],
    )


def test_clean_contacts_avoids_python_udfs_and_shuffles(spark, small_dir):
    plan = executed_plan(clean_contacts(read_table(spark, small_dir, "dim_customer")))
    assert "Python" not in plan and "Exchange" not in plan


def test_only_accounts_without_any_contact_field_are_dropped(spark, tmp_path):
    contact_fields = [
        {"mailing_city": " "},
        {"customer_phone": "x"},
        {"mailing_address2": "", "mailing_postal_code": "54301"},
    ]
    accounts = [
        {"customer_key": key, **values} for key, values in enumerate(contact_fields)
    ]
    contacts_df = plans.contact_cleanup(
        spark, write_tables(tmp_path / "in", dim_customer=accounts), tmp_path
    )
    assert collect_sorted_tuples(contacts_df.select("customer_key")) == [(0,), (1,)]
    assert json.loads((tmp_path / "contacts.json").read_text()) == {
        "accounts": 3,
        "dropped": 1,
    }


def test_export_fully_overwrites_previous_output(spark, tmp_path):
    for key, state in ((1, "Ohio"), (2, "../x")):
        data_dir = write_tables(
            tmp_path / f"in{key}",
            dim_customer=[
                {"customer_key": key, "mailing_state": state, "customer_name": 'a"b'}
            ],
            crosswalk=[{"row_ord": 1, "customer_key": key, "enterprise_no": "7.0"}],
            prospects=[{"row_ord": 1, "enterprise_key": "A7", "customer_group": "AF"}],
        )
        with session_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            territories_df = plans.territory_export(spark, data_dir, tmp_path)
        plans.spreadsheet_export(spark, data_dir, tmp_path)
    assert collect_sorted_tuples(territories_df) == [("OTHER", "OTHER", 1, 1, 0)]
    assert [
        path.name for path in (tmp_path / "territories_csv").glob("country=*/*")
    ] == ["state=OTHER"]
    header, (record,) = read_csv_folder(tmp_path / "contacts_csv")
    assert (header[:2], record[:2], record[4]) == (
        ["", "customer_key"],
        ["0", '="2"'],
        '="A""B"',
    )


def test_review_tables_match_job_results(spark, small_dir, tmp_path):
    for job, table_name, condition in (
        (plans.buyer_link_audit, "link_review", "status <> 'linked'"),
        (plans.prospect_suppression, "open_prospects", "status = 'open'"),
        (plans.prospect_exclusions, "excluded_prospects", "true"),
    ):
        expected_row_ords = (
            job(spark, small_dir, tmp_path).where(condition).toPandas().row_ord
        )
        assert (
            sorted(pd.read_parquet(tmp_path / table_name).row_ord)
            == sorted(expected_row_ords)
            != []
        )
    assert pd.read_parquet(tmp_path / "open_prospects").columns.tolist() == list(
        PROSPECTS_SCHEMA
    )


def test_keys_are_reattached_without_broadcasting_the_matrix(spark, tmp_path):
    spark.range(50).selectExpr("id AS row_index", "id + 7 AS row_ord").write.parquet(
        f"{tmp_path}/prospect_matrix_keys"
    )
    matrix_df = spark.range(50).selectExpr(
        "id AS row_index", "array_repeat(double(id), 500) AS features"
    )
    keyed_df = reattach_keys(matrix_df, str(tmp_path))
    assert "Broadcast" not in executed_plan(keyed_df)
    assert collect_sorted_tuples(keyed_df.selectExpr("row_ord", "features[499]")) == [
        (row_index + 7, row_index) for row_index in range(50)
    ]
