"""Tests for the output and idempotency of the load and merge jobs."""

import json
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest

from lookalike import plans
from lookalike.operators.selection import split_by_time
from lookalike.plans import monthly_sales
from lookalike.plans.loading import (
    PROSPECT_FILE_HEADERS,
    get_accepted_table,
    get_quarantine_table,
)
from lookalike.plans.merging import open_enterprise_table
from lookalike.plans.monthly_sales import merge_sales_delivery, read_monthly_sales
from lookalike.sources.deliveries import ATTRIBUTE_DELIVERY_FORMAT, BUYER_LIST_FORMAT
from lookalike.sources.schemas import FIRMOGRAPHICS_SCHEMA, PROSPECTS_SCHEMA
from lookalike.sources.tables import SchemaError, read_table
from tests.comparison import executed_plan, get_file_mtimes, collect_sorted_tuples
from tests.tables import (
    to_arrow_table,
    make_change_record,
    make_file_lines,
    make_sale,
    write_tables,
)


def test_buyer_file_load_is_idempotent(spark, tmp_path):
    first_file = make_file_lines(
        "a.csv",
        ["source,sourcesystemid", "AF,007\r", "AF,007", "", '"AF,1', "NA,2", "AF,4+"],
    )
    second_file = make_file_lines(
        "b.csv", ["source,sourcesystemid", '"Lu""bes",-5.0'], 100
    )
    plans.buyer_file_load(
        spark, write_tables(tmp_path / "monday", buyer_file_lines=first_file), tmp_path
    )
    plans.buyer_file_load(
        spark,
        write_tables(tmp_path / "tuesday", buyer_file_lines=first_file + second_file),
        tmp_path,
    )
    assert collect_sorted_tuples(
        get_accepted_table(spark, f"{tmp_path}/buyer_files", BUYER_LIST_FORMAT).read()
    ) == [
        ("a.csv", 2, "AF", 7),
        ("a.csv", 3, "AF", 7),
        ("b.csv", 2, 'Lu"bes', -5),
    ]
    assert collect_sorted_tuples(
        get_quarantine_table(spark, f"{tmp_path}/buyer_files", "string").read()
    ) == [
        ("a.csv", 5, '"AF,1', "malformed"),
        ("a.csv", 6, "NA,2", "missing_value"),
        ("a.csv", 7, "AF,4+", "bad_id"),
    ]


@pytest.mark.parametrize(
    ("job", "feed", "line_format", "line"),
    [
        (
            plans.buyer_file_load,
            "buyer_files",
            BUYER_LIST_FORMAT,
            lambda number: f"AF,{number}",
        ),
        (
            plans.attribute_file_load,
            "attribute_files",
            ATTRIBUTE_DELIVERY_FORMAT,
            lambda number: f"A{number},,,,,,,".encode(),
        ),
    ],
)
def test_redelivered_file_appends_new_lines_and_reports_changed_lines(
    spark, tmp_path, job, feed, line_format, line
):
    accepted_table = get_accepted_table(spark, f"{tmp_path}/{feed}", line_format)
    for record_ids, expected_accepted, expected_changed in (
        ("012x", 2, None),
        ("012x345", 5, 0),
        ("012x345", 5, 0),
        ("0192345", 5, 2),
    ):
        input_tables = {
            f"{feed[:-1]}_lines": make_file_lines(
                "same.csv", list(map(line, record_ids))
            )
        }
        job(spark, write_tables(tmp_path / record_ids, **input_tables), tmp_path)
        assert accepted_table.read().count() == expected_accepted
        if expected_changed is not None:
            assert json.loads((tmp_path / feed / "changed.json").read_text()) == {
                "changed_lines": expected_changed
            }
    changed_df = spark.read.parquet(f"{tmp_path}/{feed}/changed/batch-*")
    assert collect_sorted_tuples(changed_df.select("line_no", "status")) == [
        (3, "ok"),
        (4, "ok"),
    ]


def test_undecodable_lines_are_quarantined_as_raw_bytes(spark, tmp_path):
    lines = [b"header", "A1,CAFÉ,,,,,,".encode(), "A2,CAFÉ,,,,,,".encode("latin-1")]
    data_dir = write_tables(
        tmp_path / "in", attribute_file_lines=make_file_lines("a.csv", lines)
    )
    loaded_df = plans.attribute_file_load(spark, data_dir, tmp_path, encoding="UTF-8")
    assert collect_sorted_tuples(loaded_df.select("status", "be_company_name")) == [
        ("malformed", None),
        ("ok", "CAFÉ"),
    ]
    assert (
        get_quarantine_table(spark, f"{tmp_path}/attribute_files", "binary")
        .read()
        .first()
        .raw_line
        == lines[2]
    )


def test_prospect_files_are_loaded_into_input_table(spark, tmp_path):
    row = dict.fromkeys(PROSPECTS_SCHEMA, "NA") | {
        "row_ord": "1",
        "customer_key": "7.0",
        "be_primary_zip_code": "00501",
    }
    row |= {
        "be_company_name": ' A "B",\nC',
        "total_rev": "1.5",
        "lubes_combined": "inf",
    }
    pd.DataFrame([row]).rename(columns=PROSPECT_FILE_HEADERS).to_csv(
        tmp_path / "list.csv", index=False
    )
    assert (
        plans.load_prospect_files(spark, f"{tmp_path}/list.csv", tmp_path)
        .first()
        .null_fields
        == 52
    )
    stored_row = read_table(spark, tmp_path, "prospects").first()
    assert [value for value in stored_row if value is not None] == [
        1,
        7,
        ' A "B",\nC',
        "00501",
        1.5,
    ]


def test_imported_supplier_files_are_linked_in_line_order(spark, tmp_path):
    files = {
        "known_buyers/b.csv": "source,sourcesystemid\r\nAF,1\r\nAF,99\r\nAF,2\r\n",
        "known_buyers/a.csv": "source,sourcesystemid\r\nAF,2\r\n",
        "crosswalk/links.csv": ",CustomerEnterpriseKey,CustomerKey (DimCustomer)\n0,7.0,1\n1,7.0,2.0\n",
        "firmographics/all.csv": "CustomerEnterpriseKey,BE_Company_Name,BE_Primary_SIC_Code\nA7,CAFÉ,011101\nA7,B,1\n",
    }
    accounts = [
        {"customer_key": key, "source_system": "AF", "source_system_id": f"{key:06}"}
        for key in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "tables", dim_customer=accounts)
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    with pytest.raises(SchemaError, match="be_abi_number"):
        plans.import_csv_table(
            spark, f"{tmp_path}/firmographics", "firmographics", data_dir
        )
    for table_name, missing_columns in (
        ("known_buyers", []),
        ("crosswalk", []),
        ("firmographics", list(FIRMOGRAPHICS_SCHEMA)[1:]),
    ):
        plans.import_csv_table(
            spark,
            f"{tmp_path}/{table_name}",
            table_name,
            data_dir,
            encoding="ISO-8859-1",
            absent=missing_columns,
        )
    profiles_df = plans.buyer_profiles(spark, data_dir)
    assert collect_sorted_tuples(profiles_df) == [
        ("A7", 0, "AF", "000002", 2, 0, "CAFÉ", "0111", "nan", None)
    ]


def test_failed_import_preserves_existing_table(spark, tmp_path):
    def import_crosswalk(key):
        (tmp_path / "links.csv").write_text(
            f"row_ord,customer_key,enterprise_no,,\n5,{key},7,,\n"
        )
        plans.import_csv_table(spark, f"{tmp_path}/links.csv", "crosswalk", tmp_path)

    import_crosswalk("1")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        import_crosswalk("one")
    assert collect_sorted_tuples(read_table(spark, tmp_path, "crosswalk")) == [
        (5, 1, "7")
    ]


def test_split_by_time_assigns_each_row_to_exactly_one_batch(spark):
    timestamps = [
        None,
        datetime(2018, 12, 31, 23),
        datetime(2019, 1, 1),
        datetime(2019, 2, 1),
    ]
    sales_df = spark.createDataFrame(
        to_arrow_table(
            "fact_sales", [make_sale(loaded_at=timestamp) for timestamp in timestamps]
        )
    )
    batches = split_by_time(sales_df, "loaded_at", [date(2019, 2, 1), date(2019, 1, 1)])
    assert [batch_df.count() for batch_df in batches] == [2, 1, 1]


def test_sales_merge_rewrites_only_affected_partitions_and_keeps_earliest_load(
    spark, tmp_path
):
    def merge_rows(*rows):
        merge_sales_delivery(
            spark.createDataFrame(to_arrow_table("fact_sales", list(rows))),
            str(tmp_path),
        )

    def read_stored_rows(table_name):
        return collect_sorted_tuples(
            read_monthly_sales(spark, f"{tmp_path}/{table_name}").select(
                "invoice_month", "revenue", "loaded_at"
            )
        )

    early = datetime(2019, 1, 1)
    late = datetime(2019, 1, 16)
    merge_rows(
        make_sale(),
        make_sale(),
        make_sale(invoice_date_key=20181231),
        make_sale(invoice_date_key=20190230),
    )
    december_mtimes = get_file_mtimes(tmp_path / "sales" / "invoice_month=201812")
    for _ in range(2):
        merge_rows(
            make_sale(loaded_at=early),
            make_sale(revenue=None),
            make_sale(invoice_date_key=None),
        )
    assert read_stored_rows("sales") == [
        (201812, 10, late),
        (201901, None, late),
        (201901, 10, early),
    ]
    assert read_stored_rows("sales_quarantine") == [(-1, 10, late)] * 2
    assert (
        get_file_mtimes(tmp_path / "sales" / "invoice_month=201812") == december_mtimes
    )


def test_large_partition_is_deduplicated_and_split_into_files_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    original_conform = monthly_sales.conform
    captured_plans = []

    def conform_spy(df, schema):
        captured_plans.append(executed_plan(df))
        return original_conform(df, schema)

    monkeypatch.setattr(monthly_sales, "conform", conform_spy)
    monkeypatch.setattr(monthly_sales, "ROWS_PER_FILE", 100, raising=False)
    early = datetime(2019, 1, 1)
    late = datetime(2019, 1, 16)
    rows = [
        make_sale(invoice_no=invoice_no, loaded_at=timestamp)
        for timestamp in (late, early)
        for invoice_no in range(150)
    ]
    merge_sales_delivery(
        spark.createDataFrame(to_arrow_table("fact_sales", rows)), str(tmp_path)
    )
    assert [plan.count("Exchange") for plan in captured_plans] == [1]
    assert len(list(tmp_path.glob("sales/invoice_month=201901/*.parquet"))) == 3
    stored_df = read_monthly_sales(spark, f"{tmp_path}/sales").select(
        "invoice_no", "loaded_at"
    )
    assert collect_sorted_tuples(stored_df) == [
        (invoice_no, early) for invoice_no in range(150)
    ]


def test_late_arriving_change_does_not_restore_deleted_account(spark, tmp_path):
    accounts = [{"customer_key": key, "customer_name": "old"} for key in (1, 2, 3)]
    first_batch = [
        make_change_record(5, 1, "D"),
        make_change_record(6, 2, customer_name="new"),
    ]
    late_batch = [
        make_change_record(4, 1),
        make_change_record(3, 2),
        make_change_record(7, 9),
    ]
    for day, changes in enumerate([first_batch, late_batch, late_batch]):
        data_dir = write_tables(
            tmp_path / f"day{day}", dim_customer=accounts, customer_updates=changes
        )
        merged_df = plans.dimension_merge(spark, data_dir, tmp_path)
    actual = collect_sorted_tuples(
        merged_df.select("customer_key", "customer_name", "last_change_seq")
    )
    assert actual == [(2, "new", 6), (3, "old", None), (9, None, 7)]


def test_attribute_upsert_preserves_undelivered_columns_and_ignores_stale_records(
    spark, tmp_path
):
    old_attributes = {"be_company_name": "old", "be_fleet_size": 4}
    existing_rows = [
        {
            "row_ord": key,
            "enterprise_key": f"A{key}",
            "be_production_date": date_key,
            **old_attributes,
        }
        for key, date_key in ((1, 20190101), (2, 20190101), (3, None))
    ]
    lines = [b"header", b"A1,tied,,,,,,20190101", b"A1,new,,,,,,20190101"]
    lines += [b"A2,new,,,,,,", b"A3,,,,,,,", b"A4,new,,,,,,1"]
    data_dir = write_tables(
        tmp_path / "in",
        firmographics=existing_rows,
        attribute_file_lines=make_file_lines("a.csv", lines),
    )
    table = open_enterprise_table(spark, str(tmp_path))
    actions = (
        plans.attribute_refresh_merge(spark, data_dir, tmp_path)
        .orderBy("enterprise_key")
        .toPandas()
        .action
    )
    assert actions.tolist() == ["updated", "stale", "updated", "inserted"]
    first_run_df = table.read()
    plans.attribute_refresh_merge(spark, data_dir, tmp_path)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(first_run_df)
    actual = collect_sorted_tuples(
        first_run_df.select("enterprise_key", "be_company_name", "be_fleet_size")
    )
    assert actual == [
        ("A1", "new", 4),
        ("A2", "old", 4),
        ("A3", None, 4),
        ("A4", "new", None),
    ]
    single_update_file = make_file_lines(
        "b.csv", [b"header", b"A2,newer,,,,,,20190102"]
    )
    plans.attribute_refresh_merge(
        spark,
        write_tables(tmp_path / "later", attribute_file_lines=single_update_file),
        tmp_path,
    )
    assert [table.read_batch(batch_id).count() for batch_id in (1, 2, 3)] == [3, 0, 1]


def test_unmatched_keys_and_key_violations_are_reported(spark, tmp_path):
    keys = [1, 1, 9, 9, None]
    prospects = [
        {"row_ord": row_ord, "customer_group": "AF", "customer_key": key}
        for row_ord, key in enumerate(keys)
    ]
    accounts = [
        {
            "customer_key": 1,
            "source_system": "AF",
            "source_system_id": "1",
            "credit_limit": Decimal("1.50"),
        }
    ]
    data_dir = write_tables(tmp_path / "in", prospects=prospects, dim_customer=accounts)
    assert plans.dimension_key_lookup(spark, data_dir, tmp_path).count() == 1
    assert json.loads((tmp_path / "lookup.json").read_text()) == {
        "wanted_keys": 2,
        "not_found": 1,
    }
    checks = collect_sorted_tuples(
        plans.input_key_validation(spark, data_dir, tmp_path)
    )
    assert len(checks) == 12
    assert [row for row in checks if not row[-1]] == [
        ("prospects", "unknown_account", 5, 2, False)
    ]
    assert pd.read_parquet(tmp_path / "offending_keys").key.tolist() == [
        '{"customer_key":9}'
    ]


def test_column_pruning_writes_retained_columns_and_rejects_unknown_columns(
    spark, small_dir, tmp_path
):
    retained_columns = (
        plans.column_pruning(spark, small_dir, tmp_path)
        .where("kept")
        .orderBy("position")
        .toPandas()
        .column_name
    )
    pruned_pdf = pd.read_parquet(tmp_path / "pruned_prospects")
    assert (
        pruned_pdf.columns.tolist() == retained_columns.tolist()
        and len(pruned_pdf) == read_table(spark, small_dir, "prospects").count()
    )
    with pytest.raises(SchemaError, match="be_typo"):
        plans.column_pruning(spark, small_dir, names=["be_typo"])


def test_csv_import_can_keep_extra_columns(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        ",source,sourcesystemid,Bays,Note\n0,AF,1,2.5,a\n1,AF,2,NA,3\n"
    )
    plans.import_csv_table(
        spark,
        f"{tmp_path}/list.csv",
        "known_buyers",
        str(tmp_path),
        further_columns=True,
    )
    stored_df = read_table(spark, str(tmp_path), "known_buyers", further_columns=True)
    assert stored_df.columns[3:] == ["bays", "note"]
    assert collect_sorted_tuples(stored_df) == [
        (0, "AF", "1", 2.5, "a"),
        (1, "AF", "2", None, "3"),
    ]
