"""Tests for shuffle behaviour and edge-case handling in the candidate list jobs. All rows are synthetic."""

import re
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lookalike import plans
from lookalike.definitions import load_sql_definitions
from lookalike.plans.cohort import LINE_COLUMNS
from lookalike.session import session_settings
from lookalike.sources.schemas import ATTRIBUTE_COLUMNS, FACT_SALES_SCHEMA
from lookalike.sources.tables import write_table
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.tables import to_arrow_table, make_sale, write_tables
from tests.test_reports import make_crosswalk_rows

# Make Spark treat even tiny tables as too large for broadcast joins and automatic runtime Bloom filters.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "0",
}


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the query plan of each DataFrame that a job writes."""
    captured_plans = []

    def capture_plan_and_write(df, path):
        df.explain("formatted")
        captured_plans.append(capsys.readouterr().out)
        return write_table(df, path)

    monkeypatch.setattr(
        "lookalike.plans.candidates.write_table", capture_plan_and_write
    )
    return captured_plans


def make_past_sale(**overrides) -> dict:
    return make_sale(invoice_date_key=20170615) | overrides


def test_history_does_not_shuffle_comparison_only_sales_columns(
    spark, tmp_path, written_plans
):
    plans.enterprise_sales_history(
        spark,
        write_tables(
            tmp_path,
            fact_sales=[make_past_sale()],
            crosswalk=make_crosswalk_rows((1, "7")),
        ),
    )
    (plan,) = written_plans
    shuffled_columns = re.findall(
        r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    )
    assert set(shuffled_columns) & set(FACT_SALES_SCHEMA) == {"customer_key", "revenue"}


def test_history_deduplicates_on_all_columns_except_loaded_at(spark, tmp_path):
    override_by_type = {
        "string": "x",
        "int": 20170616,
        "bigint": 5,
        "decimal(14,2)": Decimal("10.01"),
    }
    lines = [
        make_past_sale(),
        *(
            make_past_sale(**{name: override_by_type[FACT_SALES_SCHEMA[name]]})
            for name in LINE_COLUMNS
        ),
    ]
    # String pairs that would collide if they were naively concatenated or if nulls were skipped.
    string_pairs = [
        ("", None),
        (None, ""),
        ("", ""),
        ("null", None),
        ("ab", ""),
        ("a", "b"),
        ("a,", "b"),
        ("a", ",b"),
    ]
    lines += [
        make_past_sale(product_desc=description, product_category=category)
        for description, category in string_pairs
    ]
    reloaded_lines = [line | {"loaded_at": datetime(2020, 1, 1)} for line in lines]
    data_dir = write_tables(tmp_path, fact_sales=lines * 2 + reloaded_lines)
    total_revenue = sum(line["revenue"] for line in lines)
    assert collect_sorted_tuples(plans.enterprise_sales_history(spark, data_dir)) == [
        (None, 2, 0, total_revenue - 10, 0, 0, 10, 0, total_revenue)
    ]


def test_history_distinguishes_invalid_utf8_strings(spark, tmp_path):
    # Synthetic names that simulate values mistakenly stored as ISO-8859-1.
    names = pa.array([b"CAF\xc8", b"CAF\xc9", b"CAF\xc9"]).view(pa.string())
    sales = to_arrow_table("fact_sales", [make_past_sale()] * 3).drop_columns(
        "customer_addr_name"
    )
    data_dir = write_tables(tmp_path)
    pq.write_table(
        sales.append_column("customer_addr_name", names),
        tmp_path / "fact_sales.parquet",
    )
    assert collect_sorted_tuples(
        plans.enterprise_sales_history(spark, data_dir).select("total_rev")
    ) == [(20,)]


def test_history_keeps_lines_with_null_customer_key_or_revenue(spark, tmp_path):
    sales = [
        make_past_sale(customer_key=None),
        make_past_sale(revenue=None),
        make_past_sale(customer_key=2, invoice_date_key=None),
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=sales * 2,
        crosswalk=make_crosswalk_rows((None, "6"), (1, "7"), (2, "8")),
    )
    assert collect_sorted_tuples(plans.enterprise_sales_history(spark, data_dir)) == [
        (None, 0, 0, 10, 0, 0, 0, 0, 10),
        ("A7", 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_history_is_empty_without_sales(spark, tmp_path):
    assert plans.enterprise_sales_history(spark, write_tables(tmp_path)).isEmpty()


def test_cross_sell_applies_bloom_filter_at_firmographics_scan(
    spark, tmp_path, written_plans
):
    data_dir = write_tables(
        tmp_path,
        fact_sales=[make_sale(product_segmentation="TIRES")],
        crosswalk=make_crosswalk_rows((1, "7")),
    )
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        conf_before = spark.conf.getAll
        plans.cross_sell_candidates(spark, data_dir)
        assert spark.conf.getAll == conf_before
    (plan,) = written_plans
    assert re.search(
        r"ReadSchema: .*be_company_name.*\s+\(\d+\) Filter\nInput .*\nCondition .*might_contain",
        plan,
    )
    assert "Broadcast" not in plan


def test_cross_sell_handles_null_and_duplicate_join_keys(spark, tmp_path):
    sales = [
        make_sale(customer_key=key, product_segmentation=None)
        for key in (None, 1, 1, 2, 5)
    ]
    sales += [
        make_sale(customer_key=3, product_segmentation="lubes", revenue=None),
        make_sale(customer_key=4),
    ]
    crosswalk = make_crosswalk_rows(
        (None, "6"),
        (1, "7"),
        (1, "7.0"),
        (2, "7"),
        (3, "8"),
        (2, "9"),
        (4, "9"),
        (5, None),
    )
    companies = [
        (5, "A7", "LATER"),
        (4, "A7", "FIRST"),
        (3, "A9", "BUYER"),
        (2, "a8", "OTHER"),
        (1, None, "NO KEY"),
    ]
    firmographics = [
        {"row_ord": row_ord, "enterprise_key": key, "be_company_name": name}
        for row_ord, key, name in companies
    ]
    data_dir = write_tables(
        tmp_path, fact_sales=sales, crosswalk=crosswalk, firmographics=firmographics
    )
    assert collect_sorted_tuples(plans.cross_sell_candidates(spark, data_dir)) == [
        ("A7", 2, 3, 30, 20190115, "FIRST", None),
        ("A8", 1, 1, 0, 20190115, None, None),
    ]


@pytest.mark.parametrize("sales", [[], [make_sale()]])
def test_cross_sell_is_empty_when_no_enterprise_qualifies(spark, tmp_path, sales):
    firmographics = [{"row_ord": 1, "enterprise_key": "A7"}]
    data_dir = write_tables(
        tmp_path,
        fact_sales=sales,
        crosswalk=make_crosswalk_rows((1, "7")),
        firmographics=firmographics,
    )
    assert plans.cross_sell_candidates(spark, data_dir).isEmpty()


def test_cross_sell_writes_all_attributes_for_every_candidate(spark, odd_dir, tmp_path):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        summary_columns = (
            plans.cross_sell_candidates(spark, odd_dir, tmp_path)
            .drop(*ATTRIBUTE_COLUMNS)
            .columns
        )
    expected_sql = f"""
        SELECT {", ".join(summary_columns)}, {", ".join(f"described.{name}" for name in ATTRIBUTE_COLUMNS)}
        FROM ({load_sql_definitions()["cross_sell_candidates"]}) LEFT JOIN firmographics described USING (enterprise_key)
        QUALIFY row_number() OVER (PARTITION BY enterprise_key ORDER BY row_ord) = 1
    """
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cross_sell_candidates"),
        run_sql(odd_dir, expected_sql),
    )
