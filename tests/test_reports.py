"""Tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lookalike import plans
from lookalike.plans.cohort import Cohort
from tests.comparison import read_csv_folder, collect_sorted_tuples
from tests.tables import make_change_record, make_sale, write_tables


def make_crosswalk_rows(*pairs: tuple) -> list[dict]:
    return [
        {"row_ord": row, "customer_key": key, "enterprise_no": no}
        for row, (key, no) in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    """Write five enterprises, the first two of them buyers, plus a later duplicate row that must be ignored."""
    enterprises = [
        (1, "WI", "753801", "Y"),
        (2, "WI", "7538.0", "N"),
        (3, "WI", None, "N"),
        (4, None, "753802", "N"),
    ]
    enterprises += [(5, None, "753803", "?"), (1, "MN", "111111", "N")]
    columns = (
        "be_primary_state_abbreviation",
        "be_primary_sic_code",
        "be_big_business_indicator",
    )
    listings = [(1, "Y"), (1, "N"), (2, "N"), (2, "N"), (2, "?"), (2, None)]
    return write_tables(
        tmp_path_factory.mktemp("five"),
        firmographics=[
            {
                "row_ord": row,
                "enterprise_key": f"A{key}",
                **dict(zip(columns, values, strict=True)),
            }
            for row, (key, *values) in enumerate(enterprises)
        ],
        dim_customer=[
            {
                "customer_key": key,
                "source_system": "AF",
                "source_system_id": f"{key:06}",
            }
            for key in (1, 2)
        ],
        known_buyers=[
            {"row_ord": key, "source_system": "AF", "source_system_id": str(key)}
            for key in (1, 2)
        ],
        crosswalk=make_crosswalk_rows((1, "1"), (2, "2.0")),
        prospects=[
            {
                "row_ord": row,
                "listed_at": datetime(2019, month, 9),
                "be_big_business_indicator": value,
            }
            for row, (month, value) in enumerate(listings)
        ],
    )


def test_drift_is_total_variation_distance(spark, market_dir):
    result = plans.attribute_drift(spark, market_dir).filter(
        "column_name = 'be_big_business_indicator'"
    )
    assert collect_sorted_tuples(result.drop("column_name")) == [
        (201901, 2, 0),
        (201902, 4, 0.5),
    ]


def test_lift_compares_buyers_with_market(spark, market_dir):
    result = plans.level_lift(spark, market_dir).filter(
        "column_name = 'be_big_business_indicator'"
    )
    assert collect_sorted_tuples(result.drop("column_name")) == [
        ("N", 3, 1, pytest.approx(5 / 6)),
        ("Y", 1, 1, 2.5),
    ]


def test_penetration_distinguishes_null_state_from_subtotal(spark, market_dir):
    assert collect_sorted_tuples(plans.industry_penetration(spark, market_dir)) == [
        ("all", None, None, 5, 2, 0.4),
        ("both", None, "7538", 2, 0, 0),
        ("both", "WI", "7538", 2, 2, 1),
        ("both", "WI", "nan", 1, 0, 0),
        ("industry", None, "7538", 4, 2, 0.5),
        ("industry", None, "nan", 1, 0, 0),
        ("state", None, None, 2, 0, 0),
        ("state", "WI", None, 3, 2, 2 / 3),
    ]


def test_buyer_lapses_one_year_after_last_purchase(spark, tmp_path):
    purchases = [
        (1, 20160131),
        (2, 20170215),
        (2, 20170215),
        (3, 20161231),
        (3, 20180301),
    ]
    sales = [
        make_sale(customer_key=key, invoice_date_key=date_key)
        for key, date_key in purchases
    ]
    rows = collect_sorted_tuples(
        plans.rolling_cohort_months(spark, write_tables(tmp_path, fact_sales=sales))
    )
    assert len(rows) == 27 and [
        rows[month] for month in (0, 1, 11, 12, 13, 14, 26)
    ] == [
        (date(2017, 1, 31), 20160131, 2, 2, 0, 0),
        (date(2017, 2, 28), 20160228, 3, 2, 1, 1),
        (date(2017, 12, 31), 20161231, 3, 2, 0, 0),
        (date(2018, 1, 31), 20170131, 2, 1, 0, 1),
        (date(2018, 2, 28), 20170228, 0, 0, 0, 1),
        (date(2018, 3, 31), 20170331, 1, 1, 1, 0),
        (date(2019, 3, 31), 20180331, 0, 0, 0, 1),
    ]


def test_funnel_counts_nulls_and_rows_failing_only_one_filter(spark, tmp_path):
    sales = [
        make_sale(),
        make_sale(is_closed=None),
        make_sale(is_closed=1, product_group="WINTER"),
        make_sale(product_group="LBTY"),
    ]
    rows = collect_sorted_tuples(
        plans.cohort_filter_funnel(spark, write_tables(tmp_path, fact_sales=sales))
    )
    assert [rows[step - 1] for step in (1, 3, 10, 11)] == [
        (1, "product_segmentation", 4, 0, 4, 0),
        (3, "is_closed", 2, 1, 2, 1),
        (10, "product_group", 3, 0, 1, 1),
        (11, "product_group", 3, 0, 1, 0),
    ]


def test_case_insensitive_cohort_both_adds_and_removes_lines(spark, tmp_path):
    sales = [
        make_sale(line_no=1, product_category="Mob"),
        make_sale(line_no=2, product_segmentation="lubes "),
        make_sale(line_no=3, product_group="Winter"),
        make_sale(line_no=4, product_segmentation=" LUBES"),
    ]
    result = plans.sales_cohort_ignoring_case(
        spark, write_tables(tmp_path, fact_sales=sales)
    )
    flags = result.select("line_no", "is_mob", "in_exact", "in_relaxed")
    assert collect_sorted_tuples(flags) == [
        (1, 1, True, True),
        (2, 0, False, True),
        (3, 0, True, False),
    ]


def test_buyer_list_applies_custom_cohort_filters(spark, tmp_path):
    variants = [
        {},
        {"warehouse_key": 2},
        {"customer_key": 7},
        {"customer_key": 6559},
        {"product_group": "LBTY"},
    ]
    defaults = {"product_sub_category": "COMMERCIAL", "warehouse_key": 4}
    sales = [
        make_sale(customer_id=i, **defaults | overrides)
        for i, overrides in enumerate(variants)
    ] + [make_sale(warehouse_key=4)]
    cohort = Cohort(
        ["COMMERCIAL"], warehouses=[4], excluded_accounts=[7], excluded_groups=[]
    )
    result = plans.buyer_list_consolidation(
        spark, write_tables(tmp_path, fact_sales=sales), cohort=cohort
    )
    assert collect_sorted_tuples(result.select("source_system_id")) == [
        ("0",),
        ("3",),
        ("4",),
    ]


def test_segment_buyers_aggregates_by_segment_and_account(spark, tmp_path):
    sales = [
        *[make_sale(product_category="MOB 1", customer_address_key=5)] * 2,
        make_sale(
            invoice_no=2,
            product_category="mob",
            revenue=Decimal("-4.50"),
            invoice_date_key=20180331,
        ),
        make_sale(invoice_no=2, revenue=None, customer_address_key=6),
        make_sale(product_sub_category="INDUSTRIAL", revenue=None),
        make_sale(product_sub_category="MARINE"),
    ]
    assert collect_sorted_tuples(
        plans.segment_buyers(spark, write_tables(tmp_path, fact_sales=sales))
    ) == [
        ("INDUSTRIAL", 1, 1, 1, 0, 0, 0, 20190115, 20190115),
        ("PASSENGER CAR", 1, 4, 2, 2, Decimal("15.50"), 0.5, 20180331, 20190115),
    ]


def test_sales_history_deduplicates_lines_and_maps_each_to_one_enterprise(
    spark, tmp_path
):
    sales = [
        make_sale(invoice_date_key=20160101),
        make_sale(invoice_date_key=20160101, loaded_at=datetime(2020, 1, 1)),
        make_sale(invoice_date_key=20181231, customer_key=2, product_segmentation=None),
        make_sale(invoice_date_key=20170615, customer_key=9),
        make_sale(invoice_date_key=20190101),
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=sales,
        crosswalk=make_crosswalk_rows((1, None), (1, "7.0"), (1, "8"), (2, "7")),
    )
    assert collect_sorted_tuples(plans.enterprise_sales_history(spark, data_dir)) == [
        (None, 1, 0, 10, 0, 0, 0, 0, 10),
        ("A7", 2, 10, 0, 0, 0, 0, 10, 20),
    ]


def test_cross_sell_excludes_enterprises_with_recent_lubricant_sale(spark, tmp_path):
    sales = [make_sale(product_segmentation="TIRES")] * 2 + [
        make_sale(invoice_date_key=20180330),
        make_sale(customer_key=2),
    ]
    crosswalk = make_crosswalk_rows((1, "7"), (1, "7"), (3, "7"), (1, "8"), (2, "8"))
    firmographics = [
        {
            "row_ord": 1,
            "enterprise_key": "A7",
            "be_company_name": "ZORVIK",
            "be_primary_sic_code": "753801",
        }
    ]
    data_dir = write_tables(
        tmp_path, fact_sales=sales, crosswalk=crosswalk, firmographics=firmographics
    )
    assert collect_sorted_tuples(plans.cross_sell_candidates(spark, data_dir)) == [
        ("A7", 1, 2, 20, 20190115, "ZORVIK", "753801")
    ]


def test_contact_changes_exports_only_differences_after_normalisation(spark, tmp_path):
    accounts = [{"customer_key": key, "mailing_city": "ZORV"} for key in (1, 2, 3)]
    updates = [
        make_change_record(1, 1, mailing_city="zorv"),
        make_change_record(2, 2, mailing_city="brel", customer_phone="2015550142"),
    ]
    updates += [
        make_change_record(3, 3, "D"),
        make_change_record(4, 4, "I", mailing_city="new"),
    ]
    data_dir = write_tables(
        tmp_path / "in", dim_customer=accounts, customer_updates=updates
    )
    assert collect_sorted_tuples(plans.contact_changes(spark, data_dir, tmp_path)) == [
        (2, "changed", "customer_phone,mailing_city", "Not Available", "201-555-0142"),
        (3, "removed", None, "Not Available", None),
        (4, "added", None, None, "Not Available"),
    ]
    header, records = read_csv_folder(tmp_path / "contact_changes_csv")
    cities = {record[0]: record[header.index("mailing_city")] for record in records}
    assert cities == {"2": "Brel", "3": "", "4": "New"}


def test_contact_quality_issues_are_counted_independently(spark, tmp_path):
    contacts = [
        {
            "mailing_state": "Wisconsin",
            "customer_phone": "1 201 555 0142",
            "mailing_postal_code": "54301-0001",
        },
        {
            "mailing_state": "WI",
            "customer_phone": "201 555 0142 x77",
            "mailing_country": "USA",
        },
        {"mailing_state": "", "mailing_postal_code": "5430"},
    ]
    accounts = [
        {"customer_key": key, "source_system": "AF", **contact}
        for key, contact in enumerate(contacts)
    ]
    assert collect_sorted_tuples(
        plans.contact_quality_report(
            spark, write_tables(tmp_path, dim_customer=accounts)
        )
    ) == [
        ("AF", None, 1, 1, 1, 0, 1, 0),
        ("AF", "WI", 2, 0, 0, 1, 1, 1),
    ]


def test_conversion_is_measured_from_first_listing(spark, tmp_path):
    listings = [("A1", 1), ("A1", 3), ("A2", 1), ("A3", 1), (None, 1)]
    purchases = [
        (1, 20190111),
        (1, 20190401),
        (1, 20190402),
        (2, 20190101),
        (2, 20190102),
        (3, 20190230),
    ]
    data_dir = write_tables(
        tmp_path,
        prospects=[
            {
                "row_ord": row,
                "enterprise_key": key,
                "listed_at": datetime(2019, month, 1, 23),
            }
            for row, (key, month) in enumerate(listings)
        ],
        fact_sales=[
            make_sale(customer_key=key, invoice_date_key=date_key)
            for key, date_key in purchases
        ],
        crosswalk=make_crosswalk_rows((1, "1"), (1, "1.0"), (2, "2"), (3, "3")),
    )
    assert collect_sorted_tuples(plans.prospect_conversion(spark, data_dir)) == [
        ("A1", date(2019, 1, 1), 2, 10, "converted"),
        ("A2", date(2019, 1, 1), 1, 1, "already_buying"),
        ("A3", date(2019, 1, 1), 0, None, "open"),
    ]
