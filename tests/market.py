"""A small synthetic market dataset. Each enterprise has one account, and the first enterprises are the known buyers."""

import random
from datetime import datetime, timedelta

from lookalike import presets
from lookalike.sources.schemas import CATEGORY_COLUMNS, HISTORY_COLUMNS
from tests.tables import make_sale


def generate_synthetic_market(
    enterprises: int = 1500, buyers: int = 900, listings: int = 600
) -> dict[str, list[dict]]:
    """Generate the input tables, skewed so that one enterprise has about a third of the listings and sales."""
    rng = random.Random(0)
    businesses = [
        _generate_business_attributes(rng, i, oddness=0.1 if i < buyers else 0.2)
        for i in range(enterprises)
    ]

    def sample_skewed_key() -> int:
        return enterprises - 1 if rng.random() < 1 / 3 else rng.randrange(enterprises)

    def make_listing(row_ord: int, customer_key: int) -> dict:
        return {
            **businesses[customer_key],
            **dict.fromkeys(HISTORY_COLUMNS, 0.0),
            "row_ord": row_ord,
            "customer_key": customer_key,
            "customer_group": rng.choice(["AF"] * 9 + ["Oil"]),
            "listed_at": datetime(2019, 1, 1) + timedelta(days=rng.randrange(90)),
            "lubes_combined": rng.choice([0.0] * 4 + [250.0]),
        }

    def make_random_sale(invoice_no: int) -> dict:
        product_line = rng.choice(presets.PRODUCT_LINES)
        date_key = rng.choice([20180601, 20190301, 20190415])
        return make_sale(
            invoice_no=invoice_no,
            customer_key=sample_skewed_key(),
            product_sub_category=product_line,
            invoice_date_key=date_key,
        )

    accounts = [
        {
            "customer_key": key,
            "source_system": "AF",
            "source_system_id": f"{key:06}",
            "mailing_city": 'port "zorv"',
        }
        for key in range(enterprises)
    ]
    return {
        "dim_customer": accounts,
        "known_buyers": [
            {**accounts[key], "row_ord": key, "source_system_id": str(key)}
            for key in range(buyers)
        ],
        "crosswalk": [
            {"row_ord": key, "customer_key": key, "enterprise_no": f"{key}.0"}
            for key in range(enterprises)
        ],
        "firmographics": [
            {"row_ord": row_ord, **business}
            for row_ord, business in enumerate(businesses)
        ],
        "prospects": [
            make_listing(row_ord, sample_skewed_key()) for row_ord in range(listings)
        ],
        "fact_sales": [
            make_random_sale(invoice_no) for invoice_no in range(enterprises)
        ],
    }


def _generate_business_attributes(
    rng: random.Random, enterprise_no: int, oddness: float
) -> dict:
    """Generate firmographic attributes. Those with a typical value deviate from it with probability ``oddness``."""

    def sample_value(typical, *alternatives):
        return rng.choice(alternatives) if rng.random() < oddness else typical

    num_employees = 1 + int(rng.lognormvariate(1.5, 1))
    return {
        **{
            name: (
                sample_value("N", "Y") if dtype == "string" else sample_value(2, 1, 10)
            )
            for name, dtype in CATEGORY_COLUMNS.items()
        },
        "enterprise_key": f"A{enterprise_no}",
        "be_company_name": f"BUSINESS {enterprise_no}",
        "be_primary_state_abbreviation": rng.choice(["WI", "WI", "MN", None]),
        "be_abi_number": sample_value(1000 + enterprise_no, 7),
        "be_primary_sic_code": sample_value("753801", "551102.0", "011101", None),
        "be_location_employees": num_employees,
        "be_location_sales_k": num_employees * rng.randrange(100, 200),
        "be_credit_score": rng.randrange(60, 100),
        "be_white_collar_pct": rng.randrange(200) / 2,
        "be_corporate_employees": sample_value(None, 500),
        "be_year_first_appeared_in_yellow_pages": rng.randrange(1984, 2019),
    }
