"""Business parameters for the March 2019 campaign. Jobs use these as defaults and never read the system clock."""

from dataclasses import replace
from datetime import date

from lookalike.operators.encoding import CategoricalSpec, NumericSpec

AS_OF_DATE = date(2019, 3, 31)
AS_OF_YEAR = AS_OF_DATE.year

# The source system of the sales view, and the business unit whose prospects are scored.
SALES_SOURCE_SYSTEM = "AF"
CUSTOMER_GROUP = "AF"

PRODUCT_LINE = "PASSENGER CAR"
PRODUCT_LINES = ("PASSENGER CAR", "COMMERCIAL", "INDUSTRIAL")

NUM_TREES = 100
MAX_SAMPLES = 100
FOREST_SEED = 158563
HOLDOUT_TRAINING_ROWS = 700
STRICT_CUTOFF = 0.08
CONVERSION_WINDOW_DAYS = 90

NUM_NEIGHBOURS = 5
SMOTE_SEED = 12

# Categorical columns in feature order, each with its one-hot prefix and, if rare levels are merged, the
# minimum share and the label that replaces them. Saved models depend on the exact spelling of these strings.
CATEGORIES = (
    CategoricalSpec("be_abi_number", "abi_", 0.01, "other_abi_busiinesses"),
    CategoricalSpec("be_web_address_url", "web_address_", 0.01, "other_url_sites"),
    CategoricalSpec("be_metro_micro_indicator", "metro_ind_", also_measure=True),
    CategoricalSpec(
        "be_primary_sic_code", "sic_codes_", 0.01, "other_sic_codes", code_width=4
    ),
    CategoricalSpec(
        "be_naics_code8", "naics_codes_", 0.01, "other_naics_codes", code_width=6
    ),
    CategoricalSpec(
        "be_location_employment_size_code",
        "employment_size_codes_",
        0.01,
        "other_employment_size_codes",
    ),
    CategoricalSpec("be_location_sales_volume_description", "sales_vol_desc_"),
    CategoricalSpec(
        "be_business_status_code",
        "business_status_",
        0.01,
        "other_business_status_codes",
    ),
    CategoricalSpec(
        "be_public_private_code", "public_private_", 0.1, "other_private_public_codes"
    ),
    CategoricalSpec(
        "be_asset_size_indicator", "asset_size_", 0.1, "other_low_asset_size_codes"
    ),
    CategoricalSpec("be_public_filing_indicator", "public_filing_"),
    CategoricalSpec(
        "be_yellow_page_code", "yellow_page_", 0.1, "other_yellow_page_codes"
    ),
    CategoricalSpec(
        "be_affluent_neighborhood_location_indicator", "affluent_neighborhood_"
    ),
    CategoricalSpec("be_big_business_indicator", "big_business_"),
    CategoricalSpec(
        "be_growing_shrinking_indicator",
        "growing_shrinking_indicator_",
        0.1,
        "other_growing_shrinking_indicator_codes",
    ),
    CategoricalSpec("be_high_income_executive_indicator", "high_income_"),
    CategoricalSpec("be_high_tech_business_indicator", "high_tech_"),
    CategoricalSpec("be_medium_business_entrepreneur_indicator", "medium_business_"),
    CategoricalSpec("be_small_business_entrepreneur_indicator", "small_business_"),
)
CATEGORY_BY_COLUMN = {category.column: category for category in CATEGORIES}

# The full market has a longer tail of sales volume bands than the buyers, so its rare bands are merged too.
MARKET_CATEGORIES = tuple(
    (
        replace(category, min_share=0.02, other="other_employment_size_codes")
        if category.column == "be_location_sales_volume_description"
        else category
    )
    for category in CATEGORIES
)
MERGED_MARKET_CATEGORIES = tuple(
    category for category in MARKET_CATEGORIES if category.min_share
)


def build_listing_age_measure(year: int = AS_OF_YEAR) -> NumericSpec:
    """Build the numeric feature spec for the age of the Yellow Pages listing as of ``year``."""
    return NumericSpec(
        "be_year_first_appeared_in_yellow_pages",
        "be_yellow_pages_number_of_years",
        age_in=year,
    )


def measures(year: int = AS_OF_YEAR) -> tuple[NumericSpec, ...]:
    """Return the numeric feature specs in feature order."""
    return (
        NumericSpec("be_metro_micro_indicator"),
        NumericSpec("be_location_employees"),
        NumericSpec("be_location_sales_k"),
        NumericSpec("be_credit_score"),
        NumericSpec("be_white_collar_pct"),
        NumericSpec("be_fleet_size"),
        NumericSpec("be_corporate_employees"),
        build_listing_age_measure(year),
    )
