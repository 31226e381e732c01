"""Input table schemas, declared as ordered mappings of column name to SQL type."""

from collections.abc import Mapping

from lookalike.functions.columns import quoted

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def string_schema(*columns: str) -> dict[str, str]:
    """Build a schema in which every column is a string."""
    return dict.fromkeys(columns, "string")


FACT_SALES_SCHEMA = {
    "invoice_no": "bigint",
    "line_no": "int",
    "invoice_date_key": "int",
    "loaded_at": "timestamp_ntz",
    "customer_key": "bigint",
    "customer_id": "bigint",
    "customer_address_key": "bigint",
    "customer_addr_name": "string",
    "customer_addr_address": "string",
    "customer_addr_city": "string",
    "customer_addr_state": "string",
    "customer_addr_postal_code": "string",
    "is_closed": "int",
    "is_national_account": "string",
    "mode_of_transport_code": "string",
    "warehouse_type": "string",
    "warehouse_key": "int",
    "product_desc": "string",
    "product_category": "string",
    "product_sub_category": "string",
    "product_type": "string",
    "product_group": "string",
    "product_segmentation": "string",
    "quantity": "int",
    "revenue": "decimal(14,2)",
}

ACCOUNT_COLUMNS = {
    "source_system": "string",
    "source_system_id": "string",
    "customer_name": "string",
    "customer_phone": "string",
    "mailing_address": "string",
    "mailing_address2": "string",
    "mailing_city": "string",
    "mailing_state": "string",
    "mailing_postal_code": "string",
    "mailing_country": "string",
    "credit_limit": "decimal(14,2)",
    "customer_type": "string",
}

DIM_CUSTOMER_SCHEMA = {"customer_key": "bigint", **ACCOUNT_COLUMNS}

CUSTOMER_UPDATES_SCHEMA = {
    "change_seq": "bigint",
    "customer_key": "bigint",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
    **ACCOUNT_COLUMNS,
}

KNOWN_BUYERS_SCHEMA = {
    "row_ord": "bigint",
    "source_system": "string",
    "source_system_id": "string",
}

CROSSWALK_SCHEMA = {
    "row_ord": "bigint",
    "customer_key": "bigint",
    "enterprise_no": "string",
}

DESCRIPTIVE_COLUMNS = {
    "be_company_name": "string",
    "be_primary_address": "string",
    "be_primary_city_name": "string",
    "be_primary_state_abbreviation": "string",
    "be_primary_zip_code": "string",
    "be_match_level": "string",
    "be_match_score": "int",
    "be_contact_manager": "string",
    "be_contact_title": "string",
    "be_franchise_specialty_description1": "string",
    "be_parent_number": "bigint",
    "be_production_date": "int",
}

CATEGORY_COLUMNS = {
    "be_abi_number": "bigint",
    "be_web_address_url": "string",
    "be_metro_micro_indicator": "int",
    "be_primary_sic_code": "string",
    "be_naics_code8": "string",
    "be_location_employment_size_code": "string",
    "be_location_sales_volume_description": "string",
    "be_business_status_code": "int",
    "be_public_private_code": "int",
    "be_asset_size_indicator": "int",
    "be_public_filing_indicator": "string",
    "be_yellow_page_code": "int",
    "be_affluent_neighborhood_location_indicator": "string",
    "be_big_business_indicator": "string",
    "be_growing_shrinking_indicator": "string",
    "be_high_income_executive_indicator": "string",
    "be_high_tech_business_indicator": "string",
    "be_medium_business_entrepreneur_indicator": "string",
    "be_small_business_entrepreneur_indicator": "string",
}

MEASURE_COLUMNS = {
    "be_location_employees": "int",
    "be_location_sales_k": "bigint",
    "be_credit_score": "int",
    "be_white_collar_pct": "double",
    "be_fleet_size": "int",
    "be_corporate_employees": "int",
    "be_year_first_appeared_in_yellow_pages": "int",
}

ATTRIBUTE_COLUMNS = {**DESCRIPTIVE_COLUMNS, **CATEGORY_COLUMNS, **MEASURE_COLUMNS}

HISTORY_COLUMNS = {
    "lubes_combined": "double",
    **{
        f"{unit}_yr{year}": "double"
        for year in (16, 17, 18)
        for unit in ("af", "gain", "oil", "pe")
    },
    "total_rev": "double",
}

FIRMOGRAPHICS_SCHEMA = {
    "row_ord": "bigint",
    "enterprise_key": "string",
    "customer_phone": "string",
    **ATTRIBUTE_COLUMNS,
}

PROSPECTS_SCHEMA = {
    "row_ord": "bigint",
    "enterprise_key": "string",
    "customer_key": "bigint",
    "customer_group": "string",
    "listed_at": "timestamp_ntz",
    **ATTRIBUTE_COLUMNS,
    **HISTORY_COLUMNS,
}

NEW_ACCOUNTS_SCHEMA = {
    "customer_key": "bigint",
    **string_schema(
        "customer_name",
        "customer_phone",
        "mailing_address",
        "mailing_city",
        "mailing_state",
        "mailing_postal_code",
    ),
}

LINE_ORIGIN_COLUMNS = {"file_name": "string", "line_no": "int"}

TABLE_SCHEMAS: dict[str, Schema] = {
    "fact_sales": FACT_SALES_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "customer_updates": CUSTOMER_UPDATES_SCHEMA,
    "known_buyers": KNOWN_BUYERS_SCHEMA,
    "crosswalk": CROSSWALK_SCHEMA,
    "firmographics": FIRMOGRAPHICS_SCHEMA,
    "prospects": PROSPECTS_SCHEMA,
    "new_accounts": NEW_ACCOUNTS_SCHEMA,
    "buyer_file_lines": {
        "row_ord": "bigint",
        **LINE_ORIGIN_COLUMNS,
        "raw_line": "string",
    },
    "attribute_file_lines": {
        "row_ord": "bigint",
        **LINE_ORIGIN_COLUMNS,
        "raw_line": "binary",
    },
}
