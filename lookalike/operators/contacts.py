"""Clean account names, addresses and phone numbers. Every step is a projection or a filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.functions.contact import (
    abbreviate_country,
    abbreviate_state,
    format_phone,
    infer_country,
    split_postal_code,
)
from lookalike.functions.text import (
    blank_to_null,
    fill_missing,
    spreadsheet_text,
    title_case,
)

# An account is contactable if any of these is populated; a postal code or country alone is not enough.
CONTACTABILITY_FIELDS = (
    "mailing_address",
    "mailing_address2",
    "mailing_city",
    "mailing_state",
    "customer_phone",
)

ADDRESS_FIELDS = (
    "mailing_address",
    "mailing_address2",
    "mailing_city",
    "mailing_state",
    "mailing_country",
    "zip_code",
    "zip4",
)
CONTACT_FIELDS = (
    "source_system",
    "source_system_id",
    "customer_name",
    "customer_phone",
    *ADDRESS_FIELDS,
)


def is_contactable() -> Column:
    """Return whether a raw account has an address line, city, state or phone number."""
    return F.concat_ws("", *CONTACTABILITY_FIELDS) != ""


def standardise_addresses(accounts: DataFrame) -> DataFrame:
    """Standardise the name and address columns, and add ``zip_code``, ``zip4`` and ``country_inferred``."""
    zip_code, zip4 = split_postal_code("mailing_postal_code")
    standardised = accounts.withColumns(
        {
            "customer_name": title_case("customer_name"),
            "mailing_address": title_case(blank_to_null("mailing_address")),
            "mailing_address2": blank_to_null("mailing_address2"),
            "mailing_city": title_case(blank_to_null("mailing_city")),
            "mailing_state": abbreviate_state(blank_to_null("mailing_state")),
            "mailing_country": abbreviate_country(blank_to_null("mailing_country")),
            "zip_code": blank_to_null(zip_code),
            "zip4": zip4,
        }
    )
    country = infer_country("mailing_state", "mailing_country")
    is_inferred = F.isnull("mailing_country") & country.isNotNull()
    return standardised.withColumns(
        {"country_inferred": is_inferred, "mailing_country": country}
    )


def clean_contact_fields(accounts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return every account's cleaned contact fields with nulls filled, followed by the ``keep`` columns."""
    standardised = standardise_addresses(accounts).withColumn(
        "customer_phone", format_phone("customer_phone")
    )
    return standardised.select(
        "customer_key",
        *(fill_missing(name).alias(name) for name in CONTACT_FIELDS),
        *keep
    )


def clean_contacts(accounts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Filter to contactable accounts and clean their contact fields."""
    return clean_contact_fields(accounts.filter(is_contactable()), keep)


def format_for_spreadsheets(df: DataFrame, numeric: Sequence[str] = ()) -> DataFrame:
    """Wrap every column not listed in ``numeric`` so that spreadsheets display it as plain text."""
    return df.withColumns(
        {name: spreadsheet_text(name) for name in df.columns if name not in numeric}
    )
