"""Column expressions that normalise phone numbers, postal codes, states and countries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName, as_column, map_lookup
from lookalike.functions.keys import strip_leading_zeros
from lookalike.functions.text import NOT_AVAILABLE

PHONE_DIGITS = 10

# The 50 US states and their postal abbreviations.
STATE_CODES = {
    "Alabama": "AL",
    "Alaska": "AK",
    "Arizona": "AZ",
    "Arkansas": "AR",
    "California": "CA",
    "Colorado": "CO",
    "Connecticut": "CT",
    "Delaware": "DE",
    "Florida": "FL",
    "Georgia": "GA",
    "Hawaii": "HI",
    "Idaho": "ID",
    "Illinois": "IL",
    "Indiana": "IN",
    "Iowa": "IA",
    "Kansas": "KS",
    "Kentucky": "KY",
    "Louisiana": "LA",
    "Maine": "ME",
    "Maryland": "MD",
    "Massachusetts": "MA",
    "Michigan": "MI",
    "Minnesota": "MN",
    "Mississippi": "MS",
    "Missouri": "MO",
    "Montana": "MT",
    "Nebraska": "NE",
    "Nevada": "NV",
    "New Hampshire": "NH",
    "New Jersey": "NJ",
    "New Mexico": "NM",
    "New York": "NY",
    "North Carolina": "NC",
    "North Dakota": "ND",
    "Ohio": "OH",
    "Oklahoma": "OK",
    "Oregon": "OR",
    "Pennsylvania": "PA",
    "Rhode Island": "RI",
    "South Carolina": "SC",
    "South Dakota": "SD",
    "Tennessee": "TN",
    "Texas": "TX",
    "Utah": "UT",
    "Vermont": "VT",
    "Virginia": "VA",
    "Washington": "WA",
    "West Virginia": "WV",
    "Wisconsin": "WI",
    "Wyoming": "WY",
}

# Country names that appear in account records, mapped to their ISO alpha-3 codes.
COUNTRY_CODES = {"United States": "USA", "Canada": "CAN", "Bahamas": "BHS"}


def abbreviate_state(state: ColumnOrName) -> Column:
    """Map a US state name (exact match) to its postal abbreviation. Other values are unchanged."""
    return F.coalesce(map_lookup(state, STATE_CODES), as_column(state))


def abbreviate_country(country: ColumnOrName) -> Column:
    """Map a known country name (exact match) to its ISO code. Other values are unchanged."""
    return F.coalesce(map_lookup(country, COUNTRY_CODES), as_column(country))


def infer_country(state: ColumnOrName, country: ColumnOrName) -> Column:
    """Fill a null country with USA when the state is a US postal abbreviation."""
    is_us_state = as_column(state).isin(*STATE_CODES.values())
    return F.coalesce(
        as_column(country), F.when(is_us_state, COUNTRY_CODES["United States"])
    )


def split_postal_code(postal_code: ColumnOrName) -> tuple[Column, Column]:
    """Split a postal code into ZIP code and extension. Missing parts are null and extra parts are dropped."""
    parts = F.split(as_column(postal_code), "-", 3)
    return F.get(parts, 0), F.get(parts, 1)


def extract_phone_digits(phone: ColumnOrName) -> Column:
    """Extract the ASCII digits from a phone number."""
    return F.regexp_replace(as_column(phone), "[^0-9]+", "")


def scrub_phone(phone: ColumnOrName) -> Column:
    """Trim whitespace, then keep only ASCII letters, digits, newlines and periods."""
    return F.regexp_replace(
        F.btrim(as_column(phone), F.lit(" \t\r\n")), r"[^A-Za-z0-9\n.]+", ""
    )


def format_phone(phone: ColumnOrName) -> Column:
    """Hyphenate the digits as in 1-201-555-0142; fewer than ten digits are not a usable number."""
    digits = extract_phone_digits(phone)
    prefix = strip_leading_zeros(F.left(digits, F.length(digits) - 1))
    # Reverse the string so that a single regex pass can group the digits in threes from the right.
    grouped = F.reverse(F.regexp_replace(F.reverse(prefix), "[0-9]{3}(?=[0-9])", "$0-"))
    formatted = F.concat(grouped, F.substring(digits, -1, 1))
    return F.when(F.length(digits) >= PHONE_DIGITS, formatted).otherwise(NOT_AVAILABLE)
