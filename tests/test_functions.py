"""Tests for column expressions, covering edge cases and parity with Python built-ins. Names and phones are synthetic."""

import re
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lookalike.functions import contact, dates, keys, text
from lookalike.functions.columns import finite, deterministic_uniform

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_batch_strategy(alphabet: str) -> st.SearchStrategy[list[str]]:
    return st.lists(st.text(alphabet, max_size=24), min_size=60, max_size=120)


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(function, values, *arguments):
        df = spark.createDataFrame(pa.table({"a value.": values}))
        return [row[0] for row in df.select(function("a value.", *arguments)).collect()]

    return run


@HYPOTHESIS_SETTINGS
@given(values=text_batch_strategy("0123+- aé\n"))
def test_zero_pad_matches_str_zfill(evaluate, values):
    assert evaluate(keys.zero_pad, values) == [value.zfill(6) for value in values]


@HYPOTHESIS_SETTINGS
@given(values=text_batch_strategy("abZÉéñЖж1 '-.\n🚗"))
def test_title_case_matches_str_title(evaluate, values):
    assert evaluate(text.title_case, values) == [value.title() for value in values]


@HYPOTHESIS_SETTINGS
@given(values=text_batch_strategy("00123456789 x-"))
def test_format_phone_preserves_numeric_value(evaluate, values):
    for value, formatted in zip(
        values, evaluate(contact.format_phone, values), strict=True
    ):
        digits = re.sub(r"\D", "", value)
        if len(digits) < 10:
            assert formatted == text.NOT_AVAILABLE
        else:
            assert re.fullmatch(r"(0|[1-9]\d{0,2}(-\d{3})*)\d", formatted)
            assert int(formatted.replace("-", "")) == int(digits)


@pytest.mark.parametrize(
    ("function", "arguments", "cases"),
    [
        (
            keys.zero_pad,
            (),
            {125: "000125", 1234567: "1234567", -12: "-00012", None: None},
        ),
        (keys.cast_text, (3,), {12345: "123", 7: "7", None: None}),
        (keys.strip_leading_zeros, (), {"007": "7", "000": "0", "70": "70"}),
        (
            keys.enterprise_key,
            (),
            {"1234.0": "A1234", "0012": "A0012", "": "A", None: None},
        ),
        (keys.enterprise_key, (), {81111104.0: "A81111104", float("nan"): None}),
        (
            keys.truncate_code,
            (4,),
            {"753801.0": "7538", "111.0": "111", "011101": "0111", "": "", None: "nan"},
        ),
        (dates.years_since, (2019,), {1999: 20, None: None}),
        (
            dates.key_to_date,
            (),
            {
                20160229: date(2016, 2, 29),
                20190229: None,
                20191301: None,
                -1: None,
                9991231: None,
            },
        ),
        (
            dates.key_to_date,
            (1900, 2099),
            {19000101: date(1900, 1, 1), 99991231: None, None: None},
        ),
        (
            finite,
            (),
            {1.5: 1.5, float("nan"): None, float("inf"): None, float("-inf"): None},
        ),
        (finite, (), {-(2**63): -(2**63)}),
        (text.pattern_flag, ("MOB",), {"MOB OIL": 1, "bulk mob": 0, None: 0}),
        (text.pattern_flag, ("MOB", True), {"bulk mob": 1, "HOUSE": 0, None: 0}),
        (
            text.is_one_of,
            (["TRK"], True),
            {"trk  ": True, " TRK": False, "TRK\n": False, "TRK": False, None: None},
        ),
        (text.blank_to_null, (), {"": None, " ": " ", None: None}),
        (text.fill_missing, (), {5: "5", None: "Not Available"}),
        (
            text.title_case,
            (),
            {
                "ZORV'S 1ST-BAY": "Zorv'S 1St-Bay",
                "整A Ⅳb": "整a ⅣB",
                "": "",
                None: None,
            },
        ),
        (
            text.spreadsheet_text,
            (),
            {"00123": '="00123"', 'a"b': '="a""b"', "": '=""', "=1+1": '="=1+1"'},
        ),
        (
            contact.abbreviate_state,
            (),
            {"New York": "NY", "ohio": "ohio", "Ontario": "Ontario", None: None},
        ),
        (
            contact.abbreviate_country,
            (),
            {"Bahamas": "BHS", "canada": "canada", None: None},
        ),
        (
            contact.scrub_phone,
            (),
            {"\n (201) 555.01\n42 x4\t": "201555.01\n42x4", "２é": "", None: None},
        ),
        (
            contact.format_phone,
            (),
            {
                "(201) 555-0142": "201-555-0142",
                "1 201 555 0142": "1-201-555-0142",
                "201.555.0142 x45": "20-155-501-4245",
                "0205550123": "20-555-0123",
                "0000000000": "00",
                "1" * 3001: "111-" * 999 + "1111",
                "555-0123": "Not Available",
                "２０１５５５０１４２": "Not Available",
                None: "Not Available",
            },
        ),
    ],
)
def test_edge_cases(evaluate, function, arguments, cases):
    assert evaluate(function, list(cases), *arguments) == list(cases.values())


def test_split_postal_code_returns_at_most_two_parts(evaluate):
    codes = ["02134-0001", "543", "543-", "1-2-3", None]
    parts = evaluate(lambda code: F.array(*contact.split_postal_code(code)), codes)
    assert parts == [
        ["02134", "0001"],
        ["543", None],
        ["543", ""],
        ["1", "2"],
        [None, None],
    ]


def test_country_is_inferred_only_for_the_fifty_states(spark):
    df = spark.sql("VALUES ('WI', NULL), ('WI', 'CAN'), ('DC', NULL), (NULL, NULL)")
    countries = df.select(contact.infer_country("col1", "col2")).collect()
    assert [country for (country,) in countries] == ["USA", "CAN", None, None]
    assert len(set(contact.STATE_CODES.values())) == 50


def test_date_offsets_handle_leap_years_and_month_ends():
    assert dates.date_key_offset(date(2020, 2, 29)) == 20190228
    assert dates.date_key_offset(date(2017, 2, 28)) == 20160228
    assert dates.month_end(date(2019, 3, 5), -27) == date(2016, 12, 31)


def test_random_draws_are_uniform_and_independent(spark):
    draws = [
        deterministic_uniform(1, "a", "id"),
        deterministic_uniform(1, "b", "id"),
        deterministic_uniform(2, "a", "id"),
    ]
    values = np.array(spark.range(20_000).select(*draws).collect())
    assert 0 <= values.min() and values.max() < 1
    assert np.abs(np.histogram(values[:, 0], 10, (0, 1))[0] - 2000).max() < 200
    assert np.abs(np.corrcoef(values.T) - np.eye(3)).max() < 0.03
