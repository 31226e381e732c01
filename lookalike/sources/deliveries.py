"""Parse and validate delivered CSV files line by line, so a malformed line cannot corrupt the next."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lookalike.functions.text import matches_fully
from lookalike.sources.csv_files import (
    INTEGER_PATTERN,
    NULL_TOKENS,
    null_if_token,
    parse_value,
)
from lookalike.sources.schemas import Schema

STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"

# Matches a fully quoted or an unquoted field. Spark's CSV reader would repair bad quoting instead
# of reporting it. The quantifiers are possessive to avoid backtracking on long fields.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^,"]*+'


@dataclass(frozen=True)
class FieldCheck:
    """Validation rule that assigns ``status`` if the field is required but null, or does not match the regex ``form``."""

    status: str
    field: str
    form: str = "(?s).*"
    required: bool = False

    def fails(self) -> Column:
        return F.coalesce(~matches_fully(self.field, self.form), F.lit(self.required))


@dataclass(frozen=True)
class LineFormat:
    """Schema and encoding of a delivered file, with its validation checks in order of precedence."""

    schema: Schema
    checks: tuple[FieldCheck, ...]
    encoding: str = "UTF-8"


BUYER_LIST_FORMAT = LineFormat(
    schema={"source_system": "string", "source_system_id": "bigint"},
    checks=(
        FieldCheck("missing_value", "source_system", required=True),
        FieldCheck("missing_value", "source_system_id", required=True),
        FieldCheck("bad_id", "source_system_id", rf"{INTEGER_PATTERN}(\.0)?"),
    ),
)

ATTRIBUTE_DELIVERY_FORMAT = LineFormat(
    schema={
        "enterprise_key": "string",
        "be_company_name": "string",
        "be_primary_city_name": "string",
        "be_primary_sic_code": "string",
        "be_location_sales_volume_description": "string",
        "be_location_employees": "int",
        "be_white_collar_pct": "double",
        "be_production_date": "int",
    },
    checks=(
        FieldCheck("bad_key", "enterprise_key", "A[0-9]+", required=True),
        FieldCheck("bad_number", "be_location_employees", r"[0-9]{1,9}(\.0)?"),
        FieldCheck("bad_number", "be_white_collar_pct", r"[0-9]{1,9}(\.[0-9]+)?"),
        FieldCheck("bad_number", "be_production_date", r"[0-9]{1,9}(\.0)?"),
    ),
    encoding="ISO-8859-1",
)


def split_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Split ``raw_line`` into a ``fields`` array of unquoted values, or null if the line is malformed.

    Headers (``line_no`` 1) and empty lines are skipped, and null tokens are converted to null.
    """
    text = F.regexp_replace(
        _decode_raw_line(lines_df, line_format.encoding), r"\r\z", ""
    )
    records_df = lines_df.withColumn("text", text).filter(
        "line_no <> 1 AND text IS DISTINCT FROM ''"
    )
    null_tokens = F.lit(list(NULL_TOKENS))
    is_well_formed = matches_fully(
        "text",
        f"(?:(?:{_FIELD_PATTERN}),){{{len(line_format.schema) - 1}}}(?:{_FIELD_PATTERN})",
    )
    raw_fields = F.regexp_extract_all(
        F.concat("text", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    values = F.transform(
        F.transform(raw_fields, _unquote),
        lambda value: null_if_token(value, null_tokens),
    )
    # Exploding a one-element array blocks predicate pushdown, which would re-split the line for each field.
    return records_df.withColumn(
        "fields", F.explode(F.array(F.when(is_well_formed, values)))
    ).drop("text")


def parse_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add each line's validation ``status`` and its typed columns, which are null unless the status is 'ok'."""
    status = F.when(F.isnull("fields"), STATUS_MALFORMED)
    for check in line_format.checks:
        status = status.when(check.fails(), check.status)
    is_valid = F.col("status") == STATUS_OK
    return (
        split_lines(lines_df, line_format)
        .withColumns(
            {
                name: F.get("fields", index)
                for index, name in enumerate(line_format.schema)
            }
        )
        .withColumn("status", status.otherwise(STATUS_OK))
        .withColumns(
            {
                name: F.when(is_valid, parse_value(name, sql_type))
                for name, sql_type in line_format.schema.items()
            }
        )
        .drop("fields")
    )


def _decode_raw_line(lines_df: DataFrame, encoding: str) -> Column:
    if not isinstance(lines_df.schema["raw_line"].dataType, BinaryType):
        return F.col("raw_line")
    if encoding.upper() == "UTF-8":
        return F.try_validate_utf8(F.col("raw_line").cast("string"))
    return F.decode("raw_line", encoding)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
