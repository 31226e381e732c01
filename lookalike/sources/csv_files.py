"""Read and write CSV folders with a header and RFC 4180 quoting, so that values round-trip unchanged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName, as_column, finite
from lookalike.functions.text import matches_fully
from lookalike.session import session_settings
from lookalike.sources.schemas import Schema, to_ddl, string_schema

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

INTEGER_PATTERN = "-?[0-9]{1,18}"
VALUE_KINDS = ("null", "integer", "decimal", "text")

# Spark's defaults would escape with a backslash, drop NUL characters next to quotes, trim values
# and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv_header(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> list[str]:
    """Return the raw header of one of the files, with '' for unnamed columns."""
    header_row = (
        spark.read.options(**_CSV_OPTIONS, encoding=encoding, multiLine=True)
        .csv(path, header=False)
        .first()
    )
    return [name or "" for name in header_row or ()]


def file_order_columns() -> list[Column]:
    """Return three columns that sort rows by file and position within it. Valid only directly on a file scan."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    encoding: str = "UTF-8",
    headers: Mapping[str, str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files into typed columns; null tokens and non-finite numbers become null.

    ``headers`` maps ``schema`` column names to CSV header names where they differ. Every file's header
    is validated, unless it has duplicate names, in which case columns are matched by position. Without a
    schema, column names come from one file's header and types are inferred from all values in an extra pass.

    Set ``multiline`` to false if no value contains a line break, so that Spark can split large files
    across tasks. The line separator is auto-detected unless ``line_end`` is given.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, encoding=encoding, multiLine=multiline, mode="FAILFAST"
    )
    if schema is None:
        raw_df = reader.csv(path, lineSep=line_end)
    else:
        header_names = [(headers or {}).get(name, name) for name in schema]
        validate_header = _are_names_unique(header_names)
        reader = reader.schema(
            to_ddl(string_schema(*(header_names if validate_header else schema)))
        )
        raw_df = reader.csv(
            path, lineSep=line_end, enforceSchema=not validate_header
        ).toDF(*schema)
    if null_tokens:
        tokens = F.lit(list(null_tokens))
        raw_df = raw_df.withColumns(
            {name: null_if_token(name, tokens) for name in raw_df.columns}
        )
    types = infer_types(raw_df) if schema is None else schema
    return raw_df.withColumns(
        {
            name: parse_value(name, sql_type)
            for name, sql_type in types.items()
            if sql_type != "string"
        }
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    encoding: str = "UTF-8",
    headers: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the entire CSV folder at ``path``. Header names may be empty or differ only in case."""
    header_names = [(headers or {}).get(name, name) for name in df.columns]
    with session_settings(
        df.sparkSession,
        {} if _are_names_unique(header_names) else {"spark.sql.caseSensitive": "true"},
    ):
        writer = (
            df.toDF(*header_names).write.mode("overwrite").partitionBy(*partition_by)
        )
        writer.options(
            **_CSV_OPTIONS,
            encoding=encoding,
            lineSep="\n",
            partitionOverwriteMode="static",
        ).csv(path)


def null_if_token(value: ColumnOrName, tokens: Column) -> Column:
    """Return null if the string is in the ``tokens`` array, otherwise the string itself."""
    text = as_column(value)
    return F.when(~F.array_contains(tokens, text), text)


def parse_value(value: ColumnOrName, sql_type: str) -> Column:
    """Cast a string to ``sql_type``. Integers may end in ``.0``; NaN and infinite values become null."""
    text = as_column(value)
    if sql_type in ("int", "bigint"):
        return F.regexp_replace(text, r"\.0\z", "").cast(sql_type)
    return finite(text.cast(sql_type)) if sql_type == "double" else text.cast(sql_type)


def infer_value_kind(value: ColumnOrName) -> Column:
    """Return the index in ``VALUE_KINDS`` of the narrowest kind that can represent the string."""
    text = as_column(value)
    return (
        F.when(text.isNull(), 0)
        .when(matches_fully(text, INTEGER_PATTERN), 1)
        .when(matches_fully(text, rf"{INTEGER_PATTERN}\.[0-9]+"), 2)
        .otherwise(3)
    )


def widest_sql_type(kind: ColumnOrName) -> Column:
    """Aggregate a column's value kinds to the SQL type of the widest. An all-null column is typed as string."""
    return F.get(
        F.lit(["string", "bigint", "double", "string"]),
        F.coalesce(F.max(kind), F.lit(0)),
    )


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer each string column's type as the narrowest of bigint, double and string that fits all its values."""
    types = raw_df.agg(
        *(widest_sql_type(infer_value_kind(name)) for name in raw_df.columns)
    ).first()
    return dict(zip(raw_df.columns, types, strict=True))


def _are_names_unique(names: Sequence[str]) -> bool:
    """Return whether the column names are unique under Spark's case-insensitive name resolution."""
    return len({name.lower() for name in names}) == len(names)
