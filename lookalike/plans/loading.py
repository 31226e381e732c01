"""Ingestion jobs for delivered CSV files."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import cast
from lookalike.operators.joins import semi_join, anti_join
from lookalike.operators.ordering import with_row_index
from lookalike.operators.selection import select_columns
from lookalike.plans.cohort import BUYER_LIST_HEADERS
from lookalike.session import CODEGEN_SETTINGS, session_settings
from lookalike.sources.batch_table import BatchTable
from lookalike.sources.csv_files import (
    VALUE_KINDS,
    read_csv_header,
    read_csv,
    file_order_columns,
    infer_types,
    infer_value_kind,
    widest_sql_type,
)
from lookalike.sources.deliveries import (
    ATTRIBUTE_DELIVERY_FORMAT,
    BUYER_LIST_FORMAT,
    STATUS_OK,
    LineFormat,
    parse_lines,
    split_lines,
)
from lookalike.sources.folders import resolve_output_folder, report_metrics
from lookalike.sources.schemas import (
    LINE_ORIGIN_COLUMNS,
    PROSPECTS_SCHEMA,
    TABLE_SCHEMAS,
)
from lookalike.sources.tables import (
    SchemaError,
    materialize,
    read_table,
    replace_input_table,
    require_columns,
)

# Maps column names to CSV headers, for the prospect columns where the two differ.
PROSPECT_FILE_HEADERS = {
    "enterprise_key": "CustomerEnterpriseKey",
    "customer_key": "CustomerKey_y",
    "lubes_combined": "Lubes Combined",
    "total_rev": "Total Rev.",
}

# Column-to-header mappings for each input table.
FILE_HEADERS = {
    "known_buyers": BUYER_LIST_HEADERS,
    "crosswalk": {
        "customer_key": "CustomerKey (DimCustomer)",
        "enterprise_no": "CustomerEnterpriseKey",
    },
    "dim_customer": {"source_system": "Source"},
    "firmographics": {"enterprise_key": "CustomerEnterpriseKey"},
    "prospects": PROSPECT_FILE_HEADERS,
}


def get_accepted_table(
    spark: SparkSession, folder: str, line_format: LineFormat
) -> BatchTable:
    """Return the table that stores a feed's valid lines as typed rows."""
    return BatchTable(
        spark, f"{folder}/accepted", {**LINE_ORIGIN_COLUMNS, **line_format.schema}
    )


def get_quarantine_table(spark: SparkSession, folder: str, raw_type: str) -> BatchTable:
    """Return the table that stores a feed's invalid lines in raw form."""
    return BatchTable(
        spark,
        f"{folder}/quarantine",
        {**LINE_ORIGIN_COLUMNS, "raw_line": raw_type, "status": "string"},
    )


def ingest_lines(lines: DataFrame, line_format: LineFormat, folder: str) -> DataFrame:
    """Parse and validate raw lines, and append the new ones to ``accepted`` or ``quarantine``.

    Lines are keyed by file and line number. If an existing key arrives with different content, the stored row
    is kept and the new content is written to ``changed`` for manual review.
    """
    spark = lines.sparkSession
    is_ok = F.col("status") == STATUS_OK
    accepted_table = get_accepted_table(spark, folder, line_format)
    quarantine_table = get_quarantine_table(
        spark, folder, dict(lines.dtypes)["raw_line"]
    )
    changed_table = BatchTable(
        spark, f"{folder}/changed", {**quarantine_table.schema, **line_format.schema}
    )
    parsed_df = materialize(
        parse_lines(lines, line_format).withColumn(
            "raw_line", F.when(~is_ok, F.col("raw_line"))
        )
    )
    new_df = parsed_df
    if accepted_table.last_batch() >= 0:
        accepted_df = accepted_table.read().withColumn("status", F.lit(STATUS_OK))
        content = F.struct(*changed_table.schema).alias("content")
        stored_df = accepted_df.unionByName(
            quarantine_table.read(), allowMissingColumns=True
        )
        redelivered_df = (
            semi_join(parsed_df, stored_df, LINE_ORIGIN_COLUMNS)
            .select(content)
            .distinct()
        )
        changed_df = redelivered_df.join(
            stored_df.unionByName(changed_table.read()).select(content),
            "content",
            "left_anti",
        )
        changed_table.write(changed_df.select("content.*"))
        report_metrics(
            spark,
            f"{folder}/changed.json",
            {
                "changed_lines": changed_table.read_batch(
                    changed_table.last_batch()
                ).count()
            },
        )
        new_df = materialize(anti_join(parsed_df, stored_df, LINE_ORIGIN_COLUMNS))
    accepted_table.write(new_df.filter(is_ok))
    quarantine_table.write(new_df.filter(~is_ok))
    return parsed_df.select(*LINE_ORIGIN_COLUMNS, "status", *line_format.schema)


def buyer_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered buyer lists idempotently and return each line with its validation status.

    Writes ``accepted`` and ``quarantine`` under ``buyer_files``, plus ``changed`` for lines redelivered with new content.
    """
    lines = read_table(spark, data_dir, "buyer_file_lines")
    return ingest_lines(
        lines,
        BUYER_LIST_FORMAT,
        f"{resolve_output_folder(spark, output_dir)}/buyer_files",
    )


def attribute_file_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = ATTRIBUTE_DELIVERY_FORMAT.encoding,
) -> DataFrame:
    """Load the attribute deliveries into typed rows, preserving accented characters and leading zeros.

    Writes ``accepted`` and ``quarantine`` under ``attribute_files``, plus ``changed`` for lines redelivered with new content.
    """
    lines = read_table(spark, data_dir, "attribute_file_lines")
    line_format = replace(ATTRIBUTE_DELIVERY_FORMAT, encoding=encoding)
    return ingest_lines(
        lines,
        line_format,
        f"{resolve_output_folder(spark, output_dir)}/attribute_files",
    )


def load_prospect_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    line_end: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load a folder of prospect CSV files, validate their headers, and count the null fields in each row.

    Writes ``prospects.parquet``, which the other jobs read as an input table. ``multiline`` allows line
    breaks in values, but prevents Spark from splitting a large file across tasks.
    """
    df = read_csv(
        spark,
        csv_dir,
        PROSPECTS_SCHEMA,
        headers=PROSPECT_FILE_HEADERS,
        line_end=line_end,
        multiline=multiline,
    )
    with session_settings(spark, CODEGEN_SETTINGS):
        stored_df = replace_input_table(
            df, resolve_output_folder(spark, output_dir), "prospects"
        )
    return stored_df.withColumn(
        "null_fields",
        F.expr(" + ".join(f"int({name} IS NULL)" for name in PROSPECTS_SCHEMA)),
    )


def import_csv_table(
    spark: SparkSession,
    csv_dir: str,
    table: str,
    data_dir: str,
    *,
    encoding: str = "UTF-8",
    multiline: bool = True,
    absent: Sequence[str] = (),
    further_columns: bool = False,
) -> DataFrame:
    """Import CSV files in the supplier's layout as one of the input tables in ``data_dir``.

    Header matching ignores case and underscores. Columns outside the table schema are dropped unless
    ``further_columns`` is set, in which case they are kept under their lowercased header and typed as
    numeric if all their values are. Columns listed in ``absent`` are optional and filled with null if missing.
    If the files have no ``row_ord``, rows are numbered by file name and position within the file.
    ``multiline`` allows line breaks in values, but prevents Spark from splitting a large file across tasks.
    """

    def normalize_header(name: str) -> str:
        return name.replace("_", "").lower()

    table_schema = TABLE_SCHEMAS[table]
    header_aliases = FILE_HEADERS.get(table, {})
    column_by_header = {
        normalize_header(alias): name
        for name in table_schema
        for alias in (name, header_aliases.get(name, name))
    }
    file_headers = read_csv_header(spark, csv_dir, encoding)
    fallback_names = {
        normalize_header(header): header.lower()
        for header in file_headers
        if further_columns and header
    }
    column_by_header = fallback_names | column_by_header
    headers = {
        column_by_header.get(normalize_header(header), f"_unused{index}"): header
        for index, header in enumerate(file_headers)
    }
    if len(headers) < len(file_headers):
        raise SchemaError(f"the file of {table} has two headers for one column")
    read_schema = {name: table_schema.get(name, "string") for name in headers}
    df = read_csv(
        spark,
        csv_dir,
        read_schema,
        encoding=encoding,
        headers=headers,
        multiline=multiline,
    )
    df = df.withColumns(
        {name: F.lit(None) for name in absent if name not in read_schema}
    )
    extra_columns = [
        name
        for name in read_schema
        if name in fallback_names.values() and name not in table_schema
    ]
    extra_schema = (
        infer_types(select_columns(df, extra_columns)) if extra_columns else {}
    )
    data_schema = {
        name: dtype
        for name, dtype in {**table_schema, **extra_schema}.items()
        if name != "row_ord"
    }
    require_columns(df, data_schema, f"the file of {table}")
    with session_settings(spark, CODEGEN_SETTINGS):
        if "row_ord" in table_schema.keys() - read_schema.keys():
            typed_df = df.select(
                *(cast(name, dtype).alias(name) for name, dtype in data_schema.items()),
                *file_order_columns(),
            )
            df = with_row_index(
                typed_df, typed_df.columns[len(data_schema) :], "row_ord"
            )
        return replace_input_table(df, data_dir, table, extra_schema)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all its values, to detect numeric columns that became text."""
    feed_dfs = (
        split_lines(
            read_table(spark, data_dir, f"{feed}_file_lines"), line_format
        ).select(
            F.lit(feed).alias("feed"),
            "file_name",
            F.posexplode("fields").alias("place", "value"),
        )
        for feed, line_format in (
            ("buyer", BUYER_LIST_FORMAT),
            ("attribute", ATTRIBUTE_DELIVERY_FORMAT),
        )
    )
    kind_counts = (
        F.count_if(F.col("kind") == index).alias(f"{kind}_count")
        for index, kind in enumerate(VALUE_KINDS)
    )
    return (
        reduce(DataFrame.unionByName, feed_dfs)
        .withColumn("kind", infer_value_kind("value"))
        .groupBy("feed", "file_name", (F.col("place") + 1).alias("field_no"))
        .agg(*kind_counts, widest_sql_type("kind").alias("inferred_type"))
    )
