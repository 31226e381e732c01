"""Parquet table I/O: schema-validated inputs, output tables and materialized intermediate results."""

import uuid
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import quoted
from lookalike.session import session_settings
from lookalike.sources.folders import clear_scratch, exists, get_scratch_path
from lookalike.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scratch_names: WeakKeyDictionary[DataFrame, uuid.UUID] = WeakKeyDictionary()


class SchemaError(ValueError):
    """Raised when an input is missing a column or a column's type differs from the declared schema."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``SchemaError`` listing any required columns that are missing."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{description} lacks the column(s) {', '.join(missing_columns)}"
        )


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *,
    further_columns: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema, appending undeclared columns if ``further_columns`` is set.

    The stored schema is validated first, because the Parquet reader would fill a missing column with nulls.
    """
    path = get_table_path(data_dir, table_name)
    declared_schema = TABLE_SCHEMAS[table_name]
    stored_df = spark.read.parquet(path)
    require_columns(stored_df, declared_schema, f"table {table_name}")
    actual_types = dict(stored_df.dtypes)
    for column, sql_type in declared_schema.items():
        if actual_types[column] != sql_type:
            raise SchemaError(
                f"table {table_name} holds {column} as {actual_types[column]}, not as {sql_type}"
            )
    return spark.read.schema(
        to_ddl(
            {**declared_schema, **actual_types} if further_columns else declared_schema
        )
    ).parquet(path)


def register_view(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Register an input table as a temporary view and return the view's name."""
    read_table(spark, data_dir, table_name).createOrReplaceTempView(table_name)
    return table_name


def read_view(spark: SparkSession, view_name: str, schema: Schema) -> DataFrame:
    """Read a catalog table or view and conform it to ``schema``."""
    df = spark.table(view_name)
    require_columns(df, schema, f"view {view_name}")
    return conform(df, schema)


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = (
        f"CAST(NULL AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in schema.items()
    )
    return spark.range(0).selectExpr(*columns).filter("false")


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the table at ``path``. Partitioned writes are rebalanced to avoid small files and split large partitions."""
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "partitionOverwriteMode": "static",
    }
    output_df.write.mode("overwrite").options(**options).parquet(
        path, partitionBy=list(partition_by) or None
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    save_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table in the shared folder and read it back for reuse.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner accurate size statistics.
    The upstream shuffle files are no longer needed, so they are cleaned up immediately.
    """
    table_id = uuid.uuid4()
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        materialized_df = write_table(df, get_scratch_path(df.sparkSession, table_id))
    _scratch_names[materialized_df] = table_id
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by ``materialize``. They must no longer be in use."""
    for df in dfs:
        clear_scratch(df.sparkSession, _scratch_names.pop(df))


def replace_input_table(
    df: DataFrame, data_dir: str, table_name: str, extra_schema: Schema | None = None
) -> DataFrame:
    """Write an input table. If it already exists, the new rows are materialized before it is overwritten."""
    path = get_table_path(data_dir, table_name)
    conformed_df = conform(df, {**TABLE_SCHEMAS[table_name], **(extra_schema or {})})
    return write_table(
        materialize(conformed_df) if exists(df.sparkSession, path) else conformed_df,
        path,
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising rather than truncating if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(f"there are more than {max_rows} {description}")
    return arrow_table


def broadcast_bounded(df: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Collect a DataFrame once and mark it for broadcast joins, raising if it exceeds ``max_rows``."""
    return F.broadcast(
        df.sparkSession.createDataFrame(collect_bounded(df, max_rows, description))
    )
