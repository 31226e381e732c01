"""Corpus table readers and a surrogate document key that tolerates null and duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.sources.tables import require_columns, get_table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns, raising an error if a required column is missing."""
    df = spark.read.parquet(get_table_path(data_dir, table_name))
    require_columns(df, REQUIRED_COLUMNS[table_name], f"table {table_name}")
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text`` and any optional columns, such as ``lang`` and ``source``."""
    return read_corpus_table(spark, data_dir, "documents")


def document_key(*extra_columns: str) -> Column:
    """Return a 64-bit surrogate ``key`` hashed from ``doc_id``, ``text`` and any extra columns."""
    return F.xxhash64("doc_id", "text", *extra_columns).alias("key")


def to_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document's ``key`` with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_columns), F.struct("*").alias("row"))
