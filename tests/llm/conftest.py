"""Shared fixtures for the corpus tests."""

import os

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def corpus_dir(tmp_path):
    """A factory that writes DataFrames as Parquet corpus tables and returns their directory."""

    def write_corpus(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/corpus/{name}.parquet")
        return f"{tmp_path}/corpus"

    return write_corpus
