"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from lookalike import plans
from lookalike.session import build_session
from lookalike.sources.folders import clear_scratch
from tests.market import generate_synthetic_market
from tests.tables import read_tables, with_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:+UseParallelGC",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Synthetic market data with edge-case rows and enough buyers to test the models' statistical properties."""
    return write_tables(
        tmp_path_factory.mktemp("market"),
        **with_edge_case_rows(generate_synthetic_market(), share=0.003),
    )


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """The sample tables with duplicates, nulls and edge-case values injected."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **with_edge_case_rows(read_tables(sample_dir))
    )


@pytest.fixture(scope="session")
def campaign(spark, data_dir, tmp_path_factory) -> Path:
    """The output directory of an uninterrupted campaign run on ``data_dir``."""
    output_dir = tmp_path_factory.mktemp("campaign")
    plans.run_campaign(spark, data_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def buyers(campaign) -> pd.DataFrame:
    """The campaign's complete buyer records with profiles and feature vectors, indexed by ``enterprise_key``."""
    features, profiles = (
        pd.read_parquet(campaign / name)
        for name in ("buyer_features", "buyer_profiles")
    )
    return features.merge(profiles).set_index("enterprise_key").sort_index()


@pytest.fixture(scope="session")
def candidates(spark, data_dir, campaign) -> pd.DataFrame:
    """The campaign's scored candidates with attributes and feature vectors, indexed by ``row_ord``."""
    features = plans.prospect_features(
        spark, data_dir, model_dir=f"{campaign}/model"
    ).toPandas()
    prospects = pd.read_parquet(f"{data_dir}/prospects.parquet")
    scored = features.merge(pd.read_parquet(campaign / "scores"), how="outer").merge(
        prospects
    )
    buyer_keys = pd.read_parquet(campaign / "buyer_profiles").enterprise_key
    return (
        scored.assign(is_buyer=scored.enterprise_key.isin(buyer_keys))
        .set_index("row_ord")
        .sort_index()
    )
