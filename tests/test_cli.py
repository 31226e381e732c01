"""Tests for the command-line interface."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pandas as pd

from lookalike import plans
from lookalike.cli import build_parser, build_job_kwargs
from lookalike.plans.cohort import Cohort
from tests.tables import make_sale, write_tables


def test_options_are_parsed_to_job_parameter_types():
    parser = build_parser()
    options = parser.parse_args(
        ["column_pruning", "in", "--positions", "1:3", "--names", "a", "b"]
    )
    assert (options.job, options.positions, options.names) == (
        plans.column_pruning,
        range(1, 3),
        ["a", "b"],
    )
    options = parser.parse_args(
        [
            "sales_month_load",
            "in",
            "--output-dir",
            "out",
            "--delivery-starts",
            "2018-01-01",
        ]
    )
    assert (options.output_dir, options.delivery_starts) == ("out", [date(2018, 1, 1)])


def test_cohort_fields_are_exposed_as_options():
    options = build_parser().parse_args(
        ["product_line_campaign", "in", "--warehouses", "4", "5"]
    )
    assert build_job_kwargs(options.job, vars(options))["cohort"] == Cohort(
        ("COMMERCIAL",), warehouses=[4, 5]
    )


def test_job_runs_from_command_line(tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        fact_sales=[make_sale(), make_sale(customer_id=2, invoice_date_key=20190116)],
    )
    options = [
        "--as-of",
        "2020-01-16",
        "--result",
        str(tmp_path / "cohort"),
        "--master",
        "local[2]",
    ]
    command = [sys.executable, "-m", "lookalike", "sales_cohort", data_dir, *options]
    subprocess.run(command, check=True, timeout=300, cwd=Path(__file__).parents[1])
    assert pd.read_parquet(tmp_path / "cohort").source_system_id.tolist() == ["2"]
