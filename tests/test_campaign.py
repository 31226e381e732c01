"""End-to-end tests for the campaign pipeline's outputs and for resuming interrupted runs."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lookalike import plans
from lookalike.definitions import load_sql_definitions
from lookalike.plans.campaign import STAGE_TABLES
from lookalike.sources.tables import SchemaError
from tests.comparison import (
    assert_same_rows,
    get_file_mtimes,
    to_numpy_matrix,
    read_csv_folder,
    run_sql,
    collect_sorted_tuples,
)
from tests.tables import to_arrow_table, write_tables


def test_resumed_run_matches_single_run_and_rerun_is_idempotent(
    spark, data_dir, campaign, tmp_path
):
    summary = (
        plans.full_run_with_restart(spark, data_dir, tmp_path)
        .orderBy("stage_no")
        .collect()
    )
    assert [row.stage for row in summary] == list(STAGE_TABLES)
    assert [row.finished_in_run for row in summary] == [1, 1, 1, 2, 2]
    assert [row.synthetic_rows > 0 for row in summary] == [
        False,
        False,
        True,
        False,
        False,
    ]
    for row, table in zip(summary, STAGE_TABLES.values(), strict=True):
        assert_same_rows(
            pq.read_table(tmp_path / table), pq.read_table(campaign / table)
        )
        assert (
            row.real_rows + row.synthetic_rows
            == pq.read_table(campaign / table).num_rows
        )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        plans.run_campaign(spark, f"{data_dir}/", tmp_path)
        .orderBy("stage_no")
        .collect()
        == summary
    )
    assert get_file_mtimes(tmp_path) == mtimes_before

    # Simulate a crash in the last stage that leaves a partially written table and checkpoint record.
    next((tmp_path / "contact_list").glob("part-*")).write_bytes(b"cut off")
    (tmp_path / "stages" / "contact_list.json").write_text("")
    assert sorted(
        plans.run_campaign(spark, data_dir, tmp_path).toPandas().finished_in_run
    ) == [1, 1, 1, 2, 3]
    assert_same_rows(
        pq.read_table(tmp_path / "contact_list"),
        pq.read_table(campaign / "contact_list"),
    )


def test_rejects_resume_with_different_settings(spark, data_dir, campaign):
    with pytest.raises(ValueError, match="other settings"):
        plans.run_campaign(spark, data_dir, campaign, group="Oil")


def test_schema_error_in_late_stage_input_fails_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        to_arrow_table("prospects", []).drop_columns("total_rev"),
        f"{data_dir}/prospects.parquet",
    )
    with pytest.raises(SchemaError, match="total_rev"):
        plans.run_campaign(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_empty_inputs_produce_empty_stage_outputs(spark, tmp_path):
    summary_df = plans.run_campaign(spark, write_tables(tmp_path))
    assert collect_sorted_tuples(summary_df.select("stage_no", "real_rows")) == [
        (stage_no, 0) for stage_no in range(1, 6)
    ]


def test_csv_exports_match_tables_without_row_keys(campaign: Path):
    balanced, scores = (
        pd.read_parquet(campaign / name) for name in ("balanced_training_set", "scores")
    )
    header, records = read_csv_folder(campaign / "balanced_training_set_csv")
    assert header == [
        *json.loads((campaign / "model" / "encoder.json").read_text())["features"],
        "result",
    ]
    expected = np.column_stack([to_numpy_matrix(balanced.features), balanced.result])
    assert sorted(np.array(records, float).tolist()) == sorted(expected.tolist())
    header, records = read_csv_folder(campaign / "scores_csv")
    assert header == ["enterprise_key", "score"]
    assert sorted([key, float(score)] for key, score in records) == sorted(
        scores[header].values.tolist()
    )


def test_contact_list_joins_scores_to_primary_accounts(
    spark, data_dir, campaign, candidates, tmp_path
):
    definitions = load_sql_definitions()
    primary_accounts = (
        run_sql(data_dir, definitions["enterprise_primary_account"])
        .select([0, 1])
        .drop_null()
        .to_pandas()
    )
    contacts = run_sql(data_dir, definitions["contact_cleanup"]).to_pandas()
    expected = (
        candidates.reset_index()[["row_ord", "enterprise_key", "score"]]
        .merge(primary_accounts)
        .merge(contacts)
    )
    for column in expected.columns.difference(["row_ord", "score"]):
        expected[column] = (
            '="' + expected[column].astype(str).str.replace('"', '""') + '"'
        )
    contact_list_df = plans.contact_list(spark, data_dir, tmp_path)
    assert collect_sorted_tuples(contact_list_df) == list(
        expected.itertuples(index=False)
    )
    assert_same_rows(contact_list_df, pq.read_table(campaign / "contact_list"))
    header, records = read_csv_folder(tmp_path / "contact_list_csv")
    assert header == contact_list_df.columns
    assert sorted(record[3:] for record in records) == sorted(
        expected.iloc[:, 3:].values.tolist()
    )
