"""Feature export and score import for an external modelling tool trained on the balanced dataset.

The export contains features and a row index but no keys. The keys are stored separately and joined
back to the imported scores on the row index.
"""

from pyspark.sql import DataFrame, SparkSession

from lookalike import presets
from lookalike.operators.joins import shuffle_join
from lookalike.operators.ordering import with_row_index
from lookalike.operators.selection import drop_incomplete_rows, select_columns
from lookalike.operators.vectors import (
    assemble_features,
    feature_column_names,
    expand_features,
)
from lookalike.plans.features import (
    PROSPECT_KEYS,
    encode_prospects,
    load_or_fit_encoder,
)
from lookalike.sources.csv_files import read_csv, write_csv
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.schemas import string_schema
from lookalike.sources.tables import conform, read_table, require_columns, write_table

SCORE_SCHEMA = {"row_index": "bigint", "score": "double"}


def reattach_keys(df: DataFrame, export_dir: str) -> DataFrame:
    """Join the prospect keys stored with an export to ``df`` on ``row_index``."""
    return shuffle_join(
        df.sparkSession.read.parquet(f"{export_dir}/prospect_matrix_keys"),
        df,
        "row_index",
    )


def prospect_matrix_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Export prospect features without keys for an external tool, using the balanced dataset's columns.

    Writes ``prospect_matrix_csv`` and ``prospect_matrix_keys``, and returns the two joined on ``row_index``.
    """
    folder = resolve_output_folder(spark, output_dir)
    encoder = load_or_fit_encoder(spark, data_dir, model_dir)
    encoded = encode_prospects(read_table(spark, data_dir, "prospects"), encoder, group)
    indexed = with_row_index(
        encoded.select("row_ord", *PROSPECT_KEYS, "features"), ["row_ord"]
    )
    write_table(indexed.drop("features"), f"{folder}/prospect_matrix_keys")
    path = f"{folder}/prospect_matrix_csv"
    headers = feature_column_names(encoder.feature_names)
    matrix = indexed.select("row_index", *expand_features(encoder.feature_names))
    write_csv(matrix, path, headers=headers)
    schema = {"row_index": "bigint", **string_schema(*headers)}
    exported = read_csv(
        spark, path, schema, headers=headers, null_tokens=(), line_end="\n"
    )
    return reattach_keys(assemble_features(exported, ["row_index"]), folder)


def import_outside_scores(
    spark: SparkSession,
    csv_dir: str,
    export_dir: str,
    *,
    score_column: str = "score",
    multiline: bool = True,
) -> DataFrame:
    """Import external scores for an export from CSV files with ``row_index``, the score and any extra columns.

    Rows without a finite score are treated as unscored. Writes ``outside_scores`` to ``export_dir``, for
    use as the ``scores_dir`` of ``contact_list``. ``multiline`` allows line breaks in values, but prevents
    Spark from splitting a large file across tasks.
    """
    raw_scores = read_csv(spark, csv_dir, multiline=multiline)
    require_columns(raw_scores, ["row_index", score_column], "the score file")
    scores = conform(
        select_columns(raw_scores, ["row_index", score_column]).toDF(*SCORE_SCHEMA),
        SCORE_SCHEMA,
    )
    keyed_scores = reattach_keys(drop_incomplete_rows(scores), export_dir)
    return write_table(keyed_scores.drop("row_index"), f"{export_dir}/outside_scores")
