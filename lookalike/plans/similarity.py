"""Nearest-neighbour jobs: SMOTE oversampling of prospects and similar-buyer search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.operators.neighbours import nearest_neighbours
from lookalike.operators.resampling import count_classes, smote
from lookalike.operators.vectors import (
    collect_position_statistics,
    min_max_scale_features,
)
from lookalike.plans.features import encode_buyers, encode_prospects
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.tables import materialize, read_table, write_table


def build_labelled_prospects(
    spark: SparkSession, data_dir: str, group: str
) -> DataFrame:
    """Encode the prospects and set ``label`` to 1 for those that have bought lubricants."""
    encoded_df = encode_prospects(
        read_table(spark, data_dir, "prospects"),
        encode_buyers(spark, data_dir).encoder,
        group,
    )
    return materialize(
        encoded_df.selectExpr("row_ord", "features", "int(lubes_combined > 0) AS label")
    )


def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = presets.CUSTOMER_GROUP,
    k: int = presets.NUM_NEIGHBOURS,
    slack: float = 1.0,
) -> DataFrame:
    """Find each minority-class row's ``k`` nearest neighbours within that class, as used for SMOTE interpolation."""
    labelled_df = build_labelled_prospects(spark, data_dir, group)
    minority_df = labelled_df.filter(
        F.col("label") == count_classes(labelled_df, "label").minority_label
    )
    return (
        nearest_neighbours(minority_df, minority_df, "row_ord", k, slack=slack)
        .select("row_ord", F.posexplode("neighbours").alias("place", "neighbour"))
        .selectExpr(
            "row_ord",
            "place + 1 AS neighbour_rank",
            "neighbour.id AS neighbour_row",
            "neighbour.distance",
        )
    )


def approx_minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = presets.CUSTOMER_GROUP,
    k: int = presets.NUM_NEIGHBOURS,
    slack: float = 2.0,
) -> DataFrame:
    """Find approximate minority-class neighbours with less shuffling by pruning cells that cannot be ``slack`` times closer."""
    return minority_neighbours(spark, data_dir, group=group, k=k, slack=slack)


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = presets.CUSTOMER_GROUP,
    ratio: float = 1.0,
    k: int = presets.NUM_NEIGHBOURS,
    seed: int = presets.SMOTE_SEED,
) -> DataFrame:
    """Balance prospects that did and did not buy lubricants by oversampling the minority class with SMOTE.

    Writes ``balanced_prospects``.
    """
    balanced_df = smote(
        build_labelled_prospects(spark, data_dir, group),
        "row_ord",
        "label",
        ratio=ratio,
        k=k,
        seed=seed,
    )
    output_df = balanced_df.selectExpr(
        "sample_no IS NOT NULL AS synthetic",
        "coalesce(sample_no, base) AS sample_no",
        "label",
        "base AS base_row",
        "neighbour AS neighbour_row",
        "gap",
        "features",
    )
    return write_table(
        output_df, f"{resolve_output_folder(spark, output_dir)}/balanced_prospects"
    )


def approx_nearest_buyer(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = presets.CUSTOMER_GROUP,
    probes: int = 8,
    slack: float = 1.2,
) -> DataFrame:
    """Find each prospect's approximate nearest buyer, excluding itself, as a reference for the sales call.

    Features are min-max scaled using the buyers' ranges. Buyers are partitioned into fixed-size cells. Each prospect
    is compared with all buyers in its ``probes`` nearest cells, then in every cell that could contain a much closer
    one. The returned distance is therefore at most ``slack`` times the true minimum, regardless of the number of buyers.
    """
    buyers = encode_buyers(spark, data_dir)
    buyer_vectors = buyers.vectors
    scaled_features = min_max_scale_features(
        collect_position_statistics(buyer_vectors)
    ).alias("features")
    prospects = encode_prospects(
        read_table(spark, data_dir, "prospects"), buyers.encoder, group
    )
    query_df = materialize(
        prospects.select("row_ord", "enterprise_key", scaled_features)
    )
    reference_df = buyer_vectors.select("enterprise_key", scaled_features)
    neighbours_df = nearest_neighbours(
        query_df, reference_df, "enterprise_key", 1, slack=slack, probes=probes
    )
    return neighbours_df.selectExpr(
        "row_ord",
        "enterprise_key",
        "get(neighbours, 0).id AS buyer_key",
        "get(neighbours, 0).distance AS distance",
    )
