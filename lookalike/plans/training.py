"""Model training on buyers: isolation forest, SMOTE-balanced training set, classifier and k-means clustering."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.operators.clustering import fit_clusterings
from lookalike.operators.encoding import EncoderModel
from lookalike.operators.forest import ForestModel, IsolationForest, pseudo_label
from lookalike.operators.model import LookalikeModel
from lookalike.operators.resampling import count_classes, smote
from lookalike.operators.vectors import (
    feature_column_names,
    collect_position_statistics,
    expand_features,
    standardise_features,
)
from lookalike.plans.features import EncodedBuyers, encode_buyers, encode_prospects
from lookalike.sources.csv_files import write_csv
from lookalike.sources.folders import resolve_output_folder, report_metrics, write_json
from lookalike.sources.tables import materialize, read_table, write_table


def build_isolation_forest(
    encoder: EncoderModel,
    *,
    trees: int = presets.NUM_TREES,
    max_samples: int = presets.MAX_SAMPLES,
    seed: int = presets.FOREST_SEED,
) -> IsolationForest:
    """Build an isolation forest estimator for the enterprise features that ``encoder`` produces."""
    return IsolationForest(
        "enterprise_key",
        encoder.feature_names,
        trees=trees,
        max_samples=max_samples,
        seed=seed,
    )


def fit_model(buyers: EncodedBuyers, seed: int = presets.FOREST_SEED) -> LookalikeModel:
    """Fit the isolation forest on buyers only, so that inliers are the enterprises that resemble buyers."""
    return LookalikeModel(
        buyers.encoder,
        build_isolation_forest(buyers.encoder, seed=seed).fit(buyers.vectors),
    )


def get_or_train_model_dir(
    spark: SparkSession, data_dir: str, output_dir: str, model_dir: str | None
) -> str:
    """Return ``model_dir`` if given; otherwise train a model, save it under ``output_dir`` and return its path."""
    if model_dir is None:
        model_dir = f"{output_dir}/model"
        fit_model(encode_buyers(spark, data_dir)).save(spark, model_dir)
    return model_dir


def label_by_score(vectors: DataFrame, forest: ForestModel) -> DataFrame:
    """Score feature vectors and add the pseudo-label ``result``: 1 if typical of the buyers, otherwise 0."""
    return forest.transform(vectors).withColumn("result", pseudo_label(F.col("score")))


def write_balanced_set(
    vectors: DataFrame, forest: ForestModel, folder: str, seed: int
) -> DataFrame:
    """Pseudo-label the buyers, balance the classes with SMOTE, and write the rows with their source keys."""
    labelled_df = label_by_score(vectors, forest).select(
        "enterprise_key", "features", "result"
    )
    balanced_df = smote(
        materialize(labelled_df),
        "enterprise_key",
        "result",
        k=presets.NUM_NEIGHBOURS,
        seed=seed,
    )
    return write_table(
        balanced_df.selectExpr(
            "base AS base_key",
            "neighbour AS neighbour_key",
            "gap",
            "features",
            "result",
        ),
        f"{folder}/balanced_training_set",
    )


def export_balanced_set(
    balanced_df: DataFrame, feature_names: Sequence[str], folder: str
) -> None:
    """Write the features and the label as CSV for modelling tools, and report the class sizes."""
    wide_df = balanced_df.select(*expand_features(feature_names), "result")
    write_csv(
        wide_df,
        f"{folder}/balanced_training_set_csv",
        headers=feature_column_names(feature_names),
    )
    counts = (
        balanced_df.groupBy("result")
        .agg(F.count_if(F.isnull("gap")), F.count(F.lit(1)))
        .collect()
    )
    class_sizes = {label: {"before": 0, "after": 0} for label in (0, 1)}
    class_sizes.update(
        {label: {"before": before, "after": after} for label, before, after in counts}
    )
    report_metrics(balanced_df.sparkSession, f"{folder}/class_sizes.json", class_sizes)


def forest_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = presets.NUM_TREES,
    max_samples: int = presets.MAX_SAMPLES,
    seed: int = presets.FOREST_SEED,
    year: int = presets.AS_OF_YEAR,
) -> DataFrame:
    """Fit the isolation forest on the buyers and return its nodes.

    Writes ``encoder.json`` and ``forest``, so the output folder can be used as a ``model_dir``.
    """
    buyers = encode_buyers(spark, data_dir, year)
    forest = build_isolation_forest(
        buyers.encoder, trees=trees, max_samples=max_samples, seed=seed
    ).fit(buyers.vectors)
    LookalikeModel(buyers.encoder, forest).save(
        spark, resolve_output_folder(spark, output_dir)
    )
    return forest.node_table(spark)


def buyer_scores(
    spark: SparkSession, data_dir: str, *, seed: int = presets.FOREST_SEED
) -> DataFrame:
    """Score the buyers with a forest trained on them; ``result`` flags the typical buyers."""
    buyers = encode_buyers(spark, data_dir)
    labelled_df = label_by_score(buyers.vectors, fit_model(buyers, seed).forest)
    return labelled_df.select(
        "enterprise_key", "mean_path", "score", "prediction", "result"
    )


def balanced_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = presets.AS_OF_YEAR,
    forest_seed: int = presets.FOREST_SEED,
    smote_seed: int = presets.SMOTE_SEED,
) -> DataFrame:
    """Build a training set with equal numbers of typical and atypical buyers, by oversampling with SMOTE.

    Writes ``model``, ``balanced_training_set``, a CSV export without the keys, and ``class_sizes.json``.
    """
    folder = resolve_output_folder(spark, output_dir)
    buyers = encode_buyers(spark, data_dir, year)
    model = fit_model(buyers, forest_seed)
    model.save(spark, f"{folder}/model")
    balanced_df = write_balanced_set(buyers.vectors, model.forest, folder, smote_seed)
    export_balanced_set(balanced_df, model.encoder.feature_names, folder)
    return balanced_df


def balanced_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Predict each prospect's probability of being a typical buyer, by logistic regression on the balanced set.

    Writes ``balanced_training_set``, ``classifier`` and ``classifier.json`` with the feature names.
    If the set has only one class, its label is used as every probability and recorded in ``classifier.json``.
    """
    folder = resolve_output_folder(spark, output_dir)
    buyers = encode_buyers(spark, data_dir)
    forest = fit_model(buyers).forest
    balanced_df = write_balanced_set(buyers.vectors, forest, folder, presets.SMOTE_SEED)
    prospects = forest.transform(
        encode_prospects(
            read_table(spark, data_dir, "prospects"), buyers.encoder, group
        )
    )
    class_sizes = count_classes(balanced_df, "result")
    feature_vector = array_to_vector(F.col("features"))
    only_label = None if class_sizes.minority_rows else 1 - class_sizes.minority_label
    if only_label is None:
        estimator = LogisticRegression(
            labelCol="result", predictionCol="class", regParam=0.01, tol=1e-3
        )
        classifier = estimator.fit(
            balanced_df.select(feature_vector.alias("features"), "result")
        )
        classifier.write().overwrite().save(f"{folder}/classifier")
        prospects = classifier.transform(
            prospects.withColumn("features", feature_vector)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit(float(only_label))
    write_json(
        spark,
        f"{folder}/classifier.json",
        {"feature_names": forest.feature_names, "only_label": only_label},
    )
    return prospects.select(
        "row_ord",
        "enterprise_key",
        probability.alias("probability"),
        pseudo_label(probability, 0.5).alias("predicted"),
        pseudo_label(F.col("score")).alias("forest_result"),
    )


def buyer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_k: int = 2,
    max_k: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Segment the buyers with k-means on standardised features, for each k from ``min_k`` to ``max_k``.

    Writes ``cluster_costs``, for choosing k, and ``cluster_means`` in the original feature units.
    """
    folder = resolve_output_folder(spark, output_dir)
    buyers = encode_buyers(spark, data_dir)
    vectors = buyers.vectors
    feature_stats = collect_position_statistics(vectors)
    scaled_df = materialize(
        vectors.select(
            "enterprise_key", standardise_features(feature_stats).alias("features")
        )
    )
    clusterings = fit_clusterings(
        scaled_df, "enterprise_key", range(min_k, max_k + 1), seed=seed
    )
    assignments_df = materialize(clusterings.assign(scaled_df).drop("features"))
    cluster_stats_df = assignments_df.groupBy("k", "cluster").agg(
        F.min("enterprise_key").alias("cluster_key"),
        F.count(F.lit(1)).alias("cluster_size"),
        F.expr("sum(distance * distance) AS squared_distance"),
    )
    # Safe to collect: there is one row per cluster, so the size depends only on the range of k.
    cluster_table = cluster_stats_df.toArrow()
    centroids = (
        clusterings.means[row["k"]][row["cluster"]] for row in cluster_table.to_pylist()
    )
    means = [
        2
        * (feature_stats["mean_value"] / 2 + feature_stats["std_value"] / 2 * centroid)
        for centroid in centroids
    ]
    clusters_df = spark.createDataFrame(
        cluster_table.append_column("mean", pa.array(means, pa.list_(pa.float64())))
    )
    write_table(clusters_df.drop("cluster"), f"{folder}/cluster_means")
    costs_df = clusters_df.groupBy("k").agg(
        F.sum("squared_distance").alias("squared_distance")
    )
    write_table(costs_df, f"{folder}/cluster_costs")
    buyers.encoder.save(spark, f"{folder}/encoder.json")
    joined_df = assignments_df.join(F.broadcast(clusters_df), ["k", "cluster"])
    return joined_df.select(
        "k", "enterprise_key", "cluster_key", "cluster_size", "distance"
    )
