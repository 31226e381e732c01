"""A one-class isolation forest as a Spark ML stage. Rows that are hard to isolate resemble the training data."""

import math
from collections.abc import Hashable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lookalike.functions.columns import deterministic_uniform
from lookalike.operators.isolation_trees import (
    NODE_SCHEMA,
    FlattenedForest,
    average_path_length,
    build_isolation_tree,
)
from lookalike.operators.vectors import constant_vector, to_matrix, to_vectors
from lookalike.sources.folders import exists, read_json, write_json
from lookalike.sources.tables import write_table


def prediction(score: Column) -> Column:
    """Return -1 for outliers and 1 for inliers."""
    return F.when(score < 0, -1).when(score >= 0, 1)


def pseudo_label(score: Column, threshold: float = 0.0) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return (score > threshold).cast("int")


class IsolationForest(Estimator):
    """Fits trees to the complete vectors in ``features``, using a separate uniform sample for each tree.

    ``id_col`` must be unique: sampling is based on its hash, so the forest depends only on the data
    and the seed. Only about ``trees * max_samples`` rows are shuffled.
    """

    def __init__(
        self,
        id_col: str,
        feature_names: Sequence[str],
        *,
        trees: int = 100,
        max_samples: int = 100,
        seed: int = 0,
    ) -> None:
        super().__init__()
        if trees < 1 or max_samples < 2:
            raise ValueError("a forest needs at least one tree and two rows per tree")
        self.id_col = id_col
        self.feature_names = list(feature_names)
        self.trees = trees
        self.max_samples = max_samples
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        return self.fit_groups(dataset, F.lit("all"), {"all": self.seed})["all"]

    def fit_groups(
        self, df: DataFrame, group: Column, seeds: Mapping[Hashable, int]
    ) -> dict[Hashable, "ForestModel"]:
        """Fit one forest for each value of ``group`` in ``seeds``, using two passes over the data in total."""
        training_df = (
            df.select(F.col(self.id_col).alias("id"), "features", group.alias("group"))
            .withColumn(
                "forest",
                F.array_position(F.lit(list(seeds)), F.col("group")).cast("int") - 1,
            )
            .where("forest >= 0")
        )
        counts_by_forest = dict(training_df.groupBy("forest").count().collect())
        row_counts = [counts_by_forest.get(forest, 0) for forest in range(len(seeds))]
        sample_sizes = [min(self.max_samples, count) for count in row_counts]
        seed_values = list(seeds.values())

        def fit_tree(key: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
            tree, forest = (part.as_py() for part in key)
            sample = candidates.sort_by("draw").take(np.arange(sample_sizes[forest]))
            nodes = build_isolation_tree(
                to_matrix(sample["features"]), tree, seed_values[forest]
            )
            return nodes.append_column("forest", pa.repeat(key[1], nodes.num_rows))

        # The samples are small but CPU-intensive, so set the partition count explicitly instead of by data size.
        num_partitions = min(
            df.sparkSession.sparkContext.defaultParallelism, self.trees
        )
        samples = (
            self._draw_samples(training_df, row_counts, seed_values)
            .repartition(num_partitions, "tree")
            .groupBy("tree", "forest")
        )
        nodes = samples.applyInArrow(
            fit_tree, from_arrow_schema(NODE_SCHEMA).add("forest", "integer")
        ).toArrow()
        return {
            name: ForestModel(
                nodes.filter(pc.field("forest") == forest).drop_columns("forest"),
                self.feature_names,
                sample_size=sample_sizes[forest],
                training_rows=row_counts[forest],
                seed=seed,
            )
            for forest, (name, seed) in enumerate(seeds.items())
        }

    def _draw_samples(
        self, df: DataFrame, row_counts: Sequence[int], seeds: Sequence[int]
    ) -> DataFrame:
        """Sample candidate rows for each tree; those with the lowest ``draw`` form its training sample.

        Each tree is oversampled by ten standard deviations. The input is first downsampled to a pool
        shared by all trees, so that only the pool is exploded by the number of trees.
        """
        rows_per_tree = self.max_samples + 10 * math.sqrt(self.max_samples) + 50
        pool_sizes = [
            min(count, rows_per_tree * self.trees) if count > 1 else 0
            for count in row_counts
        ]
        pool_rate = constant_vector(
            size / max(count, 1)
            for size, count in zip(pool_sizes, row_counts, strict=True)
        )
        tree_rate = constant_vector(rows_per_tree / max(size, 1) for size in pool_sizes)
        seed = F.get(F.lit(list(seeds)), "forest")
        return (
            df.where(
                deterministic_uniform(seed, "pool", "id") < F.get(pool_rate, "forest")
            )
            .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1))))
            .select(
                "forest",
                "tree",
                deterministic_uniform(seed, "sample", "tree", "id").alias("draw"),
                "features",
            )
            .where(F.col("draw") < F.get(tree_rate, "forest"))
        )


class ForestModel(Model):
    """Adds ``mean_path``, ``score`` and ``prediction``, which are null where ``features`` is null.

    Scores lie in [-0.5, 0.5), and higher means more similar to the training data. The model has fewer
    than ``2 * trees * sample_size`` nodes regardless of data size and is serialised with each task, so
    scoring needs no shuffle. With fewer than two training rows there are no trees and no rows are scored.
    """

    def __init__(
        self,
        nodes: pa.Table,
        feature_names: Sequence[str],
        *,
        sample_size: int,
        training_rows: int,
        seed: int,
    ) -> None:
        super().__init__()
        self.nodes = nodes
        self.feature_names = list(feature_names)
        self.sample_size = sample_size
        self.training_rows = training_rows
        self.seed = seed

    @property
    def has_trees(self) -> bool:
        return self.nodes.num_rows > 0

    def mean_path(self) -> Column:
        """Return each row's path length, averaged over the trees."""
        if not self.has_trees:
            return F.lit(None).cast("double")
        forest = FlattenedForest(self.nodes)
        num_features = len(self.feature_names)

        @F.arrow_udf("double")
        def mean_path(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            if matrix.size != len(matrix) * num_features:
                raise ValueError(f"the forest takes vectors of {num_features} features")
            return _restore_nulls(vectors, pa.array(forest.mean_paths(matrix)))

        return mean_path("features")

    def score(self, mean_path: Column | None = None) -> Column:
        """Return each row's score, reusing a precomputed ``mean_path`` column if given."""
        mean_path = self.mean_path() if mean_path is None else mean_path
        return 0.5 - F.pow(
            2.0, F.try_divide(-mean_path, F.lit(average_path_length(self.sample_size)))
        )

    def path_effects(self, feature_groups: Sequence[int]) -> Column:
        """Return each feature group's contribution to a row's mean path length.

        ``feature_groups`` maps each vector position to a 0-based group index. A negative contribution
        isolates the row earlier than the training rows, which lowers its score.
        """
        if not self.has_trees or not feature_groups:
            return constant_vector([])
        forest = FlattenedForest(self.nodes)
        group_ids = np.asarray(feature_groups)

        @F.arrow_udf("array<double>")
        def path_effects(vectors: pa.Array) -> pa.Array:
            return _restore_nulls(
                vectors, to_vectors(forest.path_effects(to_matrix(vectors), group_ids))
            )

        return path_effects("features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            dataset.where(F.lit(self.has_trees))
            .withColumn("mean_path", self.mean_path())
            .withColumn("score", self.score(F.col("mean_path")))
            .withColumn("prediction", prediction(F.col("score")))
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree and node. Leaves have a null position and threshold."""
        return spark.createDataFrame(self.nodes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table, then the metadata used to verify on load that it is complete."""
        write_table(self.node_table(spark), f"{path}/nodes")
        metadata = {
            "feature_names": self.feature_names,
            "sample_size": self.sample_size,
            "training_rows": self.training_rows,
            "seed": self.seed,
            "size": _get_forest_size(self.nodes),
        }
        write_json(spark, f"{path}/forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        metadata = read_json(spark, f"{path}/forest.json")
        if metadata is not None and exists(spark, f"{path}/nodes/_SUCCESS"):
            nodes = (
                spark.read.schema(from_arrow_schema(NODE_SCHEMA))
                .parquet(f"{path}/nodes")
                .toArrow()
            )
            if _get_forest_size(nodes) == metadata.pop("size"):
                return cls(nodes, **metadata)
        raise FileNotFoundError(f"there is no complete forest at {path}")


def _restore_nulls(vectors: pa.Array, results: pa.Array) -> pa.Array:
    """Align the results with the input rows, inserting a null for each null vector."""
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))


def _get_forest_size(nodes: pa.Table) -> dict[str, int]:
    return {"trees": len(nodes["tree"].unique()), "nodes": nodes.num_rows}
