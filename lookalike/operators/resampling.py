"""Synthetic minority oversampling for binary labels, following Chawla et al., "SMOTE" (JAIR 16, 2002)."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.functions.columns import deterministic_uniform
from lookalike.operators.joins import skew_join
from lookalike.operators.neighbours import nearest_neighbours
from lookalike.operators.ordering import with_row_index

_NEW_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class ClassSizes:
    """Row counts for labels 0 and 1."""

    zeros: int
    ones: int

    @property
    def minority_label(self) -> int:
        """The label of the minority class, or 1 on a tie."""
        return int(self.ones <= self.zeros)

    @property
    def minority_rows(self) -> int:
        return min(self.zeros, self.ones)

    def shortfall(self, ratio: float = 1.0) -> int:
        """Return the number of synthetic rows needed for the minority to reach ``ratio`` times the majority.

        Returns 0 if there are fewer than two minority rows, since interpolation needs a pair.
        """
        target = math.floor(Fraction(str(ratio)) * max(self.zeros, self.ones))
        return max(target - self.minority_rows, 0) if self.minority_rows > 1 else 0


def count_classes(df: DataFrame, label_col: str) -> ClassSizes:
    """Count the rows in each class, raising ``ValueError`` if any label is not 0 or 1."""
    label = F.col(label_col)
    zeros, ones, total = df.agg(
        F.count_if(label == 0), F.count_if(label == 1), F.count(F.lit(1))
    ).first()
    if zeros + ones != total:
        raise ValueError(f"{label_col} must be 0 or 1 in every row")
    return ClassSizes(zeros, ones)


def smote(
    df: DataFrame,
    id_col: str,
    label_col: str,
    *,
    ratio: float = 1.0,
    k: int = 5,
    seed: int = 0,
    slack: float = 1.0,
) -> DataFrame:
    """Return the original rows plus synthetic minority rows interpolated between nearest neighbours.

    Each synthetic row is ``base + gap * (neighbour - base)`` for a random minority row, one of its k
    nearest neighbours and a single gap in [0, 1); ``sample_no`` numbers these rows from 1. Original rows
    have their own id as ``base`` and null ``sample_no``, ``neighbour`` and ``gap``. Sampling depends
    only on the seed and the data. ``df`` is read several times, so it should be materialized.
    """
    class_sizes = count_classes(df, label_col)
    labelled_df = df.select(F.col(id_col).alias("base"), "features", label_col)
    original_df = labelled_df.select(
        F.lit(None).cast("bigint").alias("sample_no"),
        "base",
        F.lit(None).cast(df.schema[id_col].dataType).alias("neighbour"),
        F.lit(None).cast("double").alias("gap"),
        "features",
        label_col,
    )
    num_synthetic = class_sizes.shortfall(ratio)
    if not num_synthetic:
        return original_df

    minority_df = labelled_df.filter(F.col(label_col) == class_sizes.minority_label)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_synthetic // _NEW_ROWS_PER_TASK,
    )
    sample_ids = df.sparkSession.range(
        1, num_synthetic + 1, numPartitions=num_partitions
    ).toDF("sample_no")
    samples = sample_ids.withColumn(
        "base_no",
        F.floor(
            deterministic_uniform(seed, "base", "sample_no") * class_sizes.minority_rows
        ),
    )
    neighbour_idx = 1 + F.floor(
        deterministic_uniform(seed, "neighbour", "sample_no") * (F.size("circle") - 1)
    ).cast("int")
    base = F.get("circle", 0)
    neighbour = F.get("circle", neighbour_idx)
    gap = F.col("gap")
    synthetic_df = (
        skew_join(samples, _build_neighbourhoods(minority_df, k, slack), "base_no")
        .withColumn("gap", deterministic_uniform(seed, "gap", "sample_no"))
        .select(
            "sample_no",
            base["base"].alias("base"),
            neighbour["base"].alias("neighbour"),
            "gap",
            F.zip_with(
                base["features"], neighbour["features"], lambda a, b: a + gap * (b - a)
            ).alias("features"),
            F.lit(class_sizes.minority_label).alias(label_col),
        )
    )
    return original_df.unionByName(synthetic_df)


def _build_neighbourhoods(minority_df: DataFrame, k: int, slack: float) -> DataFrame:
    """Return each row's index ``base_no`` and ``circle``, an array of the row followed by its neighbours, with features.

    Samples may far outnumber the minority rows. This lets them look up both feature vectors in a single
    join, without carrying any vectors into its shuffle.
    """
    neighbour_ids = nearest_neighbours(
        minority_df, minority_df, "base", k, slack=slack
    ).select("base", "neighbours.id")
    indexed_df = neighbour_ids.join(
        with_row_index(minority_df.select("base"), ["base"], "base_no"), "base"
    )
    members = indexed_df.select(
        "base_no", F.posexplode(F.array_prepend("id", F.col("base")))
    )
    member_features = skew_join(
        members.toDF("base_no", "place", "base"),
        minority_df.select("base", "features"),
        "base",
    )
    neighbourhood = F.sort_array(F.collect_list(F.struct("place", "base", "features")))
    return member_features.groupBy("base_no").agg(neighbourhood.alias("circle"))
