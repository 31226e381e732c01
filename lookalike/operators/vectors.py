"""Statistics and scaling for ``features``, a column of fixed-length arrays of doubles."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.functions.columns import HUGE, SHRINK, quoted


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy matrix with one row per non-null vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    num_rows = len(vectors) - vectors.null_count
    return values.reshape(num_rows, len(values) // num_rows if num_rows else 0)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def constant_vector(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from ``values`` without loss of precision."""
    elements = ", ".join(f"'{float(value)!r}'" for value in values)
    return F.expr(f"CAST(array({elements}) AS array<double>)")


def assemble_features(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the key columns and assemble all other columns, in order, into ``features``."""
    elements = ", ".join(
        f"double({quoted(name)})" for name in df.columns if name not in keys
    )
    return df.selectExpr(
        *map(quoted, keys), f"CAST(array({elements}) AS array<double>) AS features"
    )


def feature_column_names(feature_names: Sequence[str]) -> dict[str, str]:
    """Map safe column names to feature names, which may contain any character or differ only in case."""
    return {f"feature{position}": name for position, name in enumerate(feature_names)}


def expand_features(feature_names: Sequence[str]) -> list[Column]:
    """Return one column per position of ``features``, named by ``feature_column_names``."""
    return [
        F.expr(f"features[{position}] AS {name}")
        for position, name in enumerate(feature_column_names(feature_names))
    ]


def standardise_features(statistics: Mapping[str, np.ndarray]) -> Column:
    """Scale ``features`` to z-scores using the output of ``collect_position_statistics``; constant features become 0."""
    return _rescale(statistics["mean_value"] / 2, statistics["std_value"] / 2)


def min_max_scale_features(statistics: Mapping[str, np.ndarray]) -> Column:
    """Scale ``features`` so each position's minimum maps to 0 and its maximum to 1; constant features become 0."""
    return _rescale(
        statistics["min_value"] / 2,
        statistics["max_value"] / 2 - statistics["min_value"] / 2,
    )


def _rescale(half_offset: np.ndarray, half_scale: np.ndarray) -> Column:
    """Compute ``(features - offset) / scale`` on halved operands, so the subtraction cannot overflow."""
    shifted = F.zip_with(
        "features", constant_vector(half_offset), lambda x, offset: x / 2 - offset
    )
    return F.zip_with(
        shifted,
        constant_vector(half_scale),
        lambda x, scale: F.when(scale > 0, x / scale).otherwise(0.0),
    )


def lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row, rescaling rows whose sum of squares overflows."""
    norms = np.sqrt(np.square(matrix).sum(axis=1))
    overflowed = np.isinf(norms)
    norms[overflowed] = (
        np.sqrt(np.square(matrix[overflowed] * SHRINK).sum(axis=1)) / SHRINK
    )
    return norms


def explode_features(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ``features`` into one row per element, with its ``position`` and ``value``."""
    # With a non-outer explode, Spark would infer a filter on the array size that recomputes the vector.
    exploded_df = df.select(
        *keep_cols, F.posexplode_outer("features").alias("position", "value")
    )
    return exploded_df.filter("position IS NOT NULL")


def summarise_positions(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row and non-zero counts, min, max, mean and population standard deviation of each position."""

    def overflow_safe_agg(agg_fn: Callable[[Column], Column]) -> Column:
        value = F.col("value")
        return F.when(
            F.max(F.abs(value)) > HUGE, agg_fn(value * SHRINK) / SHRINK
        ).otherwise(agg_fn(value))

    grouped = explode_features(df, by).groupBy(*by, "position")
    return grouped.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value") != 0).alias("nonzero_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        overflow_safe_agg(F.avg).alias("mean_value"),
        F.when(F.min("value") == F.max("value"), 0.0)
        .otherwise(overflow_safe_agg(F.stddev_pop))
        .alias("std_value"),
    )


def collect_position_statistics(df: DataFrame) -> dict[str, np.ndarray]:
    """Collect the columns of ``summarise_positions`` as arrays ordered by position; they are empty if ``df`` is."""
    summary = summarise_positions(df).toArrow().sort_by("position")
    return {name: summary[name].to_numpy() for name in summary.column_names}


def correlate_positions(df: DataFrame, width: int) -> DataFrame:
    """Compute the Pearson correlation (null if either is constant) and joint non-zero count for each pair of positions.

    Each task aggregates its rows into one Gram matrix, so the shuffle size does not grow with the row
    count. Values are halved, centred and scaled first to avoid overflow and catastrophic cancellation.
    """
    statistics = collect_position_statistics(df)
    half_mean = statistics["mean_value"] / 2
    half_range = statistics["max_value"] / 2 - statistics["min_value"] / 2
    scale = np.divide(
        1, half_range, out=np.zeros(len(half_range)), where=half_range > 0
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        cooccurrence = np.zeros((width, width))
        for batch in batches:
            matrix = to_matrix(batch["features"])
            if matrix.size:
                scaled = (matrix / 2 - half_mean) * scale
                nonzero = (matrix != 0).astype(float)
                gram += scaled.T @ scaled
                cooccurrence += nonzero.T @ nonzero
        a, b = (index.astype(np.int32) for index in np.triu_indices(width, 1))
        sums = {"aa": gram[a, a], "ab": gram[a, b], "bb": gram[b, b]}
        yield pa.record_batch(
            {
                "position_a": a,
                "position_b": b,
                "overlap": cooccurrence[a, b].astype(np.int64),
                **sums,
            }
        )

    # For empty input, use a placeholder null row so that one task still runs and emits every pair.
    input_df = (
        df
        if len(half_mean)
        else df.sparkSession.sql("SELECT CAST(NULL AS array<double>) AS features")
    )
    return (
        input_df.select("features")
        .mapInArrow(
            compute_partial_sums,
            "position_a int, position_b int, overlap bigint, aa double, ab double, bb double",
        )
        .groupBy("position_a", "position_b")
        .agg(
            F.sum("overlap").alias("both_nonzero"),
            F.expr("try_divide(sum(ab), sqrt(sum(aa) * sum(bb))) AS r"),
        )
        .withColumn("correlation", F.expr("if(abs(r) > 1, sign(r), r)"))
        .drop("r")
    )
