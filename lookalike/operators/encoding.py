"""Encode business attributes as numeric features, using categorical levels that are fitted once and saved."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from lookalike.functions.columns import as_column, cast, finite, map_lookup
from lookalike.functions.dates import years_since
from lookalike.functions.keys import cast_text, truncate_code
from lookalike.operators.joins import skew_join
from lookalike.operators.ordering import with_row_index
from lookalike.operators.profiling import (
    NullProfile,
    is_rare,
    null_profile,
    unpivot_columns,
    value_counts,
)
from lookalike.sources.folders import read_json, write_json
from lookalike.sources.tables import collect_bounded, materialize, require_columns

MAX_LEVELS_SETTING = "spark.lookalike.maxLevels"


@dataclass(frozen=True)
class NumericSpec:
    """A numeric column used as is or, if ``age_in`` is set, a year column converted to an age as of that year."""

    column: str
    name: str | None = None
    age_in: int | None = None

    def value(self) -> Column:
        return cast(
            (
                self.column
                if self.age_in is None
                else years_since(self.column, self.age_in)
            ),
            "double",
        )


@dataclass(frozen=True)
class CategoricalSpec:
    """A categorical column, one-hot encoded into features named ``prefix`` plus level.

    Values that occur in less than ``min_share`` of the rows are merged into the ``other`` level. If
    ``code_width`` is set, the values are industry codes and are truncated to that many characters. If
    ``also_measure`` is set, the column is also used as a numeric feature.
    """

    column: str
    prefix: str
    min_share: float = 0.0
    other: str | None = None
    code_width: int | None = None
    also_measure: bool = False

    def __post_init__(self) -> None:
        if self.min_share and self.other is None:
            raise ValueError(
                f"{self.column} merges rare values, so it needs a label for them"
            )

    def value(self) -> Column:
        return (
            truncate_code(self.column, self.code_width)
            if self.code_width
            else cast_text(self.column)
        )


@dataclass(frozen=True)
class Feature:
    """One element of the feature vector. Numeric features have no level."""

    name: str
    column: str
    level: str | None = None


def infer_numeric_specs(
    df: DataFrame,
    exclude_cols: Sequence[str],
    categories: Sequence[CategoricalSpec],
    overrides: Sequence[NumericSpec] = (),
) -> list[NumericSpec]:
    """Return a spec for each numeric column that is neither excluded nor categorical-only, in schema order.

    ``overrides`` holds the specs for columns that are not used as is.
    """
    require_columns(df, exclude_cols, "the table of attributes")
    skipped_cols = {
        *exclude_cols,
        *(category.column for category in categories if not category.also_measure),
    }
    overrides_by_col = {spec.column: spec for spec in overrides}
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [
        overrides_by_col.get(name, NumericSpec(name))
        for name in numeric_cols
        if name not in skipped_cols
    ]


def roll_up_codes(df: DataFrame, categories: Sequence[CategoricalSpec]) -> DataFrame:
    """Truncate each industry code column in the DataFrame to its ``code_width``."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            c.column: c.value()
            for c in categories
            if c.code_width and c.column in existing_cols
        }
    )


def count_categories(
    df: DataFrame, categories: Sequence[CategoricalSpec], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows by ``column_name`` and ``level``, treating null as a level and leaving rare values unmerged."""
    return value_counts(
        df, {category.column: category.value() for category in categories}, by
    )


def other_label(categories: Sequence[CategoricalSpec]) -> Column:
    """Look up the ``other`` label for each row's ``column_name``, or null if the column has none."""
    return map_lookup(
        "column_name", {category.column: category.other for category in categories}
    ).cast("string")


def count_levels(
    df: DataFrame, categories: Sequence[CategoricalSpec], total_rows: int
) -> DataFrame:
    """Merge rare values, then count the rows (``row_count``) and distinct values (``value_count``) per level."""
    rare = is_rare(
        {category.column: category.min_share for category in categories}, total_rows
    )
    return (
        count_categories(df, categories)
        .filter("level IS NOT NULL")
        .groupBy(
            "column_name",
            F.when(rare, other_label(categories))
            .otherwise(F.col("level"))
            .alias("level"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count(F.lit(1)).alias("value_count"),
        )
    )


def assign_levels(
    counts: DataFrame, levels: DataFrame, categories: Sequence[CategoricalSpec]
) -> DataFrame:
    """Add an ``assigned`` column to the output of ``count_categories``.

    Known levels map to themselves, and other non-null values map to their column's ``other`` label.
    """
    known_levels = levels.select(
        "column_name", "level", F.col("level").alias("assigned")
    )
    joined = skew_join(counts, known_levels, ["column_name", "level"], "left")
    return joined.withColumn(
        "assigned",
        F.when(F.isnotnull("level"), F.coalesce("assigned", other_label(categories))),
    )


class FeatureEncoder(Estimator):
    """Selects the columns with a sufficient fill rate and learns the levels of each categorical column.

    Rare values are merged before collecting, so high-cardinality columns add no load on the driver.
    The vector grows with the number of levels, so ``max_levels`` guards against a high-cardinality column
    with no ``min_share``. It defaults to the session's ``spark.lookalike.maxLevels``, or 10,000 if unset.
    """

    def __init__(
        self,
        measures: Sequence[NumericSpec],
        categories: Sequence[CategoricalSpec],
        *,
        min_filled_share: float = 0.5,
        max_levels: int | None = None,
    ) -> None:
        super().__init__()
        self.measures = tuple(measures)
        self.categories = tuple(categories)
        self.min_filled_share = min_filled_share
        self.max_levels = max_levels

    @property
    def columns(self) -> list[str]:
        """The encoder's input columns."""
        return list(
            dict.fromkeys(spec.column for spec in (*self.categories, *self.measures))
        )

    def null_profile(self, df: DataFrame) -> NullProfile:
        """Profile the null values in each input column."""
        return null_profile(roll_up_codes(df, self.categories), self.columns)

    def encode_sparse(self, df: DataFrame, key: str) -> DataFrame:
        """Fit and encode a DataFrame in long format, as ``key``, ``position``, ``feature`` and ``value``.

        Zero and missing values are omitted. The features match those from ``fit``, but the levels are joined
        instead of collected, so there is no limit on their number.
        """
        profile = self.null_profile(df)
        measures, categories, _ = self._usable(profile)
        numeric_names = F.lit(
            [measure.name or measure.column for measure in measures]
        ).cast("array<string>")
        numeric_values = F.array(
            *(finite(measure.value()) for measure in measures)
        ).cast("array<double>")
        exploded = df.select(
            key, F.posexplode(numeric_values).alias("position", "value")
        ).filter("value <> 0")
        numeric_features = exploded.select(
            key, "position", F.get(numeric_names, "position").alias("feature"), "value"
        )
        if not categories:
            return numeric_features
        levels = materialize(count_levels(df, categories, profile.total_rows))
        unpivoted = unpivot_columns(
            df,
            {category.column: category.value() for category in categories},
            "level",
            [key],
        )
        assigned = assign_levels(unpivoted, levels, categories).withColumn(
            "level", F.col("assigned")
        )
        dummies = skew_join(
            assigned,
            _build_one_hot_table(df, levels, categories, len(measures)),
            ["column_name", "level"],
        )
        return numeric_features.unionByName(
            dummies.select(key, "position", "feature", F.lit(1.0).alias("value"))
        )

    def _fit(self, dataset: DataFrame) -> "EncoderModel":
        profile = self.null_profile(dataset)
        measures, categories, pruned = self._usable(profile)
        levels = (
            self._ordered_levels(dataset, categories, profile.total_rows)
            if categories
            else {}
        )
        return EncoderModel(measures, categories, levels, pruned)

    def _usable(
        self, profile: NullProfile
    ) -> tuple[list[NumericSpec], list[CategoricalSpec], list[str]]:
        """Return the numeric and categorical specs that meet ``min_filled_share``, and the pruned columns."""
        pruned = profile.sparse_columns(self.min_filled_share)
        measures = [
            measure for measure in self.measures if measure.column not in pruned
        ]
        return (
            measures,
            [category for category in self.categories if category.column not in pruned],
            pruned,
        )

    def _ordered_levels(
        self, df: DataFrame, categories: Sequence[CategoricalSpec], total_rows: int
    ) -> dict[str, list[str]]:
        """Collect each column's sorted levels: strings by code point, integers by value with ``other`` last."""
        levels = {category.column: [] for category in categories}
        limit = self.max_levels or int(
            df.sparkSession.conf.get(MAX_LEVELS_SETTING, "10000")
        )
        level_counts = collect_bounded(
            count_levels(df, categories, total_rows),
            limit,
            f"levels; see {MAX_LEVELS_SETTING}",
        )
        for row in level_counts.to_pylist():
            levels[row["column_name"]].append(row["level"])
        for category in categories:
            column_levels = levels[category.column]
            if _has_numeric_order(df, category):
                numeric_levels = sorted(
                    (level for level in column_levels if level != category.other),
                    key=int,
                )
                levels[category.column] = numeric_levels + [
                    level for level in column_levels if level == category.other
                ]
            else:
                column_levels.sort()
        return levels


def _has_numeric_order(df: DataFrame, category: CategoricalSpec) -> bool:
    return (
        isinstance(df.schema[category.column].dataType, IntegralType)
        and not category.code_width
    )


def _build_one_hot_table(
    df: DataFrame,
    levels: DataFrame,
    categories: Sequence[CategoricalSpec],
    first_position: int,
) -> DataFrame:
    """Map each level to its vector ``position`` and ``feature`` name, dropping each column's first level."""
    is_numeric = F.col("column_name").isin(
        [category.column for category in categories if _has_numeric_order(df, category)]
    )
    numeric_level = F.when(is_numeric, F.col("level").try_cast("bigint"))
    ranked = levels.select(
        "column_name",
        "level",
        F.struct(numeric_level.isNull(), numeric_level, "level").alias("rank"),
    )
    with_min_rank = skew_join(
        ranked,
        ranked.groupBy("column_name").agg(F.min("rank").alias("lowest")),
        "column_name",
    )
    column_order = F.array_position(
        F.lit([category.column for category in categories]), F.col("column_name")
    )
    prefix = map_lookup(
        "column_name", {category.column: category.prefix for category in categories}
    )
    return with_row_index(
        with_min_rank.filter("rank > lowest"), [column_order, "rank"]
    ).select(
        "column_name",
        "level",
        (F.col("row_index") + first_position).cast("int").alias("position"),
        F.concat(prefix, "level").alias("feature"),
    )


class EncoderModel(Model):
    """Adds a ``features`` vector: numeric features, then one-hot features with each column's first level dropped.

    A missing numeric value is encoded as a null element and a null category as all zeros. An unknown value
    maps to the ``other`` label if that is a fitted level, and is encoded as all zeros otherwise.
    """

    def __init__(
        self,
        measures: Sequence[NumericSpec],
        categories: Sequence[CategoricalSpec],
        levels: Mapping[str, Sequence[str]],
        pruned: Sequence[str] = (),
    ) -> None:
        super().__init__()
        self.measures = tuple(measures)
        self.categories = tuple(categories)
        self.levels = {column: list(values) for column, values in levels.items()}
        self.pruned = list(pruned)
        self.features = [
            Feature(measure.name or measure.column, measure.column)
            for measure in measures
        ] + [
            Feature(category.prefix + level, category.column, level)
            for category in categories
            for level in self.levels[category.column][1:]
        ]
        duplicates = [
            name for name, count in Counter(self.feature_names).items() if count > 1
        ]
        if duplicates:
            raise ValueError(
                f"feature names must be unique, but these repeat: {duplicates}"
            )

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def measure_columns(self) -> list[str]:
        """The numeric input columns, which must all be populated for a row to get a complete vector."""
        return [measure.column for measure in self.measures]

    def fallback_level(self, category: CategoricalSpec) -> str | None:
        """Return the level that unknown values map to, or None if the column has none."""
        return (
            category.other if category.other in self.levels[category.column] else None
        )

    def collapse_rare(self, df: DataFrame) -> DataFrame:
        """Replace each categorical value with its string level, mapping rare and unseen values to ``other``."""

        def to_level(category: CategoricalSpec) -> Column:
            value = category.value()
            if category.other is None:
                return value
            return F.when(
                value.isNull() | value.isin(self.levels[category.column]), value
            ).otherwise(category.other)

        return df.withColumns(
            {category.column: to_level(category) for category in self.categories}
        )

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Append the one-hot features as named 0/1 columns instead of a vector."""
        dummies = (
            F.expr(f"int(features[{position}])").alias(feature.name)
            for position, feature in enumerate(self.features)
            if feature.level is not None
        )
        return self.transform(df).select(*map(as_column, df.columns), *dummies)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(
            dataset,
            dict.fromkeys(f.column for f in self.features),
            "the table to encode",
        )
        level_index_cols, vector = self._expressions
        return (
            dataset.withColumns(level_index_cols)
            .withColumn("features", vector)
            .drop(*level_index_cols)
        )

    @cached_property
    def _expressions(self) -> tuple[dict[str, Column], Column]:
        """Temporary columns that look up each level index once, and the vector expression built from them."""
        level_index_cols, dummies = {}, []
        for category_index, category in enumerate(self.categories):
            levels = self.levels[category.column]
            if len(levels) > 1:
                # array_position is 1-based and returns 0 for an unknown value.
                level_index_cols[f"_level{category_index}"] = F.array_position(
                    F.lit(levels), category.value()
                )
            for level_index, level in enumerate(levels[1:], 2):
                matching_indices = (
                    f"{level_index}, 0" if level == category.other else level_index
                )
                dummies.append(
                    f"if(_level{category_index} IN ({matching_indices}), 1D, 0D)"
                )
        # The higher-order function also excludes the vector from whole-stage codegen, so it compiles to small
        # methods. A single method would be too large for the JIT compiler and run at less than half the speed.
        measures = F.transform(
            F.array(*(measure.value() for measure in self.measures)).cast(
                "array<double>"
            ),
            finite,
        )
        return level_index_cols, F.concat(
            measures, F.expr(f"CAST(array({', '.join(dummies)}) AS array<double>)")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder as a single JSON document."""
        document = {
            "features": self.feature_names,
            "pruned": self.pruned,
            "measures": [asdict(measure) for measure in self.measures],
            "categories": [asdict(category) for category in self.categories],
            "levels": self.levels,
        }
        write_json(spark, path, document)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EncoderModel":
        document = read_json(spark, path)
        if document is None:
            raise FileNotFoundError(f"there is no complete encoder at {path}")
        return cls(
            [NumericSpec(**measure) for measure in document["measures"]],
            [CategoricalSpec(**category) for category in document["categories"]],
            document["levels"],
            document["pruned"],
        )
