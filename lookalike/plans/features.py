"""Feature encoding for buyers and prospects, and profiling reports on the encoder's inputs and features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.columns import has_valid_values, map_lookup
from lookalike.operators.encoding import (
    CategoricalSpec,
    EncoderModel,
    FeatureEncoder,
    count_categories,
    count_levels,
)
from lookalike.operators.profiling import is_rare, null_profile
from lookalike.operators.selection import (
    drop_incomplete_rows,
    drop_by_position,
    drop_by_prefix,
    drop_by_name,
    is_complete,
    select_columns,
)
from lookalike.operators.vectors import correlate_positions, summarise_positions
from lookalike.plans.linking import link_buyers
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.schemas import HISTORY_COLUMNS
from lookalike.sources.tables import (
    materialize,
    read_table,
    require_columns,
    write_table,
)

PROSPECT_KEYS = ("enterprise_key", "customer_key")
_PROFILE_ID_COLUMNS = ("enterprise_key", "buyer_row", "be_company_name")

# Columns that do not describe the type of business: revenue history, which new customers lack;
# data vendor metadata; and geography, excluded so that the model generalises to other territories.
UNUSED_COLUMNS = (
    *HISTORY_COLUMNS,
    "be_match_level",
    "be_match_score",
    "be_contact_manager",
    "be_franchise_specialty_description1",
    "be_production_date",
    "be_primary_address",
    "be_primary_city_name",
    "be_primary_state_abbreviation",
    "be_primary_zip_code",
)


@dataclass(frozen=True)
class EncodedBuyers:
    """Materialised buyer profiles, the encoder fitted on all of them, and feature vectors for the complete ones."""

    profiles: DataFrame
    encoder: EncoderModel

    @cached_property
    def vectors(self) -> DataFrame:
        complete_profiles = drop_incomplete_rows(
            self.profiles, ["be_company_name", *self.encoder.measure_columns]
        )
        return self.encoder.transform(complete_profiles).select(
            "enterprise_key", "buyer_row", "features"
        )


def build_feature_encoder(
    year: int = presets.AS_OF_YEAR,
    categories: Sequence[CategoricalSpec] = presets.CATEGORIES,
) -> FeatureEncoder:
    """Build an unfitted encoder for the preset features."""
    return FeatureEncoder(presets.measures(year), categories)


def materialise_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the ID and model input columns of the buyer profiles."""
    return materialize(
        select_columns(
            link_buyers(spark, data_dir),
            [*_PROFILE_ID_COLUMNS, *build_feature_encoder().columns],
        )
    )


def encode_profiles(profiles: DataFrame, encoder: FeatureEncoder) -> EncodedBuyers:
    """Materialise the ID and encoder input columns of the given profiles, and fit the encoder on them."""
    materialized = materialize(
        select_columns(profiles, [*_PROFILE_ID_COLUMNS, *encoder.columns])
    )
    return EncodedBuyers(materialized, encoder.fit(materialized))


def encode_buyers(
    spark: SparkSession, data_dir: str, year: int = presets.AS_OF_YEAR
) -> EncodedBuyers:
    """Link the known buyers and fit the encoder on their profiles."""
    return encode_profiles(link_buyers(spark, data_dir), build_feature_encoder(year))


def load_or_fit_encoder(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> EncoderModel:
    """Load the encoder from ``model_dir``; if that is None, first fit one and save it to a new folder."""
    path = f"{resolve_output_folder(spark, model_dir)}/encoder.json"
    if model_dir is None:
        encode_buyers(spark, data_dir).encoder.save(spark, path)
    return EncoderModel.load(spark, path)


def exclusion_reason(prospects: DataFrame, encoder: EncoderModel, group: str) -> Column:
    """Return a column with the reason a prospect is excluded from scoring, or null if it is eligible."""
    return (
        F.when(~F.col("customer_group").eqNullSafe(group), "other_group")
        .when(~is_complete(prospects, PROSPECT_KEYS), "missing_key")
        .when(~is_complete(prospects, encoder.measure_columns), "missing_feature")
        .when(~is_complete(prospects, list(HISTORY_COLUMNS)), "missing_history")
    )


def required_columns(encoder: EncoderModel) -> list[str]:
    """Return the columns that must be populated for a prospect to be scored."""
    return [*PROSPECT_KEYS, *encoder.measure_columns, *HISTORY_COLUMNS]


def encode_prospects(
    prospects: DataFrame, encoder: EncoderModel, group: str = presets.CUSTOMER_GROUP
) -> DataFrame:
    """Filter to one business unit's complete prospects and add the ``features`` column."""
    require_columns(prospects, ["customer_group"], "the candidate list")
    group_prospects = prospects.filter(F.col("customer_group") == group)
    return encoder.transform(
        drop_incomplete_rows(group_prospects, required_columns(encoder))
    )


def union_populations(
    buyers: EncodedBuyers, prospects: DataFrame, group: str
) -> DataFrame:
    """Union the ``features`` of the buyers and of one business unit's prospects, labelled by ``population``."""
    prospect_vectors = encode_prospects(prospects, buyers.encoder, group).selectExpr(
        "'prospects' AS population", "features"
    )
    return buyers.vectors.selectExpr("'buyers' AS population", "features").unionByName(
        prospect_vectors
    )


def feature_name(encoder: EncoderModel, position_column: str) -> Column:
    """Return a column with the feature name for the vector index in ``position_column``."""
    return F.get(F.lit(encoder.feature_names).cast("array<string>"), position_column)


def build_feature_table(spark: SparkSession, encoder: EncoderModel) -> DataFrame:
    """List the encoder's features in vector order, each with its source column and category level."""
    rows = [
        {
            "position": position,
            "feature": feature.name,
            "column_name": feature.column,
            "level": feature.level,
        }
        for position, feature in enumerate(encoder.features)
    ]
    schema = {
        "position": pa.int32(),
        "feature": pa.string(),
        "column_name": pa.string(),
        "level": pa.string(),
    }
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(schema)))


def buyer_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each buyer attribute's populated rows, and flag the attributes that meet the minimum fill rate."""
    encoder = build_feature_encoder()
    profile = encoder.null_profile(link_buyers(spark, data_dir))
    sparse_columns = profile.sparse_columns(encoder.min_filled_share)
    rows = [
        {
            "column_name": name,
            "total_rows": profile.total_rows,
            "filled_rows": filled_count,
            "kept": name not in sparse_columns,
        }
        for name, filled_count in profile.filled_rows.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def buyer_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical column's levels among the buyers, with rare values collapsed into one level."""
    profiles = materialise_profiles(spark, data_dir)
    return count_levels(profiles, presets.CATEGORIES, profiles.count()).drop(
        "value_count"
    )


def buyer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's categorical columns with rare values collapsed, for tools that need no one-hot encoding."""
    profiles = materialise_profiles(spark, data_dir)
    encoder = FeatureEncoder((), presets.CATEGORIES, min_filled_share=0).fit(profiles)
    return encoder.collapse_rare(profiles).select(
        "enterprise_key", *presets.CATEGORY_BY_COLUMN
    )


def encoder_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = presets.AS_OF_YEAR,
) -> DataFrame:
    """Fit the encoder on the buyers and return the model's ordered feature list.

    Writes ``encoder.json``, which later scoring runs load.
    """
    encoder = encode_buyers(spark, data_dir, year).encoder
    encoder.save(spark, f"{resolve_output_folder(spark, output_dir)}/encoder.json")
    return build_feature_table(spark, encoder)


def buyer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = presets.AS_OF_YEAR,
) -> DataFrame:
    """Encode the complete buyer profiles as the numeric training matrix.

    Writes ``buyer_features``, and ``encoder.json`` with the feature names in order.
    """
    folder = resolve_output_folder(spark, output_dir)
    buyers = encode_buyers(spark, data_dir, year)
    buyers.encoder.save(spark, f"{folder}/encoder.json")
    return write_table(buyers.vectors.drop("buyer_row"), f"{folder}/buyer_features")


def prospect_features(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Encode one business unit's complete prospects with the buyer encoder, without refitting it.

    The encoder is loaded from ``model_dir``; if that is None, it is first fitted on the buyers and saved.
    """
    encoder = load_or_fit_encoder(spark, data_dir, model_dir)
    prospects = read_table(spark, data_dir, "prospects")
    return encode_prospects(prospects, encoder, group).select(
        "row_ord", *PROSPECT_KEYS, "features"
    )


def prospect_exclusions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Report the exclusion reason and missing columns for every unscored prospect.

    Writes the full rows to ``excluded_prospects``.
    """
    encoder = encode_buyers(spark, data_dir).encoder
    prospects = read_table(spark, data_dir, "prospects")
    required = [name for name in prospects.columns if name in required_columns(encoder)]
    missing_columns = F.concat_ws(
        ",", *(F.when(~has_valid_values(prospects, name), name) for name in required)
    )
    annotated = prospects.withColumns(
        {
            "reason": exclusion_reason(prospects, encoder, group),
            "missing_columns": missing_columns,
        }
    )
    excluded = write_table(
        annotated.filter("reason IS NOT NULL"),
        f"{resolve_output_folder(spark, output_dir)}/excluded_prospects",
    )
    return excluded.select("row_ord", "reason", "missing_columns")


def column_pruning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    positions: range = range(2, 17),
    names: Sequence[str] = UNUSED_COLUMNS,
    prefix: str = "be_contact",
    min_filled_share: float = 0.5,
) -> DataFrame:
    """Drop prospect columns by position, name, prefix and sparsity, and report which rules dropped each column.

    Writes all rows with the remaining columns to ``pruned_prospects``.
    """
    prospects = read_table(spark, data_dir, "prospects")
    retained_by_rule = {
        "by_position": drop_by_position(prospects, positions).columns,
        "by_name": drop_by_name(prospects, names).columns,
        "by_prefix": drop_by_prefix(prospects, prefix).columns,
    }
    profile = null_profile(prospects)
    retained_by_rule["by_sparsity"] = drop_by_name(
        prospects, profile.sparse_columns(min_filled_share)
    ).columns
    output_columns = [
        name
        for name in prospects.columns
        if all(name in retained for retained in retained_by_rule.values())
    ]
    write_table(
        select_columns(prospects, output_columns),
        f"{resolve_output_folder(spark, output_dir)}/pruned_prospects",
    )
    rows = [
        {
            "column_name": name,
            "position": position,
            "filled_rows": profile.filled_rows[name],
            **{
                rule: name not in retained
                for rule, retained in retained_by_rule.items()
            },
            "kept": name in output_columns,
        }
        for position, name in enumerate(prospects.columns)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "position", F.col("position").cast("int")
    )


def prospect_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prospects per value of each categorical column that collapses rare levels, and flag the rare values."""
    prospects = read_table(spark, data_dir, "prospects")
    categories = presets.MERGED_MARKET_CATEGORIES
    rare_flag = is_rare(
        {category.column: category.min_share for category in categories},
        prospects.count(),
    )
    return (
        count_categories(prospects, categories)
        .filter("level IS NOT NULL")
        .withColumn("is_rare", rare_flag)
    )


def prospect_refit_encoding(
    spark: SparkSession, data_dir: str, *, year: int = presets.AS_OF_YEAR
) -> DataFrame:
    """Fit a new encoder on all prospects and encode them, to analyse a market that has no buyers yet.

    The result is sparse: one row per prospect and feature whose value is neither 0 nor missing.
    """
    prospects = read_table(spark, data_dir, "prospects")
    return build_feature_encoder(year, presets.MARKET_CATEGORIES).encode_sparse(
        prospects, "row_ord"
    )


def encoder_refit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature positions between the buyer encoder and one refitted on the prospects, to find misalignments."""
    prospect_encoder = build_feature_encoder(categories=presets.MARKET_CATEGORIES).fit(
        read_table(spark, data_dir, "prospects")
    )
    buyer_positions, prospect_positions = (
        build_feature_table(spark, encoder).selectExpr(
            "feature", f"position AS {population}_position"
        )
        for population, encoder in (
            ("buyer", encode_buyers(spark, data_dir).encoder),
            ("prospect", prospect_encoder),
        )
    )
    status_sql = """CASE
        WHEN prospect_position IS NULL THEN 'buyers_only'
        WHEN buyer_position IS NULL THEN 'prospects_only'
        WHEN buyer_position = prospect_position THEN 'same'
        ELSE 'moved'
    END AS status"""
    return buyer_positions.join(prospect_positions, "feature", "full").selectExpr(
        "*", status_sql
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prospect category values not seen among the buyers, with the fallback level each is encoded as."""
    buyers = encode_buyers(spark, data_dir)
    categories = buyers.encoder.categories
    fallback_levels = {
        category.column: buyers.encoder.fallback_level(category)
        for category in categories
    }
    return (
        count_categories(read_table(spark, data_dir, "prospects"), categories)
        .filter("level IS NOT NULL")
        .join(
            count_categories(buyers.profiles, categories),
            ["column_name", "level"],
            "left_anti",
        )
        .withColumnRenamed("row_count", "prospect_rows")
        .withColumn(
            "encoded_as", map_lookup("column_name", fallback_levels).cast("string")
        )
    )


def feature_summary(
    spark: SparkSession, data_dir: str, *, group: str = presets.CUSTOMER_GROUP
) -> DataFrame:
    """Compute summary statistics per feature for buyers and prospects, which also reveals constant features."""
    buyers = encode_buyers(spark, data_dir)
    vectors = union_populations(buyers, read_table(spark, data_dir, "prospects"), group)
    summary = summarise_positions(vectors, ["population"])
    population, position, *stat_columns = summary.columns
    return summary.select(
        population,
        position,
        feature_name(buyers.encoder, position).alias("feature"),
        *stat_columns,
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations among the buyers; a redundant pair has double weight in the forest."""
    buyers = encode_buyers(spark, data_dir)
    return correlate_positions(buyers.vectors, len(buyers.encoder.features)).select(
        "position_a",
        "position_b",
        feature_name(buyers.encoder, "position_a").alias("feature_a"),
        feature_name(buyers.encoder, "position_b").alias("feature_b"),
        "both_nonzero",
        "correlation",
    )
