"""Scoring jobs for prospects and the overall market, and reports derived from the scores."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.functions.columns import finite, map_lookup
from lookalike.functions.keys import cast_text
from lookalike.operators.encoding import count_levels, roll_up_codes
from lookalike.operators.joins import skew_join
from lookalike.operators.model import LookalikeModel
from lookalike.operators.ordering import dedupe_keep_first, top_n_per_group
from lookalike.operators.selection import (
    drop_incomplete_rows,
    is_complete,
    split_by_time,
)
from lookalike.operators.vectors import constant_vector
from lookalike.plans.cohort import read_segment_lines
from lookalike.plans.features import (
    PROSPECT_KEYS,
    EncodedBuyers,
    encode_buyers,
    encode_prospects,
)
from lookalike.plans.linking import read_links, read_deduped_firmographics
from lookalike.plans.training import (
    fit_model,
    build_isolation_forest,
    get_or_train_model_dir,
)
from lookalike.sources.batch_table import BatchTable
from lookalike.sources.csv_files import write_csv
from lookalike.sources.folders import resolve_output_folder, write_json
from lookalike.sources.tables import materialize, read_table, write_table

SCORE_COLUMNS = ("row_ord", *PROSPECT_KEYS, "mean_path", "score", "prediction")
SCORED_LISTING_SCHEMA = {
    "enterprise_key": "string",
    "row_ord": "bigint",
    "listed_at": "timestamp_ntz",
    "score": "double",
}


def scored_prospects(
    prospects: DataFrame, model: LookalikeModel, group: str = presets.CUSTOMER_GROUP
) -> DataFrame:
    """Score one business unit's prospects, skipping incomplete rows. Runs in a single stage with no shuffle."""
    return model.forest.transform(encode_prospects(prospects, model.encoder, group))


def write_scores(
    prospects: DataFrame,
    model: LookalikeModel,
    group: str,
    folder: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Score the prospects and write the ``scores`` table, including any extra columns listed in ``also``."""
    return write_table(
        scored_prospects(prospects, model, group).select(*SCORE_COLUMNS, *also),
        f"{folder}/scores",
    )


def export_scores(scores: DataFrame, folder: str) -> None:
    """Export the enterprise keys and scores to ``scores_csv``."""
    write_csv(scores.select("enterprise_key", "score"), f"{folder}/scores_csv")


def score_prospects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    group: str = presets.CUSTOMER_GROUP,
) -> DataFrame:
    """Score a business unit's prospects by similarity to the known buyers, skipping incomplete rows.

    Loads the model from ``model_dir``, or trains one first. Writes ``scores`` and ``scores_csv``.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = LookalikeModel.load(
        spark, get_or_train_model_dir(spark, data_dir, folder, model_dir)
    )
    scores = write_scores(
        read_table(spark, data_dir, "prospects"), model, group, folder
    )
    export_scores(scores, folder)
    return scores


def saved_model_market_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every enterprise in the firmographics table with a saved model, which requires no training data.

    Loads the model from ``model_dir``, or trains one first. Writes ``market_scores``.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = LookalikeModel.load(
        spark, get_or_train_model_dir(spark, data_dir, folder, model_dir)
    )
    market_df = read_deduped_firmographics(spark, data_dir)
    is_scorable = is_complete(market_df, model.encoder.measure_columns).alias(
        "scorable"
    )
    scores = model.transform(market_df).select(
        "enterprise_key", "attribute_row", is_scorable, "score"
    )
    return write_table(scores, f"{folder}/market_scores")


@dataclass(frozen=True)
class ScoreTable:
    """Stores the history of scored listings and the current score per enterprise derived from it."""

    spark: SparkSession
    folder: str

    @property
    def history(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/score_history", SCORED_LISTING_SCHEMA
        )

    @property
    def current(self) -> BatchTable:
        schema = {**SCORED_LISTING_SCHEMA, "times_scored": "bigint"}
        return BatchTable(
            self.spark,
            f"{self.folder}/current_scores",
            schema,
            ["enterprise_key"],
            _get_latest_scores,
        )

    def upsert(
        self,
        prospects: DataFrame,
        model: LookalikeModel,
        group: str = presets.CUSTOMER_GROUP,
    ) -> None:
        """Score the listings not yet in the history and upsert them. Replaying a batch changes nothing."""
        # row_ord restarts in every prospect list, so it is not a unique key on its own.
        new_prospects = prospects.join(
            self.history.read(), ["row_ord", "enterprise_key", "listed_at"], "left_anti"
        )
        self.history.write(scored_prospects(new_prospects, model, group))
        # Multiple batches are pending if an earlier run stopped between writing the two tables.
        for batch_id in range(
            self.current.last_batch() + 1, self.history.last_batch() + 1
        ):
            batch_df = self.history.read_batch(batch_id).withColumn(
                "times_scored", F.lit(1)
            )
            self.current.write(_get_latest_scores(batch_df), batch_id)


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    latest = F.max(F.struct("listed_at", "row_ord", "score")).alias("latest")
    aggregated_df = scores.groupBy("enterprise_key").agg(
        latest, F.sum("times_scored").alias("times_scored")
    )
    return aggregated_df.select("enterprise_key", "latest.*", "times_scored")


def score_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    group: str = presets.CUSTOMER_GROUP,
    load_starts: Sequence[date] = (date(2019, 2, 1),),
) -> DataFrame:
    """Maintain one current score per enterprise as prospect lists arrive, scoring only the new rows.

    Each date in ``load_starts`` begins a new batch. Writes ``score_history`` and ``current_scores``.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = LookalikeModel.load(
        spark, get_or_train_model_dir(spark, data_dir, folder, model_dir)
    )
    table = ScoreTable(spark, folder)
    for batch_df in split_by_time(
        read_table(spark, data_dir, "prospects"), "listed_at", load_starts
    ):
        table.upsert(batch_df, model, group)
    return table.current.read()


def top_prospects_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = presets.CUSTOMER_GROUP,
    per_state: int = 25,
    cutoff: float = presets.STRICT_CUTOFF,
) -> DataFrame:
    """Return the top-scoring non-buyer enterprises for each state's sales team, flagging scores at or above ``cutoff``."""
    buyers = encode_buyers(spark, data_dir)
    scored_df = scored_prospects(
        read_table(spark, data_dir, "prospects"), fit_model(buyers), group
    )
    listings = scored_df.selectExpr(
        "be_primary_state_abbreviation AS state", "enterprise_key", "row_ord", "score"
    )
    enterprises = dedupe_keep_first(listings, ["enterprise_key"], ["row_ord"])
    non_buyers = materialize(
        enterprises.join(buyers.profiles, "enterprise_key", "left_anti")
    )
    state_counts = non_buyers.groupBy(F.col("state").alias("counted")).agg(
        F.count(F.lit(1)).alias("candidates")
    )
    top_prospects = top_n_per_group(
        non_buyers, ["state"], [F.desc("score"), "row_ord"], per_state, "state_rank"
    )
    return (
        top_prospects.join(state_counts, F.expr("state <=> counted"))
        .select(
            "state", "state_rank", "candidates", "enterprise_key", "row_ord", "score"
        )
        .withColumn("above_cutoff", F.col("score") >= cutoff)
    )


def assign_tiers(scores: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Add ``tier`` and ``tier_floor`` from descending lower bounds. Scores below the last bound go in the last tier."""
    num_higher_tiers = F.size(
        F.filter(
            constant_vector(thresholds[:-1]),
            lambda threshold: threshold > F.col("score"),
        )
    )
    tiered_df = scores.withColumn("tier", num_higher_tiers + 1)
    return tiered_df.withColumn(
        "tier_floor", F.try_element_at(constant_vector(thresholds), "tier")
    )


def approx_score_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = presets.CUSTOMER_GROUP,
    tiers: int = 10,
) -> DataFrame:
    """Bucket the scored prospects into priority tiers of roughly equal size, without a global sort.

    The thresholds come from a quantile sketch, which returns observed scores, so each is its tier's minimum.
    Writes them to ``tier_floors.json`` so that ``assign_tiers`` can apply them to later prospect lists.
    """
    model = fit_model(encode_buyers(spark, data_dir))
    scored_df = scored_prospects(read_table(spark, data_dir, "prospects"), model, group)
    scores = materialize(scored_df.select("row_ord", "enterprise_key", "score"))
    probabilities = constant_vector(1 - tier / tiers for tier in range(1, tiers))
    quantiles, min_score = scores.agg(
        F.percentile_approx("score", probabilities, 2_000), F.min("score")
    ).first()
    thresholds = [] if min_score is None else [*(quantiles or []), min_score]
    write_json(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/tier_floors.json",
        {"floors": thresholds},
    )
    return assign_tiers(scores, thresholds)


def segment_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = presets.CUSTOMER_GROUP,
    as_of: date = presets.AS_OF_DATE,
    seed: int = presets.FOREST_SEED,
) -> DataFrame:
    """Fit an isolation forest on each product line's buyers, score the prospects, and flag each one's best line.

    Saves a model to ``segments/<line>`` for each product line with enough buyers.
    """
    folder = resolve_output_folder(spark, output_dir)
    encoder = encode_buyers(spark, data_dir).encoder
    segment_accounts = (
        read_segment_lines(spark, data_dir, as_of)
        .select("segment", "customer_key")
        .distinct()
    )
    segment_enterprises = skew_join(
        read_links(spark, data_dir), segment_accounts, "customer_key"
    ).select("segment", "enterprise_key")
    scorable_df = drop_incomplete_rows(
        read_deduped_firmographics(spark, data_dir), encoder.measure_columns
    )
    encoded_df = encoder.transform(
        segment_enterprises.distinct().join(scorable_df, "enterprise_key")
    )
    forests = build_isolation_forest(encoder).fit_groups(
        materialize(encoded_df.select("segment", "enterprise_key", "features")),
        F.col("segment"),
        dict.fromkeys(sorted(presets.PRODUCT_LINES), seed),
    )
    for segment, forest in forests.items():
        if forest.has_trees:
            LookalikeModel(encoder, forest).save(spark, f"{folder}/segments/{segment}")
    training_sizes = F.lit([forest.training_rows for forest in forests.values()])
    return (
        encode_prospects(read_table(spark, data_dir, "prospects"), encoder, group)
        .select(
            "row_ord",
            "enterprise_key",
            F.array(*(forest.score() for forest in forests.values())).alias("scores"),
        )
        .select("*", F.posexplode_outer("scores").alias("place", "score"))
        .filter("score IS NOT NULL")
        .select(
            "row_ord",
            F.get(F.lit(list(forests)), "place").alias("segment"),
            "enterprise_key",
            F.get(training_sizes, "place").cast("bigint").alias("training_rows"),
            "score",
            F.expr("place + 1 = array_position(scores, array_max(scores)) AS is_best"),
        )
    )


def score_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = presets.CUSTOMER_GROUP,
    reasons: int = 3,
) -> DataFrame:
    """Return the attributes that lower each prospect's score the most, as reason codes for the sales team.

    ``path_effect`` is the contribution of the forest's splits on an attribute to the prospect's mean path length,
    relative to the average buyer; the more negative it is, the more it lowers the score. Only negative effects are
    reported, and a prospect with none gets one row with null reason columns. ``typical_value`` is the buyers' most
    frequent level for a categorical attribute, or their median for a numeric one.
    """
    buyers = encode_buyers(spark, data_dir)
    model = fit_model(buyers)
    attribute_cols = model.attributes
    effects = model.attribute_effects()
    indexed_effects = F.transform(
        "effects",
        lambda effect, index: F.struct(effect.alias("effect"), index.alias("place")),
    )
    top_negative_effects = F.filter(
        F.slice(F.sort_array(indexed_effects), 1, reasons),
        lambda reason: reason["effect"] < 0,
    )
    attribute_values = F.array(*map(cast_text, attribute_cols)).cast("array<string>")
    attribute_name = F.get(F.lit(attribute_cols).cast("array<string>"), "reason.place")
    scored_df = scored_prospects(read_table(spark, data_dir, "prospects"), model, group)
    return (
        roll_up_codes(scored_df, model.encoder.categories)
        .select(
            "row_ord",
            "enterprise_key",
            "score",
            effects.alias("effects"),
            attribute_values.alias("values"),
        )
        .select("*", F.posexplode_outer(top_negative_effects).alias("rank", "reason"))
        .select(
            "row_ord",
            "enterprise_key",
            "score",
            (F.col("rank") + 1).alias("reason_rank"),
            attribute_name.alias("column_name"),
            F.get("values", "reason.place").alias("candidate_value"),
            map_lookup(attribute_name, _compute_typical_values(buyers))
            .cast("string")
            .alias("typical_value"),
            F.col("reason.effect").alias("path_effect"),
        )
    )


def _compute_typical_values(buyers: EncodedBuyers) -> dict[str, str | None]:
    """Return the buyers' approximate median for each numeric column and most frequent level for each categorical one."""
    encoder = buyers.encoder
    median_exprs = (
        cast_text(F.percentile_approx(finite(name), 0.5))
        for name in encoder.measure_columns
    )
    buyer_count, *medians = buyers.profiles.agg(
        F.count(F.lit(1)), *median_exprs
    ).first()
    level_counts = count_levels(buyers.profiles, encoder.categories, buyer_count)
    modes = dedupe_keep_first(
        level_counts, ["column_name"], [F.desc("row_count"), "level"]
    ).collect()
    return dict(zip(encoder.measure_columns, medians, strict=True)) | {
        row.column_name: row.level for row in modes
    }
