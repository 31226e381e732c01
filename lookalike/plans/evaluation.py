"""Model evaluation: holdout validation, score distributions, stability, cutoffs and conversion rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.operators.joins import anti_join
from lookalike.operators.ordering import dedupe_keep_first, with_row_index
from lookalike.operators.profiling import histogram
from lookalike.operators.vectors import constant_vector, explode_features
from lookalike.plans.candidates import prospect_conversion
from lookalike.plans.features import union_populations, encode_buyers, encode_prospects
from lookalike.plans.scoring import approx_score_tiers
from lookalike.plans.training import fit_model, build_isolation_forest
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.tables import materialize, read_table, write_table


def holdout_split(vectors: DataFrame, training_rows: int) -> Column:
    """Return a column that labels the first ``training_rows`` buyers 'train' and the rest 'holdout'."""
    train_keys = (
        vectors.select("buyer_row", "enterprise_key")
        .orderBy("buyer_row", "enterprise_key")
        .limit(training_rows)
    )
    last_row, last_key = train_keys.agg(F.max(F.struct("*"))).first()[0] or (None, None)
    row = F.col("buyer_row")
    key = F.col("enterprise_key")
    return F.when(
        (row < last_row) | ((row == last_row) & (key <= last_key)), "train"
    ).otherwise("holdout")


def holdout_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_rows: int = presets.HOLDOUT_TRAINING_ROWS,
    seed: int = presets.FOREST_SEED,
) -> DataFrame:
    """Fit on the training split and score all buyers, to compare holdout scores with training scores.

    Writes ``split_histograms``.
    """
    buyers = encode_buyers(spark, data_dir)
    vectors = buyers.vectors
    vectors = vectors.withColumn("split", holdout_split(vectors, training_rows))
    forest = build_isolation_forest(buyers.encoder, seed=seed).fit(
        vectors.filter("split = 'train'")
    )
    scores = materialize(
        forest.transform(vectors).select(
            "enterprise_key", "split", "mean_path", "score"
        )
    )
    write_table(
        histogram(scores, "score", "split"),
        f"{resolve_output_folder(spark, output_dir)}/split_histograms",
    )
    return scores


def score_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = presets.CUSTOMER_GROUP,
    training_rows: int = presets.HOLDOUT_TRAINING_ROWS,
    seed: int = presets.FOREST_SEED,
    bins: int = 10,
) -> DataFrame:
    """Compute score histograms for all buyers, holdout buyers and prospects."""
    buyers = encode_buyers(spark, data_dir)
    vectors = buyers.vectors
    split = holdout_split(vectors, training_rows)
    forests = build_isolation_forest(buyers.encoder).fit_groups(
        vectors, F.explode(F.array(F.lit("all"), split)), {"all": seed, "train": seed}
    )
    prospects = encode_prospects(
        read_table(spark, data_dir, "prospects"), buyers.encoder, group
    )

    def score_population(population: str, df: DataFrame, forest_key: str) -> DataFrame:
        return (
            forests[forest_key]
            .transform(df)
            .select(F.lit(population).alias("population"), "score")
        )

    scores = materialize(
        score_population("buyers", vectors, "all")
        .unionByName(
            score_population("holdout", vectors.filter(split == "holdout"), "train")
        )
        .unionByName(score_population("prospects", prospects, "all"))
    )
    return histogram(scores, "score", "population", bins).withColumnRenamed(
        "group_rows", "population_rows"
    )


def score_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = presets.CUSTOMER_GROUP,
    folds: int = 5,
    seed: int = presets.FOREST_SEED,
) -> DataFrame:
    """Compute cumulative gains by score decile for one holdout fold of buyers pooled with the prospects.

    The holdout fold contains the buyers whose ``buyer_row`` is a multiple of ``folds``; the forest is
    trained on the rest. Prospects are counted once per input row, as on the call list.
    """
    buyers = encode_buyers(spark, data_dir)
    vectors = buyers.vectors
    is_holdout = F.col("buyer_row") % folds == 0
    forest = build_isolation_forest(buyers.encoder, seed=seed).fit(
        vectors.filter(~is_holdout)
    )
    prospects = forest.transform(
        encode_prospects(
            read_table(spark, data_dir, "prospects"), buyers.encoder, group
        )
    )
    non_buyers = anti_join(
        prospects.select("enterprise_key", "score", "row_ord"),
        buyers.profiles,
        "enterprise_key",
    )
    holdout_buyers = forest.transform(vectors.filter(is_holdout)).select(
        "enterprise_key", "score"
    )
    pool = materialize(non_buyers.unionByName(holdout_buyers, allowMissingColumns=True))
    deciles = (
        with_row_index(pool, [F.desc("score"), "enterprise_key", "row_ord"], "rank")
        .groupBy(F.expr(f"int(1 + 10 * rank DIV {pool.count()}) AS decile"))
        .agg(
            F.count(F.lit(1)).alias("pool_rows"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.count_if(F.isnull("row_ord")).alias("buyers"),
        )
        .toArrow()
        .sort_by("decile")
    )
    buyer_counts = deciles["buyers"].to_numpy()
    return spark.createDataFrame(
        deciles.append_column("so_far", [buyer_counts.cumsum()])
    ).selectExpr(
        *deciles.column_names,
        f"{buyer_counts.sum()}L AS total_buyers",
        f"try_divide(so_far, {buyer_counts.sum()}) AS captured",
    )


def score_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = presets.CUSTOMER_GROUP,
    forests: int = 5,
    seed: int = presets.FOREST_SEED,
) -> DataFrame:
    """Score each prospect with forests fitted on consecutive seeds, to identify borderline predictions."""
    buyers = encode_buyers(spark, data_dir)
    seeds = list(range(seed, seed + forests))
    forests_by_seed = build_isolation_forest(buyers.encoder).fit_groups(
        buyers.vectors, F.explode(F.lit(seeds)), dict(zip(seeds, seeds, strict=True))
    )
    return (
        encode_prospects(
            read_table(spark, data_dir, "prospects"), buyers.encoder, group
        )
        .filter(F.lit(forests_by_seed[seed].has_trees))
        .select(
            "row_ord",
            "enterprise_key",
            F.array(*(forest.score() for forest in forests_by_seed.values())).alias(
                "scores"
            ),
        )
        .selectExpr(
            "*",
            "aggregate(scores, 0D, (total, score) -> total + score) / size(scores) AS mean_score",
            "array_max(scores) - array_min(scores) AS spread",
            "size(filter(scores, score -> score > 0)) AS votes",
        )
    )


def score_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = presets.CUSTOMER_GROUP,
    cutoffs: Sequence[float] = (-0.04, 0.0, 0.04, presets.STRICT_CUTOFF, 0.12),
) -> DataFrame:
    """Compute the count and share of buyers and prospects passing each cutoff, to weigh recall against call volume."""
    buyers = encode_buyers(spark, data_dir)
    vectors = union_populations(buyers, read_table(spark, data_dir, "prospects"), group)
    agg_exprs = []
    for population in ("buyers", "prospects"):
        passing_sql = f"count_if(population = '{population}' AND score >= cutoff)"
        share_sql = f"try_divide({passing_sql}, count_if(population = '{population}'))"
        agg_exprs += [
            F.expr(f"{passing_sql} AS {population}_passing"),
            F.expr(f"{share_sql} AS {population}_share"),
        ]
    scored = fit_model(buyers).forest.transform(vectors)
    return (
        scored.withColumn("cutoff", F.explode(constant_vector(set(cutoffs))))
        .groupBy("cutoff")
        .agg(*agg_exprs)
    )


def attribute_importance(
    spark: SparkSession, data_dir: str, *, group: str = presets.CUSTOMER_GROUP
) -> DataFrame:
    """Compute each attribute's mean effect on the score, separately for buyers and prospects.

    The effects are the same as in ``score_reasons``. ``mean_size`` is the mean absolute effect; ``mean_effect``
    is near 0 for buyers, and negative for an attribute in which prospects differ from buyers.
    """
    buyers = encode_buyers(spark, data_dir)
    model = fit_model(buyers)
    vectors = union_populations(buyers, read_table(spark, data_dir, "prospects"), group)
    attribute_name = F.get(F.lit(model.attributes).cast("array<string>"), "position")
    return (
        explode_features(
            vectors.withColumn("features", model.attribute_effects()), ["population"]
        )
        .groupBy("population", "position")
        .agg(
            F.avg("value").alias("mean_effect"),
            F.avg(F.abs("value")).alias("mean_size"),
        )
        .select(
            "population",
            attribute_name.alias("column_name"),
            "mean_effect",
            "mean_size",
        )
    )


def conversion_by_tier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = presets.CUSTOMER_GROUP,
    tiers: int = 10,
    window_days: int = presets.CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Backtest the scores against later sales by computing the enterprise conversion rate per tier.

    Each enterprise is assigned the tier of its first scored row. Enterprises that were already buying
    cannot convert, so they are excluded from the rate. Writes ``tier_floors.json``.
    """
    tiered_prospects = approx_score_tiers(
        spark, data_dir, output_dir, group=group, tiers=tiers
    )
    return (
        dedupe_keep_first(tiered_prospects, ["enterprise_key"], ["row_ord"])
        .join(
            prospect_conversion(spark, data_dir, window_days=window_days),
            "enterprise_key",
        )
        .groupBy("tier", "tier_floor")
        .agg(
            F.count(F.lit(1)).alias("enterprises"),
            F.count_if(F.col("status") == "already_buying").alias("already_buying"),
            F.count_if(F.col("status") == "converted").alias("converted"),
        )
        .withColumn(
            "conversion_rate",
            F.expr("try_divide(converted, enterprises - already_buying)"),
        )
    )
