"""Source mixing to target weights, using full epochs plus a quality-weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponentially distributed sort key whose
rate is its quality score, and each source's documents are selected in that order until its word budget is met.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import finite, deterministic_uniform
from lookalike.llm.corpus import document_key, to_keyed_rows, read_documents
from lookalike.llm.quality import score_quality
from lookalike.operators.joins import skew_join
from lookalike.operators.ordering import with_row_index, with_running_total
from lookalike.sources.tables import materialize

MIN_QUALITY = 0.01

SourceWeights = Callable[[DataFrame], DataFrame]


def cyclic_weights(pattern: Sequence[float] = (3, 1, 2)) -> SourceWeights:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by name with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_index(sources, [F.col("source").asc_nulls_last()])
        return ranked.withColumn(
            "weight",
            F.lit(list(map(float, pattern)))[F.col("row_index") % len(pattern)],
        )

    return assign_weights


def weights_from_table(weights: DataFrame) -> SourceWeights:
    """Look up weights in a table of ``source`` and ``weight``. Unlisted sources are excluded from the mix."""
    lookup = weights.groupBy(F.col("source").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    return lambda sources: sources.join(
        lookup, F.col("source").eqNullSafe(F.col("listed")), "left"
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: SourceWeights, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` size of each ``source``.

    A budget of ``total_share`` times the corpus size is allocated by weight. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed among the other sources until none exceeds its cap.
    """
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(
        weights(source_sizes).withColumn(
            "weight", F.greatest(finite("weight"), F.lit(0.0))
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    prev_n_capped = None
    while True:
        is_capped = cap <= F.col("weight") * scale
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        scale_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        n_capped, next_scale = sources.agg(F.count_if(is_capped), scale_expr).first()
        if n_capped == prev_n_capped or next_scale is None:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * scale).alias("target"),
            )
        scale = max(scale, next_scale)
        prev_n_capped = n_capped


def sample_to_targets(
    doc_sizes: DataFrame,
    weights: SourceWeights,
    *,
    total_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    The input needs the columns ``doc_id``, ``key``, ``source``, ``size`` and ``quality``.

    Documents are never split, so each source ends within half a document of its target. A null source is treated
    as its own source, a null size as 0, and a missing or lower quality is raised to ``MIN_QUALITY``. A source with
    no words contributes nothing. Random values are derived by hashing ``key``, so results are deterministic; rows
    with equal keys sort together and each count toward the target. No task has to hold an entire source or all
    duplicates of a row.
    """
    rate = F.greatest(finite("quality"), F.lit(MIN_QUALITY))
    sort_key = (-F.log1p(-deterministic_uniform(seed, "mix", "key")) / rate).alias(
        "wait"
    )
    rows = doc_sizes.select(
        "doc_id", "key", "source", F.coalesce("size", F.lit(0)).alias("size"), sort_key
    )
    ordered = with_running_total(
        rows, ["source"], ["wait", "key"], "size", "before", split_ties=True
    )
    # Wrap the join key in a struct to make the join null-safe.
    null_safe_key = {"source": F.struct("source")}
    targets = materialize(
        compute_source_targets(rows, weights, total_share, max_epochs).withColumns(
            null_safe_key
        )
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = F.col("before") + F.col("size") / 2 < F.col("target") - epochs * F.col(
        "source_size"
    )
    copies = (epochs + is_sampled.cast("bigint")).alias("copies")
    joined = skew_join(ordered.withColumns(null_safe_key), targets, "source")
    return joined.select(
        "doc_id", "key", "source.source", "size", "source_size", "target", copies
    )


def plan_mix(docs: DataFrame, weights: SourceWeights, **settings) -> DataFrame:
    """Run ``sample_to_targets`` on documents, using word counts as sizes and quality scores as sampling weights."""
    scored, _ = score_quality(docs, keep=["doc_id", document_key("source"), "source"])
    return sample_to_targets(
        scored.withColumnRenamed("n_words", "size"), weights, **settings
    )


def mix_documents(docs: DataFrame, weights: SourceWeights, **settings) -> DataFrame:
    """Return each row, unchanged, as many times as ``plan_mix`` specifies. Empty input returns no rows."""
    base_copies = F.min("copies")
    extra_copies = F.sum("copies") - base_copies * F.count("key")
    plan = (
        plan_mix(docs, weights, **settings)
        .groupBy("key")
        .agg(base_copies.alias("each"), extra_copies.alias("spare"))
    )
    rows = to_keyed_rows(docs, "source")
    selected_keys = materialize(plan.filter(F.col("each") + F.col("spare") > 0))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("each").cast("int")))
    mixed = skew_join(rows, selected_keys, "key").select("row", repeats).select("row.*")
    # The budget can run out partway through duplicate rows sharing a key. Only ``spare`` of them get an extra copy.
    partial_keys = selected_keys.filter("spare > 0")
    if partial_keys.isEmpty():
        return mixed
    numbered = with_running_total(
        skew_join(rows, partial_keys, "key"),
        ["key"],
        [],
        F.lit(1),
        "place",
        split_ties=True,
    )
    return mixed.union(numbered.filter("place < spare").select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes, including repeats, to a mix 1.5 times the corpus size."""
    plan = plan_mix(read_documents(spark, data_dir), cyclic_weights())
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
