"""Language identification with a byte-level convolutional network, trained on the corpus's own labels."""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName, map_lookup, deterministic_uniform
from lookalike.llm.arrays import concat_ranges
from lookalike.llm.byte_network import (
    PADDING,
    ByteNetwork,
    NetworkSettings,
    extract_byte_windows,
    train_network,
)
from lookalike.llm.corpus import read_documents
from lookalike.llm.texts import make_text_udf, utf8_bytes
from lookalike.operators.ordering import top_n_per_group
from lookalike.sources.folders import read_json, write_json
from lookalike.sources.tables import collect_bounded

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_WINDOW_BATCH_SIZE = 4096


class LanguageModel(NamedTuple):
    """A trained language classifier.

    ``languages`` follows the order of the network's classes. The network has one extra, final class for unknown
    scripts. ``network`` is None if there are no languages.
    """

    languages: tuple[str, ...]
    network: ByteNetwork | None
    settings: NetworkSettings

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its mean probability over all windows of the text.

        Case is ignored, ties resolve to the first language, and text in an unknown script scores near 0. Text that
        is null or has no letters is ``und`` with score 0, as is all text if the model has no languages.
        """
        return make_text_udf(self._predict, "lang_pred string, score double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON document so that it can be applied to unlabelled corpora."""
        weights = [array.tolist() for array in self.network or ()]
        write_json(
            spark,
            path,
            {
                "languages": self.languages,
                "settings": self.settings._asdict(),
                "weights": weights,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        if (payload := read_json(spark, path)) is None:
            raise FileNotFoundError(f"there is no complete language model at {path}")
        weights = [np.array(array, np.float32) for array in payload["weights"]]
        settings = NetworkSettings(
            **payload["settings"] | {"widths": tuple(payload["settings"]["widths"])}
        )
        return cls(
            tuple(payload["languages"]),
            ByteNetwork(*weights) if weights else None,
            settings,
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        is_scorable = np.asarray(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        ) & bool(self.languages)
        text_bytes = utf8_bytes(pc.utf8_lower(texts))
        window_size = self.settings.window
        sizes = text_bytes.sizes()
        window_counts = -(-sizes // window_size) * is_scorable
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        offsets = window_size * concat_ranges(0, window_counts)
        window_weights = (
            np.minimum(sizes[text_indices] - offsets, window_size) / sizes[text_indices]
        )
        scores = np.zeros((len(texts), max(len(self.languages), 1)))
        for start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            windows = extract_byte_windows(
                text_bytes, text_indices[batch], offsets[batch], self.settings.span()
            )
            np.add.at(
                scores,
                text_indices[batch],
                self.network.probabilities(windows)[:, :-1]
                * window_weights[batch, None],
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            is_scorable * (1 + scores.argmax(axis=1))
        )
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    *,
    sample_documents: int = 8_000,
    windows_per_document: int = 8,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    Training uses at most ``sample_documents`` distinct texts, split equally across languages, and
    ``windows_per_document`` evenly spaced windows from each. Texts are sampled by hash, so the model does not
    depend on row order or partitioning.
    """
    labelled = (
        docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .filter(F.col("text").rlike(_LETTER))
    )
    counts_df = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_counts = collect_bounded(counts_df, sample_documents, "languages").to_pylist()
    if not lang_counts:
        return LanguageModel((), None, settings)
    quota = sample_documents // len(lang_counts)
    # Pre-sample about twice the quota so that the ranking below sorts a small sample instead of the whole corpus.
    sample_rates = {row["lang"]: (2 * quota + 20) / row["texts"] for row in lang_counts}
    with_random = labelled.withColumn(
        "draw", deterministic_uniform(settings.seed, "language sample", "text")
    )
    stride = F.greatest(F.length("text") - settings.window, F.lit(0)) / max(
        windows_per_document - 1, 1
    )
    starts = (1 + (stride * i).cast("int") for i in range(windows_per_document))
    excerpts = F.array(
        *(F.substring("text", start, settings.span()) for start in starts)
    ).alias("excerpts")
    candidates = (
        with_random.filter(F.col("draw") < map_lookup("lang", sample_rates))
        .select("lang", "draw", excerpts)
        .distinct()
    )
    sample_df = top_n_per_group(candidates, ["lang"], ["draw"], quota).select(
        "lang", F.explode("excerpts").alias("text")
    )
    sample = collect_bounded(
        sample_df, sample_documents * windows_per_document, "training windows"
    )
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages, labels = np.unique(np.asarray(sample["lang"]), return_inverse=True)
    text_bytes = utf8_bytes(pc.utf8_lower(sample["text"].combine_chunks()))
    windows = extract_byte_windows(
        text_bytes, np.arange(len(labels)), np.zeros_like(labels), settings.span()
    )
    unknown_windows = _make_unknown_script_windows(windows[::8], settings.seed)
    labels = np.append(labels, np.full(len(unknown_windows), len(languages)))
    return LanguageModel(
        tuple(languages),
        train_network(np.vstack([windows, unknown_windows]), labels, settings),
        settings,
    )


def _make_unknown_script_windows(windows: np.ndarray, seed: int) -> np.ndarray:
    """Generate unknown-script examples by replacing the letters in each window with random non-ASCII bytes.

    Without these examples, softmax would be overconfident on out-of-distribution input.
    """
    noise = np.random.default_rng(seed).integers(
        0x80, 0x100, windows.shape, windows.dtype
    )
    return np.where((windows >= ord("a")) & (windows != PADDING), noise, windows)


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, classified as one of the model's languages with at least ``min_score``.

    If the model has no languages (e.g. the training corpus was unlabelled), only texts without letters are dropped.
    """
    if not model.languages:
        logger.warning("no language was learned, so every text with a letter stays")
        return docs.filter(F.col("text").rlike(_LETTER))
    prediction = model.predict("text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def language_predictions(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Predict each document's language from its text alone.

    One fold, selected by document ID, is excluded from training and flagged ``held_out`` so that accuracy can be
    measured. Documents with a null ID are also held out.
    """
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True)
    )
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")
