"""Document quality scoring with weak supervision: rules vote or abstain, and are weighted by their agreement.

No labels are needed. Expectation-maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good
and on bad documents, and assigns every document a probability of being good. Unlike a filter that requires
all rules to pass, this prevents a single unreliable rule from rejecting a document.
"""

from collections.abc import Sequence
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName
from lookalike.llm.arrays import GOLDEN_GAMMA, Lists, concat_ranges, find_run_offsets
from lookalike.llm.corpus import read_documents
from lookalike.llm.texts import (
    UTF8_START_BYTES,
    NON_SPACE,
    Words,
    byte_class,
    shingles,
    make_text_udf,
)
from lookalike.sources.tables import collect_bounded, materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Signals that count the characters in a class. All non-ASCII characters are treated as letters.
_CHARACTER_SIGNALS = {
    "word_chars": NON_SPACE & UTF8_START_BYTES,
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": byte_class(rb"[A-Za-z\xC0-\xFF]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.!?]"),
}
SIGNALS = (
    *_CHARACTER_SIGNALS,
    "n_words",
    "n_plain_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
_LETTER_END_BYTES = byte_class(rb"[A-Za-z\x80-\xBF]")
_NON_NEWLINE = byte_class(rb"[^\n]")

# Prior rule accuracy on good and on bad documents, and the strength of the prior as a document pseudo-count.
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.3
_PRIOR_DOCUMENTS = 20


class Rule(NamedTuple):
    """A labelling function that thresholds ``measure``, a SQL expression over the signals.

    Votes good within ``usual`` and bad outside ``tolerable``. Abstains in between, and on texts with fewer
    than ``min_words`` words, where the metric is unreliable.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 20

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return (
            F.when(F.col("n_words") < self.min_words, ABSTAIN)
            .when(value.between(*self.usual), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.9, inf), (0.75, inf)),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.15), (0, 0.4)),
    Rule("digits", "try_divide(n_digits, word_chars)", (0, 0.05), (0, 0.3)),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    Rule("sentences", "try_divide(n_stops, n_words)", (0.02, 0.25), (0.005, 0.5)),
    Rule("plain_words", "try_divide(n_plain_words, n_words)", (0.7, inf), (0.6, inf)),
    Rule("top_word", "try_divide(n_top_word, n_words)", (0, 0.12), (0, 0.25)),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.5)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.4)),
)


class LabelModel(NamedTuple):
    """Label model parameters: the fraction of good documents and each rule's accuracy on good and on bad ones."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self) -> np.ndarray:
        """Return each rule's log-likelihood ratios (good over bad) for a bad vote, an abstention and a good vote."""
        bad_vote_llr = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        good_vote_llr = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        return np.column_stack(
            [bad_vote_llr, np.zeros_like(bad_vote_llr), good_vote_llr]
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        terms = (
            F.lit(llrs)[votes[rule_idx] - BAD]
            for rule_idx, llrs in enumerate(self.evidence().tolist())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior_log_odds()))))


def fit_label_model(
    votes_df: DataFrame, n_rules: int, *, max_steps: int = 500, tolerance: float = 1e-9
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column using expectation-maximisation.

    Rows are aggregated by vote pattern, so at most 3 ** ``n_rules`` counts are collected to the driver.
    """
    pattern_counts = collect_bounded(
        votes_df.groupBy("votes").count(),
        min(3**n_rules, 1_000_000),
        "patterns of votes",
    )
    votes = Lists.from_arrow(pattern_counts["votes"]).values.reshape(-1, n_rules)
    order = np.lexsort(votes.T)
    votes, counts = votes[order], np.asarray(pattern_counts["count"])[order]

    def estimate_accuracy(weights: np.ndarray, label: int, prior: float) -> np.ndarray:
        n_correct = weights @ (votes == label)
        n_votes = weights @ (votes != ABSTAIN)
        return (n_correct + prior * _PRIOR_DOCUMENTS) / (n_votes + _PRIOR_DOCUMENTS)

    posterior = 0.5 ** np.square((votes == BAD).sum(axis=1))
    for _ in range(max_steps):
        accuracy_on_good = estimate_accuracy(counts * posterior, GOOD, _PRIOR_ON_GOOD)
        # Clamp to chance level: a rule may be uninformative, but its votes are never inverted.
        accuracy_on_bad = np.maximum(
            estimate_accuracy(counts * (1 - posterior), BAD, _PRIOR_ON_BAD),
            1 - accuracy_on_good,
        )
        model = LabelModel(
            (counts @ posterior + 1) / (counts.sum() + 2),
            accuracy_on_good,
            accuracy_on_bad,
        )
        log_odds = model.prior_log_odds() + model.evidence()[
            np.arange(n_rules), votes - BAD
        ].sum(axis=1)
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.allclose(prev_posterior, posterior, rtol=0, atol=tolerance):
            break
    return model


def score_quality(
    docs: DataFrame,
    keep: Sequence[ColumnOrName] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> tuple[DataFrame, LabelModel]:
    """Return each row's ``keep`` columns, signals, ``votes`` and ``quality``, along with the fitted model.

    Texts are scanned once and never shuffled. Null text is treated as empty. If all rules abstain, as on short
    texts, ``quality`` is the fraction of good documents in the corpus. Duplicate rows are counted and scored
    individually, and other columns are ignored. Empty input returns no rows and the prior model.
    """
    votes_df = materialize(_apply_rules(docs, keep, rules))
    model = fit_label_model(votes_df, len(rules))
    return votes_df.withColumn("quality", model.probability(F.col("votes"))), model


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, min_quality: float = 0.5
) -> DataFrame:
    """Return the input rows whose ``quality``, as computed by ``score_quality``, is at least ``min_quality``.

    Texts are scanned twice, once to fit the model and once to filter, and are never persisted or shuffled.
    Rows whose text is null or has no words are dropped.
    """
    model = fit_label_model(_apply_rules(docs, [], rules), len(rules))
    votes_df = _apply_rules(docs, [F.struct("*").alias("row")], rules)
    return votes_df.filter(
        (F.col("n_words") > 0) & (model.probability(F.col("votes")) >= min_quality)
    ).select("row.*")


def _apply_rules(
    docs: DataFrame, keep: Sequence[ColumnOrName], rules: Sequence[Rule]
) -> DataFrame:
    signals_udf = make_text_udf(
        _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )
    signals_df = (
        docs.select(*keep, signals_udf("text").alias("_signals"))
        .select("*", "_signals.*")
        .drop("_signals")
    )
    return signals_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = Words.between_spaces(texts)
    word_hashes = words.hashes()
    byte_counts = np.bincount(
        words.text.owners() * 256 + words.text.values, minlength=256 * len(texts)
    )
    signals = {
        name: byte_counts.reshape(-1, 256) @ class_mask
        for name, class_mask in _CHARACTER_SIGNALS.items()
    }
    signals["n_words"] = words.count()
    signals["n_plain_words"] = words.count(
        _LETTER_END_BYTES[words.text.values[words.ends - 1]]
    )
    signals["n_top_word"] = _count_top_word(word_hashes)
    signals["n_repeat_words"] = words.count(_in_repeated_ngram(word_hashes, 3))
    signals["n_lines"], signals["n_dup_lines"] = _count_lines(words)
    return pa.StructArray.from_arrays([signals[name] for name in SIGNALS], SIGNALS)


def _salt_hashes_by_text(hashes: Lists) -> np.ndarray:
    """Salt each hash with its text index, so that hashes only match within the same text."""
    return hashes.values + hashes.owners().view(np.uint64) * GOLDEN_GAMMA


def _count_top_word(word_hashes: Lists) -> np.ndarray:
    """Count the occurrences of the most frequent word in each text."""
    sorted_keys = np.sort(
        word_hashes.owners().view(np.uint64) << 40 | word_hashes.values >> 24
    )
    run_offsets = find_run_offsets(sorted_keys)
    max_counts = np.zeros(len(word_hashes.bounds) - 1, np.int64)
    np.maximum.at(
        max_counts,
        (sorted_keys[run_offsets[:-1]] >> 40).view(np.int64),
        np.diff(run_offsets),
    )
    return max_counts


def _in_repeated_ngram(word_hashes: Lists, width: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of ``width`` words that repeats within its text."""
    ngrams = shingles(word_hashes, width)
    ngram_ids = np.asarray(
        pa.array(_salt_hashes_by_text(ngrams)).dictionary_encode().indices
    )
    repeat_starts = concat_ranges(word_hashes.bounds[:-1], ngrams.sizes())[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    is_covered = np.zeros(len(word_hashes.values), bool)
    is_covered[repeat_starts[:, None] + np.arange(width)] = True
    return is_covered


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = Words(words.text, _NON_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate = has_words.copy()
    is_duplicate[
        np.unique(_salt_hashes_by_text(lines.hashes()), return_index=True)[1]
    ] = False
    return lines.count(has_words), lines.count(is_duplicate)


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, min_quality: float = 0.5
) -> DataFrame:
    """Flag the documents that meet the quality threshold for training.

    ``base_failed`` marks documents with fewer than 50 words or with over half their words in repeated n-grams.
    The rest are marked ``kept`` if their probability of being good is at least ``min_quality``.
    """
    scored_df, _ = score_quality(read_documents(spark, data_dir))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    is_kept = ~base_failed & (F.col("quality") >= min_quality)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "quality",
    )
