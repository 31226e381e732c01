"""Corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes the SparkSession, the previous stage's output and the corpus data directory.
All stages except the last return document rows with the schema unchanged. Edge cases are handled as documented
by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lookalike.llm.corpus import read_corpus_table, read_documents
from lookalike.llm.decontamination import decontaminate
from lookalike.llm.language import fit_language_model, filter_known_languages
from lookalike.llm.mixing import mix_documents, cyclic_weights
from lookalike.llm.near_duplicates import drop_near_duplicates
from lookalike.llm.token_store import store_and_verify
from lookalike.sources.tables import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts that match no known language.

    Null texts, texts with no letters and texts in unknown scripts are dropped. A missing label does not affect
    filtering. If no document is labelled, every text that contains a letter is kept.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) to its target weight. Documents keep their id and appear at most twice."""
    return mix_documents(docs, cyclic_weights())


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to a new token store in the shared directory and return its summary."""
    return store_and_verify(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
