"""Tests for language identification. The three test languages are synthetic."""

import zlib

import numpy as np
import pandas as pd
import pytest

from lookalike.llm.byte_network import ByteNetwork, NetworkSettings, train_network
from lookalike.llm.language import (
    LanguageModel,
    fit_language_model,
    filter_known_languages,
    language_predictions,
)
from tests.comparison import to_indexed_pandas, collect_sorted_tuples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_documents_df,
    generate_text,
)

FAST_TRAINING_SETTINGS = NetworkSettings(steps=120)
LABELLED_ROWS = [
    (seed, generate_text(seed, 60, lang), lang, "web")
    for seed, lang in enumerate(list(SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        spark.createDataFrame(LABELLED_ROWS, DOCUMENTS_SCHEMA),
        settings=FAST_TRAINING_SETTINGS,
    )


def predict_languages(spark, model, texts):
    return [
        tuple(prediction)
        for _, prediction in collect_sorted_tuples(
            make_documents_df(spark, texts).select("doc_id", model.predict("text"))
        )
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(size=shape) for shape in [(3, 5, 4), 4, (4, 3), 3])
    )
    windows = rng.integers(5, size=(6, 9))
    labels = rng.integers(3, size=6)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(
        network, network.gradients(windows, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            loss_before = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_filters_preserve_widths_and_learn_byte_order():
    windows = np.array(
        [
            np.resize([1, 2, 3], FAST_TRAINING_SETTINGS.span()),
            np.resize([3, 2, 1], FAST_TRAINING_SETTINGS.span()),
        ]
    )
    network = train_network(windows, np.array([0, 1]), FAST_TRAINING_SETTINGS)
    assert network.probabilities(windows).diagonal().min() > 0.95
    assert (
        network.taps.any(axis=1).sum(axis=0).tolist()
        == np.repeat(
            FAST_TRAINING_SETTINGS.widths, FAST_TRAINING_SETTINGS.filters_per_width
        ).tolist()
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = (
        language_predictions(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir):
    rows = [
        (
            doc_id,
            text,
            lang if zlib.crc32(str(doc_id).encode()) % 5 else "secret",
            source,
        )
        for doc_id, text, lang, source in LABELLED_ROWS
    ]
    predictions = to_indexed_pandas(
        language_predictions(
            spark, corpus_dir(documents=spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        ),
        "doc_id",
    )
    assert predictions.lang_pred.tolist() == [row[2] for row in LABELLED_ROWS]


def test_prediction_uses_full_text(spark, model):
    mixed_text = generate_text(1, 30_000, "north") + generate_text(2, 70_000, "east")
    (lang, score), (uppercase_lang, _) = predict_languages(
        spark, model, [mixed_text, generate_text(3, 8, "south").upper()]
    )
    assert (lang, uppercase_lang) == ("east", "south")
    assert 0.65 < score < 0.85


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", "12 + 3 = 15", "😀 ²"])
        == [("und", 0.0)] * 4
    )


def test_unknown_scripts_get_a_prediction_below_the_score_threshold(spark, model):
    texts = [
        "整備工場は月曜日に開きます。" * 9,
        "το συνεργείο ανοίγει τη δευτέρα " * 9,
        "الورشة تفتح يوم الاثنين " * 9,
    ]
    assert all(
        lang in SYLLABLES and score < 0.5
        for lang, score in predict_languages(spark, model, texts)
    )


def test_model_is_invariant_to_partitioning_and_duplicates(spark, model):
    retrained = fit_language_model(
        spark.createDataFrame(LABELLED_ROWS[::-1] * 2, DOCUMENTS_SCHEMA).repartition(3),
        settings=FAST_TRAINING_SETTINGS,
    )
    assert all(map(np.array_equal, model.network, retrained.network))


def test_save_and_load_preserve_predictions(spark, model, no_docs, tmp_path):
    texts = [None, *(text for _, text, *_ in LABELLED_ROWS[:6])]
    for original in (model, fit_language_model(no_docs)):
        original.save(spark, f"{tmp_path}/model.json")
        loaded = LanguageModel.load(spark, f"{tmp_path}/model.json")
        assert loaded.settings == original.settings
        assert predict_languages(spark, loaded, texts) == predict_languages(
            spark, original, texts
        )
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, f"{tmp_path}/absent.json")


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents_df(
        spark, [generate_text(1, 60), "12 + 3", None, generate_text(2, 60, "east")]
    )
    assert collect_sorted_tuples(
        filter_known_languages(docs, fit_language_model(docs)).select("doc_id")
    ) == [(0,), (3,)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    filtered = filter_known_languages(
        odd_docs, fit_language_model(odd_docs, settings=FAST_TRAINING_SETTINGS)
    )
    assert collect_sorted_tuples(filtered) == [
        row
        for row in collect_sorted_tuples(odd_docs)
        if any(map(str.isalpha, row[1] or ""))
    ]
    assert collect_sorted_tuples(
        filter_known_languages(odd_docs, fit_language_model(no_docs))
    ) == collect_sorted_tuples(filtered)
    assert filter_known_languages(no_docs, fit_language_model(no_docs)).count() == 0
