import base64
import dataclasses
import random

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, documents, random_text
from tests.support.frames import rows
from tillbook.llm import language_id
from tillbook.llm.language_id import (
    fit_language_model,
    identify_language,
    keep_identified,
)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    languages = ["aa"] * 600 + ["bb"] * 60 + ["cc"] * 6
    examples = [(random_text(rng, 40, lang), lang) for lang in languages]
    examples += [(None, "aa"), ("12 34", "digits"), (random_text(rng, 40), None)]
    return documents(
        spark, [(doc_id, *example) for doc_id, example in enumerate(examples)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_documents=60, steps=200)


def predict_languages(spark, model, texts) -> list[tuple]:
    docs = documents(spark, enumerate(texts))
    return [
        tuple(prediction)
        for _, prediction in rows(docs.select("doc_id", identify_language(model)))
    ]


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 100
    texts = [random_text(rng, rng.randint(2, 30), lang) for lang in languages]
    predictions = predict_languages(spark, model, texts)
    assert model.languages == list(SYLLABLES)
    assert (
        sum(lang == expected for (lang, _), expected in zip(predictions, languages))
        >= 297
    )


def test_scores_long_text_without_truncation(spark, model):
    rng = random.Random(3)
    text = (
        random_text(rng, 60_000, "bb")[:300_000]
        + random_text(rng, 200_000, "aa")[:900_000]
    )
    ((lang, score),) = predict_languages(spark, model, [text])
    assert lang == "aa" and 0.6 < score < 0.8


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 34", "\N{AUTOMOBILE} —"]
    assert predict_languages(spark, model, texts) == [("und", 0.0)] * len(texts)


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    rng = random.Random(4)
    segments = [random_text(rng, 300, lang).encode()[:999] for lang in SYLLABLES]
    mixed_text = b" ".join(segments).decode(errors="ignore")
    texts = [random_text(rng, 30), random_text(rng, 30, "bb"), mixed_text, None]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    assert rows(keep_identified(docs, model)) == rows(
        docs.filter("coalesce(doc_id, 0) < 2")
    )
    assert rows(keep_identified(docs, model, languages=["bb"]), "doc_id") == [(1,)]


def test_unseen_scripts_and_noise_get_known_language_with_low_score(spark, model):
    texts = [
        "汉语是世界上使用人数最多的语言之一",
        "Η ελληνική γλώσσα ανήκει στην οικογένεια",
        "z" * 400,
    ]
    texts += [
        "اللغة العربية هي أكثر اللغات",
        base64.b64encode(bytes(range(256))).decode(),
    ]
    for lang, score in predict_languages(spark, model, texts):
        assert lang in SYLLABLES and score < 0.5


def test_scores_match_reference_forward_pass_weighted_by_letter_count(spark, model):
    def predict_proba(window: bytes) -> np.ndarray:
        embedded = model.embedding[list(window.ljust(64 + 3, b"\xff"))].astype(
            np.float64
        )
        conv_outputs = [
            embedded[start : start + 4].ravel() @ model.filters for start in range(64)
        ]
        features = np.maximum(np.max(conv_outputs, axis=0) + model.filter_bias, 0)
        exp_logits = np.exp(features @ model.output + model.output_bias)
        return exp_logits / exp_logits.sum()

    rng = random.Random(5)
    emoji_text = "\N{AUTOMOBILE}" * 40
    segment_lists = [
        [emoji_text, *(random_text(rng, 9, lang) for lang in SYLLABLES)]
        for _ in range(6)
    ]
    texts = [" ".join(rng.sample(segments, 3)) for segments in segment_lists]
    for text, (lang, score) in zip(texts, predict_languages(spark, model, texts)):
        offsets = [
            len(text[:n].encode()) // 64 * 64
            for n, char in enumerate(text)
            if char.isalpha()
        ]
        mean_probs = np.mean(
            [predict_proba(text.encode()[offset : offset + 64]) for offset in offsets],
            axis=0,
        )[:-1]
        assert (
            lang == model.languages[mean_probs.argmax()]
            and abs(score - mean_probs.max()) < 1e-4
        )


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = dataclasses.replace(
        model, output=0 * model.output, output_bias=0 * model.output_bias
    )
    assert predict_languages(spark, uniform_model, ["прова"]) == [("aa", 0.25)]


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = fit_language_model(
        training.repartition(5), max_documents=60, steps=200
    )
    assert np.array_equal(retrained_model.output, model.output)


@pytest.mark.parametrize("texts", [[], ["words", "123"]])
def test_without_labels_only_texts_without_letters_are_rejected(spark, texts):
    docs = documents(spark, enumerate(texts))
    model = fit_language_model(docs)
    assert predict_languages(spark, model, texts) == [("und", 0.0)] * len(texts)
    assert rows(keep_identified(docs, model), "text") == [(text,) for text in texts[:1]]


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 255, (5, language_id.WINDOW_BYTES))
    labels = rng.integers(0, 3, 5)
    languages, *parameters = dataclasses.astuple(model)
    parameters = [values.astype(np.float64) for values in parameters]

    def compute_loss(values: list[np.ndarray]) -> float:
        network = language_id.LanguageModel(languages, *values)
        _, probabilities = network.classify(
            network.convolve(language_id._extract_frames(windows)).max(0)
        )
        return -np.log(probabilities[np.arange(5), labels]).mean()

    float64_model = language_id.LanguageModel(languages, *parameters)
    for index, gradient in enumerate(
        language_id._compute_gradients(float64_model, windows, labels)
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            values + delta if n == index else values
            for n, values in enumerate(parameters)
        ]
        assert compute_loss(perturbed) - compute_loss(parameters) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_duplicate_ids_do_not_inflate_training_sample(spark, monkeypatch):
    rng = random.Random(9)
    docs = documents(spark, [(1, random_text(rng, 60), "aa") for _ in range(200)])
    monkeypatch.setattr(language_id, "_train", lambda windows, *args: len(windows))
    assert language_id.fit_language_model(docs, windows_per_document=4) == 4
