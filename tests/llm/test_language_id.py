"""Tests for language identification on held-out texts. Each synthetic language has its own alphabet."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from carrel.llm.language_id import (
    build_codebook,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import make_dataframe, random_text

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {
    f"l{index:02d}": "".join(Random(index).sample("abcdefghijklmnopqäöñжя文", 9))
    for index in range(12)
}


def make_corpus(rng: Random, languages, texts_per_language: int) -> list[tuple]:
    return [
        (language, random_text(rng, 40, ALPHABETS[language]))
        for language in languages
        for _ in range(texts_per_language)
    ]


def predict_languages(spark, model, texts: list) -> list[tuple]:
    predictions_df = identify_languages(
        make_dataframe(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    return list(
        map(tuple, predictions_df.select("lang_pred", "score", "ambiguous").collect())
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "unlabelled"),
        ("l00", None),
        ("no letters", "123 ..."),
        ("l01", ""),
    ]
    return fit_language_model(
        make_dataframe(
            spark,
            make_corpus(Random(0), ["l00", "l01", "l02"], 30) + edge_cases,
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("languages", "bits", "distance"), [(2, 1, 1), (4, 7, 4), (5, 15, 8), (40, 54, 16)]
)
def test_codewords_meet_minimum_hamming_distance(languages, bits, distance):
    codebook = build_codebook(languages)
    assert (
        codebook.shape == (languages, bits)
        and (np.abs(codebook.sum(axis=0)) < languages).all()
    )
    assert (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance


def test_learns_many_languages_from_a_sample(spark):
    rng = Random(1)
    model = fit_language_model(
        make_dataframe(spark, make_corpus(rng, ALPHABETS, 80), LABELLED_SCHEMA),
        sample_rows=40,
    )
    languages, texts = zip(*make_corpus(rng, ALPHABETS, 20), strict=True)
    assert (
        tuple(language for language, _, _ in predict_languages(spark, model, texts))
        == languages
    )


def test_error_correcting_code_tolerates_one_inverted_classifier(spark):
    rng = Random(2)
    model = fit_language_model(
        make_dataframe(
            spark, make_corpus(rng, list(ALPHABETS)[:4], 30), LABELLED_SCHEMA
        )
    )
    corrupted_model = replace(
        model,
        weights=model.weights * np.array([-1, 1, 1, 1, 1, 1, 1], np.float32)[:, None],
    )
    texts = pa.array([text for _, text in make_corpus(rng, model.languages, 1)])
    assert corrupted_model.scores(texts).argmax(axis=1).tolist() == [0, 1, 2, 3]


def test_flags_mixed_languages_as_ambiguous_and_scores_full_text(spark, model):
    first, second = (
        random_text(Random(3), 4000, ALPHABETS[language]) for language in ("l00", "l01")
    )
    mixed_texts = [
        f"{first[: 280 * percent]} {second[: 280 * (100 - percent)]}"
        for percent in range(101)
    ]
    predictions = predict_languages(
        spark, model, [*mixed_texts, f"{first} {second * 60}"]
    )
    assert model.languages == ["l00", "l01", "l02"]
    assert (predictions[0][0], predictions[100][0], predictions[101][0]) == (
        "l01",
        "l00",
        "l01",
    ) and predictions[0][1] > 0.9
    ambiguous = [
        percent
        for percent, (_, _, is_ambiguous) in enumerate(predictions)
        if is_ambiguous
    ]
    assert ambiguous and 35 < min(ambiguous) and max(ambiguous) < 65


def test_prediction_is_independent_of_other_rows(spark, model):
    text = random_text(Random(4), 2, ALPHABETS["l02"])
    predictions = predict_languages(
        spark, model, [text, None, text, "", "42 - ½", text.upper(), "zzz"]
    )
    assert (
        predictions[0]
        == predictions[2]
        == predictions[5]
        == predict_languages(spark, model, [text])[0]
    )
    assert predictions[1] == predictions[3] == predictions[4] == ("und", 0.0, False)
    assert predictions[6][0] in model.languages and 0 <= predictions[6][1] <= 1


def test_handles_language_count_edge_cases_and_empty_input(spark, model):
    monolingual_model, empty_model = (
        fit_language_model(make_dataframe(spark, records, LABELLED_SCHEMA))
        for records in ([("xx", "a")] * 2, [])
    )
    assert predict_languages(spark, monolingual_model, ["b"]) == [("xx", 1.0, False)]
    assert predict_languages(spark, empty_model, ["b"]) == [("und", 0.0, False)]
    assert predict_languages(spark, model, []) == []
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            make_dataframe(spark, [("xx", "a"), ("yy", "b")], LABELLED_SCHEMA),
            max_languages=1,
        )
