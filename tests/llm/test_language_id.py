"""Tests for language identification on synthetic languages and held-out documents."""

import random

import pytest

from sightline.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from sightline.llm.queries import language_predictions
from tests.llm.corpus import documents, prose, read_table_rows

VOCABULARY = {
    "latin": prose(random.Random(1), 200).split(),
    "greek": prose(random.Random(2), 200, "αβγδεζηθικλμ").split(),
}


def generate_text(rng, lang, num_words):
    return " ".join(rng.choices(VOCABULARY[lang], k=num_words))


def training_rows():
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, lang, 80), lang)
        for n, lang in enumerate([*VOCABULARY, "latin"] * 40)
    ]
    return rows + [
        (None, None, "mute"),
        (1, "123", "mute"),
        (2, "unnamed", None),
        *[rows[0]] * 90,
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, training_rows(), ", lang string"), sample_size=30
    )


def test_model_depends_only_on_distinct_texts(spark, model):
    rows = [(7, text, lang) for _, text, lang in set(training_rows())]
    assert (
        fit_language_model(documents(spark, rows, ", lang string"), sample_size=30)
        == model
    )
    assert list(model.dictionaries) == ["latin", "greek"]


def test_edge_case_texts_get_expected_predictions(spark, model):
    rng = random.Random(4)
    cases = [
        (generate_text(rng, "greek", 12).upper().replace(" ", "!! "), "greek", "greek"),
        (generate_text(rng, "latin", 12), "latin", "latin"),
        (generate_text(rng, "latin", 200_000), "latin", "latin"),
        ("q", "latin", "und"),
        *((text, "und", "und") for text in (None, "", "12 ?! ́", None)),
    ]
    predictions = identify_languages(
        documents(spark, [(None, case[0]) for case in cases]), model
    )
    rows = predictions.collect()
    assert [(row.text, row.best_lang, row.detected_lang) for row in rows] == cases
    assert [round(row.score, 2) for row in rows] == [1, 1, 1, 0.5, 0, 0, 0, 0]
    assert predictions.columns.count("score") == 1 and rows[0]["row"] == "extra"


@pytest.mark.parametrize(("opening", "body"), [("greek", "latin"), ("latin", "greek")])
def test_long_text_is_scored_without_truncation(spark, model, opening, body):
    rng = random.Random(5)
    prefix = generate_text(rng, opening, 30_000)
    body_text = generate_text(rng, body, 150_000)
    df = documents(
        spark,
        [(1, f"{prefix} {body_text}"), (2, body_text), (3, f"{body_text} {body_text}")],
    )
    mixed, single, doubled = identify_languages(df, model).collect()
    assert mixed.detected_lang == body
    assert doubled.margin == pytest.approx(2 * single.margin, rel=0.05)


def test_handles_empty_input_and_single_language_model(spark, model):
    empty_df = documents(spark, [], ", lang string")
    df = documents(spark, [(1, "word")])
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(df, fit_language_model(empty_df)).first().best_lang == "und"
    )
    single_language_model = LanguageModel({"latin": b"a"})
    assert (
        identify_languages(df, single_language_model).first().detected_lang == "latin"
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = {d["doc_id"]: d["lang"] for d in read_table_rows(medium_dir, "documents")}
    held_out = language_predictions(spark, medium_dir).filter("held_out").collect()
    accepted = [row for row in held_out if row.detected_lang != "und"]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in accepted) > 0.99 * len(
        accepted
    )
