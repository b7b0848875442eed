"""Tests for language identification, covering held-out accuracy and edge cases."""

from statistics import mean

import numpy as np
import pytest

from instep.llm import jobs
from instep.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.prose import (
    index_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, frame, landed

LABELLED_TEXT_SCHEMA = "lang string, text string"
# Synthetic languages; `two` is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("one", "ka lo mi nu pa ti".split()),
    ("two", "sch ber ung ein ge zu".split()),
    ("two", "да но ми ра ко ве".split()),
    ("three", "qué ño la os ción de".split()),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for n in range(40)
    ]
    edge_cases = [(None, "unlabelled"), ("digits", "123"), ("absent", None), *rows[:5]]
    return fit_language_model(
        add_conflicting_columns(
            frame(spark, LABELLED_TEXT_SCHEMA, rows + edge_cases), "rank"
        )
    )


def test_centroids_have_unit_norm_and_a_language_can_have_several(model):
    names = [language.name for language in model.languages]

    assert set(names) == {"one", "two", "three"} and names.count("two") > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_unseen_texts_of_any_length_are_identified_and_accepted(spark, model):
    lengths = [4, 20, 500, 100_000]
    rows = [
        (lang, generate_text(-n, n, syllables).upper())
        for lang, syllables in LANGUAGE_SYLLABLES
        for n in lengths
    ]

    predictions = identify_languages(frame(spark, LABELLED_TEXT_SCHEMA, rows), model)

    outcomes = predictions.selectExpr(
        "lang = lang_pred", "score BETWEEN 0 AND 1", "rejected"
    )
    assert_same_rows(outcomes, [(True, True, False)] * len(rows))


def test_prediction_uses_full_text(spark, model):
    text = f"{'ka lo ' * 500} {generate_text(0, 5000, LANGUAGE_SYLLABLES[3][1])}"

    assert (
        index_by_id(identify_languages(documents(spark, [text]), model))[0]["lang_pred"]
        == "three"
    )


def test_texts_without_letters_are_undetermined_and_unknown_languages_rejected(
    spark, model
):
    unknown_language_text = generate_text(0, 200, "αβ γδ εζ ηθ ικ λμ".split())
    docs = add_conflicting_columns(
        documents(spark, [None, "", "12 ² _?", unknown_language_text]), "score"
    )

    predictions = index_by_id(identify_languages(docs, model))

    assert [
        (predictions[n]["lang_pred"], predictions[n]["score"]) for n in range(3)
    ] == [("und", 0)] * 3
    assert predictions[3]["lang_pred"] != "und" and all(
        row["rejected"] for row in predictions.values()
    )


def test_drop_unidentified_keeps_accepted_rows_and_all_columns(spark, model):
    text = generate_text(0, 9, LANGUAGE_SYLLABLES[0][1])
    docs = frame(
        spark, LABELLED_TEXT_SCHEMA, [(None, text), (None, text), ("one", "...")]
    )

    accepted_df = drop_unidentified(add_conflicting_columns(docs, "rejected"), model)

    assert_same_rows(accepted_df, [(None, text, "mine", "mine")] * 2)
    assert drop_unidentified(documents(spark, []), model).count() == 0


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        frame(spark, LABELLED_TEXT_SCHEMA, [("b", "same"), ("a", "same")])
    )

    assert (
        index_by_id(identify_languages(documents(spark, ["same"]), tied_model))[0][
            "lang_pred"
        ]
        == "a"
    )


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = fit_language_model(frame(spark, LABELLED_TEXT_SCHEMA, []))

    predictions = identify_languages(documents(spark, ["word", "1"]), empty_model)

    assert_same_rows(
        predictions, [(0, "word", "und", 0, False), (1, "1", "und", 0, True)]
    )


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir):
    predictions = index_by_id(jobs.label_languages(spark, corpus_dir))

    held_out = [
        doc
        for doc in landed(corpus_dir, "documents")
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert (
        mean(predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out)
        > 0.97
    )
    high_quality_ids = [
        row["doc_id"] for row in landed(corpus_dir, "labels") if row["quality"]
    ]
    assert not any(predictions[doc_id]["rejected"] for doc_id in high_quality_ids)
