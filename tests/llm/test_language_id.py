"""Test language identification on synthetic languages, some of which are nearly identical."""

from random import Random

import numpy as np
import pytest

from riskloom.llm.language_id import (
    LanguageSettings,
    OneVsOneClassifier,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_documents,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, lang string"
SETTINGS = LanguageSettings(max_texts_per_side=45)
SYLLABLES = {
    "da": "en er de og til for hed øj",
    "nb": "en er de og til for het øy",
    "sv": "en er de och till för het öj",
    "es": "la os que con ción mi ar es",
    "pt": "la os que com ção mi ar es",
    "ja": "の に は を 工 房 た が",
}
UNLABELED_EDGE_CASE_ROWS = [(*row, None) for row in EDGE_CASE_ROWS]


def generate_labeled_rows(seed, rows_per_lang):
    rng = Random(seed)
    langs = list(SYLLABLES) * rows_per_lang
    return [
        (n, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labeled_rows(1, 60),
        *UNLABELED_EDGE_CASE_ROWS,
        (-1, "123", "fi"),
        (-2, None, "hu"),
    ]
    return fit_language_model(make_documents(spark, rows, SCHEMA), SETTINGS)


def test_distinguishes_related_languages_in_held_out_texts(spark, model):
    langs_by_family = {
        family: list(classifier.rivals)
        for family, classifier in model.languages.items()
    }
    assert langs_by_family == {
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt"],
        "ja": ["ja"],
    }
    predictions = collect_checking_passthrough(
        identify_languages(
            make_documents(spark, generate_labeled_rows(2, 50), SCHEMA), model
        )
    )
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    assert all(
        row.lang in langs_by_family[row.family_pred] and 0.4 < row.score <= 1
        for row in predictions
    )


def test_predicts_from_full_text_and_returns_undetermined_without_letters(spark, model):
    mixed_text = generate_text(Random(3), 5000, SYLLABLES["es"]) + generate_text(
        Random(4), 60_000, SYLLABLES["sv"]
    )
    rows = [
        *UNLABELED_EDGE_CASE_ROWS,
        (1, mixed_text, "es"),
        (2, "\N{COMBINING ACUTE ACCENT}", None),
    ]
    predictions = collect_checking_passthrough(
        identify_languages(make_documents(spark, rows, SCHEMA), model)
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", row.score > 0) == (has_letter, has_letter)
        assert row.doc_id != 1 or row.lang_pred == "sv"


def test_model_is_independent_of_ids_and_row_order(spark, model):
    rows = [
        (-n, text, lang) for n, text, lang in reversed(generate_labeled_rows(1, 60))
    ]
    refit_model = fit_language_model(
        make_documents(spark, rows, SCHEMA).repartition(3), SETTINGS
    )
    texts = [text for _, text, _ in generate_labeled_rows(5, 2)]
    assert [refit_model.predict([text])[0].as_py() for text in texts] == model.predict(
        texts
    ).to_pylist()


@pytest.mark.parametrize("padding", ["copies", "numbers"])
def test_duplicates_and_texts_without_letters_do_not_shrink_training_sample(
    spark, model, padding
):
    rows = generate_labeled_rows(1, 60)
    _, text, lang = rows[0]
    rows += [
        (-n, text if padding == "copies" else str(n), lang) for n in range(1, 5000)
    ]
    refit_model = fit_language_model(make_documents(spark, rows, SCHEMA), SETTINGS)
    assert np.array_equal(refit_model.families.weights, model.families.weights)
    assert np.array_equal(
        refit_model.languages["germanic"].weights, model.languages["germanic"].weights
    )


def test_one_vs_one_breaks_ties_by_smallest_losing_margin():
    predictions, _ = OneVsOneClassifier(
        list("abc"), np.array([[0.9], [-0.5], [0.1]])
    ).play(np.ones((1, 1)))
    assert list(predictions) == ["c"]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), (generate_labeled_rows(1, 1)[:1], "da")]
)
def test_fits_with_zero_or_one_language(spark, rows, expected):
    fitted_model = fit_language_model(make_documents(spark, rows, SCHEMA))
    assert fitted_model.predict(["some words"])[0]["language"].as_py() == expected
    assert len(
        identify_languages(make_documents(spark, rows, SCHEMA), fitted_model).collect()
    ) == len(rows)
