"""Tests for language identification on held-out text and rejection of unknown languages."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from keelbook.llm import jobs
from keelbook.llm.language import (
    MAX_LANGUAGES,
    fit_language_model,
    fit_and_identify_language,
    identify_language,
    load_language_model,
    save_language_model,
)
from tests.llm.corpora import documents, generate_text, read_sample_rows
from tests.support import rows_of

# Synthetic languages. "twin" is written in two scripts, so it needs more than one centroid.
SYLLABLES = [
    ("soft", "la le li lo ma me mi na ne no"),
    ("hard", "krz tsk prt zgr brk dzw skr a"),
    ("twin", "uv uz yu wu vy zy wy"),
    ("twin", "да же ли мо ну ры ст"),
]
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_training_rows():
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randint(3, 200), syllables), lang)
        for n, (lang, syllables) in enumerate(SYLLABLES * 40)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "soft"),
        (900, "123", "digits"),
        (901, "la le", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, make_training_rows(), LABELLED_SCHEMA), sample_per_language=30
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, enumerate(texts))
    predictions_df = docs.select(
        "doc_id", identify_language(spark, model, "text").alias("v")
    )
    return rows_of(predictions_df.orderBy("doc_id"), "v.lang", "v.score", "v.rejected")


def test_identifies_held_out_texts_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [
        (lang, generate_text(rng, n, syllables))
        for lang, syllables in SYLLABLES
        for n in (4, 50, 100_000)
    ]
    actual = predict_languages(spark, model, [text for _, text in cases])
    assert [(lang, rejected) for lang, _, rejected in actual] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0 < score <= 1 for _, score, _ in actual)


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    def count_ngrams(text):
        padded = re.sub("[^abé]+", " ", f" {text.lower()} ")
        return Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )

    def normalize(weights):
        norm = math.hypot(*weights.values())
        return Counter({gram: weight / norm for gram, weight in weights.items()})

    def vectorize(text):
        idf = {
            g: 1 + math.log((1 + len(rows)) / (1 + doc_freqs[g]))
            for g in count_ngrams(text)
        }
        return normalize(
            {
                gram: (1 + math.log(n)) * idf[gram]
                for gram, n in count_ngrams(text).items()
            }
        )

    rng = random.Random(6)
    syllables = {"x": "a ab Ba", "y": "b é, bé"}
    rows = [
        (n, generate_text(rng, 1 + n, syllables[lang]), lang)
        for n, lang in enumerate("xy" * 10)
    ]
    doc_freqs = Counter(gram for _, text, _ in rows for gram in count_ngrams(text))
    vector_sums = {
        k: sum((vectorize(x) for _, x, lang in rows if lang == k), Counter())
        for k in syllables
    }
    texts = [generate_text(rng, n, "a b é") for n in range(1, 30)]
    expected = [
        max(
            (
                sum(
                    w * normalize(vector_sums[k])[g] for g, w in vectorize(text).items()
                ),
                k,
            )
            for k in syllables
        )
        for text in texts
    ]
    single_centroid_model = fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA), centroids_per_language=1
    )
    actual = [
        (score, lang)
        for lang, score, _ in predict_languages(spark, single_centroid_model, texts)
    ]
    assert actual == [
        (pytest.approx(score, abs=1e-5), lang) for score, lang in expected
    ]


def test_fit_and_identify_matches_separate_steps(spark, model):
    docs = documents(
        spark, [*make_training_rows(), (902, "ωψ ξζ θφ " * 50, None)], LABELLED_SCHEMA
    )
    combined_df = fit_and_identify_language(docs, sample_per_language=30)
    two_step_df = docs.withColumn(
        "verdict", identify_language(spark, model, "text")
    ).drop("text")
    assert Counter(rows_of(combined_df)) == Counter(rows_of(two_step_df))
    assert combined_df.filter("doc_id = 902").first()["verdict"]["rejected"]


def test_multi_script_language_has_centroid_per_script(spark, model):
    texts = [
        generate_text(random.Random(3), 300, syllables)
        for _, syllables in SYLLABLES[2:]
    ]
    assert min(score for _, score, _ in predict_languages(spark, model, texts)) > 0.9


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(4)
    text = (
        generate_text(rng, 2000, "la le")
        + " "
        + generate_text(rng, 20_000, SYLLABLES[1][1])
    )
    assert predict_languages(spark, model, [text])[0][0] == "hard"


def test_unknown_language_is_rejected_but_assigned_nearest_label(spark, model):
    unknown_texts = [
        generate_text(random.Random(5), 80, syllables)
        for syllables in ("αβ γδ εζ ηθ", "fe ho cha qi ja")
    ]
    for lang, _, rejected in predict_languages(spark, model, unknown_texts):
        assert rejected and lang in {"soft", "hard", "twin"}


def test_text_without_letters_is_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + 3 = 15 ⛵"])
        == [("und", 0.0, True)] * 4
    )


def test_model_is_independent_of_row_order(spark, model):
    reordered_df = documents(
        spark, reversed(make_training_rows()), LABELLED_SCHEMA
    ).repartition(5)
    refit_model = fit_language_model(reordered_df, sample_per_language=30)
    assert (
        refit_model.languages == model.languages
        and "digits" not in refit_model.languages
    )
    assert np.array_equal(refit_model.centroids, model.centroids)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, "lala", "b"), (2, "lala", "a")], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["lala"]) == [
        ("a", pytest.approx(1.0), False)
    ]


def test_empty_model_returns_undetermined_and_rejects_only_text_without_letters(spark):
    empty_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["la le", "1"]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    assert predict_languages(spark, empty_model, []) == []


def test_fit_raises_on_too_many_languages(spark):
    rows = [(n, "la", f"id{n}") for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(documents(spark, rows, LABELLED_SCHEMA))


def test_job_is_accurate_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = jobs.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    rng = random.Random(3)
    path = str(tmp_path / "languages.npz")
    texts = [
        None,
        "ωψ ξζ θφ " * 50,
        *(generate_text(rng, 40, syllables) for _, syllables in SYLLABLES),
    ]
    save_language_model(spark, model, path)
    actual = predict_languages(spark, load_language_model(spark, path), texts)
    assert actual == predict_languages(spark, model, texts)
    assert [rejected for *_, rejected in actual] == [True] * 2 + [False] * 4
