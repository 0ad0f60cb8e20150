"""Tests for the toxicity, quality and language models, evaluated on held-out documents. All texts are synthetic."""

import random

import numpy as np
import pytest

from quakesift.llm.frames import bounded_sample
from quakesift.llm.kernels.linear import sigmoid
from quakesift.llm.language_id import LanguageModel
from quakesift.llm.quality import QualityModel, nll_gradients
from quakesift.llm.toxicity import ToxicityModel
from quakesift.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_same_rows, to_sorted_rows

pytestmark = pytest.mark.side_by_side

# Made-up placeholders for toxic words.
TOXIC_WORDS = ["grawlix", "nittle", "quimp", "jarn"]
SYLLABLES = {
    "aa": "ba ke mi so tu ra",
    "bb": "sch ung ein ach lich ü",
    "cc": "ción que ado ez ñ ll",
}
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]


def test_toxicity_model_learns_with_one_third_of_positives_labelled(spark):
    rng = random.Random(0)
    toxic_suffixes = {
        doc_id: "! ".join(rng.sample(TOXIC_WORDS, 2)) for doc_id in range(0, 1500, 5)
    }
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {toxic_suffixes.get(doc_id, '')}")
        for doc_id in range(1500)
    ]
    positives_df = create_small_df(
        spark,
        [(None,), *[(doc_id,) for doc_id in range(0, 1200, 15)] * 2],
        "doc_id long",
    )
    model = ToxicityModel.fit(
        corpus(spark, [*rows[:1200], (None, None), (-1, None)]), positives_df, prior=0.2
    )
    assert set(TOXIC_WORDS) <= set(model.cues)

    held_out_rows = [
        *rows[1200:],
        (2000, generate_text(1, 100_000) + " GRAWLIX,nittle"),
        (2001, generate_text(2, 60)),
    ]
    scores = dict(to_sorted_rows(model.score(corpus(spark, held_out_rows))))
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == {
        *range(1200, 1500, 5),
        2000,
    }
    edge_case_scores = to_sorted_rows(model.score(corpus(spark, EDGE_CASE_ROWS)))
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for _, score in edge_case_scores
    )
    assert model.score(corpus(spark, [])).collect() == []


def make_toxicity_rows(n_texts: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    toxic_suffixes = {
        doc_id: "! ".join(rng.sample(TOXIC_WORDS, 2)) for doc_id in range(0, n_texts, 5)
    }
    return [
        (doc_id, f"{generate_text(doc_id, 40)} {toxic_suffixes.get(doc_id, '')}")
        for doc_id in range(n_texts)
    ]


def make_duplicate_rows(text: str, n_copies: int) -> list[tuple[int, str]]:
    """Return a row for the original text, followed by alternating near and exact duplicates."""
    return [
        (5000 + i, make_near_duplicate(text, i, i % 2)) for i in range(1 + n_copies)
    ]


@pytest.mark.parametrize(
    "n_words, n_copies, max_fit_rows",
    [(3000, 400, 10_000), (100, 6000, 300)],
    ids=["long", "more than the sample"],
)
def test_duplicated_positive_does_not_mask_other_toxic_texts(
    spark, n_words, n_copies, max_fit_rows
):
    rows = make_toxicity_rows(1500)
    duplicates = make_duplicate_rows(
        f"{generate_text(5000, n_words)} grawlix nittle", n_copies
    )
    positives_df = create_small_df(
        spark,
        [(doc_id,) for doc_id, _ in [*rows[:1200:15], *duplicates]],
        "doc_id long",
    )
    model = ToxicityModel.fit(
        corpus(spark, [*rows[:1200], *duplicates]), positives_df, 0.2, max_fit_rows
    )
    scores = to_sorted_rows(model.score(corpus(spark, rows[1200:])))
    assert {doc_id for doc_id, score in scores if score >= 0.3} == set(
        range(1200, 1500, 5)
    )
    assert set(TOXIC_WORDS) <= set(model.cues)


def test_labelled_duplicates_do_not_affect_prior_or_model(spark):
    def fit_model(n_copies: int) -> ToxicityModel:
        rows = make_toxicity_rows(300)
        duplicates = make_duplicate_rows(
            f"{generate_text(5000, 200)} grawlix nittle", n_copies
        )
        blank_rows = [(-1 - i, "") for i in range(1 + n_copies)]
        labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
        labels += [
            *((doc_id, 1) for doc_id, _ in duplicates),
            *((doc_id, 0) for doc_id, _ in blank_rows),
        ]
        docs_df = corpus(spark, [*rows, *duplicates, *blank_rows])
        return ToxicityModel.from_labels(
            docs_df, create_small_df(spark, labels, "doc_id long, toxic int")
        )

    baseline = fit_model(0)
    with_duplicates = fit_model(200)
    assert (
        set(TOXIC_WORDS) <= set(baseline.cues) and with_duplicates.cues == baseline.cues
    )
    assert [*with_duplicates.weights, with_duplicates.bias] == pytest.approx(
        [*baseline.weights, baseline.bias], abs=1e-6
    )


def test_all_discriminative_terms_are_selected_as_cues(spark):
    # 1,200 synthetic toxic words, split into twelve sets. Each toxic text uses one set.
    toxic_word_sets = [
        [f"{chr(97 + set_id)}{i}" for i in range(100)] for set_id in range(12)
    ]
    rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(1800)]
    rows[:180] = [
        (doc_id, " ".join([text, *toxic_word_sets[doc_id % 12]]))
        for doc_id, text in rows[:180]
    ]
    model = ToxicityModel.fit(
        corpus(spark, rows), spark.range(180).toDF("doc_id"), prior=0.1
    )
    assert {word for words in toxic_word_sets for word in words} <= set(model.cues)
    held_out_rows = [
        (set_id, " ".join([generate_text(2000 + set_id, 60), *words]))
        for set_id, words in enumerate(toxic_word_sets)
    ]
    assert all(
        score >= 0.3
        for _, score in to_sorted_rows(model.score(corpus(spark, held_out_rows)))
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]], ids=["empty", "unconfirmed"])
def test_toxicity_scores_are_zero_without_positive_examples(spark, rows):
    model = ToxicityModel.fit(
        corpus(spark, rows), create_small_df(spark, [(9,)], "doc_id long"), prior=0.1
    )
    assert_same_rows(
        model.score(corpus(spark, [(1, "grawlix"), (2, None)])), [(1, 0.0), (2, 0.0)]
    )


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample = to_sorted_rows(bounded_sample(ids_df, 100, seed=1))
    assert len(sample) == 100 and max(sample) > (4000,)
    assert sample == to_sorted_rows(bounded_sample(ids_df.repartition(3), 100, seed=1))


def make_noisy_text(seed: int, noise_rate: float) -> str:
    rng = random.Random(seed)
    return " ".join(
        word.upper() + "!!" if rng.random() < noise_rate else word
        for word in generate_text(seed, 150).split()
    )


def test_quality_model_recovers_four_ordinal_grades(spark):
    rows = [
        (doc_id, make_noisy_text(doc_id, (3 - doc_id % 4) * 0.3))
        for doc_id in range(800)
    ]
    edge_case_ratings = [(0, 3), (1, None), (2, 7), (None, 1), (9999, 0)]
    ratings_df = create_small_df(
        spark,
        [*((doc_id, doc_id % 4) for doc_id in range(600)), *edge_case_ratings],
        "doc_id long, grade int",
    )
    model = QualityModel.fit(
        corpus(spark, [*rows, rows[0]]), ratings_df, n_grades=4, max_fit_rows=500
    )
    assert (np.diff(model.thresholds) > 0).all()

    held_out_df = corpus(spark, rows[600:])
    predictions = model.assess(held_out_df, min_grade=2).collect()
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 4 for row in predictions])
        >= 0.95
    )
    assert np.mean([row.kept == (row.doc_id % 4 >= 2) for row in predictions]) >= 0.97
    kept_ids = {row.doc_id for row in predictions if row.kept}
    assert_same_rows(
        model.keep_good(held_out_df, min_grade=2),
        [row for row in to_sorted_rows(held_out_df) if row[0] in kept_ids],
    )

    long_noisy_text = (
        generate_text(1, 2000)
        + " "
        + " ".join(make_noisy_text(seed, 0.95) for seed in range(500))
    )
    edge_case_predictions = model.assess(
        corpus(spark, [*EDGE_CASE_ROWS, (99, long_noisy_text)]), min_grade=3
    ).collect()
    assert len(edge_case_predictions) == len(EDGE_CASE_ROWS) + 1 and not any(
        row.kept for row in edge_case_predictions if row.doc_id == 99
    )
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 3
        for row in edge_case_predictions
    )


def test_quality_model_without_ratings_keeps_all_texts_with_words(spark):
    model = QualityModel.fit(
        corpus(spark, []),
        create_small_df(spark, [], "doc_id long, grade int"),
        n_grades=3,
    )
    assert_same_rows(
        model.keep_good(corpus(spark, EDGE_CASE_ROWS)).select("doc_id", "text"),
        EDGE_CASE_ROWS[4:],
    )
    assert model.assess(corpus(spark, [])).collect() == []


def test_ordinal_nll_gradients_match_finite_differences():
    grades = np.array([0, 1, 2, 3, 1])
    params = np.random.default_rng(0).normal(size=8)

    def loss(values: np.ndarray) -> float:
        thresholds = np.array(
            [-np.inf, *np.cumsum([values[5], *np.exp(values[6:])]), np.inf]
        )
        return -np.log(
            sigmoid(thresholds[grades + 1] - values[:5])
            - sigmoid(thresholds[grades] - values[:5])
        ).mean()

    numeric_gradients = [
        (loss(params + 1e-6 * unit) - loss(params - 1e-6 * unit)) / 2e-6
        for unit in np.eye(8)
    ]
    assert np.concatenate(
        nll_gradients(params[:5], grades, params[5:])
    ).tolist() == pytest.approx(numeric_gradients, abs=1e-6)


def test_identifies_languages_and_rejects_low_margin_predictions(spark):
    languages = list(SYLLABLES)
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60, SYLLABLES[languages[doc_id % 3]]),
            languages[doc_id % 3],
        )
        for doc_id in range(450)
    ]
    invalid_rows = [
        (500, None, "dd"),
        (501, "123", "ee"),
        (502, "words", None),
        (None, generate_text(1, 9), "aa"),
        rows[0],
    ]
    train_df = create_small_df(
        spark, [*rows[:300], *invalid_rows], "doc_id long, text string, lang string"
    )
    model = LanguageModel.fit(train_df, max_fit_rows=50, excerpt_chars=200)
    assert (
        list(model.dictionaries) == languages
        and len(model.dictionaries["aa"]) <= 50 * 201
    )
    assert model == LanguageModel.fit(
        train_df.repartition(4), max_fit_rows=50, excerpt_chars=200
    )

    mixed_language_text = (
        generate_text(1, 500, SYLLABLES["aa"])
        + " "
        + generate_text(1, 50_000, SYLLABLES["cc"]).upper()
    )
    held_out_rows = [*rows[300:], (600, mixed_language_text, "cc")]
    predictions_df = model.identify(corpus(spark, [row[:2] for row in held_out_rows]))
    assert_same_rows(
        predictions_df.select("doc_id", "accepted_lang"),
        [(doc_id, lang) for doc_id, _, lang in held_out_rows],
    )

    edge_case_predictions = model.identify(
        corpus(spark, [*EDGE_CASE_ROWS, (99, "漢字仮名交じり文")])
    ).collect()
    assert len(edge_case_predictions) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in edge_case_predictions
    )
    assert {row.doc_id for row in edge_case_predictions if row.best_lang == "und"} == {
        0,
        1,
        2,
        3,
        15,
    }
    assert [
        (row.best_lang, row.accepted_lang)
        for row in edge_case_predictions
        if row.doc_id == 99
    ] == [("aa", "und")]
    assert model.identify(corpus(spark, [])).collect() == []


def test_language_is_undetermined_without_training_examples(spark):
    model = LanguageModel.fit(
        create_small_df(spark, [], "doc_id long, text string, lang string")
    )
    assert_same_rows(
        model.identify(corpus(spark, [(1, "words")])), [(1, "und", 0.0, 0.0, "und")]
    )
