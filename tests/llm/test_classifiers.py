"""Tests for the toxicity and language models: gradients, holdout accuracy and label leakage.

The insults and languages are synthetic.
"""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dockhour.literals import literal_table
from dockhour.llm import jobs, language, recurrent, toxicity
from dockhour.llm.subwords import hash_ngrams
from dockhour.llm.training_sample import SampleLimits, draw_sample
from tests.comparison import assert_same_table
from tests.llm.building import SYLLABLES, prose

INSULTS = ["zorkhead", "blatherwick", "grubsnout"]
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": [*SYLLABLES[:8], "sch", "ö", "ung", "ei"],
    "cc": list("日本語文字山川"),
}


def insulting(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model():
    texts = [*map(prose, range(150)), *map(insulting, range(150, 190))]
    settings = toxicity.ToxicitySettings(steps=120)
    return toxicity.fit_toxicity_model(texts, np.arange(190) >= 150, settings)


@pytest.fixture(scope="module")
def language_model():
    labels = list(SYLLABLES_BY_LANGUAGE) * 30
    texts = [
        prose(n, 80, SYLLABLES_BY_LANGUAGE[label]) for n, label in enumerate(labels)
    ]
    return language.fit_language_model(
        texts, labels, language.LanguageSettings(steps=6_000)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.initialize_weights(3, 2, rng)
    weights = {
        name: rng.normal(0, 0.7, value.shape) for name, value in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    loss_weights = rng.normal(size=3)
    mask = np.arange(5)[:, None] < [5, 3, 1]
    forward_pass = recurrent.BiGRUPass(weights, inputs, mask, trace=True)
    d_weights, d_inputs = forward_pass.gradients(loss_weights)
    for value, gradient in [
        (inputs, d_inputs),
        *[(weights[n], d_weights[n]) for n in weights],
    ]:
        for idx in np.ndindex(value.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                value[idx] += delta
                losses.append(
                    recurrent.BiGRUPass(weights, inputs, mask).logits @ loss_weights
                )
            assert gradient[idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("n_words", [1, 64, 65, 112, 113, 1_000])
def test_overlapping_windows_cover_every_word(n_words):
    windows = toxicity._Windows(
        toxicity._tokenize_words(["", "a " * n_words]), toxicity.ToxicitySettings()
    )
    ends = windows.starts + windows.lengths
    assert (windows.starts[0], ends[-1]) == (0, n_words) and (
        windows.starts[1:] < ends[:-1]
    ).all()


def test_toxicity_model_generalizes_to_unseen_texts_and_spellings(toxicity_model):
    clean_scores, _, _ = toxicity_model.score([prose(n) for n in range(300, 340)])
    toxic_scores, _, _ = toxicity_model.score([insulting(n) for n in range(300, 340)])
    inflected_scores, _, _ = toxicity_model.score(
        [insulting(1, ["ZORKHEADS", "grubsnouty"])]
    )
    assert (
        clean_scores.max() < 0.3
        and toxic_scores.min() > 0.7
        and inflected_scores[0] > 0.7
    )


def test_detects_toxic_passage_at_end_of_long_text(toxicity_model):
    long_text = prose("long", 30_000)
    scores, n_windows, _ = toxicity_model.score(
        [long_text, f"{long_text} {insulting(1)}", "", "?!"]
    )
    assert scores[0] < 0.3 and scores[1] > 0.7 and list(scores[2:]) == [0, 0]
    assert n_windows[0] > toxicity.WINDOW_BATCH_SIZE


@pytest.mark.parametrize("n_words", [20_000, 1_000_000])
def test_surrounding_clean_text_does_not_lower_toxicity_score(toxicity_model, n_words):
    stride = toxicity_model.settings.stride
    padding = prose("margin", 2 * stride)
    clean_text = prose("long", n_words // 2 // stride * stride)
    passage = f"{padding} {insulting(1)} {padding}"
    scores, _, _ = toxicity_model.score(
        [passage, f"{clean_text} {passage} {clean_text}", f"{clean_text} {clean_text}"]
    )
    assert scores[1] >= scores[0] - 1e-6 > jobs.TOXICITY_THRESHOLD > scores[2]


def test_single_class_training_predicts_smoothed_prior():
    model = toxicity.fit_toxicity_model(
        ["a", "b"], np.zeros(2, bool), toxicity.ToxicitySettings()
    )
    assert model.score(["anything"])[0] == pytest.approx([0.25])


def test_ngrams_do_not_cross_word_boundaries():
    batch_hashes, offsets = hash_ngrams(pa.array(["a", "née", "日本"]), (1, 3, 5), 20)
    single_word_hashes, _ = hash_ngrams(pa.array(["née"]), (1, 3, 5), 20)
    assert list(offsets) == [0, 4, 13, 19] and list(batch_hashes[4:13]) == list(
        single_word_hashes
    )


def test_identifies_languages_and_rejects_uncertain_predictions(language_model):
    texts = [
        prose("new", 40, syllables) for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    predictions, scores, rejected = language_model.predict(
        [*texts, "жук щи", "12 + 3", ""]
    )
    assert list(predictions[:3]) == list(SYLLABLES_BY_LANGUAGE) and list(
        predictions[4:]
    ) == ["und", "und"]
    assert list(rejected) == [False] * 3 + [True] * 3
    assert predictions[3] in SYLLABLES_BY_LANGUAGE and list(scores[4:]) == [0, 0]


def test_single_word_scores_are_calibrated(language_model):
    labels = np.array(["aa", "bb", "cc"] * 600)
    words = [
        prose(-n, 1, SYLLABLES_BY_LANGUAGE[label]) for n, label in enumerate(labels)
    ]
    predictions, scores, rejected = language_model.predict(words)
    assert scores.mean() == pytest.approx((predictions == labels).mean(), abs=0.04)
    assert (predictions == labels)[~rejected].mean() > (predictions == labels)[
        rejected
    ].mean() + 0.15


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [(prose(n, 5 + n % 30), "ab"[n % 10 == 0]) for n in range(500)]
    rows += [("copied", "a")] * 300 + [
        (None, "a"),
        ("unlabelled", None),
        (prose(0, 9_000), "b"),
    ]
    examples_df = literal_table(spark, rows, "text string, label string")
    limits = SampleLimits(texts=40, characters=4_000)
    texts, labels = draw_sample(examples_df, limits)
    assert len(set(texts)) == len(texts) <= 40 and 3_000 < sum(map(len, texts)) <= 4_000
    assert min(map(labels.count, "ab")) > 10
    assert draw_sample(examples_df.repartition(7), limits) == (texts, labels)


def copy_with_constant_holdout(data_dir, output_dir, table, column, fold, n_folds):
    """Copy the documents and labels tables, overwriting one column's holdout rows with its first value."""
    for name in ("documents", "labels"):
        pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
        if name == table:
            holdout_mask = [
                zlib.crc32(str(doc_id).encode()) % n_folds == fold
                for doc_id in pdf["doc_id"]
            ]
            pdf.loc[holdout_mask, column] = pdf[column][0]
        pdf.to_parquet(output_dir / f"{name}.parquet")
    return str(output_dir)


def test_toxicity_model_learns_without_holdout_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = jobs.toxicity_scores(spark, medium_dir).toArrow()
    labelled_pdf = scores.to_pandas().merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    positive_rates = (
        labelled_pdf[labelled_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rates[1] > 0.75 and positive_rates[0] < 0.04
    modified_dir = copy_with_constant_holdout(
        medium_dir, tmp_path, "labels", "toxic", 1, 3
    )
    assert_same_table(jobs.toxicity_scores(spark, modified_dir), scores)


def test_language_model_learns_without_holdout_label_leakage(
    spark, medium_dir, tmp_path
):
    predictions = jobs.language_predictions(spark, medium_dir).toArrow()
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    holdout_pdf = predictions.to_pandas().merge(docs).query("held_out")
    assert (holdout_pdf["lang_pred"] == holdout_pdf["lang"]).mean() > 0.99
    modified_dir = copy_with_constant_holdout(
        medium_dir, tmp_path, "documents", "lang", 2, 4
    )
    assert_same_table(jobs.language_predictions(spark, modified_dir), predictions)
