"""Language identification with averaged hashed subword embeddings and a linear softmax.

The classifier follows Joulin et al. (2017). It is trained by stochastic gradient descent on
snippets of a bounded sample, and calibrated on held-out texts from that sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockhour.llm.batches import (
    tokenize_texts,
    map_texts,
    segment_indices,
    segment_sums,
)
from dockhour.llm.subwords import hash_ngrams
from dockhour.llm.training_sample import SampleLimits, draw_sample

UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_NGRAM_ORDERS = (1, 2, 3, 4)
_TEMPERATURES = np.geomspace(0.1, 10, 21)
_SHORT_TEXT_PENALTIES = (0, 10, 30, 100, 300, 1000)


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters. ``precision`` is the target on accepted calibration snippets."""

    sample: SampleLimits = SampleLimits(texts=4_000, characters=4_000_000)
    bucket_bits: int = 16
    dimensions: int = 16
    steps: int = 20_000
    learning_rate: float = 1.0
    max_snippet_words: int = 32
    calibration_one_in: int = 5
    precision: float = 0.99
    seed: int = 42


class _Subwords:
    """Hashed n-gram features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: Sequence[str], bucket_bits: int):
        self.words = tokenize_texts([text.lower() for text in texts], _WORD)
        self.buckets, self.offsets = hash_ngrams(
            self.words.distinct, _NGRAM_ORDERS, bucket_bits
        )
        self.counts = np.diff(self.offsets)

    def averages(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean embedding and n-gram count of each full text."""
        per_word = np.vstack(
            [segment_sums(embeddings, self.buckets, self.offsets), self.counts]
        )
        sums = segment_sums(per_word, self.words.codes, self.words.offsets)
        return (sums[:-1] / np.maximum(sums[-1], 1)).T, sums[-1]

    def snippet(
        self, text_index: int, max_words: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a span of words, favoring short spans, and return its n-gram buckets."""
        codes = self.words.codes[
            self.words.offsets[text_index] : self.words.offsets[text_index + 1]
        ]
        length = min(len(codes), int((max_words + 1) ** rng.random()))
        start = rng.integers(len(codes) - length + 1)
        snippet_codes = codes[start : start + length]
        return self.buckets[
            segment_indices(self.offsets[snippet_codes], self.counts[snippet_codes])
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size depends on the settings and languages, not on the data."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    shortness: float = 0.0
    threshold: float = 0.5

    def probabilities(
        self, mean_embeddings: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        """Apply softmax, with a higher temperature for texts of under ``shortness`` n-grams."""
        temperatures = self.temperature * np.sqrt(
            1 + self.shortness / np.maximum(ngram_counts, 1)
        )
        return _softmax(mean_embeddings @ self.weights / temperatures[:, None])

    def predict(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability and a low-confidence flag."""
        bucket_bits = self.embeddings.shape[1].bit_length() - 1
        mean_embeddings, ngram_counts = _Subwords(texts, bucket_bits).averages(
            self.embeddings
        )
        if not self.languages:
            zero_scores = np.zeros(len(texts))
            return (
                np.full(len(texts), UNDETERMINED),
                zero_scores,
                zero_scores < self.threshold,
            )
        probs = self.probabilities(mean_embeddings, ngram_counts)
        top_languages = np.array(self.languages)[probs.argmax(axis=1)]
        predictions = np.where(ngram_counts > 0, top_languages, UNDETERMINED)
        scores = np.where(ngram_counts > 0, probs.max(axis=1), 0.0)
        return predictions, scores, scores < self.threshold


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on ``text`` and non-null ``lang`` from a sample bounded by ``settings.sample``."""
    examples = docs.select("text", col("lang").alias("label"))
    return fit_language_model(*draw_sample(examples, settings.sample), settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, calibrated ``score`` and ``rejected`` flag.

    Rejected rows still report their most likely language; ties are broken alphabetically. Texts
    that are null or have no letters are rejected as ``und`` with score 0, as is every text if the
    model had no training data. Long texts are not truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        docs, model.predict, "lang_pred string, score double, rejected boolean"
    )


def fit_language_model(
    texts: Sequence[str], labels: Sequence[str], settings: LanguageSettings
) -> LanguageModel:
    """Fit and calibrate on a sample, drawing languages uniformly to balance the classes."""
    rng = np.random.default_rng(settings.seed)
    subwords = _Subwords(texts, settings.bucket_bits)
    nonempty_indices = np.flatnonzero(np.diff(subwords.words.offsets))
    languages = sorted({labels[i] for i in nonempty_indices})
    indices_by_language = [
        [i for i in nonempty_indices if labels[i] == name] for name in languages
    ]
    holdout_slice = np.s_[
        settings.calibration_one_in - 1 :: settings.calibration_one_in
    ]

    def sample_snippets(pools: list[Sequence[int]], n_snippets: int):
        available_labels = [label for label, pool in enumerate(pools) if len(pool)]
        for label in (
            rng.choice(available_labels, n_snippets) if available_labels else ()
        ):
            text_index = pools[label][rng.integers(len(pools[label]))]
            yield subwords.snippet(text_index, settings.max_snippet_words, rng), label

    # Initialize embeddings to zero so that unseen n-grams do not favor any language.
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    weights = rng.normal(0, 0.5, (settings.dimensions, len(languages))).astype(
        np.float32
    )
    train_snippets = sample_snippets(
        [np.delete(pool, holdout_slice) for pool in indices_by_language], settings.steps
    )
    for step, (buckets, label) in enumerate(train_snippets):
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        frequencies = (counts / len(buckets)).astype(np.float32)
        mean_embedding = frequencies @ embeddings[unique_buckets]
        logit_grad = _softmax(mean_embedding @ weights)
        logit_grad[label] -= 1
        embeddings[unique_buckets] -= np.outer(
            frequencies, learning_rate * (weights @ logit_grad)
        )
        weights -= np.outer(mean_embedding, learning_rate / 10 * logit_grad)

    model = LanguageModel(languages, np.ascontiguousarray(embeddings.T), weights)
    holdout = list(
        sample_snippets(
            [pool[holdout_slice] for pool in indices_by_language], settings.steps // 5
        )
    )
    if not holdout:
        return model
    mean_embeddings = np.array(
        [embeddings[buckets].mean(axis=0) for buckets, _ in holdout], float
    )
    ngram_counts, true_labels = np.array(
        [(len(buckets), label) for buckets, label in holdout]
    ).T
    return _calibrate_model(
        model, mean_embeddings, ngram_counts, true_labels, settings.precision
    )


def _calibrate_model(
    model: LanguageModel,
    mean_embeddings: np.ndarray,
    ngram_counts: np.ndarray,
    true_labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Pick the temperature by likelihood, then the lowest threshold that reaches ``precision``."""

    def log_likelihood(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(mean_embeddings, ngram_counts)
        return np.log(probs[np.arange(len(true_labels)), true_labels] + 1e-12).sum()

    grid = product(_TEMPERATURES, _SHORT_TEXT_PENALTIES)
    best_model = max(
        (replace(model, temperature=t, shortness=s) for t, s in grid),
        key=log_likelihood,
    )
    probs = best_model.probabilities(mean_embeddings, ngram_counts)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = (probs.argmax(axis=1) == true_labels)[confidence_order]
    valid_cutoffs = np.flatnonzero(
        np.cumsum(is_correct) >= precision * np.arange(1, len(true_labels) + 1)
    )
    threshold = (
        probs[confidence_order[valid_cutoffs[-1]]].max() if len(valid_cutoffs) else 1.0
    )
    # Always accept calibrated scores of at least ``precision``, and always reject a score of 0.5.
    return replace(best_model, threshold=float(np.clip(threshold, 0.51, precision)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
