"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as its own hashed embedding beside the sum of those of its character n-grams, so
new inflections and spellings are still recognised. The network scores every overlapping window of
a text, and the text's score is that of its worst window. One clearly toxic window is thus enough
anywhere in a text of any length. Training needs only labels of whole texts, as it runs through that
same pooling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from dockhour.llm.batches import (
    TokenizedTexts,
    tokenize_texts,
    map_texts,
    lengths_to_offsets,
    segment_indices,
    segment_sums,
)
from dockhour.llm.recurrent import BiGRUPass, Weights, initialize_weights, sigmoid
from dockhour.llm.subwords import hash_ngrams, word_buckets
from dockhour.llm.training_sample import SampleLimits, draw_sample

WINDOW_BATCH_SIZE = 384

_WORD = regex.compile(r"\w+")
_NGRAM_ORDERS = (3, 5)


@dataclass(frozen=True)
class ToxicitySettings:
    """The shape of the network and how to fit it. Windows and strides count words."""

    sample: SampleLimits = SampleLimits(texts=3_000, characters=10_000_000)
    window: int = 64
    stride: int = 48
    bucket_bits: int = 17
    dimensions: int = 4
    units: int = 8
    steps: int = 200
    texts_per_step: int = 24
    learning_rate: float = 0.03
    embedding_rate: float = 0.05
    input_noise: float = 0.1
    seed: int = 42


class _Windows:
    """Texts as overlapping windows of words, with the features of each distinct word."""

    def __init__(self, words: TokenizedTexts, settings: ToxicitySettings):
        self.codes = words.codes
        self.width = settings.window
        self.word_buckets = word_buckets(words.distinct, settings.bucket_bits)
        self.grams, self.gram_offsets = hash_ngrams(
            words.distinct, _NGRAM_ORDERS, settings.bucket_bits
        )

        lengths = np.diff(words.offsets)
        last_start = np.maximum(lengths - settings.window, 0)
        self.counts = np.where(lengths > 0, -(-last_start // settings.stride) + 1, 0)
        self.owners = np.repeat(np.arange(len(lengths)), self.counts)
        numbers = segment_indices(np.zeros_like(self.counts), self.counts)
        within = np.minimum(numbers * settings.stride, last_start[self.owners])
        self.starts = words.offsets[self.owners] + within
        self.lengths = np.minimum(lengths, settings.window)[self.owners]

    def batches(self) -> list[slice]:
        """Slices of the windows that are small enough to read at once."""
        firsts = range(0, len(self.starts), WINDOW_BATCH_SIZE)
        return [slice(first, first + WINDOW_BATCH_SIZE) for first in firsts]

    def words_of(self, batch: slice) -> tuple[np.ndarray, np.ndarray]:
        """The word at each step of each window, and which steps are not padding."""
        steps = np.arange(self.width)[:, None]
        return (
            self.codes.take(self.starts[batch] + steps, mode="clip"),
            steps < self.lengths[batch],
        )

    def embed(self, weights: Weights) -> np.ndarray:
        """The network's input for each distinct word."""
        spelled = segment_sums(weights["grams"], self.grams, self.gram_offsets)
        return np.vstack([weights["words"][:, self.word_buckets], spelled]).T.copy()

    def logits(
        self, weights: Weights, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of every window and of every text; minus infinity without words."""
        of_windows = np.empty(len(self.starts))
        for batch in self.batches():
            words, filled = self.words_of(batch)
            of_windows[batch] = BiGRUPass(
                weights, vectors.take(words, axis=0), filled
            ).logits
        of_texts = np.full(len(self.counts), -np.inf)
        np.maximum.at(of_texts, self.owners, of_windows)
        return of_windows, of_texts


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network. Its size depends on the settings, not on the data."""

    settings: ToxicitySettings
    weights: Weights

    def score(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's score, its number of windows and the score of the worst of them."""
        windows = _Windows(_tokenize_words(texts), self.settings)
        _, of_texts = windows.logits(self.weights, windows.embed(self.weights))
        scores = sigmoid(of_texts)
        return scores, windows.counts, scores


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on the texts of at most ``settings.sample`` documents whose ``toxic`` label is 0 or 1.

    The ids are drawn before they meet the documents, so no text outside the sample is shuffled.
    """

    def drawn(label: int) -> DataFrame:
        ids = labels.filter(col("toxic") == label).select("doc_id").distinct()
        first = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
            settings.sample.texts // 2
        )
        return first.withColumn("label", lit(label))

    examples = docs.select("doc_id", "text").join(
        broadcast(drawn(0).union(drawn(1))), "doc_id"
    )
    texts, marks = draw_sample(examples, settings.sample)
    return fit_toxicity_model(
        texts, np.array([mark == "1" for mark in marks], bool), settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: ``doc_id``, ``score`` from 0 to 1, ``n_windows`` and the ``worst_window`` score.

    Every window of every text is scored, however long it is. A text that is null or has no word
    scores 0. Repeated rows and null ids get a row each, other columns are ignored, and an empty
    table gives no rows. Nothing is shuffled.
    """
    return map_texts(
        docs, model.score, "score double, n_windows long, worst_window double"
    )


def fit_toxicity_model(
    texts: Sequence[str], is_toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Minimise the log loss of whole texts, with both labels weighing the same in every batch.

    With examples of one label or none there is nothing to tell apart, and every text with words
    gets the smoothed share of toxic examples.
    """
    random = np.random.default_rng(settings.seed)
    network = initialize_weights(2 * settings.dimensions, settings.units, random)
    weights = network | _initialize_embeddings(texts, is_toxic, settings)
    pools = [np.flatnonzero(~is_toxic), np.flatnonzero(is_toxic)]
    if not all(map(len, pools)):
        weights["output"][:] = 0
        weights["intercept"][:] = np.log((len(pools[1]) + 1) / (len(pools[0]) + 1))
        return ToxicityModel(settings, weights)

    moments = {
        name: np.zeros((2, *value.shape), np.float32) for name, value in network.items()
    }
    per_label = settings.texts_per_step // 2
    for step in range(1, settings.steps + 1):
        batch = np.hstack([random.permutation(pool)[:per_label] for pool in pools])
        windows = _Windows(_tokenize_words([texts[index] for index in batch]), settings)
        vectors = windows.embed(weights)
        # Noise drowns the faint traces by which the network could recognise single examples.
        vectors += settings.input_noise * random.standard_normal(
            vectors.shape, np.float32
        )
        pace = min(1, 2 * (1 - (step - 1) / settings.steps))
        for name, gradient in _compute_gradients(
            weights, windows, vectors, is_toxic[batch]
        ).items():
            if name in network:
                direction = _adam_update(moments[name], gradient, step)
                weights[name] -= pace * settings.learning_rate * direction
            else:
                # Plain steps: Adam would move rare words as fast as common ones and memorise texts.
                weights[name] -= pace * settings.embedding_rate * gradient
    return ToxicityModel(settings, weights)


def _tokenize_words(texts: Sequence[str]) -> TokenizedTexts:
    return tokenize_texts([text.lower() for text in texts], _WORD)


def _initialize_embeddings(
    texts: Sequence[str], is_toxic: np.ndarray, settings: ToxicitySettings
) -> Weights:
    """Zeros, but for a first dimension that says how surely a feature leans to toxic texts.

    A few words in hundreds make a text toxic, which a small sample cannot teach from a random
    start. The lean is the lower Wilson bound of the feature's toxic share, above the usual share.
    """
    counts = np.zeros((2, 2, 2**settings.bucket_bits))
    for text, label in zip(texts, is_toxic.astype(int)):
        words = _tokenize_words([text]).distinct
        counts[0, label, word_buckets(words, settings.bucket_bits)] += 1
        counts[
            1, label, hash_ngrams(words, _NGRAM_ORDERS, settings.bucket_bits)[0]
        ] += 1
    tables, z = {}, 3.0
    for name, (clean, toxic) in zip(("words", "grams"), counts):
        seen = clean + toxic
        usual = toxic.sum() / (clean.sum() + toxic.sum() + 1)
        margin = z * np.sqrt(clean * toxic / np.maximum(seen, 1) + z**2 / 4)
        least = (toxic + z**2 / 2 - margin) / (seen + z**2)
        tables[name] = np.zeros((settings.dimensions, len(seen)), np.float32)
        tables[name][0] = np.maximum(least - usual, 0) / (1 - usual)
    return tables


def _compute_gradients(
    weights: Weights, windows: _Windows, vectors: np.ndarray, is_toxic: np.ndarray
) -> Weights:
    """The gradient of the mean log loss. Windows are read again in batches to bound memory."""
    of_windows, of_texts = windows.logits(weights, vectors)
    owners = windows.owners
    is_worst = of_windows == of_texts[owners]
    shares = is_worst / np.bincount(owners, is_worst)[owners]
    of_same_label = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    d_texts = (sigmoid(of_texts) - is_toxic) / (2 * of_same_label)
    d_windows = (d_texts[owners] * shares).astype(np.float32)

    total = {name: np.zeros_like(value) for name, value in weights.items()}
    d_vectors = np.zeros_like(vectors.T)
    for batch in windows.batches():
        words, filled = windows.words_of(batch)
        reading = BiGRUPass(weights, vectors.take(words, axis=0), filled, trace=True)
        d_network, d_inputs = reading.gradients(d_windows[batch])
        for name, gradient in d_network.items():
            total[name] += gradient
        _scatter_add(d_vectors, words.ravel(), d_inputs.reshape(words.size, -1).T)
    d_words, d_spelled = np.split(d_vectors, 2)
    _scatter_add(total["words"], windows.word_buckets, d_words)
    _scatter_add(
        total["grams"],
        windows.grams,
        d_spelled.repeat(np.diff(windows.gram_offsets), axis=1),
    )
    return total


def _scatter_add(table: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
    for row, added in zip(table, values):
        np.add.at(row, columns, added)


def _adam_update(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update the running mean and mean square in ``moments``, and return Adam's direction."""
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.01 * (gradient**2 - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    )
