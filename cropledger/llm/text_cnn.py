"""A NumPy convolutional classifier over hashed word embeddings.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014): convolution filters
of several widths, followed by global max pooling and a logistic output unit. A word's embedding is
the sum of the embeddings of its hash and its stem hashes, so the model generalises to words with
unseen suffixes.
"""

from collections.abc import Sequence

import numpy as np

from cropledger.llm.arrays import sorted_distinct
from cropledger.llm.words import word_hashes

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 16
STEM_BYTES = (4, 5, 6, 7)
HASH_SLOTS = 1 << 20
MAX_EMBEDDINGS = 1 << 14

_SPAN = max(FILTER_WIDTHS)
_WORDS_PER_BATCH = 1 << 13
_TEXTS_PER_STEP = 32
_MIN_STEPS = 400


def word_features(
    texts: list[bytes], stem_bytes: Sequence[int | None] = STEM_BYTES
) -> list[np.ndarray]:
    """Return one array per text, where each row holds the hashes of a word and its stems."""
    hashes, offsets = word_hashes(texts, (None, *stem_bytes))
    return np.split(hashes, offsets[1:-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logits, float))


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates one parameter array in place."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self._values, self._rate = params, learning_rate
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._steps = 0

    def step(self, gradient: np.ndarray, lr_scale: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-4
        self._values -= (
            lr_scale * self._rate * self._mean / (1 - 0.9**self._steps) / denominator
        )


class TextCnn:
    """Text classifier with scores from 0 to 1. The module constants bound its size at about 3 MB.

    Each hash slot maps to a single feature and lookups verify the full hash, so a slot collision never
    confuses a rare word with a predictive one. Features without a slot use the zero embedding in row 0.
    """

    def __init__(
        self, features: np.ndarray, feature_scores: np.ndarray, rng: np.random.Generator
    ):
        """``features`` must be sorted by importance. ``feature_scores`` initialise dimension 0, read by the first filter."""
        self._owners = np.concatenate([np.zeros(1, np.uint64), features])
        self._slots = np.zeros(HASH_SLOTS, np.uint16)
        slots, first_indices = np.unique(features % HASH_SLOTS, return_index=True)
        self._slots[slots] = first_indices + 1

        self.embeddings = rng.normal(0, 0.05, (len(self._owners), DIMENSIONS)).astype(
            np.float32
        )
        self.embeddings[1:, 0], self.embeddings[0] = feature_scores, 0
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self._taps = (np.arange(_SPAN)[:, None] < widths)[:, :, None]
        self.filters = (
            rng.normal(0, 0.2, (_SPAN, len(widths), DIMENSIONS)) * self._taps
        ).astype(np.float32)
        self.filters[0, 0] = np.eye(DIMENSIONS)[0]
        self.weights = np.full(len(widths), 0.3, np.float32)
        self.weights[0] = 8
        self.bias = np.full(1, -4, np.float32)

    def embedding_rows(self, features: np.ndarray) -> np.ndarray:
        """Map a text's features to embedding row indices, zero-padding both ends so every filter has a window."""
        rows = np.zeros((len(features) + 2 * (_SPAN - 1), features.shape[1]), np.uint16)
        for start in range(0, len(features), _WORDS_PER_BATCH):
            batch = features[start : start + _WORDS_PER_BATCH]
            candidate_rows = self._slots.take((batch & (HASH_SLOTS - 1)).view(np.int64))
            rows[start + _SPAN - 1 :][: len(batch)] = candidate_rows * (
                self._owners.take(candidate_rows) == batch
            )
        return rows

    def _strongest_windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the embedding row indices of each filter's max-pooled window, indexed by tap and filter."""
        max_activations, positions = [], []
        for start in range(0, len(rows) - _SPAN + 1, _WORDS_PER_BATCH):
            embedded = self.embeddings.take(
                rows[start : start + _WORDS_PER_BATCH + _SPAN - 1].T, axis=0
            ).sum(axis=0)
            n_windows = len(embedded) - _SPAN + 1
            activations = sum(
                self.filters[tap] @ embedded[tap : tap + n_windows].T
                for tap in range(_SPAN)
            )
            max_activations.append(activations.max(axis=1))
            positions.append(start + activations.argmax(axis=1))
        best_positions = np.take_along_axis(
            np.array(positions), np.argmax(max_activations, axis=0)[None], axis=0
        )
        return rows[best_positions + np.arange(_SPAN)[:, None]]

    def _forward(self, inputs: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Run a forward pass and return the pooled windows' row indices, embeddings and activations, plus the scores."""
        windows = np.array([self._strongest_windows(rows) for rows in inputs])
        embedded = self.embeddings[windows].sum(axis=3)
        pooled = np.einsum("btfd,tfd->bf", embedded, self.filters).clip(0)
        return (
            windows,
            embedded,
            pooled,
            _sigmoid((pooled * self.weights).sum(axis=1) + self.bias),
        )

    def score(self, texts: list[bytes]) -> list[float]:
        return self._forward(
            [self.embedding_rows(features) for features in word_features(texts)]
        )[-1].tolist()

    def gradients(
        self, inputs: list[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the mean log loss gradients for ``embeddings``, ``filters``, ``weights`` and ``bias``."""
        windows, embedded, pooled, scores = self._forward(inputs)
        grad_logits = ((scores - labels) / len(inputs)).astype(np.float32)
        grad_pooled = grad_logits[:, None] * self.weights * (pooled > 0)
        grad_embeddings = np.zeros_like(self.embeddings)
        np.add.at(
            grad_embeddings,
            windows,
            np.einsum("bf,tfd->btfd", grad_pooled, self.filters)[:, :, :, None],
        )
        grad_embeddings[0] = 0
        grad_filters = np.einsum("bf,btfd->tfd", grad_pooled, embedded) * self._taps
        return [
            grad_embeddings,
            grad_filters,
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]


def _score_features(
    groups: list[list[bytes]], labels: np.ndarray, stem_bytes: int | None
) -> tuple[np.ndarray, ...]:
    """Return the hashes, scores and counts of the words (or stems of one length) with a count of at least 3.

    Within a text, a feature is counted once per distinct word that has it. Its score measures how far the
    Wilson lower bound on its positive rate (label 1) exceeds the base rate across all features.
    """
    text_hashes = (
        hashes for group in groups for hashes in word_features(group, [stem_bytes])
    )
    all_hashes = [
        hashes[np.unique(hashes[:, 0], return_index=True)[1], 1]
        for hashes in text_hashes
    ]
    positive_hashes = np.sort(
        np.concatenate([hashes for hashes, label in zip(all_hashes, labels) if label])
    )
    all_hashes = np.concatenate(all_hashes)
    all_hashes.sort()
    features = sorted_distinct(all_hashes[2:][all_hashes[2:] == all_hashes[:-2]])
    total, positives = (
        np.searchsorted(sorted_hashes, features, side="right")
        - np.searchsorted(sorted_hashes, features)
        for sorted_hashes in (all_hashes, positive_hashes)
    )
    z = 2.0
    base_rate = len(positive_hashes) / (len(all_hashes) + 1)
    bound = (
        positives
        + z * z / 2
        - z * np.sqrt(positives * (1 - positives / total) + z * z / 4)
    ) / (total + z * z)
    return features, ((bound - base_rate) / (1 - base_rate)).clip(0), total


def _select_features(
    groups: list[list[bytes]], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features to embed: predictive ones first, then frequent ones, which are needed to learn phrases."""
    stats_by_length = [
        _score_features(groups, labels, length) for length in (None, *STEM_BYTES)
    ]
    features, feature_scores, counts = map(np.concatenate, zip(*stats_by_length))
    top_indices = np.lexsort((-counts, -feature_scores))[:MAX_EMBEDDINGS]
    return (
        features[top_indices],
        (feature_scores[top_indices] / feature_scores.max(initial=0.25)) ** 2,
    )


def train_cnn(
    groups: list[list[bytes]], labels: np.ndarray, *, epochs: int, seed: int
) -> TextCnn:
    """Train with minibatch gradient descent. Given only one class, the model always predicts it (0 if no labels)."""
    rng = np.random.default_rng(seed)
    if labels.all() or not labels.any():
        model = TextCnn(np.zeros(0, np.uint64), np.zeros(0), rng)
        model.bias[0] = np.inf if labels.any() else -np.inf
        return model
    model = TextCnn(*_select_features(groups, labels), rng)
    inputs = [
        model.embedding_rows(features)
        for group in groups
        for features in word_features(group)
    ]
    optimisers = [
        _Adam(model.filters, 0.005),
        _Adam(model.weights, 0.01),
        _Adam(model.bias, 0.05),
    ]
    n_steps = max(_MIN_STEPS, epochs * len(inputs) // _TEXTS_PER_STEP)
    for step in range(n_steps):
        batch_indices, lr_scale = (
            rng.integers(len(inputs), size=_TEXTS_PER_STEP),
            1 - step / n_steps,
        )
        grad_embeddings, *other_grads = model.gradients(
            [inputs[i] for i in batch_indices], labels[batch_indices]
        )
        # Use plain SGD for the embeddings so frequent features are learned first; Adam would overfit rare ones.
        model.embeddings -= lr_scale * 0.05 * grad_embeddings
        for optimiser, gradient in zip(optimisers, other_grads):
            optimiser.step(gradient, lr_scale)
    return model
