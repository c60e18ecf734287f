"""A small convolutional text classifier in NumPy (Kim, "CNNs for sentence classification", 2014).

A word's embedding is the sum of one embedding table row per hash: the hash of the whole word, and
those of its stems, which its inflections share. Filters of several widths slide over the whole text,
and k-max pooling keeps the top two responses of each, which distinguishes a one-off match from repeated
use. A logistic output layer combines the pooled responses.

Hashes share a fixed number of buckets. Only *markers*, the hashes associated with the positive label
in the training data, get dedicated rows: with max pooling, a single neutral word colliding with a marker
would make the whole text a false positive.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from firmatlas.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    sigmoid,
)
from firmatlas.llm.words import WordBatch

HASH_BUCKETS = 1 << 17
EMBEDDING_DIM = 8
PREFIX_LENGTHS = (4, 5, 6, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 5
POOLING_TOP_K = 2

TRAINING_STEPS = 200
BATCH_SIZE = 32
FILTER_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.05

# The prior probability that a hash is a marker, and how reliably a marker predicts a positive label.
MARKER_PRIOR = 0.0001
MARKER_PRECISION = 0.8
MIN_MARKER_PROBABILITY = 0.02
# Evidence weights for a hash that repeats in a positive text, and for one that is not the text's most predictive.
REPEATED_WEIGHT = 1.5
EXPLAINED_WEIGHT = 0.5

_HASHES_PER_WORD = 1 + len(PREFIX_LENGTHS)
_PADDING_INDEX = HASH_BUCKETS
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOW_BATCH_SIZE = 8192
# Each filter is zero-padded to the maximum filter width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
)


@dataclass
class TextCnn:
    """Model weights. ``table`` holds the shared hash buckets, a zero padding row, and a row for each of the ``markers``."""

    markers: pd.Index
    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        return self.forward(self.pool(texts))[-1]

    def look_up(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding table indices, one column per word, and the window offsets of each text.

        Texts are padded so that no window spans two of them.
        """
        words = WordBatch(texts)
        offsets = sizes_to_offsets(words.counts + _MAX_FILTER_WIDTH - 1)
        positions = concat_ranges(offsets[:-1] + _MAX_FILTER_WIDTH - 1, words.counts)
        indices = np.full(
            (_HASHES_PER_WORD, offsets[-1] + _MAX_FILTER_WIDTH - 1), _PADDING_INDEX
        )
        for kind, kind_indices in enumerate(indices):
            hashes = _hashes(words, kind)
            marker_indices = self.markers.get_indexer(hashes)
            kind_indices[positions] = np.where(
                marker_indices < 0,
                hashes & HASH_BUCKETS - 1,
                _PADDING_INDEX + 1 + marker_indices,
            )
        return indices, offsets

    def embed(self, indices: np.ndarray) -> np.ndarray:
        """Return the embedding of each word by summing its table rows."""
        return self.table.take(indices, axis=0).sum(axis=0)

    def convolve(self, indices: np.ndarray) -> np.ndarray:
        """Return the filter responses for a sequence of words, with shape (filters, windows)."""
        windows = sliding_window_view(
            self.embed(indices).ravel(), _MAX_FILTER_WIDTH * EMBEDDING_DIM
        )[::EMBEDDING_DIM]
        return self.filters @ np.ascontiguousarray(windows).T

    def pool(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the table indices of the top-k windows, with axes (hash, text, rank, filter, position in window)."""
        indices, offsets = self.look_up(texts)
        top_windows = np.array(
            [
                self._strongest_windows(indices, start, end)
                for start, end in pairwise(offsets.tolist())
            ]
        )
        return indices[:, top_windows[..., None] + np.arange(_MAX_FILTER_WIDTH)]

    def forward(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedded windows, their ReLU activations, and the output probabilities."""
        windows = self.embed(pooled).reshape(-1, POOLING_TOP_K, *self.filters.shape)
        activations = np.maximum(
            (windows * self.filters).sum(axis=-1) + self.filter_biases, 0
        )
        return (
            windows,
            activations,
            sigmoid(
                (activations * self.output_weights).sum(axis=(1, 2)) + self.output_bias
            ),
        )

    def _strongest_windows(
        self, indices: np.ndarray, first: int, end: int
    ) -> np.ndarray:
        """Return one text's top-k window positions by rank and filter. Long texts are embedded in batches."""
        filter_indices = np.arange(len(self.filters))
        positions, scores = [], []
        for start in range(first, end, _WINDOW_BATCH_SIZE):
            responses = self.convolve(
                indices[
                    :,
                    start : min(start + _WINDOW_BATCH_SIZE, end)
                    + _MAX_FILTER_WIDTH
                    - 1,
                ]
            )
            for _ in range(POOLING_TOP_K):
                best = responses.argmax(axis=1)
                positions.append(start + best)
                scores.append(responses[filter_indices, best])
                responses[filter_indices, best] = -np.inf
        ranking = np.argsort(np.negative(scores), axis=0, kind="stable")
        return np.array(positions)[ranking[:POOLING_TOP_K], filter_indices]


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> TextCnn:
    """Train a classifier on texts labelled 0 or 1 by minimising the log loss.

    Unless both classes are present, the model predicts probability 0 for every text.
    """
    rng = np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:
        model = _initialise_model([], rng)
        model.output_bias -= np.inf
        return model

    model = _initialise_model(
        [
            _marker_probabilities(texts, labels, kind)
            for kind in range(_HASHES_PER_WORD)
        ],
        rng,
    )
    optimiser = _AdamOptimizer(
        [model.filters, model.filter_biases, model.output_weights, model.output_bias]
    )
    for step in range(steps):
        batch_indices = rng.integers(len(texts), size=BATCH_SIZE)
        lr_decay = 1 - step / steps
        gradients, table_indices, embedding_grads = compute_gradients(
            model, [texts[i] for i in batch_indices], labels[batch_indices]
        )
        optimiser.step(gradients, FILTER_LEARNING_RATE * lr_decay)
        np.subtract.at(
            model.table,
            table_indices,
            EMBEDDING_LEARNING_RATE * lr_decay * embedding_grads,
        )
        model.table[_PADDING_INDEX] = 0
    return model


def compute_gradients(
    model: TextCnn, texts: Sequence[bytes], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss.

    Returns the gradients of the filters, their biases, the output weights and the output bias, then
    the table indices of the words in the top-k windows, and the gradients of those words' embeddings.
    """
    pooled = model.pool(texts)
    windows, activations, probabilities = model.forward(pooled)
    logit_grads = (probabilities - labels)[:, None, None] / len(texts)
    response_grads = logit_grads * model.output_weights * (activations > 0)
    filter_grads = np.einsum("trf,trfw->fw", response_grads, windows) * _FILTER_MASK
    embedding_grads = (
        (response_grads[..., None] * model.filters)
        .reshape(-1, EMBEDDING_DIM)
        .astype(np.float32)
    )
    gradients = [
        filter_grads,
        response_grads.sum(axis=(0, 1)),
        (logit_grads * activations).sum(axis=0),
        logit_grads.sum(),
    ]
    return gradients, pooled.reshape(_HASHES_PER_WORD, -1), embedding_grads


def _hashes(words: WordBatch, kind: int) -> np.ndarray:
    """Hash each whole word if ``kind`` is 0, otherwise its stem of length ``PREFIX_LENGTHS[kind - 1]``."""
    hashes = words.stem_hashes(PREFIX_LENGTHS[kind - 1]) if kind else words.hashes()
    return hashes.view(np.int64) + kind


def _initialise_model(markers: list[pd.Series], rng: np.random.Generator) -> TextCnn:
    """Initialise weights randomly, then warm-start the marker embeddings and the filters that read them.

    Max pooling only propagates gradients to each filter's top windows. Without the marker probabilities
    as a warm start, one predictive word among thousands would rarely be in those windows.
    """
    marker_index = pd.Index(
        np.concatenate(
            [np.empty(0, np.int64), *(probabilities.index for probabilities in markers)]
        )
    ).unique()
    table = 0.003 * rng.standard_normal(
        (HASH_BUCKETS + 1 + len(marker_index), EMBEDDING_DIM), np.float32
    )
    table[_PADDING_INDEX] = 0
    for kind, probabilities in enumerate(markers):
        table[
            _PADDING_INDEX + 1 + marker_index.get_indexer(probabilities.index), kind
        ] = probabilities
    filters = (rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK).astype(np.float32)
    filter_indices = np.arange(len(filters))
    filters[filter_indices, filter_indices % _HASHES_PER_WORD] += 1
    output_weights = np.full((POOLING_TOP_K, len(filters)), 1 / POOLING_TOP_K)
    return TextCnn(
        marker_index,
        table,
        filters,
        np.zeros(len(filters)),
        output_weights,
        np.array(-4.0),
    )


def _marker_probabilities(
    texts: Sequence[bytes], labels: np.ndarray, kind: int
) -> pd.Series:
    """Return the posterior probability that each hash is a marker rather than neutral, omitting unlikely ones."""
    hash_counts = [
        np.unique(_hashes(WordBatch([texts[i]]), kind), return_counts=True)
        for i in np.flatnonzero(labels)
    ]
    text_ids = sizes_to_segment_ids(
        np.array([len(hashes) for hashes, _ in hash_counts])
    )
    hashes, occurrences = map(np.concatenate, zip(*hash_counts, strict=True))
    hash_codes, unique_hashes = pd.factorize(pd.Index(hashes))

    negative_counts = np.zeros(len(unique_hashes) + 1)
    for negative_batch in np.array_split(
        np.flatnonzero(labels == 0), len(texts) // 100 + 1
    ):
        words = WordBatch([texts[i] for i in negative_batch])
        # Hashes absent from all positive texts get index -1, so they are counted in the extra last entry.
        for text_codes in np.split(
            unique_hashes.get_indexer(_hashes(words, kind)), words.bounds[1:-1]
        ):
            negative_counts[text_codes] += 1

    base_rate = labels.mean()
    marker_rate = base_rate + (1 - base_rate) * MARKER_PRECISION

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        positive_evidence = np.bincount(hash_codes, weights) * np.log(
            marker_rate / base_rate
        )
        return (
            np.log(MARKER_PRIOR)
            + positive_evidence
            + negative_counts[:-1] * np.log(1 - MARKER_PRECISION)
        )

    weights = np.where(occurrences > 1, REPEATED_WEIGHT, 1.0)
    scores = compute_log_odds(weights)[hash_codes]
    is_most_predictive = scores == pd.Series(scores).groupby(text_ids).transform("max")
    probabilities = pd.Series(
        sigmoid(
            compute_log_odds(
                weights * np.where(is_most_predictive, 1, EXPLAINED_WEIGHT)
            )
        ),
        unique_hashes,
    )
    return probabilities[probabilities >= MIN_MARKER_PROBABILITY]


class _AdamOptimizer:
    """Adam optimiser (Kingma and Ba, 2015) that updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (parameter, np.zeros(parameter.shape), np.zeros(parameter.shape))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
