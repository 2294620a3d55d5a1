"""A linear-chain conditional random field (CRF) for word-level language identification.

Based on Lafferty, McCallum and Pereira (2001). The score of a label sequence is the sum of each
word's feature weights for its label, plus a transition weight for each pair of adjacent labels.
The forward-backward algorithm computes the marginal probability of every label at every word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tossup.llm.batches import lengths_to_offsets, concat_ranges
from tossup.llm.word_features import (
    Alphabet,
    Vocabulary,
    Words,
    unicode_alphabet,
    extract_words,
)

_RMSPROP_UPDATE_RATE = 0.1


class Posterior(NamedTuple):
    """Marginal label probabilities per word, and expected label transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute the posterior of concatenated sequences from emission ``scores``, one row per word.

    All sequences are processed as one batch. Words are packed in time-major order, longest sequence
    first, so each time step is one matrix product over contiguous rows. Messages are rescaled to
    prevent underflow.
    """
    batch_sizes = len(lengths) - np.bincount(lengths, minlength=1).cumsum()[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = step_offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(length_ranks, lengths)
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1))

    forward = emissions.copy()
    normalizers = emissions.sum(axis=1, keepdims=True)
    forward /= normalizers
    starts = step_offsets.tolist()
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(starts, starts[1:], starts[2:], strict=False)
    ]
    for prev, curr in steps:
        unnormalized = forward[prev].dot(exp_transitions) * emissions[curr]
        normalizers[curr] = unnormalized.dot(ones)
        forward[curr] = unnormalized / normalizers[curr]

    emissions /= normalizers
    backward = np.ones_like(emissions)
    transition_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        message = emissions[curr] * backward[curr]
        backward[prev] = message.dot(exp_transitions.T)
        transition_sums += forward[prev].T.dot(message)
    forward *= backward
    return Posterior(forward[packed_idx], transition_sums * exp_transitions)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for `train`.

    Each of the ``steps`` uses a batch of ``sequences`` sequences of length ``words``. A sequence is
    spliced together from spans of the training texts that average ``mean_run`` words.
    """

    steps: int = 200
    sequences: int = 64
    words: int = 48
    mean_run: int = 32
    learning_rate: float = 0.3
    feature_bits: int = 17
    lexicon_texts: int = 3


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class WordCrf:
    """A trained CRF model.

    ``weights`` has one row per language: hashed spelling features, followed by lexicon features.
    """

    alphabet: Alphabet
    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    weights: np.ndarray
    transitions: np.ndarray
    feature_bits: int

    def features(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return paired word and feature indices for affixes, n-grams and lexicon membership."""
        word_ids, features = vocabulary.spelling_features(self.feature_bits)
        in_lexicon = [
            _isin_sorted(vocabulary.hashes, lexicon) for lexicon in self.lexicons
        ]
        lexicon_ids, matched_word_ids = np.nonzero(in_lexicon)
        return np.append(word_ids, matched_word_ids), np.append(
            features, lexicon_ids + (1 << self.feature_bits)
        )

    def scores(self, word_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Compute emission scores by summing each word's feature weights per language."""
        return np.column_stack(
            [np.bincount(word_ids, row[features]) for row in self.weights]
        )

    def label(self, words: Words) -> np.ndarray:
        """Return each word's language probabilities, conditioned on the whole text it occurs in."""
        if not len(words.entries):
            return np.empty((0, len(self.languages)))
        scores = self.scores(*self.features(words.vocabulary))[words.entries]
        return forward_backward(scores, self.transitions, np.diff(words.offsets)).labels


def train(
    texts: Sequence[str],
    labels: Sequence[str],
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    seed: int = 0,
) -> WordCrf:
    """Train a CRF on monolingual texts, maximizing the conditional likelihood with RMSprop.

    No mixed-language texts are needed, as training sequences are spliced from several texts.
    Languages are sampled uniformly, and a language whose texts contain no words is skipped.
    """
    alphabet = unicode_alphabet()
    words = extract_words(texts, alphabet)
    word_counts = np.diff(words.offsets)
    languages = tuple(
        sorted(
            {label for label, count in zip(labels, word_counts, strict=True) if count}
        )
    )
    label_to_id = {language: i for i, language in enumerate(languages)}
    targets = np.repeat(
        np.array([label_to_id.get(label, 0) for label in labels], np.int64), word_counts
    )
    model = WordCrf(
        alphabet,
        languages,
        _build_lexicons(words, targets, len(languages), config.lexicon_texts),
        np.zeros(
            (len(languages), (1 << config.feature_bits) + len(languages)), np.float32
        ),
        np.zeros((len(languages), len(languages))),
        config.feature_bits,
    )

    rng = np.random.default_rng(seed)
    language_order = np.argsort(targets, kind="stable")
    words_per_language = np.bincount(targets)
    parameters = model.weights, model.transitions
    squared_grads = [np.zeros_like(param) for param in parameters]
    for step in range(config.steps if len(languages) > 1 else 0):
        batch = language_order[
            _sample_spliced_sequences(words_per_language, config, rng)
        ]
        gradients = _gradients(
            model, words.vocabulary, words.entries[batch], targets[batch], config
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for param, squared_grad, gradient in zip(
            parameters, squared_grads, gradients, strict=True
        ):
            squared_grad += gradient**2 - _RMSPROP_UPDATE_RATE * squared_grad
            param += learning_rate * gradient / np.sqrt(1 + squared_grad)
    return model


def _build_lexicons(
    words: Words, targets: np.ndarray, n_languages: int, min_texts: int
) -> tuple[np.ndarray, ...]:
    """Return, per language, the sorted hashes of words in at least ``min_texts`` of its texts."""
    vocab_size = len(words.vocabulary.hashes)
    word_counts = np.diff(words.offsets)
    text_word_keys = (
        np.repeat(np.arange(len(word_counts)), word_counts) * vocab_size + words.entries
    )
    word_ids = (
        np.unique(text_word_keys[targets == language]) % vocab_size
        for language in range(n_languages)
    )
    frequent_word_ids = (
        np.flatnonzero(np.bincount(ids) >= min_texts) for ids in word_ids
    )
    return tuple(np.sort(words.vocabulary.hashes[ids]) for ids in frequent_word_ids)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _sample_spliced_sequences(
    words_per_language: np.ndarray, config: TrainingConfig, rng: np.random.Generator
) -> np.ndarray:
    """Sample random monolingual spans, as indices into the words sorted by language."""
    n_words = config.sequences * config.words
    splits = np.flatnonzero(rng.random(n_words) < 1 / config.mean_run)
    lengths = np.diff(splits, prepend=0, append=n_words)
    span_languages = rng.integers(len(words_per_language), size=len(lengths))
    word_languages = np.repeat(span_languages, lengths)
    positions = (
        concat_ranges(rng.integers(words_per_language[span_languages]), lengths)
        % words_per_language[word_languages]
    )
    return lengths_to_offsets(words_per_language)[word_languages] + positions


def _gradients(
    model: WordCrf,
    vocabulary: Vocabulary,
    token_ids: np.ndarray,
    targets: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-likelihood gradients: observed minus expected feature and transition counts."""
    unique_ids, token_ids = np.unique(token_ids, return_inverse=True)
    word_ids, features = model.features(vocabulary.take(unique_ids))
    lengths = np.full(config.sequences, config.words)
    expected = forward_backward(
        model.scores(word_ids, features)[token_ids], model.transitions, lengths
    )

    observed = np.eye(len(model.languages))[targets]
    residuals = [np.bincount(token_ids, row) for row in (observed - expected.labels).T]
    weight_grads = [
        np.bincount(features, row[word_ids], model.weights.shape[1])
        for row in residuals
    ]
    sequences = observed.reshape(config.sequences, config.words, -1)
    observed_transitions = np.einsum(
        "sti,stj->ij", sequences[:, :-1], sequences[:, 1:], optimize=True
    )
    return np.stack(weight_grads), observed_transitions - expected.transitions
