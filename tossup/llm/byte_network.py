"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Bytes are embedded, convolved with learned filters and
max-pooled within each chunk. The mean and maximum of those activations over all chunks feed one
hidden layer that outputs a probability. The mean captures how much of the text shows a feature,
and the maximum whether any part does.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tossup.llm.batches import lengths_to_offsets, concat_ranges

CHUNK_SIZE = 64
CHUNK_OVERLAP = 8

# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PAD_BYTE = b"\xff"
_CHUNK_BATCH_SIZE = 64
# Targets are moved this far from 0 and 1 to reduce overfitting.
_LABEL_SMOOTHING = 0.02


class Chunks(NamedTuple):
    """Text chunks, one per row of ``data``. Text ``i`` starts at row ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def covering(cls, texts: Sequence[bytes]) -> Chunks:
        """Split each text into overlapping chunks that cover all of its bytes."""
        padded = [text.ljust(CHUNK_SIZE, _PAD_BYTE) for text in texts]
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        counts = -(-(lengths - CHUNK_OVERLAP) // (CHUNK_SIZE - CHUNK_OVERLAP))
        starts = concat_ranges(np.zeros_like(counts), counts) * (
            CHUNK_SIZE - CHUNK_OVERLAP
        )
        starts = np.minimum(starts, np.repeat(lengths - CHUNK_SIZE, counts))
        starts += np.repeat(lengths_to_offsets(lengths)[:-1], counts)
        buffer = np.frombuffer(b"".join(padded), np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(buffer, CHUNK_SIZE)
        return cls(windows[starts], lengths_to_offsets(counts))


class ByteNetwork(NamedTuple):
    """Network weights. ``filters`` has shape (filters, width, embedding size)."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        seed: int = 0,
        n_filters: int = 32,
        width: int = 5,
        embed_dim: int = 8,
        n_hidden: int = 32,
    ) -> ByteNetwork:
        """Initialize random weights with a zero output layer, so that every text scores 0.5."""
        normal = np.random.default_rng(seed).normal
        weights = (
            normal(0, 0.5, (256, embed_dim)),
            normal(0, (width * embed_dim) ** -0.5, (n_filters, width, embed_dim)),
            np.full(n_filters, -1.0),
            normal(0, n_filters**-0.5, (2 * n_filters, n_hidden)),
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks = Chunks.covering(texts)
        chunk_max = np.concatenate(
            [responses.max(axis=2).T for responses in self._responses(chunks)]
        )
        return self._combine(chunk_max + self.filter_bias, chunks.offsets)[-1]

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> ByteNetwork:
        """Return the gradient of the mean cross-entropy, with the same shapes as the weights."""
        chunks = Chunks.covering(texts)
        max_positions = np.concatenate(
            [responses.argmax(axis=2).T for responses in self._responses(chunks)]
        )
        rows = np.arange(len(max_positions))[:, None, None]
        max_windows = chunks.data[
            rows, max_positions[:, :, None] + np.arange(self.filters.shape[1])
        ]
        embedded = self.embedding[max_windows]
        chunk_max = np.einsum("cfwd,fwd->cf", embedded, self.filters) + self.filter_bias
        pooled, activations, probability = self._combine(chunk_max, chunks.offsets)

        d_logit = (probability - labels) / len(labels)
        d_hidden = np.outer(d_logit, self.output) * (activations > 0)
        counts = np.diff(chunks.offsets)
        d_mean, d_max = np.hsplit(
            np.repeat(d_hidden @ self.hidden.T, counts, axis=0), 2
        )
        is_max = chunk_max == np.repeat(np.hsplit(pooled, 2)[1], counts, axis=0)
        ties = np.repeat(
            np.add.reduceat(is_max, chunks.offsets[:-1], dtype=int), counts, axis=0
        )
        d_chunk_max = (
            d_mean / np.repeat(counts, counts)[:, None] + d_max * is_max / ties
        )

        # Accumulate the gradient by filter, tap and byte value.
        n_filters, width, _ = self.filters.shape
        taps = np.arange(n_filters * width).reshape(n_filters, width)
        byte_grads = np.bincount(
            (taps * 256 + max_windows).ravel(),
            np.repeat(d_chunk_max, width),
            taps.size * 256,
        ).reshape(n_filters, width, 256)
        return ByteNetwork(
            embedding=np.einsum("fwb,fwd->bd", byte_grads, self.filters),
            filters=byte_grads @ self.embedding,
            filter_bias=d_chunk_max.sum(axis=0),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=activations.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )

    def _responses(self, chunks: Chunks) -> Iterator[np.ndarray]:
        """Yield filter responses of shape (filters, chunks, positions) in cache-sized batches."""
        n_filters, width, embed_dim = self.filters.shape
        embedding_t = np.ascontiguousarray(self.embedding.T)
        n_positions = CHUNK_SIZE - width + 1
        for start in range(0, len(chunks.data), _CHUNK_BATCH_SIZE):
            embedded = embedding_t.take(
                chunks.data[start : start + _CHUNK_BATCH_SIZE], axis=1
            )
            windows = np.concatenate(
                [embedded[:, :, tap : tap + n_positions] for tap in range(width)]
            )
            responses = self.filters.reshape(n_filters, -1) @ windows.reshape(
                width * embed_dim, -1
            )
            yield responses.reshape(n_filters, -1, n_positions)

    def _combine(
        self, chunk_max: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pooled features, hidden activations and probability for each text."""
        mean = (
            np.add.reduceat(chunk_max, offsets[:-1], dtype=float)
            / np.diff(offsets)[:, None]
        )
        pooled = np.hstack([mean, np.maximum.reduceat(chunk_max, offsets[:-1])])
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        logit = activations @ self.output + self.output_bias
        return pooled, activations, np.exp(-np.logaddexp(0, -logit))


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int = 500,
    batch_size: int = 32,
    batch_bytes: int = 1 << 18,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam on random batches of whole texts, decaying the learning rate to 0.

    Sampling is class-balanced, so the probabilities assume equal priors however imbalanced the
    examples are. No more texts are added to a batch once it reaches ``batch_bytes``.
    """
    network = ByteNetwork.untrained(seed)
    rng = np.random.default_rng(seed)
    if not len(texts):
        return network
    sample_weights = 1 / np.bincount(labels)[labels]
    sizes = np.fromiter(map(len, texts), np.int64)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in network]
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(texts), batch_size, p=sample_weights / sample_weights.sum()
        )
        batch = batch[lengths_to_offsets(sizes[batch])[:-1] < batch_bytes]
        targets = np.abs(labels[batch] - _LABEL_SMOOTHING)
        gradient = network.gradient([texts[i] for i in batch], targets)
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, grad, (first_moment, second_moment) in zip(
            network, gradient, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
