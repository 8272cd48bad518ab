"""A small byte-level convolutional network for binary text classification.

Each byte is embedded together with a flag that marks whether the 16-byte n-gram starting there occurred earlier in the
text; filters only a few bytes wide could not detect repetition otherwise. Convolution outputs are max-pooled over
chunks with 50% overlap. The mean and the maximum over all chunks feed a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tastemine.llm.arrays import GOLDEN_GAMMA, changes, sliding_byte_view

FILTERS = 16
FILTER_BYTES = 4
EMBEDDING = 8
# Pooling stride. Each chunk (pooling window) spans two tiles.
TILE_BYTES = 32
# Longer texts are convolved in sections of this size, a multiple of TILE_BYTES. This does not affect scores.
SECTION_BYTES = 2**16

_REPEAT_BYTES = 16
_REPEATED = 256
_PADDING = 512
# Approximate upper bound on the number of positions sorted at once during repeat detection.
_SORTED_PLACES = 2**21


@dataclass(frozen=True)
class ByteConvNet:
    """The network's weights. ``train`` updates the arrays in place."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, seed: int = 0) -> ByteConvNet:
        """Create a network with random filters and an output layer that predicts ``prior`` for every text."""
        rng = np.random.default_rng(seed)
        return cls(
            embedding=rng.normal(0, 0.1, (_PADDING + 1, EMBEDDING)),
            filters=rng.normal(
                0,
                (FILTER_BYTES * EMBEDDING) ** -0.5,
                (FILTER_BYTES, EMBEDDING, FILTERS),
            ),
            filter_bias=np.zeros(FILTERS),
            output=np.zeros((2, FILTERS)),
            output_bias=np.array([np.log(prior / (1 - prior))]),
        )

    @property
    def is_constant(self) -> bool:
        """Whether the network predicts the same probability for every text, as it does before training."""
        return not self.output.any()

    def weights(self) -> list[np.ndarray]:
        """Return all weight arrays, in the same order as ``gradients``."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, independently of the rest of the batch."""
        lookup = self._taps()
        maxima = (
            np.concatenate(
                [_convolve(lookup, tiles).max(axis=0) for tiles in tile_text(text)]
            )
            for text in texts
        )
        return np.array(
            [self._probability(self._chunk_features(tile_max)) for tile_max in maxima],
            np.float64,
        )

    def gradients(self, examples: Sequence[tuple[np.ndarray, int]]) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over ``(tiles, label)`` examples."""
        lookup = self._taps()
        filter_idx = np.arange(FILTERS)
        grad_lookup = np.zeros(lookup.shape)
        grad_filter_bias, grad_output, grad_output_bias = (
            np.zeros_like(weight) for weight in self.weights()[2:]
        )
        for tiles, label in examples:
            conv_out = _convolve(lookup, tiles)
            tile_max = conv_out.max(axis=0)
            chunks = self._chunk_features(tile_max)
            grad_logit = (self._probability(chunks) - label) / len(examples)
            grad_output += grad_logit * np.array(
                [chunks.mean(axis=0), chunks.max(axis=0)]
            )
            grad_output_bias += grad_logit
            grad_chunks = np.tile(
                grad_logit * self.output[0] / len(chunks), (len(chunks), 1)
            )
            grad_chunks[chunks.argmax(axis=0), filter_idx] += (
                grad_logit * self.output[1]
            )
            grad_chunks *= 1 - chunks**2
            grad_filter_bias += grad_chunks.sum(axis=0)
            # Backpropagate through max pooling: the argmax is in either the first or the second tile of each chunk.
            tile_idx = np.arange(len(chunks))[:, None] + (
                tile_max[-len(chunks) :] > tile_max[: len(chunks)]
            )
            max_pos = (conv_out == tile_max).argmax(axis=0)[tile_idx, filter_idx]
            for offset in range(FILTER_BYTES):
                flat_idx = (
                    tiles[max_pos + offset, tile_idx] * FILTERS + filter_idx
                ).ravel()
                np.add.at(grad_lookup[offset].ravel(), flat_idx, grad_chunks.ravel())
        grad_embedding = np.einsum("wsf,wef->se", grad_lookup, self.filters)
        return [
            grad_embedding,
            self.embedding.T @ grad_lookup,
            grad_filter_bias,
            grad_output,
            grad_output_bias,
        ]

    def _taps(self) -> np.ndarray:
        """Precompute each token's contribution per filter and kernel offset, reducing convolution to table lookups."""
        return (self.embedding @ self.filters).astype(np.float32)

    def _chunk_features(self, tile_max: np.ndarray) -> np.ndarray:
        pooled = (
            np.maximum(tile_max[:-1], tile_max[1:]) if len(tile_max) > 1 else tile_max
        )
        return np.tanh(pooled + self.filter_bias)

    def _probability(self, chunks: np.ndarray) -> float:
        logit = (
            chunks.mean(axis=0) @ self.output[0]
            + chunks.max(axis=0) @ self.output[1]
            + self.output_bias[0]
        )
        return 0.5 + 0.5 * np.tanh(logit / 2)


def tile_text(text: bytes) -> Iterator[np.ndarray]:
    """Yield a matrix of token ids per section. Each column holds one tile plus the overlap that the filters need."""
    data = np.frombuffer(text, np.uint8)
    is_repeat = _repeat_mask(data)
    for start in range(0, max(len(data), 1), SECTION_BYTES):
        section = data[start : start + SECTION_BYTES + FILTER_BYTES - 1]
        n_tiles = max(1, -(-min(len(section), SECTION_BYTES) // TILE_BYTES))
        token_ids = np.full(n_tiles * TILE_BYTES + FILTER_BYTES - 1, _PADDING, np.int16)
        token_ids[: len(section)] = section
        token_ids[np.flatnonzero(is_repeat[start : start + len(section)])] += _REPEATED
        yield sliding_window_view(token_ids, TILE_BYTES + FILTER_BYTES - 1)[
            ::TILE_BYTES
        ].T


def train(
    texts: Sequence[bytes],
    labels: Sequence[int],
    steps: int,
    batch_size: int = 16,
    lr: float = 0.03,
    seed: int = 0,
) -> ByteConvNet:
    """Train a network with Adam. If either class is missing, return one that predicts the smoothed positive rate.

    Batches are class-balanced, so the output bias is corrected afterwards to match the true class prior.
    """
    class_indices = [np.flatnonzero(np.asarray(labels) == label) for label in (0, 1)]
    n_negative, n_positive = map(len, class_indices)
    if not (n_negative and n_positive):
        return ByteConvNet.untrained(
            (n_positive + 0.5) / (n_negative + n_positive + 1), seed
        )
    model = ByteConvNet.untrained(0.5, seed)
    rng = np.random.default_rng(seed)
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in model.weights()
    ]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        gradients = model.gradients(
            [(np.hstack(list(tile_text(texts[i]))), labels[i]) for i in batch]
        )
        step_size = (
            lr
            * min(1.0, 2 * (1 - (step - 1) / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            model.weights(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
    model.output_bias[0] += np.log(n_positive / n_negative)
    return model


def _convolve(lookup: np.ndarray, tiles: np.ndarray) -> np.ndarray:
    """Apply every filter at every position of every tile. The result has shape ``(position, tile, filter)``."""
    token_ids = np.ascontiguousarray(tiles, np.intp)
    conv_out = lookup[0].take(token_ids[:TILE_BYTES], axis=0)
    for offset in range(1, FILTER_BYTES):
        conv_out += lookup[offset].take(token_ids[offset : offset + TILE_BYTES], axis=0)
    return conv_out


def _repeat_mask(data: np.ndarray) -> np.ndarray:
    """Flag each position whose 16-byte n-gram also occurs at an earlier position in the text.

    Long texts take two passes: one within each block, then one over the unflagged positions, a hash bucket at a time.
    """
    words = sliding_byte_view(data, "<u8")
    is_repeat = np.zeros(max(len(data) - _REPEAT_BYTES + 1, 0), bool)
    halves = (words[: len(is_repeat)], words[8 : 8 + len(is_repeat)])
    starts = range(0, len(is_repeat), _SORTED_PLACES)
    bucket_ids = []
    for start in starts:
        low, high = (half[start : start + _SORTED_PLACES] for half in halves)
        is_repeat[start + _find_duplicate_rows(low, high)] = True
        if len(starts) > 1:
            bucket_ids.append(
                ((_hashes(low, high) >> np.uint64(32)) % np.uint64(len(starts))).astype(
                    np.uint16
                )
            )
    for bucket in range(len(bucket_ids)):
        positions = np.flatnonzero(
            np.concatenate([block == bucket for block in bucket_ids]) & ~is_repeat
        )
        is_repeat[
            positions[_find_duplicate_rows(*(half[positions] for half in halves))]
        ] = True
    return is_repeat


def _find_duplicate_rows(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the indices of rows that duplicate an earlier row. Sorts by hash, and by value only on a collision."""
    index_mask = np.uint64(2 ** len(low).bit_length() - 1)
    keys = np.sort(
        _hashes(low, high) & ~index_mask | np.arange(len(low), dtype=np.uint64)
    )
    hash_matches = np.flatnonzero(keys[1:] ^ keys[:-1] <= index_mask)
    earlier, later = (
        (keys[hash_matches + offset] & index_mask).astype(np.intp) for offset in (0, 1)
    )
    if (
        not len(hash_matches)
        or ((low[earlier] == low[later]) & (high[earlier] == high[later])).all()
    ):
        return later
    candidates = np.union1d(earlier, later)
    order = candidates[np.lexsort((low[candidates], high[candidates]))]
    return order[~changes(low[order], high[order])]


def _hashes(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    mixed = low * GOLDEN_GAMMA
    return ((mixed ^ mixed >> np.uint64(32)) + high) * GOLDEN_GAMMA
