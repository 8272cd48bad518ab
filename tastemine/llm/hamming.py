"""Learned binary codes, and multi-index hashing to find every code within a given Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tastemine.llm.arrays import lengths_to_offsets, concat_ranges

_ROTATION_STEPS = 12


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as binary codes. Bit ``j`` is the sign of the dot product with column ``j`` of ``projection``."""

    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int, seed: int = 0) -> BinaryCoder:
        """Fit the projection to the normalized sample with iterative quantization (ITQ; Gong and Lazebnik, 2011).

        With fewer bits than dimensions, the principal subspace is rotated. With more, several randomly initialized
        rotations are concatenated. Vectors are not centered, so Hamming distance still approximates angular distance.
        """
        rng = np.random.default_rng(seed)
        blocks = []
        sample = normalize_rows(sample)
        components = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
        for start_bit in range(0, n_bits, len(components)):
            basis = components[:, : n_bits - start_bit]
            projected = sample @ basis
            rotation = np.linalg.qr(rng.normal(size=(basis.shape[1],) * 2))[0]
            for _ in range(_ROTATION_STEPS):
                u, _, vt = np.linalg.svd(
                    projected.T @ np.where(projected @ rotation >= 0, 1.0, -1.0)
                )
                rotation = u @ vt
            blocks.append(basis @ rotation)
        return cls(np.hstack(blocks))

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of booleans."""
        return normalize_rows(vectors) @ self.projection >= 0


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each non-zero row, rescaling first to avoid overflow and underflow when squaring."""
    scale = np.abs(vectors).max(axis=1)
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each non-zero row to unit length."""
    return vectors / norms(vectors)[:, None]


class MultiIndex:
    """A multi-index with one hash table per code substring (Norouzi, Punjani and Fleet, 2012).

    With ``m`` substrings, a code within distance ``r = m * a + b`` of the query is, by the pigeonhole principle, within
    ``a`` of it in one of the first ``b + 1`` substrings or within ``a - 1`` in another. Increasing the radius from
    ``r - 1`` to ``r`` therefore probes only one table, at one exact distance.
    """

    def __init__(self, bits: np.ndarray, substring_bits: int):
        self.n_bits = bits.shape[1]
        self._substring_bits = substring_bits
        self.n_tables = self.n_bits // substring_bits
        self._words = _words(bits).T.copy()
        keys = self._keys(bits).ravel()
        self._rows = np.argsort(keys, kind="stable") // self.n_tables
        self._sizes = np.bincount(keys, minlength=self.n_tables << substring_bits)
        self._firsts = lengths_to_offsets(self._sizes)
        self._places = np.empty(len(bits), np.intp)
        xor_masks = np.arange(2**substring_bits)
        self._flips = [
            xor_masks[np.bitwise_count(xor_masks) == distance]
            for distance in range(substring_bits + 1)
        ]

    def probes(self, bits: np.ndarray) -> Iterator[Probe]:
        """Create a ``Probe`` for each query code."""
        return (Probe(self, keys, words) for keys, words in self.codes(bits))

    def codes(self, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return each code's bucket keys and packed words, usable by a ``Probe`` on any index with the same layout."""
        return zip(self._keys(bits), _words(bits))

    def __len__(self) -> int:
        return self._words.shape[1]

    def look_up(
        self, keys: np.ndarray, radii: range, visited: np.ndarray
    ) -> np.ndarray:
        """Return the distinct rows not yet ``visited`` from the buckets probed at each of ``radii``."""
        buckets = np.concatenate(
            [keys[r % self.n_tables] ^ self._flips[r // self.n_tables] for r in radii]
        )
        rows = self._rows.take(
            concat_ranges(self._firsts.take(buckets), self._sizes.take(buckets))
        )
        rows = rows.compress(~visited.take(rows))
        self._places[rows] = positions = np.arange(len(rows))
        return rows.compress(self._places.take(rows) == positions)

    def distances(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from one packed code to the code of each of ``rows``."""
        return np.bitwise_count(self._words.take(rows, axis=1) ^ words[:, None]).sum(
            axis=0, dtype=np.int16
        )

    def _keys(self, bits: np.ndarray) -> np.ndarray:
        """Return each substring's bucket key: its integer value, with the table index in the high bits."""
        values = bits.reshape(len(bits), self.n_tables, self._substring_bits) @ (
            1 << np.arange(self._substring_bits)
        )
        return values + (np.arange(self.n_tables) << self._substring_bits)


class Probe:
    """An incremental radius search for one query code. ``touched`` holds the candidate rows visited so far."""

    def __init__(self, index: MultiIndex, keys: np.ndarray, words: np.ndarray):
        self.radius = -1
        self.touched = np.zeros(0, np.intp)
        self._index = index
        self._keys = keys
        self._words = words
        self._met = np.zeros(len(index), bool)
        self._distances = np.zeros(0, np.int16)

    def widen(self, radius: int) -> np.ndarray:
        """Expand the search to ``radius`` and return the rows within it that were outside the previous radius."""
        if len(self.touched) < len(self._index):
            candidates = self._index.look_up(
                self._keys, range(self.radius + 1, radius + 1), self._met
            )
            self._met[candidates] = True
            self.touched = np.append(self.touched, candidates)
            self._distances = np.append(
                self._distances, self._index.distances(self._words, candidates)
            )
        new_matches = self.touched.compress(
            (self._distances > self.radius) & (self._distances <= radius)
        )
        self.radius = radius
        return new_matches


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(
        np.uint64
    )
