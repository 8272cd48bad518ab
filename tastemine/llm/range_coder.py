"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict each id. The order-0 model uses the frequencies of all ids seen so far. The order-1 and order-2
models each predict a single id from a context of the previous one or two ids. Their probabilities are mixed with
weights learned per combination of prediction confidences, and the mixture drives a range coder. Probabilities and coder
state are represented as integers.

Each block starts from a fresh model, so it can be decoded independently. It is split into lanes of consecutive ids that
share the model but have separate coders, so one vectorized NumPy step codes one id from every lane.

Block layout, in little-endian 32-bit words:

- Header: the magic ``TID1``, the alphabet size, the number of ids, the number of lanes and the CRC-32 of the ids.
- The word count of each lane.
- The encoded words of each lane.
- The CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tastemine.llm.arrays import lengths_to_offsets

MAGIC = b"TID1"
MAX_ALPHABET = 2**19

_HEADER_FORMAT = "<4s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAX_LANES = 8192
_MIN_IDS_PER_LANE = 256

# Order-0 frequencies sum to at most 2**20 and mixing weights to at most 2**8.
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_CONTEXT_BITS = 18
_REFRESH_STEPS = 64
_MIXER_STATES = 64

# The coder keeps 62 bits of state and renormalizes by emitting a word when its range drops below 2**30.
_LOW_BITS = 30
_WORD_BITS = 32


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails checksum validation."""


class _AdaptiveModel:
    """Adaptive probability model used by both encoder and decoder. Each step calls ``predict``, then ``accept``."""

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._counts = np.zeros(alphabet_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._step = 0
        self._refresh()
        # Prediction table: each entry is 4 * id + confidence (0 to 3). Order-2 slots follow the order-1 slots.
        self._bets = np.zeros(alphabet_size + 2**_CONTEXT_BITS, np.int32)
        self._slots = np.repeat([[0], [alphabet_size]], n_lanes, axis=1)
        self._on_streak = np.zeros(n_lanes, bool)
        self._wins = np.ones((3, _MIXER_STATES), np.int64)

    def predict(self) -> None:
        """Look up each lane's order-1 and order-2 predictions, and the three mixing weights for their confidences."""
        self._held = self._bets.take(self._slots)
        self._guesses, self._confidence = self._held >> 2, self._held & 3
        flags = (self._guesses[0] == self._guesses[1]).view(
            np.uint8
        ) * 16 + self._on_streak.view(np.uint8) * 32
        self._state = (self._confidence[0] + 4 * self._confidence[1] + flags).astype(
            np.int64
        )
        weights = self._wins * (2**_WEIGHT_BITS - 1) // self._wins.sum(axis=0)
        weights[0] = 2**_WEIGHT_BITS - weights[1] - weights[2]
        weights[1:] <<= _FREQUENCY_BITS
        weights = weights.astype(np.int32).take(self._state, axis=1)
        self._base_weight, self._stakes = weights[0], weights[1:]

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain ``targets``.

        The extra probability mass given to a predicted id lies at the start of that id's interval.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        order2_first = self._guesses[1] < self._guesses[0]
        mass_starts = self._base_weight * self._starts.take(self._guesses)
        mass_starts[0] += self._stakes[1] * order2_first
        mass_starts[1] += self._stakes[0] * ~order2_first
        mass_below = np.minimum(np.maximum(targets - mass_starts, 0), self._stakes)
        return self._id_at.take(
            ((targets - mass_below[0] - mass_below[1]) / self._base_weight).astype(
                np.int64
            ),
            mode="clip",
        )

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval under the current prediction, and update the model."""
        hits = self._guesses == ids
        mass_below = self._stakes * (self._guesses < ids)
        hit_mass = self._stakes * hits
        ids_int64 = ids.astype(np.int64)
        starts = (
            self._base_weight * self._starts.take(ids_int64)
            + mass_below[0]
            + mass_below[1]
        )
        sizes = (
            self._base_weight * self._frequencies.take(ids_int64)
            + hit_mass[0]
            + hit_mass[1]
        )
        self._learn(ids, ids_int64, hits)
        return starts, sizes

    def _learn(self, ids: np.ndarray, ids_int64: np.ndarray, hits: np.ndarray) -> None:
        best_order = np.maximum(hits[0].view(np.uint8), hits[1].view(np.uint8) * 2)
        self._wins -= self._wins >> 6
        self._wins += np.bincount(
            best_order * _MIXER_STATES + self._state, minlength=self._wins.size
        ).reshape(3, -1)
        self._on_streak = hits[1]

        # Increment confidence on a hit and decrement it on a miss. A miss at zero confidence replaces the prediction.
        has_confidence = self._confidence > 0
        updated = self._held + (
            (hits & (self._confidence < 3)).view(np.int8)
            - (has_confidence & ~hits).view(np.int8)
        )
        # When several lanes share a slot, ``put`` keeps the last lane's update.
        self._bets.put(
            self._slots, updated + ((ids << 2) - updated) * ~(hits | has_confidence)
        )
        context_hash = (self._slots[0] * 0x2545F491 + ids_int64 * 0x9E3779B1) >> (
            32 - _CONTEXT_BITS
        )
        self._slots[0], self._slots[1] = ids_int64, len(self._counts) + (
            context_hash & (2**_CONTEXT_BITS - 1)
        )

        self._uncounted.append(ids_int64)
        self._step += 1
        if self._step.bit_count() == 1 or self._step % _REFRESH_STEPS == 0:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._refresh()

    def _refresh(self) -> None:
        """Rescale the order-0 counts into frequencies, giving every id a frequency of at least 1."""
        smoothed = 16 * self._counts + 1
        self._frequencies = (
            1 + smoothed * (2**_FREQUENCY_BITS - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._starts = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._id_at: np.ndarray | None = None


def encode_block(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Compress ids in the range ``[0, alphabet_size)`` into one self-contained block."""
    if not 0 < alphabet_size <= MAX_ALPHABET or (
        len(ids) and not 0 <= ids.min() <= ids.max() < alphabet_size
    ):
        raise ValueError(
            f"ids must lie below the size of the alphabet, which can be at most {MAX_ALPHABET}"
        )
    n_lanes = min(max(len(ids) // _MIN_IDS_PER_LANE, 1), _MAX_LANES)
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, -len(ids) % n_lanes))
        .reshape(n_lanes, -1)
        .T.copy()
    )
    model = _AdaptiveModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << (_LOW_BITS + _WORD_BITS))
    high_words = np.empty((len(ids_by_step) + 1, n_lanes), np.int64)
    emit_mask = np.ones((len(ids_by_step) + 1, n_lanes), bool)
    for step, step_ids in enumerate(ids_by_step):
        model.predict()
        starts, sizes = model.accept(step_ids)
        scale = width >> _TOTAL_BITS
        low += scale * starts
        width = scale * sizes
        high_words[step], emit_mask[step] = low >> _LOW_BITS, width < 1 << _LOW_BITS
        renorm_lanes = np.flatnonzero(emit_mask[step])
        low[renorm_lanes] = (low[renorm_lanes] & (2**_LOW_BITS - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    high_words[-1] = (low + 2**_LOW_BITS - 1) >> _LOW_BITS

    words = high_words.T[emit_mask.T]
    while len(carry_indices := np.flatnonzero(words >> _WORD_BITS)):
        words[carry_indices] -= 2**_WORD_BITS
        words[carry_indices - 1] += 1
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        alphabet_size,
        len(ids),
        n_lanes,
        zlib.crc32(ids.astype("<u4")),
    )
    body = (
        header + np.concatenate([emit_mask.sum(axis=0), words]).astype("<u4").tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian unsigned 32-bit ids. Raises ``CorruptBlockError`` if the block is corrupt."""
    if len(block) < _HEADER_BYTES + 4 or block[:4] != MAGIC:
        raise CorruptBlockError("not a block of token ids")
    if zlib.crc32(block[:-4]) != int.from_bytes(block[-4:], "little"):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, alphabet_size, n_ids, n_lanes, checksum = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    n_words, words = np.split(
        np.frombuffer(block[_HEADER_BYTES:-4], "<u4").astype(np.int64), [n_lanes]
    )
    # Pad each lane with a zero word, because the decoder reads past the last word the encoder wrote.
    words = np.insert(words, lengths_to_offsets(n_words)[1:], 0)
    cursor = lengths_to_offsets(n_words + 1)[:-1]
    lookahead = words[:-1] << _LOW_BITS | words[1:] >> (_WORD_BITS - _LOW_BITS)
    code = lookahead[cursor]
    width = np.full(n_lanes, 1 << (_LOW_BITS + _WORD_BITS))
    model = _AdaptiveModel(alphabet_size, n_lanes)
    ids_by_step = np.empty((-(-n_ids // n_lanes), n_lanes), np.int32)
    for step_ids in ids_by_step:
        model.predict()
        scale = width >> _TOTAL_BITS
        step_ids[:] = model.locate((code // scale).astype(np.int32))
        starts, sizes = model.accept(step_ids)
        code -= scale * starts
        width = scale * sizes
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        cursor[renorm_lanes] += 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | lookahead[
            cursor[renorm_lanes]
        ] & (2**_WORD_BITS - 1)
        width[renorm_lanes] <<= _WORD_BITS
    ids = ids_by_step.T.astype("<u4", order="C").ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
