"""Recompression (Jeż, 2016): repeated run and pair compression that parses equal substrings consistently.

Each round first replaces every maximal run of one symbol with a new symbol. It then classifies symbols as left or
right, and merges each left symbol that is followed by a right symbol. These pairs cannot overlap, so the surrounding
context affects how a substring is compressed only at its two ends. The rest, its interior, is identical wherever the
substring occurs.

Symbol ids and left/right assignments are derived from content hashes. They are therefore consistent across tasks
without shuffling a dictionary, and all rounds run in a single pass over the corpus.
"""

from __future__ import annotations

import numpy as np

from tastemine.llm.arrays import GOLDEN_GAMMA, changes, lengths_to_offsets, mix64

# A window advances to the next round only if its interior would retain at least this many symbols.
INTERIOR_SYMBOLS = 7
_POSITION_BITS = 31
_TIE_BITS = 16


def window_symbols(
    tokens: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one high-level symbol for each window of ``length`` tokens, and the token offset where it starts.

    The symbol is the hash of the adjacent pair that spans the most tokens in the window's final interior, so it depends
    only on the window's tokens. Overlapping windows usually select the same one, so a text has far fewer symbols than
    windows.
    """
    if length == 1:
        return tokens[starts], starts
    symbols = tokens
    weights = np.ones(len(tokens), np.int64)
    pair_hashes = np.empty(len(starts), np.uint64)
    positions = np.empty_like(starts)
    active_windows = np.arange(len(starts))
    first = starts
    last = starts + length - 1
    level = 0
    while len(active_windows):
        next_symbols, next_weights, first_map, last_map = compress_round(
            symbols, weights, level
        )
        next_first = first_map[first]
        next_last = last_map[last]
        can_advance = next_last - next_first + 1 >= INTERIOR_SYMBOLS
        if not can_advance.all():
            done = np.flatnonzero(~can_advance)
            advancing = np.flatnonzero(can_advance)
            pair_hashes[active_windows[done]], positions[active_windows[done]] = (
                _heaviest_pairs(symbols, weights, first[done], last[done])
            )
            active_windows = active_windows[advancing]
            next_first = next_first[advancing]
            next_last = next_last[advancing]
        symbols = next_symbols
        weights = next_weights
        first = next_first
        last = next_last
        level = level + 1
    return pair_hashes, positions


def compress_round(
    symbols: np.ndarray, weights: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Apply run compression, then pair compression. ``weights`` is the number of tokens each symbol covers.

    Returns the new symbols, the new weights, and two arrays that map an interior's old first and last positions to its
    new ones.
    """
    is_run_start = changes(symbols)
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    run_lengths = np.diff(run_starts, append=len(symbols))
    symbols = symbols[run_starts]
    weights = weights[run_starts] * run_lengths
    long_runs = np.flatnonzero(run_lengths > 1)
    symbols[long_runs] = _hash_pair(
        symbols[long_runs], run_lengths[long_runs].view(np.uint64)
    )

    is_left = mix64(symbols + np.uint64(level)).view(np.int64) < 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    symbols[pair_starts] = _hash_pair(symbols[pair_starts], symbols[pair_starts + 1])
    weights[pair_starts] += weights[pair_starts + 1]
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[pair_starts + 1] = False
    parent = np.cumsum(keep_mask) - 1
    keep_indices = np.flatnonzero(keep_mask)

    # Trim an interior's boundary runs, which may extend beyond it, then any symbols that may pair across the boundary.
    first_map = (parent + ~is_left).take(run_ids + 1, mode="clip")
    last_map = (parent - is_left).take(run_ids - 1, mode="clip")
    return symbols[keep_indices], weights[keep_indices], first_map, last_map


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * GOLDEN_GAMMA + right)


def _heaviest_pairs(
    symbols: np.ndarray, weights: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and token offset of the maximum-weight pair in each ``[first, last]``, using a sparse table."""
    pair_hashes = _hash_pair(symbols[:-1], symbols[1:])
    tiebreakers = (pair_hashes >> np.uint64(64 - _TIE_BITS)).view(np.int64)
    levels = np.frexp(last - first)[1].astype(np.int64) - 1
    table = np.zeros((levels.max() + 1, len(pair_hashes)), np.int64)
    table[0] = (
        (weights[:-1] + weights[1:]) << _TIE_BITS | tiebreakers
    ) << _POSITION_BITS | np.arange(len(pair_hashes))
    for level in range(len(table) - 1):
        stride = 1 << level
        np.maximum(
            table[level, :-stride],
            table[level, stride:],
            out=table[level + 1, :-stride],
        )
    row_offsets = levels * len(pair_hashes)
    best = np.maximum(
        table.take(row_offsets + first), table.take(row_offsets + last - (1 << levels))
    ) & (2**_POSITION_BITS - 1)
    return pair_hashes[best], lengths_to_offsets(weights)[best]
