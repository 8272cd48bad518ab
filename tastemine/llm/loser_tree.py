"""K-way merge of sorted string runs using LCP-aware loser trees, which avoid recomparing known prefixes.

Each string carries the length of its longest common prefix (LCP) with its predecessor in the run, and each tree node
stores the LCP of its loser with the string that beat it (Bingmann, Eberle and Sanders, 2017). In any comparison, both
LCPs are then relative to the most recently emitted string. The longer LCP wins without reading any bytes; only ties
need a byte comparison, which starts at that offset.

A single tree is sequential, so the runs are partitioned into many key ranges whose trees advance in vectorized steps.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tastemine.llm.arrays import changes, lengths_to_offsets

FAN_IN = 16
# Approximate number of strings merged per tree.
_TREE_STRINGS = 64
_SAMPLE_STEP = 8
# Sentinel LCP for an exhausted run, which loses every comparison.
_EXHAUSTED = -1


def merge_runs(
    keys: np.ndarray, lcp: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the permutation that sorts ``keys``, along with the LCP array in that order.

    ``keys`` holds one zero-padded string per row. Runs are stored consecutively, and ``run_ids`` numbers them from 0.
    """
    strings = as_byte_strings(keys)
    comparator = _KeyComparator(keys)
    stride = _TREE_STRINGS // _SAMPLE_STEP
    splitters = np.sort(strings[::_SAMPLE_STEP])[stride::stride]
    range_ids = np.searchsorted(splitters, strings)
    order = np.arange(len(keys))
    while len(run_ids) and run_ids[-1]:
        n_leaves = min(FAN_IN, 1 << int(run_ids[-1]).bit_length())
        n_output_runs = run_ids[-1] // n_leaves + 1
        trees_per_run = len(splitters) // n_output_runs + 1
        tree_ids = (
            run_ids // n_leaves * trees_per_run + range_ids[order] // n_output_runs
        )
        order, lcp = _merge_level(
            comparator, order, lcp, tree_ids, run_ids % n_leaves, n_leaves
        )
        run_ids = run_ids // n_leaves
    return order, lcp


def as_byte_strings(keys: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy sorts and searches bytewise."""
    return keys.view(f"S{keys.shape[1]}").ravel()


class _KeyComparator:
    """Compares rows of a byte matrix, starting at a given offset."""

    def __init__(self, keys: np.ndarray):
        self._width = keys.shape[1]
        self._bytes = np.concatenate(
            [keys.ravel(), np.zeros(self._width + 8, np.uint8)]
        )
        self._words = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        self._rows = sliding_window_view(self._bytes, self._width)

    def compare(
        self, left: np.ndarray, right: np.ndarray, offset: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's LCP and whether the left key sorts first. Equal keys may be ordered either way."""
        left = left * self._width
        right = right * self._width
        diff_bits = self._words[left + offset] ^ self._words[right + offset]
        lcp = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ).astype(np.int16)
        if len(tied := np.flatnonzero(diff_bits == 0)):
            mismatches = (
                self._rows[left[tied] + lcp[tied]]
                != self._rows[right[tied] + lcp[tied]]
            )
            mismatches[:, -1] = True
            lcp[tied] += mismatches.argmax(axis=1)
        lcp = np.minimum(lcp, self._width)
        return lcp, self._bytes[left + lcp] < self._bytes[right + lcp]


def _merge_level(
    comparator: _KeyComparator,
    rows: np.ndarray,
    lcp: np.ndarray,
    tree_ids: np.ndarray,
    leaf_ids: np.ndarray,
    n_leaves: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs assigned to each tree's leaves. Returns the merged rows and their LCPs, ordered by tree."""

    def select_winners(
        candidate: np.ndarray,
        candidate_lcp: np.ndarray,
        stored: np.ndarray,
        stored_lcp: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        stored_wins = stored_lcp > candidate_lcp
        loser_lcp = np.minimum(candidate_lcp, stored_lcp)
        tied = np.flatnonzero((candidate_lcp == stored_lcp) & (loser_lcp != _EXHAUSTED))
        result = comparator.compare(
            rows[stored[tied]], rows[candidate[tied]], loser_lcp[tied]
        )
        loser_lcp[tied], stored_wins[tied] = result
        swap_delta = (stored - candidate) * stored_wins
        return (
            candidate + swap_delta,
            np.maximum(candidate_lcp, stored_lcp),
            stored - swap_delta,
            loser_lcp,
        )

    # Assign slots by descending tree size, so that the active trees always form a prefix.
    sizes = np.bincount(tree_ids)
    size_order = np.argsort(-sizes)
    out_offsets, sizes, n_trees = (
        lengths_to_offsets(sizes)[size_order],
        sizes[size_order],
        len(sizes),
    )
    run_starts = np.flatnonzero(changes(tree_ids, leaf_ids))
    next_lcp = np.roll(lcp, -1).astype(np.int16)
    next_lcp[run_starts - 1] = _EXHAUSTED

    # Node n of the tree in slot t is at index n * n_trees + t. The root is node 1; leaves follow the internal nodes.
    loser, winner = np.zeros((2, n_leaves * n_trees), np.int64)
    loser_lcp, winner_lcp = np.full((2, n_leaves * n_trees), _EXHAUSTED, np.int16)
    leaf_idx = (
        leaf_ids[run_starts] * n_trees + np.argsort(size_order)[tree_ids[run_starts]]
    )
    winner[leaf_idx], winner_lcp[leaf_idx] = run_starts, 0
    while len(winner) > n_trees:
        level = slice(len(winner) // 2, len(winner))
        children = [
            arr.reshape(-1, 2, n_trees)[:, side].ravel()
            for side in (0, 1)
            for arr in (winner, winner_lcp)
        ]
        winner, winner_lcp, loser[level], loser_lcp[level] = select_winners(*children)

    merged = np.empty_like(rows)
    merged_lcp = np.empty(len(rows), np.int16)
    for step, n_active in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
        winner, out_idx, slots = (
            winner[:n_active],
            out_offsets[:n_active] + step,
            np.arange(n_active),
        )
        merged[out_idx], merged_lcp[out_idx] = rows[winner], winner_lcp[:n_active]
        node, winner_lcp, winner = (
            leaf_ids[winner] + n_leaves,
            next_lcp[winner],
            winner + 1,
        )
        for _ in range(n_leaves.bit_length() - 1):
            node >>= 1
            node_idx = node * n_trees + slots
            result = select_winners(
                winner, winner_lcp, loser[node_idx], loser_lcp[node_idx]
            )
            winner, winner_lcp, loser[node_idx], loser_lcp[node_idx] = result

    boundaries = out_offsets[(sizes > 0) & (out_offsets > 0)]
    merged_lcp[boundaries] = comparator.compare(
        merged[boundaries - 1], merged[boundaries], 0
    )[0]
    return merged, merged_lcp
