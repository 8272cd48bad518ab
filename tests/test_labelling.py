"""Test task-local connected-component labeling and its memory usage. All edges are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tastemine.operators.graph.components import _label_batches
from tests import brute_force


def iter_edge_batches(edges):
    for chunk in np.array_split(edges, 40, axis=1):
        yield pa.record_batch({"src": chunk[0], "dst": chunk[1]})


def test_labels_and_degrees_match_brute_force():
    rng = np.random.default_rng(1)
    edges = sorted(
        {
            (a, b)
            for a, b in ((rng.integers(0, 400, (600, 2)) - 200) * 2**40).tolist()
            if a < b
        }
    )
    actual = pa.Table.from_batches(
        _label_batches(10**6, iter_edge_batches(np.array(edges).T))
    ).to_pylist()
    component = brute_force.components(edges)
    neighbors = brute_force.adjacency(edges)
    assert [tuple(row.values()) for row in actual] == [
        (v, component[v], len(neighbors[v])) for v in sorted(neighbors)
    ]


def test_peak_memory_is_bounded_by_edge_buffer_size_regardless_of_input_size():
    task_edges = 200_000
    for n_edges in (task_edges, 8 * task_edges):
        edges = np.random.default_rng(2).integers(0, 3 * task_edges, (2, n_edges))
        tracemalloc.start()
        try:
            labeled_batches = _label_batches(task_edges - 1, iter_edge_batches(edges))
            assert (
                sum(batch["degree"].to_numpy().sum() for batch in labeled_batches)
                == 2 * n_edges
            )
            assert tracemalloc.get_traced_memory()[1] < 4 * 16 * task_edges
        finally:
            tracemalloc.stop()
