"""The undirected co-rating graph, stored as ``(src, dst)`` with ``src < dst``, and its communities."""
