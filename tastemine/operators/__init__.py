"""DataFrame operators: every function takes and returns DataFrames and is independent of storage paths."""
