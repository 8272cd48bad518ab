"""End-to-end jobs that read from input paths and write to an output folder.

Inputs are text files or Parquet line tables (see ``sources.lines``). Every job quarantines invalid lines under
``rejected_*``, fully overwrites its results on rerun, and returns its main result as a persisted table.
"""
