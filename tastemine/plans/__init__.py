"""Predefined analyses over a data directory.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write results also accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
