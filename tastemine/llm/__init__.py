"""Operators that prepare text corpora for training language models.

Each module contains either one DataFrame-to-DataFrame operator or shared helpers. ``queries`` applies the operators to
a data folder, and this package's README.md documents them. Nothing else in the library depends on this package.
"""
