"""Readers for typed tables and delimited text."""
