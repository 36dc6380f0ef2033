"""Operators that prepare text corpora: scoring, filtering, de-duplication, tokenizing and formatting.

Every operator takes and returns DataFrames.  ``jobs`` binds them to the tables of a
corpus folder (``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations``).
"""
