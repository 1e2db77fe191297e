"""Operators that turn a text corpus into training data for language models.

Operators take and return DataFrames. A corpus has the columns ``doc_id`` (integer) and ``text``.
The jobs in ``queries`` run each operator on a directory of tables.
"""
