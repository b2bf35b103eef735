"""Operators for preparing language model training data from a table of raw documents.

Operators read the ``doc_id`` and ``text`` columns, plus any columns named in their arguments. Other
columns are ignored, so their names cannot collide with output columns. No other part of the library
imports this package.
"""
