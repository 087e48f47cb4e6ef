"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have an integer ``doc_id``, a ``text`` and, where
an operator requires it, a ``source``. A *word* is a run of characters other than ASCII whitespace.
"""
