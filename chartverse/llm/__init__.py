"""Prepare text corpora for training language models.

Nothing else in the library imports this package. Its operators read the columns ``doc_id`` (an integer) and
``text`` unless documented otherwise. Null text is always treated as an empty string, and invalid UTF-8 bytes
as U+FFFD. Operators that add columns overwrite input columns of the same name and leave all others
unchanged. Empty input produces an empty result.
"""
