"""Operators that transform a DataFrame of documents into training data for language models.

A document is a row with a ``text`` column. Operators that compare documents also need an integer ``doc_id``.
Unless documented otherwise, an operator returns one output row per input row (including duplicates),
treats null text as an empty string, and returns an empty DataFrame for empty input. Other columns
pass through unchanged, except that an output column overwrites an input column of the same name.
"""
