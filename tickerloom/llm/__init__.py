"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise, an operator preserves all input
rows and columns and adds its output columns, overwriting input columns of the same name. Null text is treated as an
empty string, and empty input produces an empty result. Texts are never truncated.
"""
