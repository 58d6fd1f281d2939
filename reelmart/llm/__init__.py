"""Operators that turn raw documents into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are never
modified, regardless of their names. Nothing else in the library depends on this package.
"""
