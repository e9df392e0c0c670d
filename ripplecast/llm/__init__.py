"""Operators that turn raw pages and documents into training data for language models.

Unless documented otherwise, they take a DataFrame with an integer ``doc_id`` column and a string ``text`` column.
"""
