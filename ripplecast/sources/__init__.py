"""Readers for logs and stored tables, and writers for tables, models and prediction files."""
