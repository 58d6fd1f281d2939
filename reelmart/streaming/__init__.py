"""Incremental updates to stored tables from streaming input."""
