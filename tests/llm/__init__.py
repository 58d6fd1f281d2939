"""Tests for the corpus operators. All test data, including credentials, is synthetic."""
