"""Imputed values and derived attributes learned from the diary rather than a single statistic."""
