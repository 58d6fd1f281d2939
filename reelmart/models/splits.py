"""Time-based train/test split that holds out the latest rows to evaluate models on unseen data."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST, MISSING = "train", "test", "missing"


def is_held_out(date_col: str, cutoff_date: date) -> Column:
    """Return whether a row is dated on or after ``cutoff_date``. False for null dates."""
    return F.coalesce(F.col(date_col) >= cutoff_date, F.lit(False))


def split_label(target_col: str, date_col: str, cutoff_date: date) -> Column:
    """Label a row ``missing`` if its target is null, else ``test`` if held out, else ``train``."""
    return (
        F.when(F.isnull(target_col), MISSING)
        .when(is_held_out(date_col, cutoff_date), TEST)
        .otherwise(TRAIN)
    )
