"""Integrity constraints that a relational database enforces on write but Parquet does not.

Keys are aggregated before any join, so even a hot key covering a third of the rows is reduced to
one row by the time it is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.conditions import all_matching_labels, any_null

# Prefix of the error message raised when a job fails the enforce_not_null check.
MISSING_VALUE_MESSAGE = "a required value is missing in"


class ConstraintError(ValueError):
    """Raised when rows violate a key constraint, a not-null constraint or a declared schema."""


def check_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key's ``row_count``, flagged ``violated`` if duplicated or any part is null."""
    violated = any_null(key_cols) | (F.col("row_count") > 1)
    return _count_by(df, key_cols).withColumn("violated", violated)


def check_unique(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return each value's ``row_count``, flagged ``violated`` if duplicated. Nulls may repeat."""
    violated = F.isnotnull(column) & (F.col("row_count") > 1)
    return _count_by(df, [column], *extra_aggs).withColumn("violated", violated)


def check_foreign_key(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each value's ``row_count``, flagged ``violated`` if non-null and not in the parent."""
    parent_keys = parent_df.select(F.col(parent_key).alias("_parent")).distinct()
    return (
        _count_by(df, [column])
        .join(parent_keys, F.col(column) == F.col("_parent"), "left")
        .withColumn("violated", F.isnotnull(column) & F.isnull("_parent"))
        .drop("_parent")
    )


def find_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``missing_columns``."""
    missing = all_matching_labels(
        {column: F.isnull(column) for column in required_cols}
    )
    return df.filter(any_null(required_cols)).withColumn("missing_columns", missing)


def enforce_not_null(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Make any job on the DataFrame fail at the first null in a required column.

    The check runs inline with the job, so it needs no extra scan and no invalid row is written.
    """
    return df.withColumns(
        {
            c: F.coalesce(c, F.raise_error(f"{MISSING_VALUE_MESSAGE} {c}"))
            for c in required_cols
        }
    )


def _count_by(df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column) -> DataFrame:
    return df.groupBy(*key_cols).agg(F.count("*").alias("row_count"), *extra_aggs)
