"""Exact modes and medians, computed from value counts.

Spark's built-in ``mode`` and ``median`` hold every distinct value of a group in one task's memory.
These functions first count values with a regular aggregate, which supports partial aggregation
before the shuffle and can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join
from reelmart.runtime.scratch import materialize

# Maximum number of distinct values per group to sort in a single task.
MAX_SORTED_VALUES = 50_000
# Each narrowing pass keeps one of this many buckets, so six passes cover a 64-bit range.
NUM_BUCKETS = 4096
NARROWING_PASSES = 6


def value_counts(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``frequency`` of each non-null ``value`` of a column within each group."""
    non_null_df = df.filter(F.isnotnull(column))
    return non_null_df.groupBy(*group_cols, F.col(column).alias("value")).agg(
        F.count("*").alias("frequency")
    )


def most_frequent(value_col: str = "value") -> Column:
    """Aggregate value counts to the ``value`` and ``frequency`` of their mode.

    Nulls are ignored, and ties go to the smallest value.
    """
    sort_key = F.struct(
        (-F.col("frequency")).alias("order"), F.col(value_col).alias("value")
    )
    mode = F.min(F.when(F.isnotnull(value_col), sort_key))
    return F.struct(mode["value"].alias("value"), (-mode["order"]).alias("frequency"))


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the :func:`most_frequent` value of each column, in a single pass."""
    grouped = df.groupingSets([[column] for column in columns], *columns)
    counts_df = grouped.agg(F.count("*").alias("frequency"))
    return counts_df.agg(*(most_frequent(column).alias(column) for column in columns))


def group_modes(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``mode`` of a column for each group that has a non-null value."""
    return (
        value_counts(df, column, group_cols)
        .groupBy(*group_cols)
        .agg(most_frequent()["value"].alias("mode"))
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``median`` of each numeric column that is not all null, by ``column_name``."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "cell")
    return group_medians(unpivoted_df, "cell", ["column_name"])


def group_medians(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute the exact ``median`` of a numeric column per group, ignoring null keys and values.

    For an even count it is the mean of the two middle values; decimals stay exact.
    """
    counts_df = value_counts(df.dropna(subset=list(group_cols)), column, group_cols)
    if df.agg(F.approx_count_distinct(column)).first()[0] > max_sorted:
        return medians_from_counts(
            materialize(counts_df, "value-counts"), group_cols, max_sorted
        )
    return _median_by_sorting(counts_df, group_cols)


def medians_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str], max_sorted: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Compute each group's exact ``median`` from :func:`value_counts` that are cheap to rescan.

    Groups with more than ``max_sorted`` distinct values are narrowed in parallel before sorting.
    """
    for _ in range(NARROWING_PASSES):
        group_stats_df = counts_df.groupBy(*group_cols).agg(
            F.count("*").alias("values"), *_value_bounds()
        )
        large_groups_df = group_stats_df.filter(F.col("values") > max_sorted)
        if large_groups_df.isEmpty():
            break
        counts_df = materialize(
            _clamp_to_median_bucket(counts_df, large_groups_df, group_cols),
            "value-counts",
        )
    return _median_by_sorting(counts_df, group_cols)


def _median_by_sorting(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        _middle_rows(counts_df, group_cols, "value")
        .groupBy(*group_cols)
        .agg(F.avg("value").alias("median"))
    )


def _middle_rows(
    counts_df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the one or two rows per group whose cumulative frequency range spans the midpoint."""
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = counts_df.withColumns(
        {
            "through": F.sum("frequency").over(running_window),
            "total": F.sum("frequency").over(group_window),
        }
    )
    preceding_count = F.col("through") - F.col("frequency")
    return cumulative_df.filter(
        F.col("total").between(2 * preceding_count, 2 * F.col("through"))
    )


def _clamp_to_median_bucket(
    counts_df: DataFrame, large_groups_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Clamp the values of large groups to the bucket that contains their median.

    Values outside the bucket collapse onto its bounds, which preserves the median. If the median
    falls between two buckets, their inner bounds are the two middle values.
    """
    buckets_df = (
        lookup_join(counts_df, large_groups_df, group_cols)
        .groupBy(
            *group_cols,
            F.width_bucket("value", "low", "high", NUM_BUCKETS).alias("band"),
        )
        .agg(F.sum("frequency").alias("frequency"), *_value_bounds())
    )
    inner_bounds = F.min("high"), F.max("low")
    limits_df = (
        _middle_rows(buckets_df, group_cols, "band")
        .groupBy(*group_cols)
        .agg(
            F.least(*inner_bounds).alias("floor"),
            F.greatest(*inner_bounds).alias("ceiling"),
        )
    )
    return (
        lookup_join(counts_df, limits_df, group_cols, "left")
        .groupBy(
            *group_cols, F.least(F.greatest("value", "floor"), "ceiling").alias("value")
        )
        .agg(F.sum("frequency").alias("frequency"))
    )


def _value_bounds() -> tuple[Column, Column]:
    return F.min("value").alias("low"), F.max("value").alias("high")
