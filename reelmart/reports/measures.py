"""Aggregate expressions and helpers shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.distinct import count_gathered
from reelmart.operators.joins import union_all

OVERALL = "all"


def entries() -> Column:
    """Count fact rows, including repeat viewings."""
    return F.count("*").alias("entries")


def distinct_viewers() -> Column:
    """Return the exact count of distinct members."""
    return F.count_distinct("user_id").alias("viewers")


def avg_rating() -> Column:
    """Compute the mean of the non-null ratings."""
    return mean_rating(F.sum("rating"), F.count("rating"))


def watched_year() -> Column:
    """Extract the year from ``watched_date`` for use as a grouping key."""
    return F.year("watched_date").alias("year")


def partial_totals() -> list[Column]:
    """Return additive measures for pre-aggregating facts before a join."""
    return [
        entries(),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
    ]


def total(column: str) -> Column:
    """Sum a partial count, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def combined_avg_rating() -> Column:
    """Compute the mean rating from rows pre-aggregated with :func:`partial_totals`."""
    return mean_rating(F.sum("rating_sum"), F.sum("rated"))


def mean_rating(rating_sum: Column, rating_count: Column) -> Column:
    """Divide the rating sum by the rating count, returning null if the count is zero.

    Ratings are summed as decimals so that the mean does not depend on row order.
    """
    return F.try_divide(rating_sum.cast("double"), rating_count).alias("avg_rating")


def aggregate_audience(
    facts: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute entries, distinct viewers, any extra aggregates and the mean rating per group.

    ``facts`` must already be partitioned by member.
    """
    aggregated_df = count_gathered(
        facts, group_cols, ["user_id"], "viewers", *extra_aggs, *partial_totals()
    )
    avg_rating_col = mean_rating(F.col("rating_sum"), F.col("rated"))
    count_cols = aggregated_df.drop(
        *group_cols, "entries", "rated", "rating_sum"
    ).columns
    return aggregated_df.select(*group_cols, "entries", *count_cols, avg_rating_col)


def ensure_overall_row(report: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Ensure the report has a grand total row, which a grouped aggregate omits on empty input."""
    zero_counts = (
        F.lit(0).alias(name) for name, dtype in report.dtypes if dtype == "bigint"
    )
    overall_labels = (F.lit(OVERALL).alias(name) for name in label_cols)
    overall_row = report.sparkSession.range(1, numPartitions=1).select(
        *overall_labels, *zero_counts
    )
    measures = (
        F.max(name).alias(name) for name in report.columns if name not in label_cols
    )
    return union_all([report, overall_row]).groupBy(*label_cols).agg(*measures)
