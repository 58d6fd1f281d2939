"""The calendar dimension: the dates on which a film was marked as watched.

The calendar has one row per date regardless of the source size, or 36,525 for a century. It is
the only table whose ids are assigned in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import calendar_attributes
from reelmart.operators.joins import lookup_join, materialize_if_large
from reelmart.sources.site import LOG_ENTRIES, WATCHED
from reelmart.sources.table import Source


def get_distinct_dates(watched_df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``date``. Gaps between dates are not filled."""
    return watched_df.select("date").dropna().distinct()


def get_watched_dates(source: Source) -> DataFrame:
    """Return the distinct watched dates that the calendar should contain."""
    return get_distinct_dates(source.read(WATCHED))


def number_days(days: DataFrame, after: int = 0) -> DataFrame:
    """Build calendar rows for distinct dates, assigning ids from ``after + 1`` in date order."""
    date_id = F.row_number().over(Window.orderBy("date")).cast("bigint") + after
    attributes = (
        expr.alias(name) for name, expr in calendar_attributes(F.col("date")).items()
    )
    return days.select(date_id.alias("date_id"), *attributes, "date")


def stage_calendar(source: Source) -> DataFrame:
    """Build the calendar with the ids that an initial load would assign."""
    return number_days(get_watched_dates(source))


def join_calendar(
    entries_df: DataFrame, calendar_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join diary entries to the calendar on ``watched_date``."""
    dates_df = materialize_if_large(
        calendar_df.withColumnRenamed("date", "watched_date")
    )
    return lookup_join(
        entries_df, dates_df, "watched_date", how, row_id=LOG_ENTRIES.key[0]
    )
