"""Point-in-time lookup of the periods that cover a date, without a range join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join


def attach_covering_period(
    df: DataFrame,
    periods_df: DataFrame,
    *,
    key: str,
    day: str,
    start: str,
    end: str,
    preference: Column,
) -> DataFrame:
    """Add the number of ``covering`` periods for each row's key and day, and the ``chosen`` one.

    A period covers ``start`` to ``end`` inclusive, and is open-ended if ``end`` is null. Null
    keys, days and starts never match. ``chosen`` is the minimum ``preference`` of the covering
    periods, usually a struct of the sort keys followed by the columns to return.

    A range join would compare every row with every period of the same key. Instead, the periods
    are converted to a timeline of change points, which is forward-filled onto the distinct days
    in ``df``. This bounds a key's rows per task by the number of days.
    """
    intervals_df = periods_df.select(
        key,
        F.unix_date(start).cast("bigint").alias("opens"),
        (F.unix_date(end).cast("bigint") + 1).alias("closes"),
        preference.alias("preference"),
    ).dropna(subset=[key, "opens"])
    intervals_df = intervals_df.filter(
        F.isnull("closes") | (F.col("closes") > F.col("opens"))
    )

    lookup_days_df = (
        df.select(key, day).dropna().distinct().withColumn("at", F.unix_date(day))
    )
    # Change points have a null day column, so they sort before lookups on the same day.
    running_window = (
        Window.partitionBy(key)
        .orderBy("at", day)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    coverage_df = (
        _build_coverage_timeline(intervals_df, key)
        .unionByName(lookup_days_df, allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(running_window))
        .filter(F.isnotnull(day) & (F.col("state.covering") > 0))
        .select(key, day, "state.covering", "state.chosen")
    )
    return lookup_join(df, coverage_df, [key, day], "left").fillna({"covering": 0})


def _build_coverage_timeline(intervals_df: DataFrame, key: str) -> DataFrame:
    """Compute each key's coverage ``state`` for every day (``at``) an interval opens or closes.

    This is a segment tree stored as a table. Level n divides the days into blocks of 2**n, each
    interval decomposes into at most two blocks per level, and a day falls in one block per level.
    The intervals that cover a day can therefore be found with an equi-join on a few blocks.
    """
    min_day, max_day = intervals_df.agg(
        F.min("opens"), F.max(F.coalesce("closes", "opens"))
    ).first()
    range_start = min_day or 0
    range_end = (max_day or 0) + 1
    levels = F.explode(F.lit(list(range((range_end - range_start).bit_length()))))

    low = F.expr(f"-shiftright({range_start} - opens, level)")
    high = F.expr(f"shiftright(coalesce(closes, {range_end}) - ({range_start}), level)")
    # Keep a boundary block unless it merges with its sibling into a block of the next level.
    boundary_blocks = F.array(
        F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1)
    )
    blocks_df = (
        intervals_df.withColumn("level", levels)
        .filter(low < high)
        .withColumn("block", F.explode(boundary_blocks))
        .dropna(subset=["block"])
        .groupBy(key, "level", "block")
        .agg(F.count("*").alias("covering"), F.min("preference").alias("chosen"))
    )
    change_points_df = intervals_df.select(
        key, F.explode(F.array("opens", "closes")).alias("at")
    ).dropna()
    state = F.struct(
        F.sum("covering").alias("covering"), F.min("chosen").alias("chosen")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    return (
        change_points_df.distinct()
        .withColumn("level", levels)
        .withColumn("block", F.expr(f"shiftright(at - ({range_start}), level)"))
        .join(blocks_df.hint("merge"), [key, "level", "block"], "left")
        .groupBy(key, "at")
        .agg(state.alias("state"))
    )
