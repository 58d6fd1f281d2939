"""Time-series reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import iso_week_year, week_start
from reelmart.reports.measures import (
    OVERALL,
    combined_avg_rating,
    entries,
    partial_totals,
    total,
    distinct_viewers,
    ensure_overall_row,
)
from reelmart.reports.star import Star
from reelmart.runtime.scratch import materialize
from reelmart.sources.table import Table

# Date format pattern for the period label at each grain.
PERIOD_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "quarter": "yyyy-'Q'Q",
    "year": "yyyy",
    OVERALL: f"'{OVERALL}'",
}

MONTHLY_SKETCHES = Table(
    "monthly_sketches",
    {
        "month_start": "date",
        "entries": "bigint",
        "members": "binary",
        "films": "binary",
    },
    key=("month_start",),
)
# HyperLogLog sketches of 2**15 buckets take 32 KiB and have a standard error of 0.6%.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def calendar_rollup(star: Star) -> DataFrame:
    """Compute exact viewing totals by day, month, quarter and year, and overall.

    Each member or film is counted only on the first day it appears in a period. This makes
    distinct counts additive across days and avoids duplicating the facts for every grain.
    """
    facts = materialize(star.facts().drop("diary_entry_id"), "facts")
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.date_format("watched_date", pattern).alias("period"),
            F.col("new_user_id")[grain].alias("viewers"),
            F.col("new_film_id")[grain].alias("film_count"),
        )
        for grain, pattern in PERIOD_FORMATS.items()
    ]
    rollup_df = (
        facts.groupBy("watched_date")
        .agg(*partial_totals())
        .join(_count_first_occurrences(facts, "user_id"), "watched_date")
        .join(_count_first_occurrences(facts, "film_id"), "watched_date")
        .select("*", F.inline(F.array(*period_structs)))
        .groupBy("grain", "period")
        .agg(
            *map(total, ("entries", "viewers", "film_count")),
            F.count("*").alias("active_days"),
            combined_avg_rating(),
        )
    )
    return ensure_overall_row(rollup_df, ["grain", "period"])


def weekly_activity_trend(star: Star) -> DataFrame:
    """Compute activity per ISO week, with week-over-week change and a four-week moving average.

    Gaps are filled with zeros. The unpartitioned windows only process the weekly aggregates,
    about 52 rows per year.
    """
    week_window = Window.orderBy("week_start")
    grouped_by_week = star.facts().groupBy(
        week_start(F.col("watched_date")).alias("week_start")
    )
    days_to_next = F.datediff(F.lead("week_start").over(week_window), "week_start")
    # Fill gaps by exploding each active week into itself and the empty weeks that follow it.
    weekly_df = (
        grouped_by_week.agg(entries(), distinct_viewers())
        .withColumn("last_offset", F.zeroifnull(days_to_next - 7))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "last_offset", F.lit(7))))
        .select(
            F.date_add("week_start", "offset").alias("week_start"),
            F.when(F.col("offset") == 0, F.col("entries"))
            .otherwise(0)
            .alias("entries"),
            F.when(F.col("offset") == 0, F.col("viewers"))
            .otherwise(0)
            .alias("viewers"),
        )
    )
    return weekly_df.select(
        "week_start",
        iso_week_year(F.col("week_start")).alias("iso_year"),
        F.weekofyear("week_start").alias("week"),
        "entries",
        "viewers",
        (F.col("entries") - F.lag("entries").over(week_window)).alias("entries_change"),
        F.avg("entries").over(week_window.rowsBetween(-3, 0)).alias("avg_4_weeks"),
    )


def build_monthly_sketches(star: Star) -> DataFrame:
    """Build :data:`MONTHLY_SKETCHES` rows: fixed-size HLL sketches of members and films."""
    return (
        star.facts()
        .groupBy(F.trunc("watched_date", "month").alias("month_start"))
        .agg(
            entries(),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("members"),
            F.hll_sketch_agg("film_id", SKETCH_BITS).alias("films"),
        )
    )


def estimate_audiences(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct members and films by month, year and overall from monthly sketches."""
    period_labels = (
        F.date_format("month_start", PERIOD_FORMATS[grain])
        for grain in ("month", "year", OVERALL)
    )
    estimates_df = (
        sketches_df.withColumn("period", F.explode(F.array(*period_labels)))
        .groupBy("period")
        .agg(
            total("entries"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("approx_members"),
            F.hll_sketch_estimate(F.hll_union_agg("films")).alias("approx_films"),
        )
    )
    return ensure_overall_row(estimates_df, ["period"])


def entry_delay_quantiles(diary_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the days from viewing to diary entry, by entry year."""
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        diary_df.withColumn("delay", F.datediff("date", "watched_date"))
        .dropna(subset=["delay"])
        .groupBy(F.year("date").alias("entry_year"))
        .agg(
            entries(),
            F.max("delay").alias("max_delay"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def _count_first_occurrences(facts: DataFrame, column: str) -> DataFrame:
    """Count, per day and grain, the values of ``column`` that are new within that period.

    Rows are deduplicated first, so the window processes at most one row per value and day.
    """
    day = F.col("watched_date")
    previous_day = F.col("previous")
    is_new_by_grain = {
        "day": F.lit(True),
        **{
            grain: previous_day < F.trunc(day, grain)
            for grain in ("month", "quarter", "year")
        },
        OVERALL: F.lit(False),
    }
    counts = (
        F.count_if(previous_day.isNull() | is_new).alias(grain)
        for grain, is_new in is_new_by_grain.items()
    )
    return (
        facts.select(column, day)
        .distinct()
        .withColumn(
            "previous", F.lag(day).over(Window.partitionBy(column).orderBy(day))
        )
        .groupBy(day)
        .agg(F.struct(*counts).alias(f"new_{column}"))
    )
