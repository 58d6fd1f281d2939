"""Member reports. Facts are pre-aggregated per member, so viewers need no distinct count."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.attributes import NO_PLAN
from reelmart.functions.dates import completed_years_since
from reelmart.operators.intervals import attach_covering_period
from reelmart.reports.measures import combined_avg_rating, total, watched_year
from reelmart.reports.star import Star


def audience_cube(star: Star) -> DataFrame:
    """Aggregate viewing activity by age group, gender and country, with all subtotals.

    ``rolled_up`` is the grouping ID: bits 4, 2 and 1 are set when the respective column is
    rolled up.
    """
    group_cols = ("age_group", "gender", "country")
    return (
        star.member_totals()
        .join(star.members(*group_cols), "user_id")
        .cube(*group_cols)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *_audience_measures())
        .select("rolled_up", *group_cols, "entries", "viewers", "avg_rating")
    )


def audience_age_profile(star: Star, run_date: date) -> DataFrame:
    """Aggregate viewing activity by age in completed years and by age group.

    The age group is based on birth year only, so the two can disagree.
    """
    return (
        star.member_totals()
        .join(star.members("dob", "age_group"), "user_id")
        .groupBy(
            completed_years_since(F.col("dob"), run_date).alias("age"), "age_group"
        )
        .agg(*_audience_measures())
    )


def plan_engagement(star: Star) -> DataFrame:
    """Aggregate member counts and diary activity by subscription status and plan."""
    return (
        star.members("is_subscribed", "plan_name")
        .join(star.member_totals(), "user_id", "left")
        .groupBy("is_subscribed", "plan_name")
        .agg(
            F.count("*").alias("member_count"),
            F.count("entries").alias("active_members"),
            total("entries"),
            F.avg(F.zeroifnull("entries")).alias("entries_per_member"),
            combined_avg_rating(),
        )
    )


def member_activity_summary(star: Star) -> DataFrame:
    """Summarize each member's entries, distinct films, first and last dates, and longest streak."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    # The window input has one row per member and date.
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("watched_date"))
    streaks = (
        star.member_totals("watched_date")
        .withColumn("streak", F.unix_date("watched_date") - row_num)
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("watched_date").alias("first_date"),
            F.max("watched_date").alias("last_date"),
            *map(total, ("entries", "rated", "rating_sum")),
        )
    )
    activity = streaks.groupBy("user_id").agg(
        total("entries"),
        F.sum("days").alias("active_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("days").cast("int").alias("longest_streak"),
        combined_avg_rating(),
    )
    film_counts = (
        star.member_totals("film_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("film_count"))
    )
    count_cols = ["entries", "film_count", "active_days"]
    return (
        star.members()
        .join(activity, "user_id", "left")
        .join(film_counts, "user_id", "left")
        .fillna(0, [*count_cols, "longest_streak"])
        .select(
            "user_id",
            *count_cols,
            "first_date",
            "last_date",
            "longest_streak",
            "avg_rating",
        )
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute the share of each join-year cohort that logs a film in that and each later year."""
    cohort_year = F.year("joined_date").alias("cohort_year")
    cohorts = star.members("joined_date").select("user_id", cohort_year)
    cohort_sizes = cohorts.groupBy("cohort_year").agg(
        F.count("*").alias("cohort_members")
    )
    return (
        star.member_totals(watched_year())
        .join(cohorts, "user_id")
        .withColumn("years_since", F.col("year") - F.col("cohort_year"))
        .filter(F.col("years_since") >= 0)
        .groupBy("cohort_year", "years_since")
        .agg(F.count("*").alias("active_members"), total("entries"))
        .join(cohort_sizes, "cohort_year")
        .withColumn("retention", F.col("active_members") / F.col("cohort_members"))
    )


def plan_at_watch_date(entries: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Join each diary entry to the subscription that was active on its watched date.

    If several overlap, the latest start date is chosen, with ties broken by the lowest ID.
    ``subscriptions`` must have a ``plan_name`` column.
    """
    start_date_desc = (-F.unix_date("start_date")).alias("latest_first")
    joined_df = attach_covering_period(
        entries.select("diary_entry_id", "user_id", "watched_date"),
        subscriptions,
        key="user_id",
        day="watched_date",
        start="start_date",
        end="end_date",
        preference=F.struct(start_date_desc, "subscription_id", "plan_name"),
    )
    plan_name = F.when(F.col("covering") > 0, F.col("chosen.plan_name")).otherwise(
        NO_PLAN
    )
    return joined_df.select(
        "diary_entry_id",
        "user_id",
        "watched_date",
        "covering",
        "chosen.subscription_id",
        plan_name.alias("plan_name"),
    )


def _audience_measures() -> list[Column]:
    return [total("entries"), F.count("*").alias("viewers"), combined_avg_rating()]
