"""Reconciliation checks between tables that should be consistent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.conditions import first_matching_label
from reelmart.operators.joins import union_all_labelled
from reelmart.operators.profile import column_differences
from reelmart.plans.dimensions import Dimension
from reelmart.plans.facts import ENTRY_ID
from reelmart.plans.inbox import compare_latest_versions
from reelmart.sources.table import Source


def reconcile_viewings(marks: DataFrame, diary: DataFrame) -> DataFrame:
    """Count each member's films that are marked only, logged only, in both, or mismatched on date.

    Uses a union followed by three aggregations. A join would fan out many-to-many when a member
    has the same film more than once in both tables.
    """
    mark_rows = marks.select("user_id", "film_id", "date", F.lit(True).alias("is_mark"))
    diary_rows = diary.select("user_id", "film_id", "watched_date", F.lit(False))
    is_marked = F.col("marked")
    is_logged = F.col("logged")
    return (
        mark_rows.union(diary_rows)
        .dropna(subset=["user_id", "film_id"])
        .groupBy("user_id", "film_id", "date")
        .agg(
            F.bool_or("is_mark").alias("marked"),
            F.bool_or(~F.col("is_mark")).alias("logged"),
        )
        .groupBy("user_id", "film_id")
        .agg(
            F.bool_or(is_marked).alias("marked"),
            F.bool_or(is_logged).alias("logged"),
            F.bool_or(is_marked & is_logged & F.isnotnull("date")).alias("same_day"),
        )
        .groupBy("user_id")
        .agg(
            F.count_if(~is_logged).alias("marked_only"),
            F.count_if(~is_marked).alias("logged_only"),
            F.count_if(is_marked & is_logged).alias("in_both"),
            F.count_if(is_marked & is_logged & ~F.col("same_day")).alias(
                "dates_disagree"
            ),
        )
    )


def audit_subscription_flags(
    members: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return members whose flag or staged plan conflicts with subscriptions active on ``as_of``."""
    has_started = F.coalesce(F.col("start_date") <= as_of, F.lit(False))
    is_active = has_started & (F.isnull("end_date") | (F.col("end_date") >= as_of))
    subscription_stats = subscriptions.groupBy("user_id").agg(
        F.count("*").alias("subscription_count"),
        F.count_if(is_active).alias("active_count"),
        F.min_by(is_active, "subscription_id").alias("staged_plan_is_active"),
    )
    is_subscribed = F.col("is_subscribed")
    active_count = F.col("active_count")
    problem = first_matching_label(
        {
            "flag_missing": is_subscribed.isNull(),
            "unflagged": ~is_subscribed & (active_count > 0),
            "no_subscription": is_subscribed & (F.col("subscription_count") == 0),
            "lapsed": is_subscribed & (active_count == 0),
            "stale_plan": is_subscribed & ~F.col("staged_plan_is_active"),
            "overlap": active_count > 1,
        }
    )
    count_columns = ["subscription_count", "active_count"]
    return (
        members.join(subscription_stats, "user_id", "left")
        .fillna(0, count_columns)
        .select("user_id", "is_subscribed", *count_columns, problem.alias("problem"))
        .dropna(subset=["problem"])
    )


def audit_dimension_drift(
    warehouse: Source, source: Source, run_date: date, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Report, for each column of the stored dimensions, the rows that a rebuild would change.

    Stored rows keep the original and imputed values from their first load, so they drift as the
    source is updated and its modes and medians shift. Use this to decide when a rebuild is worth
    the cost.
    """

    def compute_drift(dimension: Dimension) -> DataFrame:
        stored = warehouse.read(dimension.table)
        rebuilt = dimension.build(source, run_date)
        return column_differences(stored, rebuilt, dimension.table.key)

    return union_all_labelled(
        {dim.name: compute_drift(dim) for dim in dimensions}, "dimension"
    )


def find_unapplied_updates(inbox: DataFrame, diary: DataFrame) -> DataFrame:
    """Return stored entries that differ from their latest insert, which insert-only loads skip."""
    version_counts = inbox.groupBy(ENTRY_ID).agg(
        F.count_distinct("arrival_id").alias("versions")
    )
    return (
        compare_latest_versions(inbox, diary)
        .filter(F.isnotnull("stored") & (F.size("changed_columns") > 0))
        .join(version_counts, ENTRY_ID)
        .select(
            *(ENTRY_ID, "arrival_id", "versions", "changed_columns"),
            F.col("stored.rating").alias("stored_rating"),
            F.col("edited.rating").alias("offered_rating"),
        )
    )
