"""Entry points that build each report from the source extracts."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.members import join_subscription_plans
from reelmart.plans.tables import FACT_SNAPSHOT
from reelmart.queries.workspace import (
    RUN_DATE,
    build_warehouse_workspace,
    create_scratch_store,
    build_source_star,
)
from reelmart.reports import audience, catalogue, dashboard, timeline
from reelmart.sources.csv_export import read_csv_export
from reelmart.sources.extracts import Extracts
from reelmart.sources.site import FILMS, LOG_ENTRIES


def dashboard_panels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full pipeline and compute every dashboard panel from its CSV export."""
    export_path = build_warehouse_workspace(spark, source_dir).export
    return dashboard.dashboard_panels(
        read_csv_export(spark, FACT_SNAPSHOT, export_path)
    )


def dashboard_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the snapshot's summary metrics per year and overall."""
    return dashboard.dashboard_totals(build_source_star(spark, source_dir))


def audience_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate viewing and ratings by age group, gender and country, with all subtotals."""
    return audience.audience_cube(build_source_star(spark, source_dir))


def audience_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate viewing by exact age and age group."""
    return audience.audience_age_profile(build_source_star(spark, source_dir), RUN_DATE)


def plan_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate member counts and diary activity by subscription plan."""
    return audience.plan_engagement(build_source_star(spark, source_dir))


def plan_at_watch_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each diary entry to the subscription plan active on its watch date."""
    extracts = Extracts(spark, source_dir)
    return audience.plan_at_watch_date(
        extracts.read(LOG_ENTRIES), join_subscription_plans(extracts)
    )


def member_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one activity summary row per member, including their longest daily streak."""
    return audience.member_activity_summary(build_source_star(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of each signup-year cohort that logs films in each year since joining."""
    return audience.cohort_retention(build_source_star(spark, source_dir))


def genre_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the yearly entry count, viewer count, average rating and rank of each genre."""
    return catalogue.genre_trends(build_source_star(spark, source_dir))


def women_led_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the yearly viewing share and ratings of women-led films."""
    return catalogue.women_led_trend(build_source_star(spark, source_dir))


def runtime_category_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate viewing time, likes, rewatches and ratings by runtime category and year."""
    return catalogue.runtime_category_engagement(build_source_star(spark, source_dir))


def top_films_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten films in each country by distinct viewer count."""
    return catalogue.top_films_per_country(build_source_star(spark, source_dir))


def studio_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each studio's film count, viewer count, average rating and most-logged film."""
    return catalogue.studio_leaderboard(build_source_star(spark, source_dir))


def actor_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the viewer count and average rating for each top-billed actor."""
    return catalogue.actor_leaderboard(build_source_star(spark, source_dir))


def film_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each logged film's mean, median and mode rating, along with its catalogue rating."""
    films_df = Extracts(spark, source_dir).read(FILMS)
    return catalogue.film_rating_summary(build_source_star(spark, source_dir), films_df)


def popularity_decile_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate Top 250 film counts, viewing and ratings by popularity decile."""
    films_df = Extracts(spark, source_dir).read(FILMS)
    return catalogue.popularity_decile_ratings(
        build_source_star(spark, source_dir), films_df
    )


def calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up viewing totals by day, month, quarter, year and overall."""
    return timeline.calendar_rollup(build_source_star(spark, source_dir))


def weekly_activity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return diary activity per ISO week, with week-over-week change and a four-week moving average."""
    return timeline.weekly_activity_trend(build_source_star(spark, source_dir))


def approx_distinct_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct members and films per month, year and overall from stored sketches."""
    store = create_scratch_store(spark, "sketches")
    sketches_df = timeline.build_monthly_sketches(build_source_star(spark, source_dir))
    store.upsert(timeline.MONTHLY_SKETCHES, sketches_df)
    return timeline.estimate_audiences(store.read(timeline.MONTHLY_SKETCHES))


def approx_entry_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of diary entry delay, which indicate the lookback window a refresh needs."""
    return timeline.entry_delay_quantiles(Extracts(spark, source_dir).read(LOG_ENTRIES))
