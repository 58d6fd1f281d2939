"""Registry of the queries and reports that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.queries import (
    cleaning,
    ingest,
    learning,
    quality,
    reporting,
    steps,
    streams,
)
from reelmart.reports import audience, catalogue, timeline
from reelmart.reports.star import Star

QUERY_MODULES = (
    ingest,
    quality,
    cleaning,
    reporting,
    streams,
    learning,
    steps,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

# Reports that depend only on the stored tables.
REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        audience.audience_cube,
        audience.cohort_retention,
        audience.member_activity_summary,
        audience.plan_engagement,
        catalogue.actor_leaderboard,
        catalogue.genre_trends,
        catalogue.runtime_category_engagement,
        catalogue.studio_leaderboard,
        catalogue.top_films_per_country,
        catalogue.women_led_trend,
        timeline.calendar_rollup,
        timeline.weekly_activity_trend,
    )
}
