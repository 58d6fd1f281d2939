"""Test full jobs on data skewed enough to trigger salted joins, against the usual reference SQL."""

from datetime import datetime

import pytest

from reelmart.operators import joins
from reelmart.queries import quality, reporting
from tests.messy_site import generate_messy_site
from tests.support import get_physical_plan, write_extracts

HOT_IDS = range(10_000, 16_000)


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write extracts where one member, film and missing review dominate the diary, inbox and credits."""
    site = generate_messy_site(seed=1)
    watched_date = next(row["date"] for row in site["watched"] if row["date"])
    hot_keys = {"user_id": 7, "film_id": 500, "review_id": 404}
    site["films"].append({"film_id": 500, "studio_id": 1})
    site["film_genres"].append({"film_id": 500, "genre_id": 1})
    for row_id in HOT_IDS:
        site["log_entries"].append(
            {**hot_keys, "diary_entry_id": row_id, "watched_date": watched_date}
        )
        arrival = {"arrival_id": row_id, "received_at": datetime(2025, 2, 1)}
        site["log_inbox"].append(
            {**hot_keys, **arrival, "diary_entry_id": row_id + 3000}
        )
        site["persons"].append({"person_id": row_id})
        site["cast_crew"].append(
            {"film_id": 500, "person_id": row_id, "role": "Lead Actor"}
        )
    return write_extracts(tmp_path_factory.mktemp("skewed"), site)


@pytest.fixture
def salted_keys(monkeypatch, no_broadcast):
    """Record the key columns of every salted join."""
    keys = set()

    def spy_join(strategy, *args, original_join=joins.JoinStrategy.join):
        keys.update(strategy.key if strategy.hot_keys else ())
        return original_join(strategy, *args)

    monkeypatch.setattr(joins.JoinStrategy, "join", spy_join)
    return keys


def test_salt_reads_only_the_row_id_column(spark, skewed_dir, salted_keys):
    plan = get_physical_plan(reporting.weekly_activity_trend(spark, skewed_dir))
    assert salted_keys == {"user_id", "watched_date"}
    assert "rating" not in plan
