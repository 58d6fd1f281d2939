"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil

import pytest
from reelmart.queries.cleaning import approx_median_imputation
from reelmart.queries.quality import approx_frequent_values
from reelmart.queries.reporting import (
    approx_distinct_viewers,
    approx_entry_delay_quantiles,
)
from reelmart.queries.star_sql import STAR
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["extracts", "messy", "empty"])
def source_dir(request, data_dir, messy_dir, empty_dir):
    source_dirs = {
        "extracts": str(data_dir / "sf0.1"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    return source_dirs[request.param]


@pytest.fixture
def fetch(source_dir):
    with connect_duckdb(source_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def test_approx_medians_are_within_rank_tolerance(spark, source_dir):
    films_df = approx_median_imputation(spark, source_dir)
    for column in ("popularity", "runtime"):
        pairs = collect_sorted_rows(films_df, column, f"filled_{column}")
        values = [value for value, _ in pairs if value is not None]
        assert [filled for value, filled in pairs if value is not None] == values
        imputed_values = {filled for value, filled in pairs if value is None}
        assert len(imputed_values) == min(len(pairs), 1)
        for median in imputed_values:
            assert bisect_left(values, median) <= 0.501 * len(values)
            assert bisect_right(values, median) >= 0.499 * len(values)


def test_approx_distinct_counts_are_within_five_percent(spark, source_dir, fetch):
    exact_rows = fetch(f"""{STAR}
        SELECT coalesce(month, year::TEXT, 'all'), count(*), count(DISTINCT user_id),
               count(DISTINCT film_id)
        FROM (SELECT *, strftime(watched_date, '%Y-%m') AS month FROM fact)
        GROUP BY ROLLUP (year, month) ORDER BY 1""")
    approx_rows = collect_sorted_rows(approx_distinct_viewers(spark, source_dir))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_delay_quantiles_are_within_half_percent_rank_error(spark, source_dir, fetch):
    delays = defaultdict(list)
    for year, delay in fetch(
        "SELECT year(date), date - watched_date FROM log_entries ORDER BY 2"
    ):
        if delay is not None:
            delays[year].append(delay)
    report = collect_sorted_rows(approx_entry_delay_quantiles(spark, source_dir))
    assert [row[:3] for row in report] == sorted(
        (y, len(d), d[-1]) for y, d in delays.items()
    )
    for year, count, _, *quantiles in report:
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert delay in delays[year]
            assert bisect_left(delays[year], delay) <= (probability + 0.005) * count
            assert bisect_right(delays[year], delay) >= (probability - 0.005) * count


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, source_dir, fetch
):
    report = collect_sorted_rows(approx_frequent_values(spark, source_dir))
    for column in ("user_id", "film_id", "rating"):
        values = fetch(
            f"SELECT {column}::TEXT FROM log_entries WHERE {column} IS NOT NULL"
        )
        counts, total = Counter(value for (value,) in values), len(values)
        stats_by_value = {
            value: stats for name, value, *stats in report if name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(stats_by_value)
        for value, (non_null_rows, estimate) in stats_by_value.items():
            assert non_null_rows == total
            assert counts[value] >= 0.003 * total
            assert abs(estimate - counts[value]) <= ceil(0.001 * total)
