"""DuckDB reference SQL for the imputation queries and their audits."""

from reelmart.queries.star_sql import STAR, median, mode


def _fill_statistic_sql(dimension: str, table: str, column: str, method: str) -> str:
    select_exprs = {
        "mode": f"""{mode(table, column)}::TEXT AS mode_text,
                    nullif(count(*) FILTER ({column} = {mode(table, column)}), 0) AS mode_count""",
        "median": f"{median(table, column)}::DOUBLE AS median_value",
    }
    return f"""
    SELECT '{dimension}' AS dimension, '{column}' AS column_name, '{method}' AS method,
           count(*) AS row_count, count(*) - count({column}) AS null_count, {select_exprs[method]}
    FROM {table}"""


FILL_STATISTICS = STAR + " UNION ALL BY NAME ".join(
    _fill_statistic_sql(dimension, table, column, method)
    for dimension, table, method, columns in [
        ("dim_member", "members", "mode", "gender country state is_subscribed"),
        ("dim_watched", "log_entries", "mode", "rewatch liked"),
        ("dim_film", "staged_film", "mode", "original_language release_year"),
        ("dim_film", "staged_film", "median", "runtime popularity"),
    ]
    for column in columns.split()
)

GENDER_CHANGES = f"""{STAR}
SELECT * FROM clean_slot
WHERE recorded_gender IS NULL OR recorded_gender = 'Unknown' OR recorded_gender <> final_gender"""

LABELLED_FILMS = f"""{STAR}
SELECT film_id, coalesce(films.name, 'Unknown') AS name, coalesce(director, 'Unknown') AS director,
       coalesce(studios.name, 'Unknown') AS studio_name,
       coalesce(genre_name, ['Unknown']) AS genre_name
FROM films LEFT JOIN studios USING (studio_id) LEFT JOIN genre_list USING (film_id)"""

IMPUTED_LOCATIONS = f"""
WITH placed AS (
    SELECT user_id, coalesce(country, {mode("members", "country")}) AS country, state,
           {mode("members", "state")} AS overall
    FROM members),
usual AS (
    SELECT DISTINCT ON (country) country, state AS of_country FROM members
    WHERE state IS NOT NULL GROUP BY country, state ORDER BY count(*) DESC, state)
SELECT user_id, country, coalesce(state, of_country, overall) AS state,
       CASE WHEN placed.state IS NOT NULL THEN 'recorded'
            WHEN of_country IS NOT NULL THEN 'country'
            WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS state_source
FROM placed LEFT JOIN usual USING (country)"""

MEDIAN_FILLED_RATINGS = """
SELECT diary_entry_id, film_id, coalesce(rating::DOUBLE, of_film, overall) AS filled_rating,
       CASE WHEN rating IS NOT NULL THEN 'recorded' WHEN of_film IS NOT NULL THEN 'film'
            WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS rating_source
FROM (SELECT *, (SELECT median(rating::DOUBLE) FROM log_entries) AS overall FROM log_entries)
LEFT JOIN (SELECT film_id, median(rating::DOUBLE) AS of_film FROM log_entries GROUP BY film_id)
    USING (film_id)"""
