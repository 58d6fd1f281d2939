"""DuckDB SQL for the expected results of the data quality checks."""

from reelmart.queries.star_sql import STAR

_PRIMARY_KEYS = {
    "members": "user_id",
    "subscriptions": "subscription_id",
    "subscription_plans": "plan_id",
    "films": "film_id",
    "studios": "studio_id",
    "genres": "genre_id",
    "film_genres": "film_id,genre_id",
    "persons": "person_id",
    "cast_crew": "film_id,person_id,role",
    "watched": "watched_id",
    "log_entries": "diary_entry_id",
}
_UNIQUE = [
    ("members", "username"),
    ("members", "email"),
    ("genres", "genre_name"),
    ("persons", "name"),
]
_FOREIGN_KEYS = [
    ("subscriptions", "user_id", "members"),
    ("watched", "user_id", "members"),
    ("log_entries", "user_id", "members"),
    ("film_genres", "film_id", "films"),
    ("cast_crew", "film_id", "films"),
    ("watched", "film_id", "films"),
    ("log_entries", "film_id", "films"),
    ("films", "studio_id", "studios"),
    ("film_genres", "genre_id", "genres"),
    ("cast_crew", "person_id", "persons"),
    ("subscriptions", "plan_id", "subscription_plans"),
]
_INBOX_FOREIGN_KEYS = [
    ("log_inbox", "user_id", "members"),
    ("log_inbox", "film_id", "films"),
]
# Maps each profiled table to its (text columns, non-text columns).
_PROFILED = {
    "members": (
        "username name email avatar_url bio gender country state",
        "user_id dob joined_date is_subscribed",
    ),
    "films": (
        "name poster overview original_language director",
        "film_id runtime studio_id release_date rating top250pos popularity",
    ),
    "persons": ("name bio image_url gender", "person_id"),
    "log_entries": (
        "",
        "diary_entry_id user_id film_id review_id date watched_date rating rewatch liked",
    ),
}


def _has_null_sql(key: str) -> str:
    return " OR ".join(f"{column} IS NULL" for column in key.split(","))


def _is_duplicate_sql(key: str) -> str:
    return f"count(*) OVER (PARTITION BY {key}) > 1"


def _constraint_check_sql(
    constraint_type: str, table: str, columns: str, violation_condition: str
) -> str:
    return f"""
    SELECT '{constraint_type}' AS kind, '{table}' AS table_name, '{columns}' AS column_names,
           count(*) AS row_count, count(*) FILTER (violated) AS violations
    FROM (SELECT {violation_condition} AS violated FROM {table})"""


def _is_orphan_sql(column: str, parent_table: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table})"


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    text_metrics_sql = f""", count(*) FILTER (trim({column}, ' ') = '') AS blank_count,
                  count(*) FILTER ({column} = 'Unknown') AS unknown_count,
                  max(length({column}))::INT AS max_length"""
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
           {text_metrics_sql if is_text else ""}
    FROM {table}"""


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        *(
            _constraint_check_sql(
                "primary_key",
                table,
                key,
                f"{_has_null_sql(key)} OR {_is_duplicate_sql(key)}",
            )
            for table, key in _PRIMARY_KEYS.items()
        ),
        *(
            _constraint_check_sql(
                "unique",
                table,
                column,
                f"{column} IS NOT NULL AND {_is_duplicate_sql(column)}",
            )
            for table, column in _UNIQUE
        ),
        *(
            _constraint_check_sql(
                "foreign_key", table, column, _is_orphan_sql(column, parent_table)
            )
            for table, column, parent_table in _FOREIGN_KEYS
        ),
    ]
)

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name,
               array_to_string([coalesce(part::TEXT, 'null') FOR part IN [{key}]], ',') AS key_text,
               count(*) AS row_count, if({_has_null_sql(key)}, 'null', 'repeated') AS problem
        FROM {table} GROUP BY {key} HAVING count(*) > 1 OR {_has_null_sql(key)}"""
    for table, key in [
        ("log_inbox", "diary_entry_id"),
        ("watched", "user_id,film_id"),
        ("film_genres", "film_id,genre_id"),
    ]
)

DUPLICATE_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
               count(*) AS row_count, min({_PRIMARY_KEYS[table]}) AS first_id,
               max({_PRIMARY_KEYS[table]}) AS last_id
        FROM {table} GROUP BY {column} HAVING count({column}) > 1"""
    for table, column in [*_UNIQUE, ("films", "name"), ("studios", "name")]
)

ORPHANS = " UNION ALL ".join(
    f"""SELECT '{table}' AS child_table, '{column}' AS column_name, {column} AS missing_id,
               '{parent_table}' AS parent_table, count(*) AS row_count
        FROM {table} WHERE {_is_orphan_sql(column, parent_table)} GROUP BY {column}"""
    for table, column, parent_table in [*_FOREIGN_KEYS, *_INBOX_FOREIGN_KEYS]
)

INCOMPLETE_ENTRIES = """
SELECT diary_entry_id,
       [c FOR c IN [if(user_id IS NULL, 'user_id', NULL), if(film_id IS NULL, 'film_id', NULL),
                    if(watched_date IS NULL, 'watched_date', NULL),
                    if(rewatch IS NULL, 'rewatch', NULL), if(liked IS NULL, 'liked', NULL)]
        IF c IS NOT NULL] AS missing_columns,
       len(missing_columns)::INT AS missing_count
FROM log_entries WHERE missing_count > 0"""

COLUMN_PROFILES = " UNION ALL BY NAME ".join(
    _column_profile_sql(table, column, column in text_columns.split())
    for table, (text_columns, other_columns) in _PROFILED.items()
    for column in f"{text_columns} {other_columns}".split()
)

SPELLING_VARIANTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, value, row_count,
               first(value) OVER alike AS usual_value, first(row_count) OVER alike AS usual_count
        FROM (SELECT {column} AS value, count(*) AS row_count FROM {table} GROUP BY 1)
        WINDOW alike AS (PARTITION BY lower(trim(value, ' ')) ORDER BY row_count DESC, value)
        QUALIFY value <> usual_value"""
    for table, column in [
        ("members", "gender"),
        ("members", "country"),
        ("members", "state"),
        ("films", "original_language"),
        ("persons", "gender"),
        ("cast_crew", "role"),
    ]
)

ATTRITION = f"""{STAR}
SELECT *, entries / sum(entries) OVER (PARTITION BY entry_year) AS share
FROM (SELECT coalesce(year(e.date), 0)::INT AS entry_year,
             CASE WHEN m.user_id IS NULL THEN 'no_member' WHEN d.date IS NULL THEN 'no_date'
                  WHEN e.film_id IS NULL THEN 'no_film_id'
                  WHEN f.film_id IS NULL THEN 'unknown_film'
                  WHEN s.studio_id IS NULL THEN 'no_studio' WHEN g.film_id IS NULL THEN 'no_genre'
                  WHEN c.cast_id IS NULL THEN 'no_cast' ELSE 'in_snapshot' END AS outcome,
             count(*) AS entries
      FROM log_entries e
      LEFT JOIN members m ON m.user_id = e.user_id
      LEFT JOIN dim_date d ON d.date = e.watched_date
      LEFT JOIN films f ON f.film_id = e.film_id
      LEFT JOIN studios s ON s.studio_id = f.studio_id
      LEFT JOIN genre_list g ON g.film_id = e.film_id
      LEFT JOIN staged_cast c ON c.cast_id = e.film_id
      GROUP BY 1, 2)"""

ORPHAN_FILMS = f"""{STAR}
SELECT * FROM (
    SELECT film_id, film_id IN (SELECT film_id FROM films) AS in_films,
           film_id IN (SELECT film_id FROM films JOIN studios USING (studio_id)) AS has_studio,
           (SELECT count(*) FROM film_genres g JOIN genres USING (genre_id)
            WHERE g.film_id = fact.film_id) AS genre_links,
           (SELECT count(*) FROM credit c WHERE c.film_id = fact.film_id) AS acting_credits,
           count(*) AS lost_entries, count(DISTINCT user_id) AS viewers
    FROM fact GROUP BY film_id)
WHERE NOT has_studio OR genre_links = 0 OR acting_credits < 2"""

CALENDAR_GAPS = f"""{STAR}
SELECT gap_start, gap_end, (gap_end - gap_start + 1)::INT AS days,
       count(diary_entry_id) AS lost_entries, count(DISTINCT user_id) AS viewers
FROM (SELECT date + 1 AS gap_start, lead(date) OVER (ORDER BY date) - 1 AS gap_end FROM dim_date)
LEFT JOIN log_entries ON watched_date BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end
GROUP BY gap_start, gap_end"""

VIEWING_AGREEMENT = """
WITH marks AS (SELECT user_id, film_id, list(date) AS marked FROM watched GROUP BY ALL),
diary AS (SELECT user_id, film_id, list(watched_date) AS logged FROM log_entries GROUP BY ALL)
SELECT user_id, count(*) FILTER (logged IS NULL) AS marked_only,
       count(*) FILTER (marked IS NULL) AS logged_only,
       count(*) FILTER (marked IS NOT NULL AND logged IS NOT NULL) AS in_both,
       count(*) FILTER (NOT list_has_any(marked, logged)) AS dates_disagree
FROM marks FULL JOIN diary USING (user_id, film_id)
WHERE user_id IS NOT NULL AND film_id IS NOT NULL
GROUP BY user_id"""

SUBSCRIPTION_PROBLEMS = """
WITH booked AS (
    SELECT *, start_date IS NOT NULL AND DATE '2025-02-28'
              BETWEEN start_date AND coalesce(end_date, DATE '2025-02-28') AS active
    FROM subscriptions)
SELECT user_id, is_subscribed, count(subscription_id) AS subscription_count,
       count(*) FILTER (active) AS active_count,
       CASE WHEN is_subscribed IS NULL THEN 'flag_missing'
            WHEN NOT is_subscribed AND active_count > 0 THEN 'unflagged'
            WHEN is_subscribed AND subscription_count = 0 THEN 'no_subscription'
            WHEN is_subscribed AND active_count = 0 THEN 'lapsed'
            WHEN is_subscribed AND NOT arg_min(active, subscription_id) THEN 'stale_plan'
            WHEN active_count > 1 THEN 'overlap' END AS problem
FROM members LEFT JOIN booked USING (user_id)
GROUP BY user_id, is_subscribed
HAVING problem IS NOT NULL"""

MISSING_REVIEWS = """
SELECT diary_entry_id, review_id, user_id, film_id,
       count(*) OVER (PARTITION BY review_id) AS entries_affected
FROM log_entries ANTI JOIN reviews USING (review_id)
WHERE review_id IS NOT NULL"""
