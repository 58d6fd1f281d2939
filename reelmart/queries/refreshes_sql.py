"""DuckDB SQL for the expected results of the backfills."""

from reelmart.queries import star_sql


def _merged_dimension_sql(dimension: str, key: str, second_load_sql: str) -> str:
    """Return a CTE for a dimension after two loads, where the second inserts only new keys."""
    return f"""stored_{dimension} AS (
    SELECT * FROM first_{dimension} UNION ALL
    SELECT * FROM ({second_load_sql}) WHERE {key} NOT IN (SELECT {key} FROM first_{dimension}))"""


def _load_number_sql(dimension: str, key: str) -> str:
    return f"if({key} IN (SELECT {key} FROM first_{dimension}), 1, 2) AS load_number"


_TWO_LOADS = f"""{star_sql.STAR},
early_members AS (SELECT * FROM members WHERE year(joined_date) < 2024),
early_subscriptions AS (SELECT * FROM subscriptions WHERE year(start_date) < 2024),
early_staged AS ({star_sql.staged_members("early_members", "early_subscriptions")}),
all_staged AS (
    SELECT * FROM early_staged UNION ALL
    SELECT * FROM staged_member WHERE user_id NOT IN (SELECT user_id FROM early_staged)),
first_member AS ({star_sql.cleaned_members("early_staged")}),
{_merged_dimension_sql("member", "user_id", star_sql.cleaned_members("all_staged"))},

early_films AS (SELECT * FROM staged_film WHERE release_year < 2024),
first_film AS ({star_sql.cleaned_films("early_films")}),
{_merged_dimension_sql("film", "film_id", "FROM clean_film")},

first_cast AS (FROM clean_cast),
stored_cast AS (FROM clean_cast),

early_entries AS (SELECT * FROM log_entries WHERE year(date) < 2024),
first_flags AS ({star_sql.cleaned_flags("early_entries")}),
{_merged_dimension_sql("flags", "diary_entry_id", "FROM clean_flags")}
"""

REFRESHED_SNAPSHOT = f"""{_TWO_LOADS},
early_facts AS (SELECT * FROM fact WHERE year(date) < 2024 AND year(watched_date) < 2024),
first_snapshot AS ({star_sql.snapshot("early_facts", "first", "2023-12-31")}),
{_merged_dimension_sql("snapshot", "diary_entry_id", star_sql.snapshot("fact", "stored", "2025-02-28"))}
SELECT * FROM stored_snapshot"""

DRIFT = f"""{_TWO_LOADS},
old_member AS (SELECT *, {star_sql.age_group(2025)} AS age_group FROM first_member),
old_film AS (SELECT *, {star_sql.RUNTIME_CATEGORY} AS runtime_category FROM first_film),
old_watched AS (FROM first_flags),
dim_watched AS (FROM clean_flags)
""" + " UNION ALL ".join(
    f"""SELECT 'dim_{dimension}' AS dimension, '{column}' AS column_name, count(*) AS compared_rows,
               count(*) FILTER (o.{column} IS DISTINCT FROM d.{column}) AS differing_rows
        FROM old_{dimension} o JOIN dim_{dimension} d USING ({key})"""
    for dimension, key, columns in [
        (
            "member",
            "user_id",
            "email dob gender country state joined_date is_subscribed",
        ),
        ("member", "user_id", "plan_name age_group"),
        ("film", "film_id", "name original_language director runtime runtime_category"),
        ("film", "film_id", "release_year top250pos popularity studio_name genre_name"),
        ("watched", "diary_entry_id", "rewatch liked"),
    ]
    for column in columns.split()
)

REFRESHED_MEMBERS = f"""{_TWO_LOADS}
SELECT * EXCLUDE (email, joined_date), {star_sql.age_group(2025)} AS age_group,
       {_load_number_sql("member", "user_id")}
FROM stored_member"""

REFRESHED_FILMS = f"""{_TWO_LOADS}
SELECT film_id, original_language, runtime, release_year, popularity,
       {_load_number_sql("film", "film_id")}
FROM stored_film"""

REFRESHED_CAST = f"""{star_sql.STAR},
early_slot AS (
    SELECT * FROM staged_slot
    WHERE cast_id IN (SELECT film_id FROM films WHERE year(release_date) < 2024)),
first_slot AS ({star_sql.cleaned_slots("early_slot")}),
first_cast AS ({star_sql.pivot_cast_slots("first_slot", "final_gender")}),
{_merged_dimension_sql("cast", "cast_id", "FROM clean_cast")}
SELECT *, {star_sql.WOMEN_LED} AS women_led, {_load_number_sql("cast", "cast_id")} FROM stored_cast"""

EXTENDED_CALENDAR = """
SELECT date, date_id, if(load_number = 1, date_id, NULL) AS first_date_id, load_number
FROM (SELECT *, row_number() OVER (ORDER BY load_number, date) AS date_id
      FROM (SELECT DISTINCT date, if(year(date) BETWEEN 2020 AND 2023, 1, 2) AS load_number
            FROM watched WHERE date IS NOT NULL))"""

LATE_FACTS = f"""{star_sql.STAR},
arrival AS (
    SELECT fact.*,
           [CASE WHEN year(d) < 2023 THEN 1 WHEN year(d) < 2024 THEN 2 ELSE 3 END
            FOR d IN [date, watched_date, joined_date]] AS seen_by
    FROM fact JOIN members USING (user_id))
SELECT diary_entry_id, user_id, film_id, watched_date, rating, list_max(seen_by) AS load_number,
       seen_by[1] < list_max(seen_by) AS waited
FROM arrival"""

COPIED_FACTS = f"""{star_sql.STAR}
SELECT diary_entry_id, user_id, film_id, cast_id, date_id, rating,
       coalesce(year(date) >= 2024, true) AS copied
FROM fact"""

MEMBER_ACCOUNTS = """
SELECT user_id, email, dob, gender, country, state, joined_date, is_subscribed FROM members"""

STAR_ROWS = f"""{star_sql.STAR}
SELECT 'dim_member' AS table_name, user_id::VARCHAR AS row_key, * FROM dim_member
UNION ALL BY NAME SELECT 'dim_film' AS table_name, film_id::VARCHAR AS row_key, * FROM dim_film
UNION ALL BY NAME
SELECT 'dim_cast_crew' AS table_name, cast_id::VARCHAR AS row_key, * FROM dim_cast_crew
UNION ALL BY NAME
SELECT 'dim_watched' AS table_name, diary_entry_id::VARCHAR AS row_key, * FROM clean_flags
UNION ALL BY NAME SELECT 'dim_date' AS table_name, date::VARCHAR AS row_key, * FROM dim_date
UNION ALL BY NAME
SELECT 'fact_table' AS table_name, diary_entry_id::VARCHAR AS row_key, diary_entry_id, user_id,
       film_id, cast_id, date_id, watched_date AS date, rating
FROM fact"""

CORRECTED_SNAPSHOT = f"""{star_sql.STAR},
restaged_member AS ({star_sql.staged_members("members_later", "subscriptions")}),
later_member AS ({star_sql.cleaned_members("restaged_member")}),
restaged_film AS ({star_sql.staged_films("films_later")}),
later_film AS ({star_sql.cleaned_films("restaged_film")}),
later_cast AS (FROM clean_cast),
later_flags AS (FROM clean_flags),
later_snapshot AS ({star_sql.snapshot("log_entries", "later", "2025-02-28")}),
same AS (FROM later_snapshot INTERSECT FROM fact_snapshot)
SELECT *, CASE WHEN diary_entry_id IN (SELECT diary_entry_id FROM same) THEN 'unchanged'
               WHEN diary_entry_id IN (SELECT diary_entry_id FROM fact_snapshot) THEN 'updated'
               ELSE 'inserted' END AS action
FROM later_snapshot
UNION ALL
SELECT *, 'deleted' FROM fact_snapshot ANTI JOIN later_snapshot USING (diary_entry_id)"""

MEMBER_VERSIONS = f"""
WITH earlier AS ({star_sql.staged_members("members", "subscriptions")}),
later AS ({star_sql.staged_members("members_later", "subscriptions")}),
versions AS (
    SELECT *, DATE '2025-02-28' AS valid_from, NULL::DATE AS valid_to
    FROM (FROM earlier INTERSECT FROM later)
    UNION ALL SELECT *, DATE '2025-02-28', DATE '2025-03-31' FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT *, DATE '2025-03-31', NULL FROM (FROM later EXCEPT FROM earlier))
SELECT row_number() OVER (ORDER BY valid_from, user_id) AS member_key, user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY valid_from))::INT AS version,
       * EXCLUDE (user_id), valid_to IS NULL AS is_current
FROM versions"""
