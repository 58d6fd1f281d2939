"""DuckDB SQL equivalents of the individual warehouse build steps."""

from reelmart.queries.star_sql import (
    RUNTIME_CATEGORY,
    STAR,
    WOMEN_LED,
    age,
    age_group,
    median,
    mode,
    pivot_cast_slots,
)

DIARY_ENTRIES = "SELECT * FROM log_entries"

MEMBER_SUBSCRIPTIONS = """
SELECT user_id, subscription_id, plan_name
FROM members LEFT JOIN subscriptions USING (user_id) LEFT JOIN subscription_plans USING (plan_id)"""
MEMBER_PLAN_NAMES = (
    f"{STAR} SELECT user_id, is_subscribed, plan_name FROM staged_member"
)
MEMBER_MODES = f"{STAR} SELECT " + ", ".join(
    f"{mode('staged_member', column)} AS {column}"
    for column in ("gender", "country", "state", "is_subscribed", "plan_name")
)
MEMBERS_WITH_MODES = f"""{STAR}
SELECT user_id, gender, country, state, is_subscribed, plan_name FROM clean_member"""
MEMBERS_WITH_DATES = f"{STAR} SELECT user_id, dob, joined_date FROM clean_member"
CLEANED_MEMBERS = f"{STAR} SELECT * FROM clean_member"
MEMBER_YEAR_AGES = (
    "SELECT user_id, dob, (2025 - year(dob))::INT AS year_age FROM members"
)
MEMBER_AGES = f"SELECT user_id, dob, {age('2025-02-28')} AS age FROM members"
MEMBER_AGE_GROUPS = f"SELECT user_id, dob, {age_group(2025)} AS age_group FROM members"

FILM_STUDIOS = """
SELECT film_id, studio_id, studios.name AS studio_name FROM films JOIN studios USING (studio_id)"""
FILM_GENRE_LINKS = """
SELECT film_id, name, genre_id, trim(genre_name, '"') AS genre_name
FROM films JOIN film_genres USING (film_id) JOIN genres USING (genre_id)"""
UNQUOTED_FILM_NAMES = (
    """SELECT film_id, name, trim(name, '"') AS unquoted_name FROM films"""
)
FILM_GENRE_LISTS = f"{STAR} SELECT * FROM genre_list"
FILM_MEDIANS = f"""{STAR}
SELECT * FROM (VALUES ('runtime', {median("staged_film", "runtime")}::DOUBLE),
                      ('popularity', {median("staged_film", "popularity")}::DOUBLE))
    medians(column_name, median)
WHERE median IS NOT NULL"""
FILMS_WITH_POPULARITY = f"{STAR} SELECT film_id, popularity FROM clean_film"
FILMS_WITH_WHOLE_MINUTES = f"{STAR} SELECT film_id, runtime FROM clean_film"
FILMS_WITH_LABELS = f"""{STAR}
SELECT film_id, name, director, studio_name, genre_name FROM clean_film"""
FILMS_WITH_CHART_POSITION = f"{STAR} SELECT film_id, top250pos FROM clean_film"
CLEANED_FILMS = f"{STAR} SELECT * FROM clean_film"
FILM_RUNTIME_CATEGORIES = f"""
SELECT film_id, runtime, {RUNTIME_CATEGORY} AS runtime_category FROM films"""

ACTING_ROLES = """
SELECT film_id, person_id, role FROM cast_crew
WHERE role IN ('Lead Actor', 'Lead Actress', 'Supporting Actor', 'Supporting Actress')"""
BILLING_ORDER = f"{STAR} SELECT film_id, person_id, role, billing FROM credit"
TOP_BILLED_CREDITS = f"""{STAR}
SELECT film_id, billing::INT AS slot, person_id, role FROM credit WHERE billing <= 2"""
BILLED_NAMES = f"{STAR} SELECT cast_id, actor1_name, actor2_name FROM staged_cast"
FILLED_CAST = f"{STAR} {pivot_cast_slots('clean_slot', 'filled_gender')}"
CLEANED_CAST = f"{STAR} SELECT * FROM clean_cast"
ACTOR_GENDERS = f"""{STAR}
SELECT name, final_gender AS gender, count(*) AS slots
FROM clean_slot WHERE name <> 'Unknown' GROUP BY ALL"""
RECORDED_WOMEN_LED = f"""{STAR}
SELECT cast_id, actor1_gender, actor2_gender, {WOMEN_LED} AS women_led FROM staged_cast"""

STAGED_FLAGS = "SELECT diary_entry_id, rewatch, liked FROM log_entries"

WATCHED_DAYS = "SELECT DISTINCT date FROM watched"
DAY_IDS = f"{STAR} SELECT date, date_id FROM dim_date"
DAY_PARTS = f"{STAR} SELECT date, year, quarter, day FROM dim_date"
DAY_WEEKS = f"{STAR} SELECT date, year, week FROM dim_date"
DAY_MONTH_NAMES = f"{STAR} SELECT date, month FROM dim_date"

ENTRY_KEYS = "SELECT diary_entry_id, user_id, film_id, film_id AS cast_id, rating FROM log_entries"
ENTRIES_OF_MEMBERS = (
    "SELECT * FROM log_entries WHERE user_id IN (SELECT user_id FROM members)"
)
ENTRY_DATE_IDS = f"""{STAR}
SELECT diary_entry_id, watched_date, date_id
FROM log_entries JOIN dim_date ON dim_date.date = watched_date"""
FACT_ROWS = f"{STAR} SELECT diary_entry_id, user_id, film_id, cast_id, date_id, rating FROM fact"
