"""DuckDB SQL for the star schema, defined as CTEs that the other queries build on.

The SQL favours readability and shares no logic with the Spark code, so the two implementations
can be validated against each other.
"""


def mode(table: str, column: str, condition: str = "true") -> str:
    """Return a subquery for a column's most frequent value, choosing the smallest on a tie."""
    return f"""(SELECT {column} FROM {table} WHERE {column} IS NOT NULL AND {condition}
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def median(table: str, column: str) -> str:
    """Return a subquery for the exact median. DuckDB's built-in rounds decimals to their scale."""
    return f"""(SELECT (quantile_disc(x, 0.5) - quantile_disc(-x, 0.5)) * 0.5
                FROM (SELECT {column}::DECIMAL(24, 6) AS x FROM {table}))"""


def age_group(year: int) -> str:
    return f"""CASE WHEN {year} - year(dob) < 18 THEN 'Under 18'
                    WHEN {year} - year(dob) < 25 THEN '18-24'
                    WHEN {year} - year(dob) < 35 THEN '25-34'
                    WHEN {year} - year(dob) < 50 THEN '35-49' ELSE '50+' END"""


def age(as_of_date: str) -> str:
    return f"year(age(DATE '{as_of_date}', dob))::INT"


RUNTIME_CATEGORY = """CASE WHEN runtime < 60 THEN 'Short' WHEN runtime < 120 THEN 'Feature'
                           WHEN runtime >= 120 THEN 'Long' ELSE 'Unknown' END"""
WOMEN_LED = "coalesce(actor1_gender = 'Female' AND actor2_gender = 'Female', false)"


def staged_members(members_table: str, subscriptions_table: str) -> str:
    return f"""
    SELECT user_id, email, dob, gender, country, state, joined_date, is_subscribed,
           if(is_subscribed, plan_name, '') AS plan_name
    FROM {members_table}
    LEFT JOIN (SELECT DISTINCT ON (user_id) user_id, plan_id
               FROM {subscriptions_table} ORDER BY subscription_id) USING (user_id)
    LEFT JOIN subscription_plans USING (plan_id)"""


def cleaned_members(staging_table: str) -> str:
    return f"""
    SELECT user_id, coalesce(email, 'Unknown') AS email, coalesce(dob, DATE '1979-09-26') AS dob,
           coalesce(gender, {mode(staging_table, "gender")}) AS gender,
           coalesce(country, {mode(staging_table, "country")}) AS country,
           coalesce(state, {mode(staging_table, "state")}) AS state,
           coalesce(joined_date, DATE '2014-06-04') AS joined_date,
           coalesce(is_subscribed, {mode(staging_table, "is_subscribed")}) AS is_subscribed,
           coalesce(plan_name, {mode(staging_table, "plan_name")}) AS plan_name
    FROM {staging_table}"""


def staged_films(films_table: str) -> str:
    return f"""
    SELECT film_id, f.name, original_language, director, runtime,
           year(release_date)::INT AS release_year, top250pos, popularity,
           studios.name AS studio_name, genre_name
    FROM {films_table} f JOIN studios USING (studio_id) JOIN genre_list USING (film_id)"""


def cleaned_films(staging_table: str) -> str:
    return f"""
    SELECT film_id, coalesce(name, 'Unknown') AS name,
           coalesce(original_language, {mode(staging_table, "original_language")}) AS original_language,
           coalesce(director, 'Unknown') AS director,
           coalesce(runtime, trunc({median(staging_table, "runtime")})::INT) AS runtime,
           coalesce(release_year, {mode(staging_table, "release_year")}) AS release_year,
           coalesce(top250pos, 0) AS top250pos,
           coalesce(popularity, round({median(staging_table, "popularity")}, 6)::DECIMAL(18, 6))
               AS popularity,
           coalesce(studio_name, 'Unknown') AS studio_name, genre_name
    FROM {staging_table}"""


def cleaned_slots(slots_table: str) -> str:
    return f"""
    SELECT *, if(name = 'Unknown', filled_gender,
                 first(filled_gender) OVER (PARTITION BY name ORDER BY slot, cast_id))
              AS final_gender
    FROM (SELECT cast_id, slot, coalesce(name, 'Unknown') AS name, gender AS recorded_gender,
                 coalesce(nullif(gender, 'Unknown'),
                          if(slot = 1,
                             {mode(slots_table, "gender", "slot = 1 AND gender <> 'Unknown'")},
                             {mode(slots_table, "gender", "slot = 2 AND gender <> 'Unknown'")}),
                          'Unknown') AS filled_gender
          FROM {slots_table})"""


def pivot_cast_slots(slots_table: str, gender_column: str) -> str:
    return f"""
    SELECT cast_id,
           max(name) FILTER (slot = 1) AS actor1_name,
           max({gender_column}) FILTER (slot = 1) AS actor1_gender,
           max(name) FILTER (slot = 2) AS actor2_name,
           max({gender_column}) FILTER (slot = 2) AS actor2_gender
    FROM {slots_table} GROUP BY cast_id"""


def cleaned_flags(entries_table: str) -> str:
    return f"""
    SELECT diary_entry_id, coalesce(rewatch, {mode(entries_table, "rewatch")}) AS rewatch,
           coalesce(liked, {mode(entries_table, "liked")}) AS liked
    FROM {entries_table}"""


def snapshot(fact_table: str, cte_prefix: str, run_date: str) -> str:
    """Return the snapshot query, joining facts to the dimension CTEs ``<cte_prefix>_member``, etc."""
    return f"""
    SELECT m.*, {age_group(int(run_date[:4]))} AS age_group,
           f.film_id, f.name AS film_name, original_language, director, runtime,
           {RUNTIME_CATEGORY} AS runtime_category, release_year, top250pos, popularity,
           studio_name, genre_name, c.*, {WOMEN_LED} AS women_led, w.*, d.*,
           {age(run_date)} AS age, e.rating
    FROM {fact_table} e
    JOIN {cte_prefix}_member m ON m.user_id = e.user_id
    JOIN {cte_prefix}_film f ON f.film_id = e.film_id
    JOIN {cte_prefix}_cast c ON c.cast_id = e.film_id
    JOIN {cte_prefix}_flags w ON w.diary_entry_id = e.diary_entry_id
    JOIN dim_date d ON d.date = e.watched_date"""


STAR = f"""
WITH staged_member AS ({staged_members("members", "subscriptions")}),
clean_member AS ({cleaned_members("staged_member")}),
dim_member AS (SELECT *, {age_group(2025)} AS age_group FROM clean_member),

genre_list AS (
    SELECT film_id, list(trim(genre_name, '"') ORDER BY genre_id) AS genre_name
    FROM film_genres JOIN genres USING (genre_id) GROUP BY film_id),
staged_film AS ({staged_films("films")}),
clean_film AS ({cleaned_films("staged_film")}),
dim_film AS (
    SELECT film_id, name, original_language, director, runtime,
           {RUNTIME_CATEGORY} AS runtime_category, release_year, top250pos, popularity,
           studio_name, genre_name
    FROM clean_film),

credit AS (
    SELECT film_id, person_id, role, name, gender,
           row_number() OVER (PARTITION BY film_id ORDER BY role, person_id) AS billing
    FROM cast_crew JOIN persons USING (person_id)
    WHERE role IN ('Lead Actor', 'Lead Actress', 'Supporting Actor', 'Supporting Actress')),
staged_slot AS (
    SELECT film_id AS cast_id, billing::INT AS slot, name, gender FROM credit
    WHERE billing <= 2 AND film_id IN (SELECT film_id FROM credit WHERE billing = 2)),
staged_cast AS ({pivot_cast_slots("staged_slot", "gender")}),
clean_slot AS ({cleaned_slots("staged_slot")}),
clean_cast AS ({pivot_cast_slots("clean_slot", "final_gender")}),
dim_cast_crew AS (SELECT *, {WOMEN_LED} AS women_led FROM clean_cast),

clean_flags AS ({cleaned_flags("log_entries")}),

dim_date AS (
    SELECT row_number() OVER (ORDER BY date) AS date_id, day(date)::INT AS day,
           rpad(monthname(date), 9, ' ') AS month, year(date)::INT AS year,
           week(date)::INT AS week, quarter(date)::INT AS quarter, date
    FROM watched WHERE date IS NOT NULL GROUP BY date),

fact AS (
    SELECT e.*, e.film_id AS cast_id, d.date_id, d.year
    FROM log_entries e JOIN dim_date d ON d.date = e.watched_date
    WHERE e.film_id IS NOT NULL AND e.user_id IN (SELECT user_id FROM members)),
fact_snapshot AS ({snapshot("fact", "clean", "2025-02-28")})
"""
