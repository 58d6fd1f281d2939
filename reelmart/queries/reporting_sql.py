"""DuckDB SQL for the expected results of the reports."""

from reelmart.queries.star_sql import STAR, age

_AUDIENCE_MEASURES = (
    "count(*) AS entries, count(DISTINCT user_id) AS viewers, avg(rating) AS avg_rating"
)

DASHBOARD_TOTALS = f"""{STAR}
SELECT coalesce(year::TEXT, 'all') AS period, count(*) AS entries,
       count(DISTINCT user_id) AS viewers, count(DISTINCT film_id) AS film_count,
       count(*) FILTER (liked) AS liked_entries, count(*) FILTER (rewatch) AS rewatch_entries,
       count(*) FILTER (top250pos > 0) AS chart_entries, avg(rating) AS avg_rating
FROM fact_snapshot GROUP BY ROLLUP (year)"""

DASHBOARD_PANELS = STAR + " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, label::TEXT AS label, count(*) AS entries,
               count(DISTINCT user_id) AS viewers, count(*) FILTER (liked) AS liked_entries,
               count(*) FILTER (rewatch) AS rewatch_entries,
               coalesce(sum(runtime), 0)::BIGINT AS minutes, avg(rating) AS avg_rating
        FROM (SELECT *, {label_expr} AS label FROM fact_snapshot) GROUP BY label"""
    for panel, label_expr in {
        "all": "'all'",
        "age_group": "age_group",
        "gender": "gender",
        "country": "country",
        "plan_name": "plan_name",
        "year": "year",
        "month": "monthname(date)",
        "original_language": "original_language",
        "runtime_category": "runtime_category",
        "women_led": "women_led",
        "genre": "unnest(list_distinct(genre_name))",
    }.items()
)

AUDIENCE_CUBE = f"""{STAR}
SELECT grouping(age_group, gender, country)::INT AS rolled_up, age_group, gender, country,
       {_AUDIENCE_MEASURES}
FROM fact JOIN dim_member USING (user_id)
GROUP BY CUBE (age_group, gender, country) HAVING entries > 0"""

AGE_PROFILE = f"""{STAR}
SELECT {age("2025-02-28")} AS age, age_group, {_AUDIENCE_MEASURES}
FROM fact JOIN dim_member USING (user_id) GROUP BY ALL"""

PLAN_ENGAGEMENT = f"""{STAR}
SELECT is_subscribed, plan_name, count(DISTINCT user_id) AS member_count,
       count(DISTINCT fact.user_id) AS active_members, count(diary_entry_id) AS entries,
       entries / member_count AS entries_per_member, avg(rating) AS avg_rating
FROM dim_member LEFT JOIN fact USING (user_id) GROUP BY is_subscribed, plan_name"""

ACTIVE_PLANS = """
SELECT diary_entry_id, e.user_id, watched_date, count(s.subscription_id) AS covering,
       first(s.subscription_id ORDER BY start_date DESC, s.subscription_id) AS subscription_id,
       if(covering = 0, '', first(p.plan_name ORDER BY start_date DESC, s.subscription_id))
           AS plan_name
FROM log_entries e
LEFT JOIN subscriptions s ON s.user_id = e.user_id
    AND watched_date BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
LEFT JOIN subscription_plans p USING (plan_id)
GROUP BY diary_entry_id, e.user_id, watched_date"""

MEMBER_ACTIVITY = f"""{STAR},
run AS (
    SELECT *, watched_date - dense_rank() OVER (PARTITION BY user_id ORDER BY watched_date)::INT
              AS origin
    FROM fact),
streak AS (SELECT user_id, origin, count(DISTINCT watched_date) AS days FROM run GROUP BY ALL)
SELECT user_id, count(diary_entry_id) AS entries, count(DISTINCT film_id) AS film_count,
       count(DISTINCT watched_date) AS active_days, min(watched_date) AS first_date,
       max(watched_date) AS last_date, coalesce(max(days), 0)::INT AS longest_streak,
       avg(rating) AS avg_rating
FROM members LEFT JOIN run USING (user_id) LEFT JOIN streak USING (user_id, origin)
GROUP BY user_id"""

COHORT_RETENTION = f"""{STAR},
cohort AS (
    SELECT user_id, year(joined_date)::INT AS cohort_year,
           count(*) OVER (PARTITION BY year(joined_date)) AS cohort_members
    FROM dim_member)
SELECT cohort_year, year - cohort_year AS years_since, count(DISTINCT user_id) AS active_members,
       count(*) AS entries, cohort_members, active_members / cohort_members AS retention
FROM fact JOIN cohort USING (user_id) WHERE year >= cohort_year
GROUP BY cohort_year, year, cohort_members"""

GENRE_TRENDS = f"""{STAR},
used AS (
    SELECT *, count(*) OVER (PARTITION BY year) AS of_year FROM fact JOIN dim_film USING (film_id))
SELECT year, genre, {_AUDIENCE_MEASURES}, entries / of_year AS share,
       rank() OVER (PARTITION BY year ORDER BY count(*) DESC)::INT AS genre_rank
FROM (SELECT *, unnest(list_distinct(genre_name)) AS genre FROM used)
GROUP BY year, genre, of_year"""

WOMEN_LED_TREND = f"""{STAR},
filled AS (SELECT cast_id FROM staged_slot WHERE gender IS NULL OR gender = 'Unknown')
SELECT year, women_led, count(*) AS entries, count(DISTINCT film_id) AS film_count,
       avg(rating) AS avg_rating, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share,
       count(*) FILTER (cast_id IN (FROM filled)) AS imputed_entries
FROM fact JOIN dim_cast_crew USING (cast_id) GROUP BY year, women_led"""

RUNTIME_ENGAGEMENT = f"""{STAR}
SELECT year, runtime_category, count(*) AS entries, coalesce(sum(runtime), 0)::BIGINT AS minutes,
       count(*) FILTER (w.liked) AS liked_entries, count(*) FILTER (w.rewatch) AS rewatch_entries,
       avg(rating) AS avg_rating
FROM fact JOIN dim_film USING (film_id) JOIN clean_flags w USING (diary_entry_id) GROUP BY ALL"""

TOP_FILMS = f"""{STAR}
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY viewers DESC, film_id)::INT AS position,
       film_id, name AS film_name, viewers, entries, avg_rating
FROM (SELECT country, film_id, name, {_AUDIENCE_MEASURES}
      FROM fact JOIN dim_member USING (user_id) JOIN dim_film USING (film_id) GROUP BY ALL)
QUALIFY position <= 10"""

STUDIO_LEADERBOARD = f"""{STAR},
logged AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS of_film FROM fact)
SELECT studio_name, count(DISTINCT film_id) AS film_count, count(diary_entry_id) AS entries,
       count(DISTINCT user_id) AS viewers, avg(rating) AS avg_rating,
       first(logged.film_id ORDER BY of_film DESC NULLS LAST, film_id) AS top_film_id
FROM dim_film LEFT JOIN logged USING (film_id) GROUP BY studio_name"""

ACTOR_LEADERBOARD = f"""{STAR}
SELECT name AS actor_name, count(DISTINCT film_id) AS film_count,
       count(DISTINCT film_id) FILTER (slot = 1) AS first_billed, {_AUDIENCE_MEASURES}
FROM fact JOIN (SELECT cast_id, name, min(slot) AS slot FROM staged_slot GROUP BY ALL)
    USING (cast_id)
WHERE name <> 'Unknown' GROUP BY name"""

FILM_RATINGS = f"""{STAR},
counted AS (SELECT *, count(rating) OVER (PARTITION BY film_id, rating) AS alike FROM fact)
SELECT film_id, count(*) AS entries, count(e.rating) AS rated, avg(e.rating) AS avg_rating,
       median(e.rating::DOUBLE) AS median_rating,
       first(e.rating ORDER BY alike DESC, e.rating) AS mode_rating,
       films.rating AS catalogue_rating
FROM counted e LEFT JOIN films USING (film_id) GROUP BY film_id, films.rating"""

POPULARITY_DECILES = f"""{STAR},
banded AS (
    SELECT film_id, popularity, top250pos,
           row_number() OVER (ORDER BY popularity DESC NULLS LAST, film_id) - 1 AS place,
           count(popularity) OVER () AS ranked
    FROM films)
SELECT if(popularity IS NULL, 0, 1 + 10 * place // ranked)::INT AS decile,
       count(DISTINCT film_id) AS film_count,
       count(DISTINCT film_id) FILTER (top250pos > 0) AS chart_films,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity,
       count(diary_entry_id) AS entries, avg(rating) AS avg_rating
FROM banded LEFT JOIN fact USING (film_id) GROUP BY decile"""

CALENDAR_ROLLUP = f"""{STAR},
labelled AS (
    SELECT *, watched_date::TEXT AS d, d[:7] AS m, d[:4] AS y,
           y || '-Q' || quarter(watched_date) AS q
    FROM fact)
SELECT CASE WHEN d IS NOT NULL THEN 'day' WHEN m IS NOT NULL THEN 'month'
            WHEN q IS NOT NULL THEN 'quarter' WHEN y IS NOT NULL THEN 'year'
            ELSE 'all' END AS grain,
       coalesce(d, m, q, y, 'all') AS period, count(*) AS entries,
       count(DISTINCT user_id) AS viewers, count(DISTINCT film_id) AS film_count,
       count(DISTINCT watched_date) AS active_days, avg(rating) AS avg_rating
FROM labelled GROUP BY ROLLUP (y, q, m, d)"""

WEEKLY_ACTIVITY = f"""{STAR},
weekly AS (SELECT *, date_trunc('week', watched_date)::DATE AS week_start FROM fact),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
           AS week_start
    FROM weekly)
SELECT *, entries - lag(entries) OVER (ORDER BY week_start) AS entries_change,
       avg(entries) OVER (ORDER BY week_start ROWS 3 PRECEDING) AS avg_4_weeks
FROM (SELECT week_start, isoyear(week_start)::INT AS iso_year, week(week_start)::INT AS week,
             count(diary_entry_id) AS entries, count(DISTINCT user_id) AS viewers
      FROM weeks LEFT JOIN weekly USING (week_start) GROUP BY week_start)"""
