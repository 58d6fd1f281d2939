"""DuckDB SQL for the expected final output of the streaming jobs."""

from reelmart.queries.star_sql import STAR

STREAMED_FACTS = f"""{STAR}
SELECT diary_entry_id, user_id, film_id, cast_id, date_id, watched_date, rating FROM fact"""

FIRST_INSERTS = """
SELECT DISTINCT ON (diary_entry_id)
       diary_entry_id, arrival_id, received_at, user_id, film_id, rating
FROM log_inbox WHERE diary_entry_id IS NOT NULL ORDER BY arrival_id"""

INBOX_HOURLY_COUNTS = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT arrival_id) AS inserts,
       count(DISTINCT arrival_id) FILTER (diary_entry_id IS NULL) AS null_keys,
       count(DISTINCT arrival_id) FILTER (i.user_id IS NOT NULL AND m.user_id IS NULL)
           AS unknown_members,
       count(DISTINCT arrival_id) FILTER (i.film_id IS NOT NULL AND f.film_id IS NULL)
           AS unknown_films
FROM log_inbox i LEFT JOIN members m USING (user_id) LEFT JOIN films f USING (film_id)
GROUP BY hour_start"""

FILM_MONTH_TOTALS = f"""{STAR}
SELECT film_id, date_trunc('month', watched_date)::DATE AS month_start, count(*) AS entries,
       count(rating) AS rated, count(*) FILTER (liked) AS liked_entries, avg(rating) AS avg_rating
FROM fact GROUP BY ALL"""
