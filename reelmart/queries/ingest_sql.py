"""DuckDB reference SQL for the inbox ingestion queries."""


def _parse_date_sql(column: str) -> str:
    return f"""CASE
        WHEN {column} LIKE '%0000%' THEN NULL
        WHEN regexp_full_match({column}, ' *[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} *')
            THEN try_strptime(trim({column}), '%m/%d/%Y')::DATE
        WHEN regexp_full_match({column}, ' *[0-9]{{4}}-[0-9][0-9]-[0-9][0-9] *')
            THEN try_strptime(trim({column}), '%Y-%m-%d')::DATE END"""


_INSERTS = f"""
WITH inserts AS (
    SELECT DISTINCT *, {_parse_date_sql("date")} AS entered_on, {_parse_date_sql("watched_date")} AS watched_on,
           if(flags IS NULL, false, flags.rewatch) AS rewatch,
           if(flags IS NULL, false, flags.liked) AS liked
    FROM log_inbox),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY diary_entry_id) AS versions
    FROM inserts WHERE diary_entry_id IS NOT NULL
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY diary_entry_id)),
edits AS (
    SELECT diary_entry_id, arrival_id, versions, n.user_id, n.film_id, n.rating,
           s.diary_entry_id IS NOT NULL AS is_stored, s.rating AS stored_rating,
           if(flags IS NULL AND is_stored, s.rewatch, n.rewatch) AS new_rewatch,
           if(flags IS NULL AND is_stored, s.liked, n.liked) AS new_liked,
           [c FOR c IN [if(n.user_id IS DISTINCT FROM s.user_id, 'user_id', NULL),
                        if(n.film_id IS DISTINCT FROM s.film_id, 'film_id', NULL),
                        if(n.rating IS DISTINCT FROM s.rating, 'rating', NULL),
                        if(new_rewatch IS DISTINCT FROM s.rewatch, 'rewatch', NULL),
                        if(new_liked IS DISTINCT FROM s.liked, 'liked', NULL)]
            IF c IS NOT NULL] AS changed_columns
    FROM latest n LEFT JOIN log_entries s USING (diary_entry_id))
"""

INGEST_OUTCOMES = f"""{_INSERTS},
screened AS (
    SELECT *, CASE WHEN diary_entry_id IS NULL THEN 'null_key'
                   WHEN date IS NOT NULL AND entered_on IS NULL THEN 'bad_date'
                   WHEN watched_date IS NOT NULL AND watched_on IS NULL THEN 'bad_date'
                   WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members)
                       THEN 'unknown_member'
                   WHEN film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM films)
                       THEN 'unknown_film'
                   WHEN diary_entry_id IN (SELECT diary_entry_id FROM log_entries)
                       THEN 'stored_key' END AS fault
    FROM inserts),
judged AS (
    SELECT *, fault IS NULL AND arrival_id = min(arrival_id)
              OVER (PARTITION BY diary_entry_id, fault) AS taken
    FROM screened)
SELECT arrival_id, diary_entry_id, coalesce(fault, 'repeated_key') AS outcome
FROM judged WHERE NOT taken
UNION ALL BY NAME
SELECT arrival_id, diary_entry_id, 'inserted' AS outcome, watched_on AS watched_date, rating,
       rewatch, liked
FROM judged WHERE taken"""

FIRST_WINS_DIARY = """
SELECT DISTINCT ON (diary_entry_id)
       diary_entry_id, user_id, film_id, review_id, rating, arrival_id IS NOT NULL AS inserted
FROM (SELECT * EXCLUDE (date, watched_date) FROM log_entries UNION ALL BY NAME FROM log_inbox)
WHERE diary_entry_id IS NOT NULL
ORDER BY arrival_id NULLS FIRST"""

LATEST_WINS_DIARY = f"""{_INSERTS}
SELECT diary_entry_id, user_id, film_id, rating, rewatch, liked, 'unchanged' AS action
FROM log_entries WHERE diary_entry_id NOT IN (SELECT diary_entry_id FROM edits)
UNION ALL
SELECT diary_entry_id, user_id, film_id, rating, new_rewatch, new_liked,
       CASE WHEN NOT is_stored THEN 'inserted' WHEN len(changed_columns) > 0 THEN 'updated'
            ELSE 'unchanged' END
FROM edits"""

SKIPPED_EDITS = f"""{_INSERTS}
SELECT diary_entry_id, arrival_id, versions, changed_columns, stored_rating,
       rating AS offered_rating
FROM edits WHERE is_stored AND len(changed_columns) > 0"""

DEFAULTED_ROWS = f"""{_INSERTS}
SELECT 'log_inbox' AS batch, arrival_id AS row_id, user_id, film_id, rating, rewatch, liked,
       flags IS NULL AS defaulted
FROM inserts
UNION ALL
SELECT 'watched', watched_id, user_id, film_id, NULL, false, false, true FROM watched"""

ASSIGNED_IDS = f"""{_INSERTS},
top AS (
    SELECT coalesce(max(diary_entry_id), 0)
    FROM (SELECT diary_entry_id FROM log_entries UNION ALL SELECT diary_entry_id FROM inserts))
SELECT arrival_id, diary_entry_id AS supplied_id, diary_entry_id IS NULL AS generated,
       coalesce(diary_entry_id,
                (FROM top) + row_number() OVER (PARTITION BY diary_entry_id ORDER BY arrival_id))
           AS assigned_id
FROM inserts"""

PARSED_DATES = f"""{_INSERTS}
SELECT arrival_id, watched_date AS raw_text,
       CASE WHEN watched_date IS NULL THEN 'missing' WHEN watched_on IS NULL THEN 'invalid'
            WHEN watched_date LIKE '%-%' THEN 'iso' ELSE 'mdy' END AS status,
       watched_on AS parsed_date
FROM inserts"""

DISTINCT_VIEWINGS = """
SELECT diary_entry_id, user_id, film_id, watched_date, rating, rewatch, liked,
       if(user_id IS NULL OR film_id IS NULL OR watched_date IS NULL, 1, count(*) OVER viewing)
           AS copies
FROM log_entries
WINDOW viewing AS (PARTITION BY user_id, film_id, watched_date)
QUALIFY copies = 1 OR diary_entry_id = min(diary_entry_id) OVER viewing"""
