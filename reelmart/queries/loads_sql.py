"""DuckDB reference SQL for the initial load queries."""

from reelmart.queries.star_sql import STAR

SOURCE_TABLES = (
    "members subscriptions subscription_plans films studios genres film_genres persons "
    "cast_crew watched log_entries"
).split()


def null_count_sql(table: str) -> str:
    """Build a scalar subquery that counts nulls across all columns of a table."""
    return f"""(SELECT list_sum([*COLUMNS(*)])::BIGINT
                FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table}))"""


def table_summary_sql(name: str, table: str, key: str, null_columns: int = 0) -> str:
    """Build a query for the row, distinct key and null counts of a stored table.

    ``null_columns`` is the number of all-null columns it has in addition to those of ``table``.
    """
    return f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
           {null_count_sql(table)} + {null_columns} * count(*) AS null_cells
    FROM {table}"""


SNAPSHOT = f"{STAR} SELECT * FROM fact_snapshot"
MEMBER_DIMENSION = f"{STAR} SELECT * FROM dim_member"
FILM_DIMENSION = f"{STAR} SELECT * FROM dim_film"
CAST_DIMENSION = f"{STAR} SELECT * FROM dim_cast_crew"
FLAG_DIMENSION = f"{STAR} SELECT * FROM clean_flags"
CALENDAR = f"{STAR} SELECT * FROM dim_date"
STAGED_MEMBERS = f"{STAR} SELECT * FROM staged_member"
STAGED_FILMS = f"{STAR} SELECT * FROM staged_film"
STAGED_CAST = f"{STAR} SELECT * FROM staged_cast"

DATED_FACTS = f"""{STAR}
SELECT diary_entry_id, user_id, film_id, cast_id, date_id, rating, watched_date AS date FROM fact"""

STRICT_BATCHES = """
SELECT batch, offered, qualifying, missing_film, if(missing_film = 0, qualifying, 0) AS loaded,
       missing_film > 0 AS refused
FROM (SELECT coalesce(strftime(date, '%Y-%m'), 'undated') AS batch, count(*) AS offered,
             count(*) FILTER (qualifies) AS qualifying,
             count(*) FILTER (qualifies AND film_id IS NULL) AS missing_film
      FROM (SELECT *, user_id IN (SELECT user_id FROM members)
                      AND watched_date IN (SELECT date FROM watched) AS qualifies
            FROM log_entries)
      GROUP BY batch)"""

STAGING_COUNTS = STAR + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {source_table}) AS source_rows,
               (SELECT count(*) FROM {staged_table}) AS staged_rows, 0::BIGINT AS added_by_rerun"""
    for name, source_table, staged_table in [
        ("dim_member", "members", "staged_member"),
        ("dim_film", "films", "staged_film"),
        ("dim_cast_crew", "cast_crew", "staged_cast"),
        ("dim_watched", "log_entries", "log_entries"),
        ("dim_date", "watched", "dim_date"),
    ]
)

DIMENSION_COUNTS = STAR + " UNION ALL ".join(
    [
        table_summary_sql("dim_member", "clean_member", "user_id", null_columns=1),
        table_summary_sql("dim_film", "clean_film", "film_id", null_columns=1),
        table_summary_sql("dim_cast_crew", "clean_cast", "cast_id", null_columns=1),
        table_summary_sql("dim_watched", "clean_flags", "diary_entry_id"),
        table_summary_sql("dim_date", "dim_date", "date"),
    ]
)

LANDING_COUNTS = " UNION ALL ".join(f"""(WITH keyed AS (SELECT DISTINCT * FROM {table})
         SELECT '{table}' AS table_name,
                (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count,
                count(*) AS row_count, {null_count_sql("keyed")} AS null_cells,
                0::BIGINT AS added_by_rerun
         FROM keyed)""" for table in SOURCE_TABLES)
