"""DuckDB SQL for the expected warehouse table counts after a run with no failures."""

from reelmart.queries.loads_sql import table_summary_sql
from reelmart.queries.star_sql import STAR

_FACTS = "(SELECT diary_entry_id, user_id, film_id, cast_id, date_id, rating FROM fact)"

WAREHOUSE_COUNTS = STAR + " UNION ALL ".join(
    [
        table_summary_sql("dim_member", "dim_member", "user_id"),
        table_summary_sql("dim_film", "dim_film", "film_id"),
        table_summary_sql("dim_cast_crew", "dim_cast_crew", "cast_id"),
        table_summary_sql("dim_watched", "clean_flags", "diary_entry_id"),
        table_summary_sql("dim_date", "dim_date", "date"),
        table_summary_sql("fact_table", _FACTS, "diary_entry_id"),
        table_summary_sql("fact_snapshot", "fact_snapshot", "diary_entry_id"),
    ]
)
