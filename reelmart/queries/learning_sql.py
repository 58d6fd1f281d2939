"""DuckDB reference SQL for the models whose results can be reproduced exactly."""

from reelmart.queries.star_sql import STAR


def _iteration_sql(iteration: int) -> str:
    return f"""
    film_{iteration} AS (
        SELECT film_id, sum(deviation - member_offset) / (count(*) + 5) AS film_offset
        FROM rated JOIN member_{iteration - 1} USING (user_id) GROUP BY film_id),
    member_{iteration} AS (
        SELECT user_id, sum(deviation - film_offset) / (count(*) + 5) AS member_offset
        FROM rated JOIN film_{iteration} USING (film_id) GROUP BY user_id)"""


OFFSET_FILLED_RATINGS = f"""
WITH used AS (
    SELECT *, avg(rating) OVER () AS mean FROM log_entries
    WHERE user_id IS NOT NULL AND film_id IS NOT NULL),
rated AS (SELECT user_id, film_id, rating - mean AS deviation FROM used WHERE rating IS NOT NULL),
member_0 AS (SELECT DISTINCT user_id, 0 AS member_offset FROM rated),
{",".join(_iteration_sql(iteration) for iteration in range(1, 11))}
SELECT diary_entry_id, user_id, film_id,
       CASE WHEN raw < 0.5 THEN 0.5 WHEN raw > 5 THEN 5 ELSE raw END AS filled_rating
FROM (SELECT *, mean + coalesce(film_offset, 0) + coalesce(member_offset, 0) AS raw
      FROM used LEFT JOIN film_10 USING (film_id) LEFT JOIN member_10 USING (user_id))
WHERE rating IS NULL"""

_COSTARS = f"""{STAR},
link AS (
    SELECT DISTINCT a.person_id, b.person_id AS costar FROM credit a JOIN credit b USING (film_id)),
actor AS (SELECT person_id, count(DISTINCT film_id) AS film_count FROM credit GROUP BY person_id)
"""

COSTAR_COMPONENTS = f"""{_COSTARS}
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (WITH RECURSIVE lowest(person_id, component_id) USING KEY (person_id) AS (
          SELECT person_id, person_id FROM actor
          UNION ALL
          SELECT costar, min(lowest.component_id)
          FROM lowest JOIN link USING (person_id)
          JOIN recurring.lowest known ON known.person_id = costar
          WHERE lowest.component_id < known.component_id GROUP BY costar)
      FROM lowest)"""

COSTAR_DISTANCES = f"""{_COSTARS},
centre AS (SELECT person_id FROM actor ORDER BY film_count DESC, person_id LIMIT 1)
SELECT person_id, film_count, (FROM centre) AS centre_id, distance
FROM actor LEFT JOIN (
    WITH RECURSIVE reached(person_id, distance) USING KEY (person_id) AS (
        SELECT person_id, 0 FROM centre
        UNION ALL
        SELECT DISTINCT costar, distance + 1 FROM reached JOIN link USING (person_id)
        WHERE costar NOT IN (SELECT person_id FROM recurring.reached))
    FROM reached) USING (person_id)"""
