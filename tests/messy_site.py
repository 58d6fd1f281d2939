"""Synthetic site data that satisfies only its primary key constraints.

All other columns are sampled from small sets of edge-case values, so every join and aggregation
sees nulls, ties, duplicates, orphaned foreign keys and deliberately malformed text.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from reelmart.plans.cast import ACTING_ROLES
from reelmart.sources.site import FILMS, LATER_EXTRACTS, MEMBERS
from reelmart.sources.table import Table
from tests.support import EXTRACTED_TABLES

ROW_COUNTS = {
    "members": 40,
    "subscriptions": 90,
    "subscription_plans": 4,
    "films": 40,
    "studios": 8,
    "genres": 12,
    "film_genres": 110,
    "persons": 50,
    "cast_crew": 200,
    "watched": 30,
    "log_entries": 900,
    "log_inbox": 400,
}

VALUES_BY_TYPE = {
    "string": [
        *(
            "",
            " ",
            "Unknown",
            "NULL",
            "\\N",
            '"',
            '""x"',
            "x",
            " x ",
            "a,b",
            "back\\",
            "#",
        ),
        *(
            "two\nlines",
            "two\r\nlines",
            "return\r",
            "\u00e9",
            "e\u0301",
            "\uff5e",
            "\U0001f3ac",
        ),
    ],
    "int": [-1, 0, 1, 59, 60, 119, 120, 2**31 - 1],
    "bigint": [1, 2, 3],
    "boolean": [True, False],
    "decimal(18,6)": [
        Decimal(text)
        for text in ("-1", "0", "0.000001", "0.5", "3.333333", "4.5", "5", "10")
    ],
    "decimal(10,2)": [Decimal("9.99")],
    "date": [
        *(date(1900, 1, 1), date(2000, 2, 29), date(2007, 2, 28), date(2007, 3, 1)),
        *(date(2020, 12, 31), date(2021, 1, 1), date(2021, 1, 2), date(2021, 1, 4)),
        *(date(2022, 12, 31), date(2023, 1, 1), date(2023, 12, 31), date(2024, 1, 1)),
        *(date(2024, 10, 1), date(2024, 12, 30), date(2025, 2, 28), date(2026, 2, 27)),
    ],
    "struct<rewatch:boolean,liked:boolean>": [
        {"rewatch": rewatch, "liked": liked}
        for rewatch in (True, False, None)
        for liked in (True, False, None)
    ],
}
GENDERS = ["Female", "Female", "Male", "Unknown", "female", ""]
ROLES = [*ACTING_ROLES, "lead actor", ""]
DATE_STRINGS = [
    *("2/7/2025", " 02/07/2025 ", "2025-02-07", "2/29/2024", "1/1/0001", "10/10/1582")
    * 5,
    *(
        "2/30/2025",
        "25/1/2025",
        "2025-2-7",
        "2/7/25",
        "1/1/0000",
        "2/7/2025\n",
        "\t2025-02-07",
        "",
    ),
]


def generate_messy_site(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    site = {
        table.name: _generate_rows(table, rng)
        for table in EXTRACTED_TABLES
        if table.name in ROW_COUNTS
    }
    site["log_inbox"] += rng.choices(site["log_inbox"], k=60)
    for rows in site.values():
        rng.shuffle(rows)
    site["reviews"] = [{"review_id": 1}, {"review_id": 4, "review": ""}]
    for table in (MEMBERS, FILMS):
        site[LATER_EXTRACTS[table.name].name] = _mutate_rows(
            table, site[table.name], rng
        )
    return site


def _mutate_rows(table: Table, rows: list[dict], rng: Random) -> list[dict]:
    """Simulate a later extract with deletes, updates and an insert.

    Delete three rows, resample one column in half of the rest, and insert a row with key -1,
    which previously orphaned foreign keys reference.
    """
    (key_column,) = table.key
    mutated_rows = [dict(row) for row in rows[3:]]
    for row in mutated_rows[::2]:
        column = rng.choice(
            [column for column in table.columns if column != key_column]
        )
        row[column] = rng.choice([None, _generate_value(table, column, rng)])
    return [*mutated_rows, {**rows[3], key_column: -1}]


def _generate_rows(table: Table, rng: Random) -> list[dict]:
    key_columns = table.key or ("arrival_id",)
    rows_by_key = {}
    for row_index in range(ROW_COUNTS[table.name]):
        row = {column: _generate_value(table, column, rng) for column in table.columns}
        for column in table.columns:
            if column not in (*key_columns, "received_at") and rng.random() < 0.12:
                row[column] = None
        if len(key_columns) == 1:
            row[key_columns[0]] = row_index
        rows_by_key[tuple(row[column] for column in key_columns)] = row
    return list(rows_by_key.values())


def _generate_value(table: Table, column: str, rng: Random):
    data_type = table.columns[column]
    if column in table.parents and table.parents[column].name in ROW_COUNTS:
        return rng.randint(-1, ROW_COUNTS[table.parents[column].name] - 1)
    if column == "diary_entry_id":
        return ROW_COUNTS["log_entries"] + rng.randint(-80, 120)
    if column == "received_at":
        return datetime(2025, 3, 9) + timedelta(seconds=rng.uniform(0, 20_000))
    if column.endswith("date") and data_type == "string":
        return rng.choice(DATE_STRINGS)
    return rng.choice(
        {"gender": GENDERS, "role": ROLES}.get(column) or VALUES_BY_TYPE[data_type]
    )
