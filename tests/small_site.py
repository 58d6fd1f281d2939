"""Site test data small enough to verify by hand. All people, addresses and films are fictional."""

from datetime import date
from decimal import Decimal

from tests.support import make_records

NEW_YEAR = date(2021, 1, 1)
MAY_DAY = date(2023, 5, 10)
YEAR_END = date(2024, 12, 30)
UNMARKED_DAY = date(2022, 2, 2)

SMALL_SITE = {
    "members": make_records(
        "user_id email dob gender country state joined_date is_subscribed",
        (
            1,
            "a@example.com",
            date(2000, 2, 29),
            "Female",
            "US",
            "CA",
            date(2020, 1, 1),
            True,
        ),
        (2, None, date(2007, 12, 31), "Male", "US", "NY", None, False),
        (3, "c@example.com", None, None, None, None, date(2021, 5, 5), None),
        (
            4,
            "d@example.com",
            date(1975, 2, 28),
            None,
            "UK",
            None,
            date(2019, 3, 3),
            True,
        ),
    ),
    "subscription_plans": make_records("plan_id plan_name", (1, "Pro"), (2, "Plus")),
    "subscriptions": make_records(
        "subscription_id user_id plan_id", (11, 1, 2), (10, 1, 1), (12, 3, 2)
    ),
    "films": make_records(
        "film_id name original_language director runtime studio_id release_date top250pos "
        "popularity",
        (1, "Alpha", "en", "Dee", 59, 1, date(1999, 6, 1), 7, Decimal(1)),
        (2, None, "fr", None, 119, 2, date(2005, 1, 1), None, Decimal(2)),
        (3, "Gamma", None, "Eli", None, 1, None, None, None),
        (4, "Delta", "en", "Dee", 120, 1, date(2005, 7, 7), None, Decimal(4)),
        (5, "Echo", "fr", "Eli", 150, 1, date(1999, 9, 9), None, Decimal(8)),
        (6, "No studio", "fr", "Dee", 10, None, date(2005, 2, 2), None, Decimal(99)),
        (7, "No genre", "fr", "Dee", 10, 1, date(2005, 3, 3), None, Decimal(99)),
    ),
    "studios": make_records("studio_id name", (1, "North"), (2, None)),
    "genres": make_records(
        "genre_id genre_name", (1, '"Drama"'), (2, "Comedy"), (3, None), (4, "Drama")
    ),
    "film_genres": make_records(
        "film_id genre_id",
        (1, 2),
        (1, 1),
        (2, 1),
        (2, 4),
        (3, 2),
        (3, 3),
        (4, 2),
        (5, 2),
        (6, 2),
    ),
    "persons": make_records(
        "person_id name gender",
        (1, "Ari", "Male"),
        (2, "Bo", "Female"),
        (3, "Cy", None),
        (4, None, None),
        (5, "Di", "Female"),
        (6, "Ed", "Male"),
    ),
    "cast_crew": make_records(
        "film_id person_id role",
        (1, 1, "Lead Actor"),
        (1, 3, "Lead Actress"),
        (1, 6, "Supporting Actor"),
        (1, 5, "Director"),
        (2, 3, "Lead Actress"),
        (2, 4, "Supporting Actor"),
        (3, 5, "Lead Actress"),
        (3, 2, "Lead Actress"),
        (4, 6, "Lead Actor"),
        (4, 2, "Supporting Actress"),
        (5, 1, "Lead Actor"),
        (5, 5, "Director"),
        (6, 1, "Lead Actor"),
        (6, 2, "Lead Actress"),
    ),
    "watched": make_records(
        "watched_id date",
        (1, NEW_YEAR),
        (2, NEW_YEAR),
        (3, MAY_DAY),
        (4, YEAR_END),
        (5, None),
    ),
    "log_entries": make_records(
        "diary_entry_id user_id film_id watched_date rating rewatch liked",
        (100, 1, 1, NEW_YEAR, Decimal("4.5"), False, True),
        (101, 2, 2, NEW_YEAR, None, None, True),
        (102, 3, 3, MAY_DAY, Decimal(3), True, None),
        (103, 4, 4, YEAR_END, Decimal(5), False, False),
        (104, 1, 5, MAY_DAY, Decimal(2), False, True),
        (105, 1, 6, MAY_DAY, Decimal(1), False, True),
        (106, 1, 1, UNMARKED_DAY, Decimal("3.5"), True, False),
        (107, None, 1, NEW_YEAR, Decimal("2.5"), False, True),
        (108, 1, None, NEW_YEAR, Decimal(4), False, True),
    ),
}
