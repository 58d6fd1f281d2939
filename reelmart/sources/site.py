"""Definitions of the film-diary site's operational tables, which the warehouse is built from."""

from dataclasses import replace

from reelmart.sources.table import DECIMAL, Table

MEMBERS = Table(
    "members",
    {
        "user_id": "bigint",
        "username": "string",
        "name": "string",
        "email": "string",
        "avatar_url": "string",
        "dob": "date",
        "bio": "string",
        "gender": "string",
        "country": "string",
        "state": "string",
        "joined_date": "date",
        "is_subscribed": "boolean",
    },
    key=("user_id",),
    unique=("username", "email"),
    dated_by="joined_date",
)

SUBSCRIPTION_PLANS = Table(
    "subscription_plans",
    {
        "plan_id": "bigint",
        "plan_name": "string",
        "description": "string",
        "price": "decimal(10,2)",
    },
    key=("plan_id",),
)

SUBSCRIPTIONS = Table(
    "subscriptions",
    {
        "subscription_id": "bigint",
        "user_id": "bigint",
        "plan_id": "bigint",
        "start_date": "date",
        "end_date": "date",
    },
    key=("subscription_id",),
    parents={"user_id": MEMBERS, "plan_id": SUBSCRIPTION_PLANS},
    identity=True,
    dated_by="start_date",
)

STUDIOS = Table(
    "studios",
    {
        "studio_id": "bigint",
        "name": "string",
        "location": "string",
        "founded_year": "int",
        "website_url": "string",
    },
    key=("studio_id",),
)

FILMS = Table(
    "films",
    {
        "film_id": "bigint",
        "name": "string",
        "poster": "string",
        "overview": "string",
        "original_language": "string",
        "director": "string",
        "runtime": "int",
        "studio_id": "bigint",
        "release_date": "date",
        "rating": DECIMAL,
        "top250pos": "int",
        "popularity": DECIMAL,
    },
    key=("film_id",),
    parents={"studio_id": STUDIOS},
    dated_by="release_date",
)

GENRES = Table(
    "genres",
    {"genre_id": "bigint", "genre_name": "string"},
    key=("genre_id",),
    unique=("genre_name",),
    identity=True,
)

FILM_GENRES = Table(
    "film_genres",
    {"film_id": "bigint", "genre_id": "bigint"},
    key=("film_id", "genre_id"),
    parents={"film_id": FILMS, "genre_id": GENRES},
)

PERSONS = Table(
    "persons",
    {
        "person_id": "bigint",
        "name": "string",
        "bio": "string",
        "image_url": "string",
        "gender": "string",
    },
    key=("person_id",),
    unique=("name",),
)

CAST_CREW = Table(
    "cast_crew",
    {
        "film_id": "bigint",
        "person_id": "bigint",
        "role": "string",
        "character_name": "string",
    },
    key=("film_id", "person_id", "role"),
    parents={"film_id": FILMS, "person_id": PERSONS},
)

WATCHED = Table(
    "watched",
    {"watched_id": "bigint", "film_id": "bigint", "user_id": "bigint", "date": "date"},
    key=("watched_id",),
    parents={"user_id": MEMBERS, "film_id": FILMS},
    dated_by="date",
)

REVIEWS = Table(
    "reviews",
    {
        "review_id": "bigint",
        "review": "string",
        "spoiler": "boolean",
        "like_count": "int",
    },
    key=("review_id",),
    defaults={"spoiler": False},
    identity=True,
)

LOG_ENTRIES = Table(
    "log_entries",
    {
        "diary_entry_id": "bigint",
        "user_id": "bigint",
        "film_id": "bigint",
        "review_id": "bigint",
        "date": "date",
        "watched_date": "date",
        "rating": DECIMAL,
        "rewatch": "boolean",
        "liked": "boolean",
    },
    key=("diary_entry_id",),
    parents={"user_id": MEMBERS, "film_id": FILMS, "review_id": REVIEWS},
    defaults={"rewatch": False, "liked": False},
    dated_by="date",
)

WATCHLISTS = Table(
    "watchlists",
    {"user_id": "bigint", "film_id": "bigint", "watchlist_date": "date"},
    key=("user_id", "film_id"),
    parents={"user_id": MEMBERS, "film_id": FILMS},
)

LISTS = Table(
    "lists",
    {
        "list_id": "bigint",
        "user_id": "bigint",
        "name": "string",
        "description": "string",
        "film_count": "int",
        "created": "date",
        "published": "date",
        "ranked": "boolean",
    },
    key=("list_id",),
    parents={"user_id": MEMBERS},
    identity=True,
)

LIST_FILMS = Table(
    "list_films",
    {
        "list_id": "bigint",
        "film_id": "bigint",
        "position": "int",
        "description": "string",
    },
    key=("list_id", "film_id"),
    parents={"list_id": LISTS, "film_id": FILMS},
)

FOLLOWS = Table(
    "follows",
    {"follower_id": "bigint", "following_id": "bigint"},
    key=("follower_id", "following_id"),
    parents={"follower_id": MEMBERS, "following_id": MEMBERS},
)

# Raw diary insert events: delivered at least once, unvalidated, and with dates as strings.
LOG_INBOX = Table(
    "log_inbox",
    {
        "arrival_id": "bigint",
        "received_at": "timestamp_ntz",
        "diary_entry_id": "bigint",
        "user_id": "bigint",
        "film_id": "bigint",
        "review_id": "bigint",
        "date": "string",
        "watched_date": "string",
        "rating": DECIMAL,
        "flags": "struct<rewatch:boolean,liked:boolean>",
    },
    parents={"user_id": MEMBERS, "film_id": FILMS},
)

# Unvalidated bulk inserts for members, reviews and the diary. Each row populates the columns of
# its target table.
SOURCE_INSERTS = Table(
    "source_inserts",
    {
        "insert_id": "bigint",
        "table_name": "string",
        "batch_date": "date",
        **MEMBERS.columns,
        **REVIEWS.types_of("review_id", "review", "like_count"),
        **LOG_ENTRIES.types_of(
            "diary_entry_id", "film_id", "date", "watched_date", "rating"
        ),
        "flags": "struct<spoiler:boolean,rewatch:boolean,liked:boolean>",
    },
    key=("insert_id",),
    required=("table_name", "batch_date"),
)

# Later snapshots of members and films, reflecting updates and deletes since the first extract.
LATER_EXTRACTS = {
    table.name: replace(table, name=f"{table.name}_later") for table in (MEMBERS, FILMS)
}

WAREHOUSE_SOURCES = (
    MEMBERS,
    SUBSCRIPTIONS,
    SUBSCRIPTION_PLANS,
    FILMS,
    STUDIOS,
    GENRES,
    FILM_GENRES,
    PERSONS,
    CAST_CREW,
    WATCHED,
    LOG_ENTRIES,
)

# Part of the site's schema, but not read by the warehouse.
SOCIAL_TABLES = (REVIEWS, WATCHLISTS, LISTS, LIST_FILMS, FOLLOWS)
