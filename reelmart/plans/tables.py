"""Table definitions for the star schema."""

from reelmart.sources.site import FILMS, LOG_ENTRIES, MEMBERS
from reelmart.sources.table import DECIMAL, Table

DIM_MEMBER = Table(
    "dim_member",
    {
        **MEMBERS.types_of(
            "user_id",
            "email",
            "dob",
            "gender",
            "country",
            "state",
            "joined_date",
            "is_subscribed",
        ),
        "plan_name": "string",
        "age_group": "string",
    },
    key=("user_id",),
)

DIM_FILM = Table(
    "dim_film",
    {
        **FILMS.types_of("film_id", "name", "original_language", "director", "runtime"),
        "runtime_category": "string",
        "release_year": "int",
        **FILMS.types_of("top250pos", "popularity"),
        "studio_name": "string",
        "genre_name": "array<string>",
    },
    key=("film_id",),
)

DIM_CAST_CREW = Table(
    "dim_cast_crew",
    {
        "cast_id": "bigint",
        "actor1_name": "string",
        "actor1_gender": "string",
        "actor2_name": "string",
        "actor2_gender": "string",
        "women_led": "boolean",
    },
    key=("cast_id",),
)

DIM_WATCHED = Table(
    "dim_watched",
    LOG_ENTRIES.types_of("diary_entry_id", "rewatch", "liked"),
    key=("diary_entry_id",),
)

# Use the natural key (date), not the surrogate key, so reloads match dates that already have an id.
DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "day": "int",
        "month": "string",
        "year": "int",
        "week": "int",
        "quarter": "int",
        "date": "date",
    },
    key=("date",),
    required=("date_id",),
)

FACT_TABLE = Table(
    "fact_table",
    {
        "diary_entry_id": "bigint",
        "user_id": "bigint",
        "film_id": "bigint",
        "cast_id": "bigint",
        "date_id": "bigint",
        "rating": DECIMAL,
    },
    key=("diary_entry_id",),
    required=("user_id", "film_id", "cast_id", "date_id"),
    compression="zstd",
)

# Diary entries rejected from the fact table only because their film_id is null.
FACT_REJECTS = Table("fact_rejects", LOG_ENTRIES.columns, key=("diary_entry_id",))

FACT_SNAPSHOT = Table(
    "fact_snapshot",
    {
        **DIM_MEMBER.columns,
        **{
            "film_name" if name == "name" else name: dtype
            for name, dtype in DIM_FILM.columns.items()
        },
        **DIM_CAST_CREW.columns,
        **DIM_WATCHED.columns,
        **DIM_DATE.columns,
        "age": "int",
        "rating": DECIMAL,
    },
    key=("diary_entry_id",),
    required=(
        "user_id",
        "runtime_category",
        "popularity",
        "studio_name",
        *DIM_CAST_CREW.columns,
        "rewatch",
        "liked",
        *DIM_DATE.columns,
        "age",
    ),
    clustered_by=("year",),
    compression="zstd",
)

STAR_TABLES = (DIM_MEMBER, DIM_FILM, DIM_CAST_CREW, DIM_WATCHED, DIM_DATE, FACT_TABLE)
WAREHOUSE_TABLES = (*STAR_TABLES, FACT_SNAPSHOT)
