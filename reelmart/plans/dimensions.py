"""The five dimensions, each described by how it is staged, cleaned and enriched."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.attributes import age_group, runtime_category, is_women_led
from reelmart.plans.calendar import stage_calendar
from reelmart.plans.cast import clean_cast, stage_cast
from reelmart.plans.facts import FLAG_FILL_RULES, stage_flags
from reelmart.plans.films import FILM_FILL_RULES, stage_films
from reelmart.plans.members import MEMBER_FILL_RULES, stage_members
from reelmart.plans.tables import (
    DIM_CAST_CREW,
    DIM_DATE,
    DIM_FILM,
    DIM_MEMBER,
    DIM_WATCHED,
)
from reelmart.runtime.scratch import materialize
from reelmart.sources.table import Source, Table


@dataclass(frozen=True)
class Dimension:
    """The steps that build a warehouse dimension from the source.

    Attributes:
        table: The target table in the warehouse.
        stage: Builds the uncleaned rows from the source.
        clean: Imputes missing values in staged rows using their own statistics, or those of the
            full staged dataset passed as ``among``.
        derived: Columns derived from the other columns and the run date, recomputed on every run.
    """

    table: Table
    stage: Callable[[Source], DataFrame]
    clean: Callable[..., DataFrame]
    derived: Mapping[str, Callable[[date], Column]] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def staging_table(self) -> Table:
        """The staging table definition, which excludes the derived columns."""
        base_columns = (
            column for column in self.table.columns if column not in self.derived
        )
        return replace(self.table, columns=self.table.types_of(*base_columns))

    def derived_columns(self, run_date: date) -> dict[str, Column]:
        return {name: derive(run_date) for name, derive in self.derived.items()}

    def build(self, source: Source, run_date: date) -> DataFrame:
        """Build the rows that an initial load would write."""
        cleaned_df = self.clean(materialize(self.stage(source), self.name))
        return cleaned_df.withColumns(self.derived_columns(run_date))


MEMBER = Dimension(
    DIM_MEMBER,
    stage_members,
    MEMBER_FILL_RULES.apply,
    {"age_group": lambda run_date: age_group(F.col("dob"), run_date)},
)
FILM = Dimension(
    DIM_FILM,
    stage_films,
    FILM_FILL_RULES.apply,
    {"runtime_category": lambda _: runtime_category(F.col("runtime"))},
)
CAST = Dimension(
    DIM_CAST_CREW,
    stage_cast,
    clean_cast,
    {
        "women_led": lambda _: is_women_led(
            F.col("actor1_gender"), F.col("actor2_gender")
        )
    },
)
ENTRY_FLAGS = Dimension(DIM_WATCHED, stage_flags, FLAG_FILL_RULES.apply)
CALENDAR = Dimension(DIM_DATE, stage_calendar, clean=lambda df, among=None: df)

DIMENSIONS = (MEMBER, FILM, CAST, ENTRY_FLAGS, CALENDAR)
