"""Star schema access for reports, backed by warehouse tables or computed from the source."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import (
    repartition_with_salt,
    lookup_join,
    materialize_if_large,
)
from reelmart.plans.calendar import join_calendar, get_watched_dates
from reelmart.plans.cast import clean_cast, stage_cast
from reelmart.plans.dimensions import CAST, FILM, MEMBER
from reelmart.plans.facts import ENTRY_ID, FACT_COLUMNS, FLAG_FILL_RULES, FLAGS
from reelmart.plans.films import FILM_FILL_RULES, stage_films
from reelmart.plans.members import MEMBER_FILL_RULES, stage_members
from reelmart.plans.tables import DIM_DATE, DIM_WATCHED, FACT_TABLE
from reelmart.reports.measures import partial_totals
from reelmart.runtime.scratch import materialize
from reelmart.sources.site import LOG_ENTRIES
from reelmart.sources.table import Source


class Star(ABC):
    """Interface to the facts and cleaned dimensions. Reports request the attributes they need."""

    def __init__(self, entry_scan: DataFrame) -> None:
        self._entry_scan = entry_scan

    @abstractmethod
    def members(self, *attributes: str) -> DataFrame:
        """Return ``user_id`` and the requested columns of the member dimension."""

    @abstractmethod
    def films(self, *attributes: str) -> DataFrame:
        """Return ``film_id`` and the requested columns of the film dimension."""

    @abstractmethod
    def cast(self) -> DataFrame:
        """Return the cast dimension."""

    @abstractmethod
    def recorded_cast(self) -> DataFrame:
        """Return the staged cast dimension, before cleaning."""

    @abstractmethod
    def _entries(self, with_flags: bool) -> DataFrame:
        """Return the fact rows, which may include orphans until they are joined to members."""

    def facts(self, *member_attributes: str, with_flags: bool = False) -> DataFrame:
        """Return one row per fact, optionally with member attributes and null-filled flags."""
        return self.attach(
            self._entries(with_flags), self.members(*member_attributes), "user_id"
        )

    def member_totals(self, *keys: Column | str) -> DataFrame:
        """Pre-aggregate facts by ``user_id`` and ``keys``, to be joined to :meth:`members`.

        That join drops unknown members, so no member join is needed before aggregating.
        """
        return (
            self._entries(with_flags=False)
            .groupBy("user_id", *keys)
            .agg(*partial_totals())
        )

    def attach(
        self, facts: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Join facts to a lookup table on ``user_id`` or ``film_id``, handling skewed keys."""
        return lookup_join(
            facts,
            materialize_if_large(lookup_df),
            join_key,
            skew_of=self._entry_scan,
            row_id=ENTRY_ID,
        )

    def by_member(self, facts: DataFrame) -> DataFrame:
        """Repartition facts by member, salting hot keys, so tasks can count viewers locally."""
        return repartition_with_salt(
            facts, ["user_id"], ENTRY_ID, skew_of=self._entry_scan
        )


class StoredStar(Star):
    """A star schema backed by the tables that the warehouse job wrote."""

    def __init__(self, staging: Source, warehouse: Source) -> None:
        super().__init__(warehouse.read(FACT_TABLE))
        self._staging = staging
        self._warehouse = warehouse

    def members(self, *attributes: str) -> DataFrame:
        return self._warehouse.read(MEMBER.table).select("user_id", *attributes)

    def films(self, *attributes: str) -> DataFrame:
        return self._warehouse.read(FILM.table).select("film_id", *attributes)

    def cast(self) -> DataFrame:
        return self._warehouse.read(CAST.table)

    def recorded_cast(self) -> DataFrame:
        return self._staging.read(CAST.staging_table)

    def facts(self, *member_attributes: str, with_flags: bool = False) -> DataFrame:
        if not member_attributes:
            return self._entries(with_flags)
        return super().facts(*member_attributes, with_flags=with_flags)

    def _entries(self, with_flags: bool) -> DataFrame:
        dates_df = self._warehouse.read(DIM_DATE).select(
            "date_id", F.col("date").alias("watched_date")
        )
        facts = lookup_join(
            self._entry_scan, dates_df, "date_id", row_id=ENTRY_ID
        ).select(*FACT_COLUMNS)
        if with_flags:
            return facts.join(self._warehouse.read(DIM_WATCHED), "diary_entry_id")
        return facts


class SourceStar(Star):
    """A star schema computed on demand from the source, equivalent to an initial warehouse load.

    Only the joins and imputation statistics needed for the requested attributes are computed.
    """

    def __init__(self, source: Source, run_date: date) -> None:
        super().__init__(source.read(LOG_ENTRIES))
        self._source = source
        self._run_date = run_date

    def members(self, *attributes: str) -> DataFrame:
        cleaned_df = MEMBER_FILL_RULES.only(attributes).apply(
            stage_members(self._source)
        )
        enriched_df = cleaned_df.withColumns(MEMBER.derived_columns(self._run_date))
        return enriched_df.select("user_id", *attributes)

    def films(self, *attributes: str) -> DataFrame:
        fill_columns = (
            (*attributes, "runtime") if "runtime_category" in attributes else attributes
        )
        cleaned_df = FILM_FILL_RULES.only(fill_columns).apply(stage_films(self._source))
        enriched_df = cleaned_df.withColumns(FILM.derived_columns(self._run_date))
        return enriched_df.select("film_id", *attributes)

    def cast(self) -> DataFrame:
        return clean_cast(self._staged_cast).withColumns(
            CAST.derived_columns(self._run_date)
        )

    def recorded_cast(self) -> DataFrame:
        return self._staged_cast

    @cached_property
    def _staged_cast(self) -> DataFrame:
        return materialize(stage_cast(self._source), "staged-cast")

    def _entries(self, with_flags: bool) -> DataFrame:
        entries_df = (
            FLAG_FILL_RULES.apply(self._entry_scan) if with_flags else self._entry_scan
        )
        dated_df = join_calendar(
            entries_df.dropna(subset=["film_id"]), get_watched_dates(self._source)
        )
        return dated_df.select(*FACT_COLUMNS, *(FLAGS if with_flags else ()))
