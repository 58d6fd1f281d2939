"""Staging, cleaning and enriching the stored dimensions."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.plans.calendar import number_days, get_watched_dates
from reelmart.plans.dimensions import CALENDAR, DIMENSIONS, Dimension
from reelmart.plans.tables import DIM_DATE
from reelmart.runtime.session import run_concurrently
from reelmart.sources.store import TableStore
from reelmart.sources.table import Source

T = TypeVar("T")


def stage_dimensions(
    source: Source, staging: TableStore, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[str, int]:
    """Insert raw source rows with new keys into staging. Return the insert count per table."""

    def stage_dimension(dimension: Dimension) -> int:
        if dimension is CALENDAR:
            return extend_calendar(staging, get_watched_dates(source))
        return staging.insert_absent(dimension.staging_table, dimension.stage(source))

    return run_atomically(staging, dimensions, stage_dimension)


def load_dimensions(
    staging: TableStore,
    warehouse: TableStore,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> dict[str, int]:
    """Clean staged rows with new keys and insert them into the warehouse.

    Derived columns are initially null. Fill values are computed from all rows staged so far, which
    contain no previously imputed values. They are only computed if there are new keys, and existing
    rows keep the values imputed when they were loaded. Returns the insert count per table.
    """

    def load_dimension(dimension: Dimension) -> int:
        staged_df = staging.read(dimension.table)
        clean = partial(dimension.clean, among=staged_df)
        return warehouse.insert_absent(dimension.table, staged_df, then=clean)

    return run_atomically(warehouse, dimensions, load_dimension)


def enrich_dimensions(
    warehouse: TableStore, run_date: date, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Recompute the derived columns for all stored rows, adding any missing from the schema."""

    def enrich_dimension(dimension: Dimension) -> None:
        for column, expression in dimension.derived_columns(run_date).items():
            warehouse.add_column(dimension.table, column)
            warehouse.update_column(dimension.table, column, expression)

    run_atomically(warehouse, dimensions, enrich_dimension)


def refresh_dimensions(
    source: Source,
    staging: TableStore,
    warehouse: TableStore,
    run_date: date,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> dict[str, int]:
    """Stage, load and enrich the dimensions. Return the insert count per warehouse table."""
    stage_dimensions(source, staging, dimensions)
    insert_counts = load_dimensions(staging, warehouse, dimensions)
    enrich_dimensions(warehouse, run_date, dimensions)
    return insert_counts


def extend_calendar(store: TableStore, dates_df: DataFrame) -> int:
    """Insert missing dates into the date dimension, assigning ids above the current maximum.

    The input dates must be distinct. Existing ids never change, so fact rows that reference them
    stay valid even when earlier dates arrive.
    """
    with store.transaction():
        store.create(DIM_DATE)
        max_date_id = store.read(DIM_DATE).agg(F.max("date_id")).first()[0] or 0
        return store.insert_absent(
            DIM_DATE, dates_df, then=partial(number_days, after=max_date_id)
        )


def run_atomically(
    store: TableStore, dimensions: Sequence[Dimension], step: Callable[[Dimension], T]
) -> dict[str, T]:
    """Run a step on all dimensions concurrently and commit the changes in one transaction."""
    with store.transaction():
        return run_concurrently(
            store.spark, {dim.name: partial(step, dim) for dim in dimensions}
        )
