"""Reference dates and temporary storage shared by the queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.calendar import get_watched_dates
from reelmart.plans.tables import DIM_DATE
from reelmart.reports.star import SourceStar
from reelmart.runtime.scratch import create_scratch_folder
from reelmart.sources.extracts import Extracts
from reelmart.sources.site import WAREHOUSE_SOURCES
from reelmart.sources.store import TableStore
from reelmart.sources.table import Source
from reelmart.warehouse.dimensions import extend_calendar
from reelmart.warehouse.run import run_warehouse

# The last date covered by the extracts, and the year-end cutoffs for staged backfills.
RUN_DATE = date(2025, 2, 28)
END_OF_2022 = date(2022, 12, 31)
END_OF_2023 = date(2023, 12, 31)
# The date on which members and films were re-extracted.
LATER_EXTRACT_DATE = date(2025, 3, 31)


@dataclass(frozen=True)
class Workspace:
    """A staging area, a warehouse and an export location."""

    staging: TableStore
    warehouse: TableStore
    export: str

    @classmethod
    def empty(cls, spark: SparkSession) -> "Workspace":
        export_dir = create_scratch_folder(spark, "export")
        return cls(
            create_scratch_store(spark, "staging"),
            create_scratch_store(spark, "warehouse"),
            export_dir,
        )


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty table store scoped to the lifetime of the Spark application."""
    return TableStore(spark, create_scratch_folder(spark, label))


def build_source_star(spark: SparkSession, source_dir: str) -> SourceStar:
    """Build the star schema from the extracts as of ``RUN_DATE``."""
    return SourceStar(Extracts(spark, source_dir), RUN_DATE)


def build_warehouse_workspace(spark: SparkSession, source_dir: str) -> Workspace:
    """Run the full warehouse job once in a new workspace and return the workspace."""
    source = Extracts(spark, source_dir).verified(WAREHOUSE_SOURCES)
    workspace = Workspace.empty(spark)
    run_warehouse(
        source, workspace.staging, workspace.warehouse, workspace.export, RUN_DATE
    )
    return workspace


def load_calendar(store: TableStore, source: Source) -> DataFrame:
    """Add the source's new dates to the stored calendar dimension and return the dimension."""
    extend_calendar(store, get_watched_dates(source))
    return store.read(DIM_DATE)
