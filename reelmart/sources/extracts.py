"""Table sources: Parquet extracts, existing DataFrames, and point-in-time views of either."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.constraints import ConstraintError
from reelmart.runtime.scratch import materialize
from reelmart.runtime.session import run_concurrently
from reelmart.sources.table import Source, Table


@dataclass(frozen=True)
class Extracts:
    """A folder with one ``<table>.parquet`` file or folder for each table."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return join(self.folder, f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def verified(self, tables: Iterable[Table]) -> "Extracts":
        """Validate each extract against its declared schema, raising on any mismatch.

        Without this check, a renamed column would be read as all nulls and silently imputed.
        """
        run_concurrently(
            self.spark, {table.name: partial(self._verify, table) for table in tables}
        )
        return self

    def _verify(self, table: Table) -> None:
        actual_types = dict(
            self.spark.read.parquet(self.path(table), mergeSchema=True).dtypes
        )
        mismatches = [
            f"{name} is {actual_types.get(name, 'absent')}, not {table.columns.get(name, 'absent')}"
            for name in {**table.columns, **actual_types}
            if actual_types.get(name) != table.columns.get(name)
        ]
        if mismatches:
            raise ConstraintError(f"{table.name}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by DataFrames keyed by table name, from a catalog or any other reader."""

    frames: Mapping[str, DataFrame]

    def read(self, table: Table) -> DataFrame:
        return table.conform(self.frames[table.name])


@dataclass(frozen=True)
class SubstitutedSource:
    """A source that redirects reads of the named tables to substitutes with the same schema."""

    source: Source
    substitutes: Mapping[str, Table]

    def read(self, table: Table) -> DataFrame:
        return self.source.read(self.substitutes.get(table.name, table))


def materialize_source(source: Source, tables: Iterable[Table]) -> DataFrameSource:
    """Snapshot tables to scratch space, so a live database is read once and results are stable."""
    return DataFrameSource(
        {table.name: materialize(source.read(table), table.name) for table in tables}
    )


@dataclass(frozen=True)
class AsOfSource:
    """A view of a source as of the end of a given day, for incremental warehouse backfills.

    Rows with a null date are excluded and only loaded by a run on the full source. Tables without
    a ``dated_by`` column are not filtered.
    """

    source: Source
    day: date

    def read(self, table: Table) -> DataFrame:
        df = self.source.read(table)
        return df.filter(F.col(table.dated_by) <= self.day) if table.dated_by else df
