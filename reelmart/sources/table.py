"""Table definitions: columns, types, constraints and defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's default DECIMAL has a scale of 0 and would round a rating of 3.5 to 4.
DECIMAL = "decimal(18,6)"


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints, independent of where it is stored.

    Attributes:
        columns: The Spark SQL type of each column, in order.
        key: The primary key columns, which are implicitly non-nullable.
        required: Additional non-nullable columns.
        unique: Columns whose non-null values must be unique.
        parents: The table referenced by each foreign key column.
        defaults: Default values for columns missing from the input; others default to null.
        identity: Whether a key is generated for rows inserted without one.
        dated_by: The column holding each row's effective date, used for as-of reads.
        clustered_by: Commonly filtered columns, used to sort files during compaction.
        compression: The Parquet codec of a stored table, overriding the session default.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)
    identity: bool = False
    dated_by: str | None = None
    clustered_by: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, for Spark's readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def not_null(self) -> tuple[str, ...]:
        return (*self.key, *self.required)

    def types_of(self, *names: str) -> dict[str, str]:
        """Return the types of the named columns, for reuse in another table definition."""
        return {name: self.columns[name] for name in names}

    def extended(self, **columns: str) -> "Table":
        """Return a copy of this definition with the given columns appended."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the declared schema exactly.

        Missing columns get their default values, while explicit nulls are preserved.
        """
        input_columns = set(df.columns)
        missing_defaults = {
            c: F.lit(self.defaults.get(c))
            for c in self.columns
            if c not in input_columns
        }
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        )
        return df.withColumns(missing_defaults).selectExpr(*casts)

    @property
    def flat(self) -> "Table":
        """This definition with arrays as JSON strings, for formats without array support."""
        return self.extended(**dict.fromkeys(self._lists, "string"))

    def flatten(self, df: DataFrame) -> DataFrame:
        """Conform a DataFrame to the :attr:`flat` schema, serializing array columns as JSON."""
        return self.conform(df).withColumns(
            {name: F.to_json(name) for name in self._lists}
        )

    def unflatten(self, df: DataFrame) -> DataFrame:
        """Parse JSON strings back into array columns, reversing :meth:`flatten`."""
        parsed_arrays = {
            name: F.from_json(name, self.columns[name]) for name in self._lists
        }
        return self.conform(df.select(*self.columns).withColumns(parsed_arrays))

    @property
    def _lists(self) -> list[str]:
        return [
            name for name, dtype in self.columns.items() if dtype.startswith("array")
        ]


class Source(Protocol):
    """Interface for reading tables from extracts, a table store or a database."""

    def read(self, table: Table) -> DataFrame:
        """Return the full table as a lazily evaluated DataFrame."""
