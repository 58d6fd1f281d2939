"""Parquet tables with primary keys and atomic commits.

Each change is written to a new folder and validated there. It is then committed by adding a
versioned manifest that lists each table's current files. Readers use the latest manifest, so a
job that fails at any point leaves the tables unchanged and can safely be rerun. Data files are
never modified or deleted.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.constraints import (
    MISSING_VALUE_MESSAGE,
    ConstraintError,
    enforce_not_null,
)
from reelmart.operators.joins import fits_broadcast
from reelmart.operators.key_sets import count_rows_and_keys, exclude_existing_keys
from reelmart.operators.positions import FOUND_COLUMN, files_holding
from reelmart.runtime.files import Folder, write_parquet
from reelmart.runtime.scratch import passing_table
from reelmart.sources.table import Table

MANIFEST_DIR = "_manifests"
# Audit column: the 1-based, per-table sequence number of the load that wrote the row.
LOAD_NUMBER = "load_number"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry. Paths are folders or files, relative to the table's folder."""

    columns: dict[str, str]
    paths: list[str] = field(default_factory=list)
    loads: int = 0


class TableStore:
    """A set of tables under one location, such as the staging area or the warehouse.

    Only one writer is supported at a time; if two overlap, the second to commit fails with
    ``FileExistsError``. Within a transaction, threads may write different tables concurrently.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self._in_transaction = False
        manifest_files = self._folder.entries(MANIFEST_DIR)
        self._open(
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )

    def table_names(self) -> list[str]:
        return sorted(self._current_tables())

    def has_column(self, table: Table, column: str) -> bool:
        return column in self._listing(table.name).columns

    def read(self, table: Table | str, *, with_load_number: bool = False) -> DataFrame:
        """Return the current snapshot of the table, unaffected by later changes."""
        name = table if isinstance(table, str) else table.name
        df = self._scan(name, self._listing(name).paths)
        return df if with_load_number else df.drop(LOAD_NUMBER)

    def paths(self, table: Table) -> set[str]:
        """Return the table's current folders and files, for a later :meth:`read_added`."""
        return set(self._listing(table.name).paths)

    def read_added(self, table: Table, previous_paths: set[str]) -> DataFrame:
        """Read the rows written since an earlier :meth:`paths` call, skipping older files."""
        return self._scan(table.name, sorted(self.paths(table) - previous_paths)).drop(
            LOAD_NUMBER
        )

    def unused_folders(self) -> list[str]:
        """Return the folders that contain only superseded or uncommitted files.

        They can safely be deleted while no job is running.
        """
        return [
            self._folder.path(name, folder)
            for name, entry in self._current_tables().items()
            for folder in sorted(
                set(self._folder.entries(name))
                - {path.split("/")[0] for path in entry.paths}
            )
        ]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back if it raises."""
        if self._in_transaction:
            yield
            return
        initial_state = dict(self._current_tables()), dict(self._batches)
        self._in_transaction = True
        try:
            yield
            if (self._tables, self._batches) != initial_state:
                self._publish()
        except BaseException:
            self._tables, self._batches = initial_state
            raise
        finally:
            self._in_transaction = False

    def create(self, *tables: Table) -> None:
        """Create empty tables with their declared schemas, skipping any that already exist."""
        with self.transaction():
            for table in tables:
                self._tables.setdefault(table.name, _ManifestEntry(dict(table.columns)))

    def add_column(self, table: Table, column: str) -> None:
        """Add a declared column if missing. Existing rows read as null; no files are rewritten."""
        with self.transaction():
            if not self.has_column(table, column):
                columns = self._listing(table.name).columns
                self._amend(table, columns={**columns, column: table.columns[column]})

    def insert_absent(
        self, table: Table, df: DataFrame, then: Transform | None = None
    ) -> int:
        """Insert rows with new keys and return their count. Existing rows are left unchanged.

        ``then`` transforms only the new rows, so a rerun does not reprocess existing ones. If the
        table already has data, the new rows are materialized first to give Spark accurate size
        statistics, and ``then`` is skipped when there are none. Exact duplicates are removed. The
        table is created if it does not exist.

        Raises:
            ConstraintError: Different rows share a new key, or a required value is null.
                Nothing is inserted.
        """
        with self.transaction():
            self.create(table)
            if not self._listing(table.name).paths:
                return self._load(table, then(df) if then else df)
            new_df = exclude_existing_keys(df, self.read(table), table.key)
            if not then:
                return self._load(table, new_df)
            with passing_table(new_df, "absent") as materialized_df:
                if not materialized_df.isEmpty():
                    return self._load(table, then(materialized_df))
            self._amend(table, loads=self._listing(table.name).loads + 1)
            return 0

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Insert or replace rows by primary key and return their count.

        Files are range-partitioned by key, so a batch with a narrow key range rewrites few files.
        """
        with self.transaction():
            self.create(table)
            previous_paths = self._listing(table.name).paths
            row_count = self._load(table, _range_partition_and_sort(df, table.key))
            if row_count and previous_paths:
                keys_df = self._scan(table.name, self._listing(table.name).paths[-1:])
                self._remove_keys(table, keys_df, previous_paths)
            return row_count

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows matching the given keys. ``keys_df`` is evaluated twice."""
        with self.transaction():
            self._remove_keys(table, keys_df, self._listing(table.name).paths)

    def update_column(self, table: Table, column: str, value: Column) -> None:
        """Set a column on every row, rewriting only the files in which a value changes."""
        if column in table.key:
            raise ValueError(f"{column} is part of the key of {table.name}")
        with self.transaction():
            self._rewrite_files(
                table,
                self._listing(table.name).paths,
                holding=lambda df: df.filter(~F.col(column).eqNullSafe(value)),
                change=lambda df: df.withColumn(column, value),
            )

    def compact(self, table: Table) -> None:
        """Compact the small files produced by streaming writes into fewer, sorted files.

        Rows are sorted by ``clustered_by`` and then by key. Filters on the clustering columns,
        like later batches with a narrow key range, can then skip files using min/max statistics.
        """
        with self.transaction():
            df = self.read(table, with_load_number=True)
            sorted_df = _range_partition_and_sort(df, (*table.clustered_by, *table.key))
            self._amend(table, paths=[self._write(table, sorted_df)])

    def claim_batch(self, stream_id: str, batch_id: int) -> bool:
        """Mark a micro-batch as processed, returning False if it already was.

        Call this in the transaction that writes the batch to make replays idempotent.
        """
        with self.transaction():
            if batch_id <= self._batches.get(stream_id, -1):
                return False
            self._batches[stream_id] = batch_id
            return True

    def _load(self, table: Table, df: DataFrame) -> int:
        entry = self._listing(table.name)
        path = self._write(table, df.withColumn(LOAD_NUMBER, F.lit(entry.loads + 1)))
        row_count, key_count = count_rows_and_keys(
            self._scan(table.name, [path]), table.key
        )
        if key_count < row_count:
            # Deduplication shuffles entire rows, so only do it when duplicate keys are found.
            path = self._write(table, self._scan(table.name, [path]).distinct())
            row_count = self._scan(table.name, [path]).count()
        if key_count < row_count:
            raise ConstraintError(f"{table.name}: different rows share a key")
        paths = [*entry.paths, path] if row_count else entry.paths
        self._amend(table, paths=paths, loads=entry.loads + 1)
        return row_count

    def _remove_keys(
        self, table: Table, keys_df: DataFrame, among: Sequence[str]
    ) -> None:
        """Delete rows by key. Small tables are re-sorted; large ones are rewritten unshuffled."""
        key_columns = list(table.key)
        existing_df = self._scan(table.name, among)
        if fits_broadcast(existing_df):
            self._rewrite_files(
                table,
                among,
                holding=lambda df: df.join(keys_df, key_columns, "left_semi"),
                change=lambda df: _range_partition_and_sort(
                    df.join(keys_df, key_columns, "left_anti"), key_columns
                ),
            )
        else:
            with files_holding(existing_df, keys_df, key_columns) as file_groups:
                for files, flagged_df in file_groups:
                    self._replace_files(
                        table,
                        map(_table_relative_path, files),
                        flagged_df.filter(~F.col(FOUND_COLUMN)),
                    )

    def _rewrite_files(
        self, table: Table, among: Sequence[str], holding: Transform, change: Transform
    ) -> None:
        """Apply ``change`` copy-on-write to the files containing rows selected by ``holding``."""
        with_file_path_df = self._scan(table.name, among).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        matched_files = holding(with_file_path_df).select("_file").distinct().collect()
        files = sorted(_table_relative_path(location) for (location,) in matched_files)
        if files:
            self._replace_files(table, files, change(self._scan(table.name, files)))

    def _replace_files(
        self, table: Table, old_files: Iterable[str], df: DataFrame
    ) -> None:
        files = set(old_files)
        new_folder = self._write(table, df)
        affected_folders = {file.split("/")[0] for file in files}
        paths = set(self._listing(table.name).paths)
        for folder in paths & affected_folders:
            paths.update(
                f"{folder}/{name}"
                for name in self._folder.entries(f"{table.name}/{folder}")
            )
        self._amend(
            table, paths=[*sorted(paths - affected_folders - files), new_folder]
        )

    def _write(self, table: Table, df: DataFrame) -> str:
        """Write a DataFrame to a new, uncommitted folder and return the folder's name."""
        physical_table = replace(table, columns=self._file_columns(table.name))
        folder = uuid4().hex
        try:
            validated_df = enforce_not_null(physical_table.conform(df), table.not_null)
            write_parquet(
                validated_df, self._folder.path(table.name, folder), table.compression
            )
        except SparkRuntimeException as error:
            reason = (error.getMessageParameters() or {}).get("errorMessage", "")
            if reason.startswith(MISSING_VALUE_MESSAGE):
                raise ConstraintError(f"{table.name}: {reason}") from error
            raise
        return folder

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(Table(name, self._file_columns(name)).ddl)
        return reader.parquet(*(self._folder.path(name, path) for path in paths))

    def _file_columns(self, name: str) -> dict[str, str]:
        return {**self._tables[name].columns, LOAD_NUMBER: "int"}

    def _listing(self, name: str) -> _ManifestEntry:
        tables = self._current_tables()
        if name not in tables:
            raise LookupError(f"there is no table {name} in {self._folder.location}")
        return tables[name]

    def _amend(self, table: Table, **changes) -> None:
        self._tables[table.name] = replace(self._tables[table.name], **changes)

    def _current_tables(self) -> dict[str, _ManifestEntry]:
        """Return the latest manifest entries. An open transaction keeps its own snapshot."""
        while not self._in_transaction and self._folder.exists(
            _manifest_path(self._version + 1)
        ):
            self._open(self._version + 1)
        return self._tables

    def _open(self, version: int) -> None:
        manifest = (
            json.loads(self._folder.read_text(_manifest_path(version)))
            if version
            else {}
        )
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._batches: dict[str, int] = manifest.get("batches", {})
        self._version = version

    def _publish(self) -> None:
        tables = {name: asdict(entry) for name, entry in self._tables.items()}
        temp_path = f"{MANIFEST_DIR}/_{uuid4().hex}"
        self._folder.write_text(
            temp_path, json.dumps({"tables": tables, "batches": self._batches})
        )
        version = self._version + 1
        self._folder.move(temp_path, _manifest_path(version))
        self._version = version


def _range_partition_and_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def _table_relative_path(location: str) -> str:
    return "/".join(location.split("/")[-2:])


def _manifest_path(version: int) -> str:
    return f"{MANIFEST_DIR}/{version:012d}.json"
