"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.sources.site import (
    LATER_EXTRACTS,
    LOG_INBOX,
    REVIEWS,
    SOURCE_INSERTS,
    WAREHOUSE_SOURCES,
)

EXTRACTED_TABLES = (
    *WAREHOUSE_SOURCES,
    LOG_INBOX,
    REVIEWS,
    SOURCE_INSERTS,
    *LATER_EXTRACTS.values(),
)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    return spark.createDataFrame(
        _create_arrow_table(ddl, rows), StructType.fromDDL(ddl)
    )


def write_extracts(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write one Parquet file per extract. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table in EXTRACTED_TABLES:
        arrow_table = _create_arrow_table(table.ddl, tables.get(table.name, []))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring float and list values, which may not compare."""

    def sort_key(row: tuple) -> list:
        return [(v is not None, 0 if isinstance(v, float | list) else v) for v in row]

    return sorted(rows, key=sort_key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator incremented each time a job reads a row."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read() -> bool:
        read_count.add(1)
        return True

    return df.where(count_read.asNondeterministic()()), read_count


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract."""
    connection = duckdb.connect()
    for table in EXTRACTED_TABLES:
        connection.read_parquet(f"{source_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str | Path) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _get_column_types(table: pa.Table) -> list[tuple]:
    """Return (name, type) pairs, ignoring the name and nullability of Arrow list elements."""
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _create_arrow_table(ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)
