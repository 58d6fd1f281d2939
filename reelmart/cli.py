"""Load, stream into, report on and maintain the warehouse, or run a single query."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.tables import WAREHOUSE_TABLES
from reelmart.registry import QUERIES, REPORTS
from reelmart.reports.star import StoredStar
from reelmart.runtime.session import build_session
from reelmart.sources.database import Database
from reelmart.sources.extracts import AsOfSource, Extracts, materialize_source
from reelmart.sources.site import LOG_ENTRIES, WAREHOUSE_SOURCES
from reelmart.sources.store import TableStore
from reelmart.sources.table import Source
from reelmart.streaming.delivery import run_available_now, read_parquet_stream
from reelmart.streaming.loads import diary_stream
from reelmart.warehouse.corrections import correct_warehouse
from reelmart.warehouse.history import MEMBER_HISTORY, record_member_versions
from reelmart.warehouse.landing import publish_tables
from reelmart.warehouse.run import run_warehouse

TABLES = {table.name: table for table in WAREHOUSE_TABLES}

OPTIONS = {
    "report": {"choices": REPORTS},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name from the queries command",
    },
    "table": {"choices": TABLES},
    "--source": {
        "required": True,
        "help": "a folder of Parquet extracts or, to load, a JDBC URL",
    },
    "--staging": {"required": True, "help": "where the uncleaned tables are kept"},
    "--warehouse": {"required": True, "help": "where the star schema is kept"},
    "--export": {"required": True, "help": "where the CSV folder goes"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day that ages are counted to (today)",
    },
    "--backfill": {
        "action": "store_true",
        "help": "hide the rows dated after the run date",
    },
    "--arrivals": {
        "required": True,
        "help": "the folder where files of diary entries arrive",
    },
    "--checkpoint": {"required": True, "help": "where the stream saves its progress"},
    "--database": {"required": True, "help": "a JDBC URL"},
    "--jdbc-properties": {"type": Path, "help": "a JSON file of connection properties"},
    "--output": {
        "help": "a new Parquet folder for the result; otherwise some rows are shown"
    },
}


def run(options: Namespace) -> None:
    """Load or refresh the warehouse and its CSV export."""
    spark = build_session()
    run_date = options.run_date or date.today()
    source = _source(spark, options)
    effective_source = AsOfSource(source, run_date) if options.backfill else source
    print(
        json.dumps(
            run_warehouse(
                effective_source,
                *_create_stores(spark, options),
                options.export,
                run_date,
            )
        )
    )


def correct(options: Namespace) -> None:
    """Propagate member and film updates and deletes to the warehouse and its export."""
    spark = build_session()
    run_date = options.run_date or date.today()
    source = _source(spark, options)
    stores = _create_stores(spark, options)
    print(json.dumps(correct_warehouse(source, *stores, options.export, run_date)))


def history(options: Namespace) -> None:
    """Record member changes since the last extract as new versions, effective on the run date."""
    spark = build_session()
    run_date = options.run_date or date.today()
    source = _source(spark, options)
    warehouse = TableStore(spark, options.warehouse)
    print(
        json.dumps(
            {MEMBER_HISTORY.name: record_member_versions(source, warehouse, run_date)}
        )
    )


def stream(options: Namespace) -> None:
    """Ingest the diary entries that have arrived since the last run into the warehouse."""
    spark = build_session()
    run_date = options.run_date or date.today()
    entries = read_parquet_stream(spark, LOG_ENTRIES, options.arrivals)
    run_available_now(
        diary_stream(entries, *_create_stores(spark, options), run_date),
        options.checkpoint,
    )


def publish(options: Namespace) -> None:
    """Append new warehouse rows to tables of the same name in a relational database."""
    spark = build_session()
    database = _create_database(spark, options.database, options.jdbc_properties)
    print(json.dumps(publish_tables(TableStore(spark, options.warehouse), database)))


def compact(options: Namespace) -> None:
    """Compact a table's small files and list the folders no longer referenced by any table."""
    warehouse = TableStore(build_session(), options.warehouse)
    warehouse.compact(TABLES[options.table])
    print("\n".join(warehouse.unused_folders()))


def report(options: Namespace) -> None:
    """Compute a report from a stored warehouse."""
    star = StoredStar(*_create_stores(build_session(), options))
    _write_or_show(REPORTS[options.report](star), options.output)


def query(options: Namespace) -> None:
    """Run one query on a folder of extracts."""
    _write_or_show(
        QUERIES[options.query](build_session(), options.source), options.output
    )


def queries(_: Namespace) -> None:
    """List every query with a one-line description."""
    print(
        "\n".join(
            f"{name}: {_get_docstring_summary(func)}" for name, func in QUERIES.items()
        )
    )


COMMANDS = {
    run: "--source --staging --warehouse --export --run-date --backfill --jdbc-properties",
    correct: "--source --staging --warehouse --export --run-date --jdbc-properties",
    history: "--source --warehouse --run-date --jdbc-properties",
    stream: "--arrivals --staging --warehouse --checkpoint --run-date",
    publish: "--warehouse --database --jdbc-properties",
    compact: "table --warehouse",
    report: "report --staging --warehouse --output",
    query: "query --source --output",
    queries: "",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="reelmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=_get_docstring_summary(command)
        )
        subparser.set_defaults(command=command)
        for name in option_names.split():
            subparser.add_argument(name, **OPTIONS[name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    options.command(options)


def _source(spark: SparkSession, options: Namespace) -> Source:
    if options.source.startswith("jdbc:"):
        database = _create_database(spark, options.source, options.jdbc_properties)
        return materialize_source(database, WAREHOUSE_SOURCES)
    return Extracts(spark, options.source).verified(WAREHOUSE_SOURCES)


def _create_stores(
    spark: SparkSession, options: Namespace
) -> tuple[TableStore, TableStore]:
    return TableStore(spark, options.staging), TableStore(spark, options.warehouse)


def _create_database(
    spark: SparkSession, url: str, properties_path: Path | None
) -> Database:
    return Database(
        spark, url, json.loads(properties_path.read_text()) if properties_path else {}
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _get_docstring_summary(func: object) -> str:
    return inspect.getdoc(func).splitlines()[0]
