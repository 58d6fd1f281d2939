"""Tests for the CLI and for reports on the warehouse it writes."""

from shutil import copytree

import pytest
from pyspark.sql import functions as F

from reelmart.cli import main
from reelmart.plans.tables import FACT_SNAPSHOT
from reelmart.queries import quality_sql
from reelmart.registry import QUERIES
from reelmart.reports.star import StoredStar
from reelmart.sources.extracts import Extracts
from reelmart.sources.site import LOG_ENTRIES, WAREHOUSE_SOURCES
from reelmart.sources.store import TableStore
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("command-line") / "with space"


@pytest.fixture(scope="module")
def stores(messy_dir, folder):
    store_args = [
        "--staging",
        f"{folder}/staging",
        "--warehouse",
        f"{folder}/warehouse",
    ]
    input_args = ["--source", messy_dir, "--run-date", "2025-02-28"]
    main(["run", *input_args, *store_args, "--export", f"{folder}/export"])
    return store_args


@pytest.mark.usefixtures("stores")
def test_correct_and_history_commands_on_unchanged_source(
    messy_dir, folder, tmp_path, capsys
):
    copytree(folder, tmp_path, dirs_exist_ok=True)
    common_args = [
        "--source",
        messy_dir,
        "--run-date=2025-02-28",
        f"--warehouse={tmp_path}/warehouse",
    ]
    main(
        [
            "correct",
            *common_args,
            f"--staging={tmp_path}/staging",
            f"--export={tmp_path}/export",
        ]
    )
    main(["history", *common_args])
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        '{"dim_member": 0, "dim_film": 0}',
        '{"dim_member_history": 40}',
    ]


@pytest.mark.usefixtures("stores")
def test_streamed_entries_are_visible_to_reports_and_compacted(
    spark, messy_dir, folder, tmp_path
):
    warehouse_dir = str(copytree(folder / "warehouse", tmp_path / "warehouse"))
    warehouse = TableStore(spark, warehouse_dir)
    fact_count = warehouse.read("fact_table").count()
    snapshot_count = warehouse.read(FACT_SNAPSHOT).count()
    entries_df = Extracts(spark, messy_dir).read(LOG_ENTRIES)
    new_entries_df = entries_df.withColumn(
        "diary_entry_id", F.col("diary_entry_id") + 10_000
    )
    new_entries_df.write.parquet(f"{tmp_path}/arrivals")

    path_args = [
        f"--{name}={tmp_path}/{name}"
        for name in ("arrivals", "warehouse", "checkpoint")
    ]
    main(["stream", *path_args, f"--staging={tmp_path}/staging"])
    main(["compact", "fact_table", "--warehouse", warehouse_dir])
    assert warehouse.read("fact_table").count() == 2 * fact_count
    assert len(warehouse.read("fact_table").inputFiles()) == 1
    assert warehouse.read(FACT_SNAPSHOT).count() == 2 * snapshot_count
    staging = TableStore(spark, f"{tmp_path}/staging")
    assert (
        StoredStar(staging, warehouse).facts(with_flags=True).count() == 2 * fact_count
    )
    assert staging.table_names() == ["fact_rejects"]
    assert "fact_rejects" not in warehouse.table_names()


def test_query_command_writes_result(spark, messy_dir, tmp_path):
    output_dir = str(tmp_path / "gaps")
    main(["query", "calendar_gaps", "--source", messy_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), quality_sql.CALENDAR_GAPS, messy_dir
    )


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
