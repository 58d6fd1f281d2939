"""Test shuffle volume, write volume and per-task load."""

import re
from random import Random
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from reelmart.models.likes import predict_likes
from reelmart.models.recommendations import count_film_cooccurrences
from reelmart.operators import joins
from reelmart.operators.key_sets import exclude_existing_keys
from reelmart.operators.positions import FOUND_COLUMN, files_holding
from reelmart.plans.inbox import compare_latest_versions
from reelmart.plans.tables import FACT_SNAPSHOT, FACT_TABLE, STAR_TABLES
from reelmart.queries import reporting, streams
from reelmart.queries.workspace import build_warehouse_workspace
from reelmart.runtime.scratch import materialize
from reelmart.sources.extracts import Extracts, DataFrameSource
from reelmart.sources.site import LOG_ENTRIES, LOG_INBOX
from reelmart.sources.table import Table
from tests.small_site import SMALL_SITE
from tests.support import get_physical_plan, collect_sorted_rows, write_extracts

ENTRY_COUNT = 12_000


class ShuffleMetrics(NamedTuple):
    columns: int
    rows: int
    size: int
    tasks: int


def collect_shuffle_metrics(df) -> list[ShuffleMetrics]:
    """Execute the query and return the metrics of each shuffle exchange."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, shuffles = [execution.executedPlan()], []
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            metric_names = "shuffleRecordsWritten", "shuffleBytesWritten"
            metric_values = (
                node.metrics().apply(name).value() for name in metric_names
            )
            shuffles.append(
                ShuffleMetrics(
                    node.output().size(), *metric_values, node.numPartitions()
                )
            )
    return shuffles


@pytest.fixture(autouse=True)
def few_partitions(settings, monkeypatch):
    """Use too few shuffle partitions for the diary, as happens to any session at sufficient scale."""
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
    )
    monkeypatch.setattr("reelmart.operators.joins.ROWS_PER_TASK", 1000, raising=False)


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write the small site dataset with many members and entries. Email addresses are synthetic."""
    rng = Random(0)
    base_member = SMALL_SITE["members"][0]
    base_entry = SMALL_SITE["log_entries"][0]
    members = [
        {
            **base_member,
            "user_id": user_id,
            "email": f"{rng.getrandbits(512):x}@example.com",
        }
        for user_id in range(3000)
    ]
    log_entries = [
        {
            **base_entry,
            "diary_entry_id": entry_id,
            "user_id": rng.randrange(3000),
            "film_id": film_id,
        }
        for entry_id, film_id in enumerate(rng.choices([1, 2, 3, 4], k=ENTRY_COUNT))
    ]
    updated_members = [{**members[1], "email": "new@example.com"}, *members[2:]]
    overrides = {
        "members": members,
        "log_entries": log_entries,
        "members_later": updated_members,
    }
    site = {**SMALL_SITE, **overrides, "films_later": SMALL_SITE["films"]}
    return write_extracts(tmp_path_factory.mktemp("busy"), site)


@pytest.mark.usefixtures("no_broadcast")
def test_delete_from_large_table_does_not_shuffle_table_rows(spark, store, monkeypatch):
    table = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))
    plans = []
    df = spark.range(0, 1000, numPartitions=5).withColumn("text", F.hex("id"))
    store.insert_absent(table, df)
    files_before = set(store.read(table).inputFiles())

    def spy_write(table, df, original_write=store._write):
        plans.append(get_physical_plan(df))
        return original_write(table, df)

    monkeypatch.setattr(store, "_write", spy_write)
    delete_condition = F.expr("id % 3 = 0 AND id < 800")
    store.delete(table, df.union(df).filter(delete_condition))
    assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
        df.filter(~delete_condition)
    )
    assert len(files_before & set(store.read(table).inputFiles())) == 1
    assert plans and not any("partitioning" in plan for plan in plans)


def test_files_are_grouped_to_limit_row_position_broadcast_size(spark, monkeypatch):
    monkeypatch.setattr("reelmart.operators.positions.WORDS_PER_GROUP", 8)
    scan_df = materialize(spark.range(0, 1000, numPartitions=5), "ids")
    keys_df = spark.range(0, 1000, 7)
    with files_holding(scan_df, keys_df, ["id"]) as groups:
        results = [
            (len(files), df.count(), df.filter(FOUND_COLUMN)) for files, df in groups
        ]
        assert [result[:2] for result in results] == [(2, 400), (2, 400), (1, 200)]
        assert [
            row for *_, df in results for row in collect_sorted_rows(df, "id")
        ] == collect_sorted_rows(keys_df)


@pytest.fixture(scope="module")
def warehouse(spark, busy_dir):
    return build_warehouse_workspace(spark, busy_dir).warehouse


def test_fact_and_snapshot_tables_use_zstd_compression(warehouse):
    for table in (FACT_TABLE, FACT_SNAPSHOT):
        codecs = {file.split(".")[-2] for file in warehouse.read(table).inputFiles()}
        assert codecs == {"zstd"}


@pytest.mark.usefixtures("no_broadcast")
def test_exclude_existing_keys_shuffles_no_extra_columns(warehouse):
    facts_df = warehouse.read(FACT_TABLE)
    new_df = exclude_existing_keys(
        facts_df, facts_df.filter("diary_entry_id != 5"), FACT_TABLE.key
    )
    assert max(shuffle.columns for shuffle in collect_shuffle_metrics(new_df)) == len(
        facts_df.columns
    )
    assert collect_sorted_rows(new_df, "diary_entry_id") == [(5,)]


def test_micro_batch_is_joined_to_films_only_once(spark, busy_dir, monkeypatch):
    monkeypatch.delattr("reelmart.warehouse.facts.of_complete_films")
    assert streams.stream_snapshot_append(spark, busy_dir).count() == ENTRY_COUNT


def test_actor_leaderboard_limits_rows_per_task(spark, busy_dir):
    shuffles = collect_shuffle_metrics(reporting.actor_leaderboard(spark, busy_dir))
    assert max(shuffle.rows / shuffle.tasks for shuffle in shuffles) < 1500


@pytest.mark.usefixtures("no_broadcast")
def test_compare_latest_versions_limits_rows_per_task(spark, busy_dir):
    entries_df = Extracts(spark, busy_dir).read(LOG_ENTRIES)
    edits_df = spark.range(0, ENTRY_COUNT, 5).selectExpr(
        "id AS arrival_id", "id AS diary_entry_id"
    )
    shuffles = collect_shuffle_metrics(
        compare_latest_versions(LOG_INBOX.conform(edits_df), entries_df)
    )
    assert max(shuffle.rows / shuffle.tasks for shuffle in shuffles) < 1500


@pytest.mark.usefixtures("no_broadcast")
def test_predict_likes_does_not_rejoin_features(spark, busy_dir):
    entries_df = Extracts(spark, busy_dir).read(LOG_ENTRIES)
    labelled_df = entries_df.withColumns(
        {"split": F.lit("train"), "liked": F.col("user_id") % 2 == 0}
    )
    predictions_df = predict_likes(labelled_df)
    assert collect_shuffle_metrics(predictions_df) == []
    assert predictions_df.count() == ENTRY_COUNT


@pytest.mark.usefixtures("no_broadcast")
def test_count_film_cooccurrences_limits_rows_per_task(spark):
    histories_df = spark.range(ENTRY_COUNT).selectExpr(
        "id % 1000 AS user_id", "id AS entry", "id AS rank"
    )
    cooccurrences_df = count_film_cooccurrences(histories_df)
    pair_shuffles = [
        shuffle
        for shuffle in collect_shuffle_metrics(cooccurrences_df)
        if shuffle.rows > ENTRY_COUNT
    ]
    assert max(shuffle.rows / shuffle.tasks for shuffle in pair_shuffles) <= 3000
    assert cooccurrences_df.count() == 1000 * 2 * (11 + 10 + 9)


def test_genre_trends_limits_rows_per_task(spark, busy_dir):
    shuffles = collect_shuffle_metrics(reporting.genre_trends(spark, busy_dir))
    assert max(shuffle.rows / shuffle.tasks for shuffle in shuffles) < 1500


@pytest.fixture(scope="module")
def long_tail_star(spark):
    """Build a star schema where 90% of facts reference 20 films. Some hot and long-tail films lack a dimension row."""
    text_expr = "sha2(string(id), 256)"
    film_id_expr = "CASE WHEN id % 10 > 0 THEN id DIV 10 % 20 WHEN id % 700 > 0 THEN id DIV 10 % 2100 END"
    table_specs = {
        "dim_member": (3000, "id AS user_id", f"{text_expr} AS email"),
        "dim_film": (2000, "id + 1 AS film_id", f"{text_expr} AS name"),
        "dim_cast_crew": (1900, "id + 2 AS cast_id", "string(id) AS actor1_name"),
        "dim_watched": (60_000, "id AS diary_entry_id", "id % 3 = 0 AS liked"),
        "dim_date": (7, "id AS date_id"),
        "fact_table": (
            60_000,
            "id AS diary_entry_id",
            "pmod(hash(id), 3100) AS user_id",
            f"{film_id_expr} AS film_id",
            "id % 7 AS date_id",
        ),
    }

    def materialize_table(table):
        row_count, *column_exprs = table_specs[table.name]
        df = spark.range(0, row_count, numPartitions=2).selectExpr(*column_exprs)
        return materialize(table.conform(df), table.name)

    return DataFrameSource(
        {table.name: materialize_table(table) for table in STAR_TABLES}
    )


def test_broadcast_subset_shrinks_when_most_frequent_keys_have_largest_rows(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    texts_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id AS key", "IF(id < 1000, sha2(string(id), 512), '') AS text"
    )
    facts_df = spark.range(200_000).selectExpr(
        "id", "IF(id % 2 = 0, 7, id DIV 2 % 1000) AS key"
    )
    lookup_df = materialize(texts_df, "texts")
    keys_df, subset_df = joins.select_most_frequent_keys(
        lookup_df, materialize(facts_df, "uses"), "key"
    )
    assert joins.fits_broadcast(subset_df)
    assert (7,) in collect_sorted_rows(keys_df)
    assert collect_sorted_rows(subset_df) == collect_sorted_rows(
        lookup_df.join(keys_df, "key")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_join_salting_is_deterministic(long_tail_star, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    facts_df = long_tail_star.read(FACT_TABLE)
    first, second = (
        joins.JoinStrategy.choose(facts_df, facts_df, "film_id").hot_keys
        for _ in range(2)
    )
    assert first and list(first.items()) == list(second.items())
