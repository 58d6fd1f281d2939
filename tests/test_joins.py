"""Tests that lookup joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from reelmart.operators.joins import fits_broadcast, lookup_join, prune_to_batch_keys
from reelmart.runtime.scratch import materialize
from tests.support import get_physical_plan, collect_sorted_rows

ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 7 and a third are null."""
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END").alias("key")
    return materialize(spark.range(ROW_COUNT).select("id", join_key), "skewed")


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        spark.range(400).selectExpr("id AS key", "id * 2 AS value"), "table"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("no_broadcast")
def test_salted_lookup_matches_plain_join(skewed, table, how):
    salted_df = lookup_join(skewed, table, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(table, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_matches_when_join_key_types_differ(skewed, table):
    int_key_df = table.withColumn("key", F.col("key").cast("int"))
    assert (
        lookup_join(skewed, int_key_df, "key").count()
        == skewed.join(int_key_df, "key").count()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_distributed_across_partitions(skewed, table, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    partition_ids_df = lookup_join(skewed, table, "key", "left").select(
        F.spark_partition_id().alias("task")
    )
    assert (
        partition_ids_df.groupBy("task").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 8
    )


def test_broadcasts_only_tables_within_threshold(skewed, table, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, table, "key"))
    assert fits_broadcast(table.join(table.toDF("key", "other"), "key"))
    assert not fits_broadcast(skewed)
    assert not fits_broadcast(table.join(skewed, "key"))


@pytest.mark.parametrize(("limit", "rows_left"), [("20k", 2), ("-1", 11)])
def test_small_batch_prunes_large_table(spark, skewed, settings, limit, rows_left):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    batch_df = spark.range(100, 111, step=10)
    pruned_df = prune_to_batch_keys(skewed, batch_df, ["id"])
    assert pruned_df.count() == rows_left
    assert collect_sorted_rows(pruned_df.join(batch_df, "id")) == collect_sorted_rows(
        skewed.join(batch_df, "id")
    )
    assert prune_to_batch_keys(skewed, batch_df.limit(0), ["id"]).isEmpty()


@pytest.mark.usefixtures("no_broadcast", "daylight_saving_zone")
def test_pruning_does_not_shift_timestamp_ntz_keys(spark, skewed):
    timestamp_col = F.expr(
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + id * INTERVAL 1 MINUTE"
    ).alias("moment")
    target_df = materialize(skewed.select(timestamp_col), "moments")
    batch_df = spark.range(5, 6).select(timestamp_col)
    assert collect_sorted_rows(
        prune_to_batch_keys(target_df, batch_df, ["moment"])
    ) == collect_sorted_rows(batch_df)


@pytest.mark.usefixtures("no_broadcast")
def test_pruning_skips_files_outside_batch_key_range(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    target_df = materialize(spark.range(0, ROW_COUNT, numPartitions=9), "ids")
    pruned_df = prune_to_batch_keys(target_df, spark.range(5, 8), ["id"])
    assert len(pruned_df.collect()) == 3
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= ROW_COUNT / 9
