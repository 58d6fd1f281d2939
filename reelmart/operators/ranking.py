"""Deduplication, ranking and row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.conditions import any_null
from reelmart.operators.joins import lookup_join
from reelmart.runtime.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
ROW_INDEX_BITS = 33


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key, plus any ``extra_aggs``.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    first_values = [
        F.min_by(column, order_by).alias(column)
        for column in df.columns
        if column not in key
    ]
    return df.groupBy(*key).agg(*first_values, *extra_aggs)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the row with the highest ``order_by`` value."""
    last_values = [
        F.max_by(column, order_by).alias(column)
        for column in df.columns
        if column not in key
    ]
    return df.groupBy(*key).agg(*last_values, *extra_aggs)


def deduplicate_with_counts(
    df: DataFrame, key: Sequence[str], row_id: str
) -> DataFrame:
    """Keep the first row for each key and add the key's row count as ``copies``.

    As with a unique index, rows with a null in the key are never treated as duplicates.
    """
    keyed_df = df.withColumn("_apart", F.when(any_null(key), F.col(row_id)))
    copy_count = F.count("*").alias("copies")
    return first_per_key(keyed_df, [*key, "_apart"], row_id, copy_count).select(
        *df.columns, "copies"
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows of
    a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, following a total order.

    Range partitions are sorted in parallel, and each is offset by the sizes of the preceding ones.
    They are materialized first, because Spark resamples the range bounds for every action.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "ranges"
    )
    partition_id = F.shiftright("_place", ROW_INDEX_BITS).cast("int")
    index_in_partition = F.col("_place").bitwiseAND(2**ROW_INDEX_BITS - 1)

    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = F.lit(list(accumulate(ordered_sizes, initial=1)))
    return indexed_df.withColumn(
        output_col, offsets[partition_id] + index_in_partition
    ).drop("_place")


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add row numbers within each group, starting at 1. ``group_cols`` must not contain nulls.

    Unlike a window, this lets a large group span several tasks.
    """
    numbered_df = add_global_row_number(df, [*group_cols, *order_by], output_col)
    group_starts_df = numbered_df.groupBy(*group_cols).agg(
        F.min(output_col).alias("_start")
    )
    row_number = (F.col(output_col) - F.col("_start") + 1).alias(output_col)
    return lookup_join(numbered_df, group_starts_df, group_cols).select(
        *df.columns, row_number
    )


def assign_surrogate_keys(
    df: DataFrame, id_col: str, order_by: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Fill null ids with sequential ids that follow the maximum id in ``df`` and ``stored``.

    Existing ids are kept. New ids are assigned in ``order_by`` order, so they are deterministic.
    """
    existing_ids_df = df.select(id_col)
    if stored is not None:
        existing_ids_df = existing_ids_df.union(stored.select(id_col))
    max_id = existing_ids_df.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered_df = add_global_row_number(df.filter(F.isnull(id_col)), order_by, id_col)
    generated_df = numbered_df.withColumn(id_col, F.col(id_col) + max_id)
    return df.filter(F.isnotnull(id_col)).unionByName(generated_df)
