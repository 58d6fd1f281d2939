"""Key checks used by every load: detecting duplicate keys and finding new ones.

Ids are packed into a bitmap of 64-bit words. When ids are dense, as they are in most tables, this
leaves one row in 64 to shuffle or broadcast. Other key types are handled row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import (
    fits_broadcast,
    materialize_if_large,
    prune_to_batch_keys,
)


def count_rows_and_keys(df: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Return the row count and the distinct key count, which are equal if the key is unique."""
    if _is_single_bigint_key(df, key):
        counts_df = _aggregate_bitmap_words(df, key[0]).withColumn(
            "keys", F.bit_count("_bits")
        )
    else:
        counts_df = df.groupBy(*key).agg(
            F.count("*").alias("rows"), F.lit(1).alias("keys")
        )
    row_count, key_count = counts_df.agg(F.sum("rows"), F.sum("keys")).first()
    return row_count or 0, key_count or 0


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``."""
    existing_keys_df = prune_to_batch_keys(existing_df, df, key).select(*key)
    # Check the full table: Spark badly underestimates one column of a well-compressed table.
    if fits_broadcast(existing_df) or not (
        _is_single_bigint_key(df, key) and _is_single_bigint_key(existing_df, key)
    ):
        return df.join(existing_keys_df, list(key), "left_anti")
    bitmap_df = materialize_if_large(build_id_bitmap(existing_keys_df, key[0]))
    return (
        flag_ids_in_bitmap(df, bitmap_df, key[0], "_stored")
        .filter("NOT _stored")
        .drop("_stored")
    )


def build_id_bitmap(df: DataFrame, id_col: str, *group_cols: str) -> DataFrame:
    """Build a bitmap of the ids, or one bitmap per group if ``group_cols`` are given."""
    return _aggregate_bitmap_words(df, id_col, *group_cols).drop("rows")


def flag_ids_in_bitmap(
    df: DataFrame, bitmap_df: DataFrame, id_col: str, flag_col: str, *group_cols: str
) -> DataFrame:
    """Add a boolean column for whether the row's id is in a bitmap from :func:`build_id_bitmap`."""
    aliases = {name: f"_set_{name}" for name in group_cols}
    join_conditions = [
        _word_index(id_col) == F.col("_word"),
        *(F.col(name) == F.col(aliases[name]) for name in group_cols),
    ]
    joined_df = df.join(bitmap_df.withColumnsRenamed(aliases), join_conditions, "left")
    return joined_df.select(*df.columns, _is_bit_set("_bits", id_col).alias(flag_col))


def _is_bit_set(bits_col: str, id_col: str) -> Column:
    return F.zeroifnull(F.col(bits_col).bitwiseAND(_bit_mask(id_col))) != 0


def _is_single_bigint_key(df: DataFrame, key: Sequence[str]) -> bool:
    return len(key) == 1 and dict(df.dtypes)[key[0]] == "bigint"


def _aggregate_bitmap_words(df: DataFrame, id_col: str, *group_cols: str) -> DataFrame:
    word_index = _word_index(id_col).alias("_word")
    bits = F.bit_or(_bit_mask(id_col)).alias("_bits")
    return df.groupBy(*group_cols, word_index).agg(bits, F.count("*").alias("rows"))


def _word_index(id_col: str) -> Column:
    return F.shiftright(id_col, 6)


def _bit_mask(id_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int(`{id_col}` & 63))")
