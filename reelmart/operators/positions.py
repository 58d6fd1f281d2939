"""Locate rows of a wide Parquet table by key, shuffling only the keys."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import fits_broadcast, repartition_by_row_count
from reelmart.operators.key_sets import flag_ids_in_bitmap, build_id_bitmap
from reelmart.runtime.scratch import passing_table

FOUND_COLUMN = "_found"
# Maximum bitmap words (64 row positions each) per broadcast, unless a single file has more.
WORDS_PER_GROUP = 400_000


@contextmanager
def files_holding(
    scan: DataFrame, keys: DataFrame, key: Sequence[str]
) -> Iterator[Iterator[tuple[list[str], DataFrame]]]:
    """Yield batches of the files that contain any of the keys, valid within the ``with`` block.

    Each batch comes with all of its rows in stored order, and ``FOUND_COLUMN`` flags those that
    match a key. ``scan`` must be a plain scan of uniquely named files, as Spark writes them.
    """
    files = sorted(scan.inputFiles())
    keys = keys.select(*key)
    file_names = [basename(file) for file in files]
    file_name_col = F.col("_metadata.file_name")
    indexed_names = F.posexplode(
        F.from_json(F.lit(json.dumps(file_names)), "array<string>")
    )
    file_ids_df = F.broadcast(
        scan.sparkSession.range(1).select(indexed_names.alias("_number", "_name"))
    )

    def add_row_positions(df: DataFrame) -> DataFrame:
        position_cols = {"_name": file_name_col, "_row": F.col("_metadata.row_index")}
        return df.withColumns(position_cols).join(file_ids_df, "_name")

    def read_batch(file_ids: list[int]) -> tuple[list[str], DataFrame]:
        batch_df = add_row_positions(
            scan.filter(
                file_name_col.isin([file_names[file_id] for file_id in file_ids])
            )
        )
        batch_bitmap_df = F.broadcast(
            bitmap_df.filter(F.col("_number").between(file_ids[0], file_ids[-1]))
        )
        flagged_df = flag_ids_in_bitmap(
            batch_df, batch_bitmap_df, "_row", FOUND_COLUMN, "_number"
        )
        return [files[file_id] for file_id in file_ids], flagged_df.select(
            *scan.columns, FOUND_COLUMN
        )

    positions_df = add_row_positions(scan).select(*key, "_number", "_row")
    if not fits_broadcast(keys):
        positions_df = repartition_by_row_count(positions_df, key, scan.count())
    # Use an inner join, as Spark would push a semi join below the repartition. Duplicate keys only
    # set the same bit again.
    matches_df = build_id_bitmap(positions_df.join(keys, list(key)), "_row", "_number")
    with passing_table(matches_df, "positions") as bitmap_df:
        yield map(
            read_batch,
            _batch_files_by_size(dict(bitmap_df.groupBy("_number").count().collect())),
        )


def _batch_files_by_size(word_counts: Mapping[int, int]) -> Iterator[list[int]]:
    """Split the sorted file ids into batches, starting a new one past ``WORDS_PER_GROUP`` words."""
    batch, batch_word_count = [], 0
    for file_id in sorted(word_counts):
        if batch and batch_word_count + word_counts[file_id] > WORDS_PER_GROUP:
            yield batch
            batch, batch_word_count = [], 0
        batch.append(file_id)
        batch_word_count += word_counts[file_id]
    if batch:
        yield batch
