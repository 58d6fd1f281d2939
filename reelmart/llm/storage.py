"""Checkpoint intermediate results of long jobs to truncate lineage and free shuffle files."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmart.runtime.files import Folder, write_parquet
from reelmart.runtime.scratch import create_scratch_folder
from reelmart.runtime.session import using_settings

# By default, shuffle files remain until the JVM garbage-collects their query plan.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep Arrow batches small, since both the JVM and the Python worker hold off-heap copies.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}
# Directory containing an empty marker file for each completed write attempt.
SUCCESS_MARKER = "finished"


def append_and_read(df: DataFrame, location: str) -> DataFrame:
    """Append ``df`` to a Parquet directory, free its shuffle files and read the directory back."""
    spark = df.sparkSession
    with using_settings(spark, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF):
        write_parquet(df, location)
    return spark.read.schema(df.schema).parquet(location)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the cluster's shared checkpoint directory and read it back."""
    return append_and_read(df, create_scratch_folder(df.sparkSession, label))


def load_or_compute(
    spark: SparkSession, location: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed checkpoint at ``location``, computing and writing it first if missing.

    Each attempt writes to its own directory and adds a success marker on completion. Partial output
    from a failed job is therefore never read, and no rename is needed (a copy on object stores).
    """
    folder = Folder(spark, location)
    if not folder.entries(SUCCESS_MARKER):
        attempt_id = uuid4().hex
        append_and_read(compute(), folder.path(attempt_id))
        folder.write_text(f"{SUCCESS_MARKER}/{attempt_id}", "")
    return spark.read.parquet(folder.path(folder.entries(SUCCESS_MARKER)[0]))
