"""Parquet file streaming source and exactly-once micro-batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import create_scratch_folder
from reelmart.sources.store import TableStore
from reelmart.sources.table import Source, Table

# Spark local property holding the streaming query id, which is stable for a given checkpoint.
STREAM_ID_PROPERTY = "sql.streaming.queryId"


def read_parquet_stream(spark: SparkSession, table: Table, location: str) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return spark.readStream.schema(table.ddl).parquet(
        location, recursiveFileLookup=True
    )


def exactly_once_writer(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch to the store exactly once.

    The batch id is committed in the same transaction as the batch's changes. If the query fails
    before Spark updates its checkpoint, the replayed batch is detected and skipped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            STREAM_ID_PROPERTY
        )
        with store.transaction():
            if store.claim_batch(stream_id, batch_id):
                process_batch(batch_df)

    return stream_df.writeStream.foreachBatch(write_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_location
    ).awaitTermination()


def replay(
    source: Source,
    table: Table,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from an entire existing table.

    Rows are randomly split into batches, ignoring their order. The stream stops after each batch
    and resumes from its checkpoint for the next, like a scheduled streaming job.
    """
    source_df = source.read(table)
    spark = source_df.sparkSession
    folder = Folder(spark, create_scratch_folder(spark, f"replay-{table.name}"))
    batched_df = source_df.withColumn("delivery", F.floor(F.rand(seed=0) * num_batches))
    batched_df.write.partitionBy("delivery").parquet(folder.path("waiting"))
    folder.make_folder("arrived")
    writer = build_writer(read_parquet_stream(spark, table, folder.path("arrived")))
    for partition_dir in folder.entries("waiting"):
        folder.move(f"waiting/{partition_dir}", f"arrived/{partition_dir}")
        run_available_now(writer, folder.path("progress"))
