"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmart.runtime.files import Folder, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that all executors can access, deleted when the application exits."""
    scratch_root = Folder(spark, _get_scratch_root(spark))
    name = _unique_name(label)
    scratch_root.make_temporary_folder(name)
    return scratch_root.path(name)


def passing_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Like :func:`create_scratch_folder`, but delete the folder when the ``with`` block exits."""
    return Folder(spark, _get_scratch_root(spark)).passing_folder(_unique_name(label))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back as a Parquet scan.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    return _read_materialized(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def passing_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    with passing_folder(rows.sparkSession, label) as location:
        yield _read_materialized(rows, location)


def _read_materialized(rows: DataFrame, location: str) -> DataFrame:
    write_parquet(rows, location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _unique_name(label: str) -> str:
    return f"reelmart-{label}-{uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
