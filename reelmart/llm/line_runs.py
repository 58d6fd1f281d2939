"""An LSM-style index of all line hashes seen so far, stored as sorted runs in a shared directory.

Each batch writes a run of the hashes that no earlier batch contained. Once a level has enough
runs, they are compacted into one run at the next level, so a batch is joined against only a
logarithmic number of runs. All runs use the same bucketing and sort order, so Spark can sort-merge
join them directly from disk and only shuffles the new batch.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.storage import SHUFFLE_CLEANUP_CONF
from reelmart.operators.joins import union_all
from reelmart.runtime.files import Folder
from reelmart.runtime.session import using_settings

LINE_HASH_SCHEMA = "line_hash binary, doc_id long"
LAYOUT_FILE = "layout.json"


class LineHashIndex:
    """A persistent index of line hashes. Only one application may write to it at a time.

    Runs are immutable and committed by rename, so a failed job can safely be rerun. Runs that
    have been compacted are only read again to replay a batch; the index owner may delete them.

    Args:
        buckets: Number of files per run. Defaults to ``spark.sql.shuffle.partitions``.
        runs_per_level: Number of runs compacted into one. Both settings are fixed when the index
            is first created.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: int | None = None,
        runs_per_level: int = 4,
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("compaction needs at least two runs")
        self._spark = spark
        self._folder = Folder(spark, location)
        if not self._folder.exists(LAYOUT_FILE):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            layout = {"buckets": buckets, "runs_per_level": runs_per_level}
            self._folder.write_text(LAYOUT_FILE, json.dumps(layout))
        layout = json.loads(self._folder.read_text(LAYOUT_FILE))
        self._buckets = layout["buckets"]
        self._runs_per_level = layout["runs_per_level"]

    def add(self, batch_id: int, line_hashes: DataFrame) -> DataFrame:
        """Write and return the result of :meth:`unseen`.

        Idempotent: adding the same ``batch_id`` again returns the rows written the first time.
        """
        name = _run_name(0, batch_id)
        if not self._folder.exists(name):
            self._publish(self.unseen(batch_id, line_hashes), name)
        return self._open(name)

    def unseen(self, batch_id: int, line_hashes: DataFrame) -> DataFrame:
        """Return each ``line_hash`` not found in an earlier batch, with its smallest ``doc_id``.

        Batch ids must be consecutive, starting at 0.
        """
        new_hashes = line_hashes.groupBy("line_hash").agg(
            F.min("doc_id").alias("doc_id")
        )
        level = 0
        while batch_id:
            for index in range(batch_id - batch_id % self._runs_per_level, batch_id):
                new_hashes = new_hashes.join(
                    self._run(level, index).hint("merge"), "line_hash", "left_anti"
                )
            level = level + 1
            batch_id = batch_id // self._runs_per_level
        return new_hashes

    def _run(self, level: int, index: int) -> DataFrame:
        """Return a run, compacting it from the level below on first access."""
        name = _run_name(level, index)
        if not self._folder.exists(name):
            if level == 0:
                raise LookupError(
                    f"batch {index} has not been added to {self._folder.location}"
                )
            source_indices = range(
                index * self._runs_per_level, (index + 1) * self._runs_per_level
            )
            self._publish(
                union_all(self._run(level - 1, i) for i in source_indices), name
            )
        return self._open(name)

    def _publish(self, line_hashes: DataFrame, name: str) -> None:
        staging_dir = f"_unfinished/{uuid4().hex}"
        settings = {
            **SHUFFLE_CLEANUP_CONF,
            "spark.sql.shuffle.partitions": str(self._buckets),
            "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        }
        with using_settings(self._spark, settings), self._catalog_entry() as table:
            writer = line_hashes.repartition(self._buckets, "line_hash").write
            bucketed_writer = writer.bucketBy(self._buckets, "line_hash").sortBy(
                "line_hash"
            )
            bucketed_writer.saveAsTable(
                table, format="parquet", path=self._folder.path(staging_dir)
            )
        self._folder.move(staging_dir, name)

    def _open(self, name: str) -> DataFrame:
        location = self._folder.path(name).replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({LINE_HASH_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only reads bucketing metadata from its catalog. The table is external, so dropping
        it leaves the files in place.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _run_name(level: int, index: int) -> str:
    return f"level-{level}/run-{index:08d}"
