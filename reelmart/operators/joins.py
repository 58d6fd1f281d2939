"""Many-to-one joins that handle data skew."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.runtime.scratch import materialize

# Fraction of rows sampled to detect hot keys. Affects partitioning only, never results.
SAMPLE_FRACTION = 0.01
# Minimum sampled rows for a key to count as hot; smaller counts are sampling noise.
MIN_SAMPLED_ROWS = 20
# Maximum number of salted keys. Any other key holds under a thousandth of the rows.
MAX_HOT_KEYS = 1000
# A hot key's salt buckets are this many times smaller than an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4
# Maximum stored size of a shuffle hash join's build side, per task.
MAX_HASH_JOIN_BYTES = 4 * 2**20
# A batch this many times smaller than a table is worth computing twice to prune the table scan.
SMALL_BATCH_RATIO = 10
# Fraction of rows sampled to rank keys by frequency, large enough to rank long-tail keys.
RANKING_SAMPLE_FRACTION = 0.1
# Target fraction of the broadcast threshold, as a subset compresses worse than the full table.
BROADCAST_FILL_RATIO = 0.75
# Target number of rows per task for sorts and aggregations.
ROWS_PER_TASK = 250_000
# The salt bucket of a repartitioned row; null for unsalted keys.
SALT_COLUMN = "_piece"


@dataclass(frozen=True)
class JoinStrategy:
    """Strategy for joining many rows to a lookup table with one or a few rows per key.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise both sides are
    shuffled: the rows of each hot key are salted across several tasks, and only the lookup rows
    for those keys are replicated. The salt is a hash of the row id, so partitioning is
    deterministic across task retries; exact duplicates should be counted before the join.

    Attributes:
        hint: The Spark join hint for the lookup table.
        hot_keys: Maps each hot key's hash to its number of salt buckets.
    """

    key: list[str]
    hint: str
    hot_keys: dict[int, int] = field(default_factory=dict)

    @classmethod
    def choose(
        cls, rows: DataFrame, lookup_df: DataFrame, key: str | Sequence[str]
    ) -> "JoinStrategy":
        """Choose a strategy from size and skew. It is reusable for lookups of the same size."""
        key = [key] if isinstance(key, str) else list(key)
        if fits_broadcast(lookup_df):
            return cls(key, "broadcast")
        _, hot_keys = _estimate_key_skew(rows, key)
        return cls(key, shuffle_hint(lookup_df), hot_keys)

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        row_id: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table.

        Args:
            how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
            row_id: The column hashed to compute the salt. If omitted, all columns are hashed,
                which prevents column pruning.
        """
        if not self.hot_keys:
            return rows.join(lookup_df.hint(self.hint), self.key, how)
        num_buckets = self._pieces(F.col(name) for name in self.key)
        row_hash = F.hash(row_id) if row_id else F.hash(*rows.columns)
        salt = F.when(num_buckets > 1, F.pmod(row_hash, num_buckets)).otherwise(0)
        # Equal keys have equal hashes only if they have the same type.
        num_replicas = self._pieces(
            F.col(name).try_cast(rows.schema[name].dataType) for name in self.key
        )
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        salted_df = rows.withColumn("_salt", salt)
        return salted_df.join(
            replicated_df.hint(self.hint), [*self.key, "_salt"], how
        ).drop("_salt")

    def _pieces(self, key: Iterable[Column]) -> Column:
        return _salt_bucket_count(key, self.hot_keys)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
    row_id: str | None = None,
    in_key_order: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table using an automatically chosen :class:`JoinStrategy`.

    Args:
        skew_of: A plain scan with the same key distribution as ``rows``. It is sampled for hot
            keys instead, which avoids computing an expensive ``rows`` twice.
        row_id: A column that distinguishes rows with the same key; see :meth:`JoinStrategy.join`.
        in_key_order: Use a sort-merge join if a shuffle is needed. This clusters rows with the
            same lookup values, so they compress much better when shuffled or written.
    """
    strategy = JoinStrategy.choose(rows if skew_of is None else skew_of, lookup_df, key)
    if in_key_order and strategy.hint != "broadcast":
        strategy = replace(strategy, hint="merge")
    return strategy.join(rows, lookup_df, how, row_id)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is estimated to be too large to broadcast, to get its true size.

    Spark estimates a filter or aggregate to be as large as its input, though it is often tiny.
    """
    return df if fits_broadcast(df) else materialize(df, "lookup")


def sample_join_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return a seeded random sample of the join keys. It affects join plans, never results."""
    return rows.select(*keys).sample(fraction=RANKING_SAMPLE_FRACTION, seed=0)


def should_broadcast_partially(lookup_df: DataFrame, rows: DataFrame) -> bool:
    """Check whether only part of the lookup can be broadcast and it is no larger than ``rows``."""
    return 0 < _get_broadcast_threshold(lookup_df) < _size(lookup_df) <= _size(rows)


def select_most_frequent_keys(
    lookup_df: DataFrame, rows: DataFrame, key: str, sample_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame] | None:
    """Return the most frequent keys in ``rows`` and the lookup rows that match them.

    Selects as many keys as can be broadcast and materializes both results. Returns None if
    :func:`should_broadcast_partially` is false or the subset still does not fit. If ``sample_df``
    from :func:`sample_join_keys` is given, ``rows`` is not scanned.
    """
    if not should_broadcast_partially(lookup_df, rows):
        return None
    key_counts_df = (
        (sample_join_keys(rows, key) if sample_df is None else sample_df)
        .groupBy(key)
        .count()
    )
    # The first pass uses the full table's average row size, the second that of the selected rows.
    for _ in range(2):
        max_keys = int(
            lookup_df.count()
            * BROADCAST_FILL_RATIO
            * _get_broadcast_threshold(lookup_df)
            / _size(lookup_df)
        )
        key_counts_df = materialize(
            key_counts_df.orderBy(F.desc("count"), key).limit(max_keys),
            "most-used-keys",
        )
        lookup_df = materialize(
            lookup_df.join(F.broadcast(key_counts_df), key, "left_semi"), "most-used"
        )
        if fits_broadcast(lookup_df):
            return key_counts_df.select(key), lookup_df
    return None


def flag_known(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    flag: str,
    *,
    skew_of: DataFrame | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Add a boolean column for whether the row's key is in ``parent``, whose keys are unique."""
    parent_keys_df = parent.select(key, F.lit(True).alias(flag))
    return lookup_join(
        rows, parent_keys_df, key, "left", skew_of=skew_of, row_id=row_id
    ).fillna({flag: False})


def prune_to_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prune a large table to avoid shuffling it in a join with a small batch. No match is lost.

    Files outside the batch's key range are skipped using their statistics. If the batch's keys
    can be broadcast, the remaining rows are filtered during the scan.
    """
    batch_keys_df = batch_df.select(*key)
    table_keys_df = table_df.select(*key)
    if fits_broadcast(table_keys_df) or _size(
        batch_keys_df
    ) * SMALL_BATCH_RATIO > _size(table_keys_df):
        return table_df
    # Spark would merge a min and a max into one subquery, which it cannot push down to the scan.
    leading_key_df = batch_keys_df.select(key[0]).dropna()
    min_key = leading_key_df.orderBy(key[0]).limit(1).scalar()
    max_key = leading_key_df.orderBy(F.desc(key[0])).limit(1).scalar()
    in_range_df = table_df.filter(F.col(key[0]).between(min_key, max_key))
    if fits_broadcast(batch_keys_df):
        return in_range_df.join(F.broadcast(batch_keys_df), list(key), "left_semi")
    return in_range_df


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, scaling the number of partitions with the estimated ``row_count``.

    A later join or aggregate on that key needs no further shuffle, and its memory per task does
    not grow with the table, however few shuffle partitions the session has.
    """
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= min(
        _get_shuffle_partitions(rows), _get_default_parallelism(rows)
    ):
        return rows.repartition(*key)
    return rows.repartition(num_partitions, *key)


def repartition_with_salt(
    rows: DataFrame, key: Sequence[str], row_id: str, skew_of: DataFrame | None = None
) -> DataFrame:
    """Repartition by key using :func:`repartition_by_row_count`, salting the hot keys.

    ``SALT_COLUMN`` is derived from ``row_id`` and replaces it. For ``skew_of``, see
    :func:`lookup_join`.
    """
    row_count, hot_keys = _estimate_key_skew(rows if skew_of is None else skew_of, key)
    num_buckets = (
        _salt_bucket_count(map(F.col, key), hot_keys) if hot_keys else F.lit(1)
    )
    salted_df = rows.withColumn(
        SALT_COLUMN, F.when(num_buckets > 1, F.pmod(F.hash(row_id), num_buckets))
    ).drop(row_id)
    return repartition_by_row_count(
        salted_df, [*key, SALT_COLUMN] if hot_keys else key, row_count
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_all_labelled(
    dfs_by_name: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Like :func:`union_all`, with each DataFrame's name in the leading column ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a keyed table is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    return _size(df) <= _get_broadcast_threshold(df)


def shuffle_hint(lookup_df: DataFrame) -> str:
    """Return ``shuffle_hash``, which avoids a sort, for small partitions, otherwise ``merge``."""
    bytes_per_partition = _size(lookup_df) / _get_shuffle_partitions(lookup_df)
    return "shuffle_hash" if bytes_per_partition <= MAX_HASH_JOIN_BYTES else "merge"


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _size(rows: DataFrame) -> int:
    return _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan())


def _estimate_plan_bytes(plan) -> int:
    """Return Spark's file-based size estimate, with join inputs summed rather than multiplied.

    Spark must allow for a Cartesian product, which a join to a keyed lookup table rules out.
    """
    estimated_bytes = int(str(plan.stats().sizeInBytes()))
    children = plan.children()
    child_sizes = [
        _estimate_plan_bytes(children.apply(index)) for index in range(children.size())
    ]
    return min(estimated_bytes, sum(child_sizes)) if child_sizes else estimated_bytes


def _salt_bucket_count(key: Iterable[Column], hot_keys: Mapping[int, int]) -> Column:
    key_hash = F.xxhash64(*key)
    hot_key_hashes = F.lit(list(hot_keys)).cast("array<bigint>")
    bucket_counts = F.map_from_arrays(hot_key_hashes, F.lit(list(hot_keys.values())))
    # Spark map lookups are linear scans, so test set membership first to skip them for other keys.
    return F.when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)


def _estimate_key_skew(
    rows: DataFrame, key: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Estimate the total row count and the number of salt buckets for each hot key."""
    hashes_df = rows.select(F.xxhash64(*key).alias("key_hash"))
    # Identical joins reuse a shuffle only if they detect the same keys in the same order. Spark
    # ignores the seed unless the fraction is passed as a keyword argument.
    sample_df = hashes_df.sample(fraction=SAMPLE_FRACTION, seed=0)
    key_counts_df = (
        sample_df.rollup("key_hash").count().orderBy(F.desc("count"), "key_hash")
    )
    sample_counts = dict(key_counts_df.take(MAX_HOT_KEYS + 1))
    sample_size = sample_counts.pop(None, 0)
    bucket_size = max(
        sample_size / (_get_shuffle_partitions(rows) * SALT_BUCKETS_PER_PARTITION),
        MIN_SAMPLED_ROWS,
    )
    return round(sample_size / SAMPLE_FRACTION), {
        key_hash: ceil(count / bucket_size)
        for key_hash, count in sample_counts.items()
        if count > bucket_size
    }
