"""An n-gram language model with Katz backoff (Katz, 1987), for scoring text likelihood.

The probability of a word ``w`` given a context ``h`` is::

    discount(c(hw)) * c(hw) / (c(h) + RESERVED_PROBABILITY_MASS)    if hw was seen
    backoff(h) * P(w | h without its first word)                    otherwise

Discounts are Good-Turing estimates, and each backoff weight normalises its context's
probabilities to sum to exactly 1. The mass discounted from unigrams goes to the unknown word.
N-grams are never pruned. They are keyed by a hash of about 64 bits and stored in tables that are
range-partitioned on that hash.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.arrays import run_starts, find_runs
from reelmart.llm.corpus import get_document_texts
from reelmart.llm.ngram_blocks import Block, NgramLevel, NgramBlocks, ngram_lengths
from reelmart.llm.shards import (
    PACKET_SCHEMA,
    Shards,
    as_records,
    sort_by_key,
    pack_records,
    unpack_records,
)
from reelmart.llm.storage import append_and_read
from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import passing_folder, create_scratch_folder

# Counts above this are considered reliable and are not discounted. Katz suggests this value.
MAX_DISCOUNTED_COUNT = 5
# Pseudo-count that each context reserves for unseen words. Without it, a context followed only by
# frequent words would have no mass left for any other word, and a text could score -inf.
RESERVED_PROBABILITY_MASS = 0.01

COUNTS = "counts"
BACKOFFS = "backoffs"
SUMMARY = "summary.json"


@dataclass(frozen=True)
class ModelSummary:
    """Global model statistics needed by every task.

    Attributes:
        token_count: Number of training tokens.
        frequencies: Counts of counts: for each n-gram length, the number of n-grams seen 0, 1,
            2, ... times. The last entry covers all counts above ``MAX_DISCOUNTED_COUNT + 1``.
    """

    shard_bits: int
    token_count: int
    frequencies: list[list[int]]

    @property
    def order(self) -> int:
        return len(self.frequencies)

    @property
    def vocabulary_size(self) -> int:
        return sum(self.frequencies[0])

    def discounts(self, length: int) -> np.ndarray:
        """Return the discount ratio for each count, or 1 where the estimate is invalid."""
        n = np.array(self.frequencies[length - 1], float)
        r = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1] / n[1]
            ratios = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
        return np.r_[1, np.where((ratios > 0) & (ratios < 1), ratios, 1), 1]

    def unknown_probability(self) -> float:
        r = np.arange(MAX_DISCOUNTED_COUNT + 1)
        discounted_mass = (
            np.array(self.frequencies[0])[r] * r * (1 - self.discounts(1)[r])
        ).sum()
        return (discounted_mass + RESERVED_PROBABILITY_MASS) / (
            self.token_count + RESERVED_PROBABILITY_MASS
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained model, backed by a directory of count and backoff weight tables."""

    location: str
    summary: ModelSummary

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "KatzModel":
        return cls(
            location,
            ModelSummary(**json.loads(Folder(spark, location).read_text(SUMMARY))),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document over its tokens: the ASCII-lowercased words plus an end token.

        Returns:
            One row per document with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
            training), ``score`` (the log10 probability) and ``base_score`` (a unigram baseline
            with add-one smoothing).

        Null text is treated as empty and has only the end token. Texts are never truncated, and
        every score is finite. Rows with a null id are dropped, duplicate ids count once (see
        ``deduplicate_by_doc_id``), and other columns are ignored. Empty input produces empty
        output.
        """
        spark, summary = docs.sparkSession, self.summary
        folder = Folder(spark, self.location)
        tables = [
            spark.read.schema(PACKET_SCHEMA).parquet(folder.path(name))
            for name in (COUNTS, BACKOFFS)
        ]
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        with passing_folder(spark, "tokens") as location:
            blocks = NgramBlocks.write(
                get_document_texts(docs), summary.order, location
            )
            shards = Shards(summary.shard_bits)
            scores_location = create_scratch_folder(spark, "scores")
            return blocks.look_up(
                tables, shards, partial(_score_block, summary), schema, scores_location
            )


def train_katz(
    docs: DataFrame, order: int = 2, location: str | None = None
) -> KatzModel:
    """Count all n-grams of up to ``order`` tokens and write the model to a new directory.

    Without a ``location``, the model only lasts for the lifetime of the application. Each order
    above 1 adds a table about the size of the compressed corpus. Nulls and duplicate ids are
    handled as in :meth:`KatzModel.score`. A model trained on an empty corpus has an empty
    vocabulary and scores every text 0.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    spark = docs.sparkSession
    folder = Folder(spark, location or create_scratch_folder(spark, "katz"))
    if folder.exists(COUNTS):
        raise FileExistsError(folder.path(COUNTS))

    with passing_folder(spark, "contexts") as contexts_location:
        with passing_folder(spark, "tokens") as tokens_location:
            blocks = NgramBlocks.write(get_document_texts(docs), order, tokens_location)
            shards = blocks.fitting_shards()
            counts = _write_counts(blocks, shards, folder.path(COUNTS))
            summary = ModelSummary(
                shards.bits, blocks.token_count, _counts_of_counts(counts, order)
            )
            compute_partial_sums = partial(_compute_backoff_partial_sums, summary)
            tables = [counts.drop("frequencies")]
            partial_sums = blocks.look_up(
                tables, shards, compute_partial_sums, PACKET_SCHEMA, contexts_location
            )
        by_shard = shards.route(partial_sums, 3).groupBy("shard")
        backoffs = by_shard.applyInArrow(
            lambda packets: _compute_backoff_weights(packets, shards), PACKET_SCHEMA
        )
        append_and_read(backoffs, folder.path(BACKOFFS))
    folder.write_text(SUMMARY, json.dumps(asdict(summary)))
    return KatzModel(folder.location, summary)


def _write_counts(blocks: NgramBlocks, shards: Shards, location: str) -> DataFrame:
    """Write one row per shard with its n-gram counts and its flattened partial ``frequencies``."""
    order = blocks.order
    num_bins = MAX_DISCOUNTED_COUNT + 3

    def count_ngrams(block: Block) -> pa.RecordBatch:
        counts = sum(
            np.bincount(level.grams, minlength=len(block.keys))
            for level in block.levels
        )
        return shards.send(as_records(block.keys, counts))

    def merge_counts(packets: pa.Table) -> pa.Table:
        keys, (counts,) = _sum_by_key(unpack_records(packets, 2), np.int64)
        bin_indices = (ngram_lengths(keys, order) - 1) * num_bins + np.minimum(
            counts, num_bins - 1
        )
        frequencies = pa.array([np.bincount(bin_indices, minlength=order * num_bins)])
        shard = pa.table(pack_records(as_records(keys, counts), shards.bits))
        return shard.append_column("frequencies", frequencies)

    by_shard = shards.route(blocks.map(count_ngrams, PACKET_SCHEMA), 2).groupBy("shard")
    return append_and_read(
        by_shard.applyInArrow(
            merge_counts, f"{PACKET_SCHEMA}, frequencies array<long>"
        ),
        location,
    )


def _counts_of_counts(counts: DataFrame, order: int) -> list[list[int]]:
    bin_totals = counts.selectExpr("posexplode(frequencies)").groupBy("pos").sum("col")
    totals = np.zeros((order, MAX_DISCOUNTED_COUNT + 3), np.int64)
    for bin_index, total in bin_totals.collect():
        totals.flat[bin_index] = total
    return totals.tolist()


def _sum_by_key(records: np.ndarray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    records = sort_by_key(records)
    starts, _ = find_runs(records[0])
    return records[0, starts], np.add.reduceat(records[1:].view(dtype), starts, axis=1)


@dataclass(frozen=True)
class _LevelStats:
    """Per-token training statistics for the n-grams of one length."""

    level: NgramLevel
    count: np.ndarray
    context_count: np.ndarray | int
    discount: np.ndarray

    @property
    def probability(self) -> np.ndarray:
        """The discounted probability estimate, which is 0 for unseen n-grams."""
        return (
            self.discount
            * self.count
            / (self.context_count + RESERVED_PROBABILITY_MASS)
        )


def _iter_level_stats(
    summary: ModelSummary, block: Block, counts: np.ndarray
) -> Iterator[_LevelStats]:
    counts = counts.view(np.int64)
    for length, level in enumerate(block.levels, start=1):
        count = counts[level.grams]
        context_count = summary.token_count if length == 1 else counts[level.contexts]
        discount = summary.discounts(length).take(count, mode="clip")
        yield _LevelStats(level, count, context_count, discount)


def _compute_backoff_partial_sums(
    summary: ModelSummary, block: Block, counts: np.ndarray
) -> pa.RecordBatch:
    """Compute a training block's contribution to the two sums in each context's backoff weight.

    ``leftover_mass`` is the probability not assigned to words seen after the context, and
    ``lower_order_mass`` is the probability the shorter context assigns to those words. An n-gram
    seen c times contributes 1/c per occurrence, so it is counted once across all blocks.
    """
    leftover_mass, lower_order_mass = np.zeros((2, len(block.keys)))
    level_stats = _iter_level_stats(summary, block, counts)
    lower_order_probs = next(level_stats).probability
    for stats in level_stats:
        tokens = stats.level.tokens
        contexts = stats.level.contexts
        discounted_mass = (
            1 - stats.discount + RESERVED_PROBABILITY_MASS / stats.context_count
        )
        leftover_mass += np.bincount(
            contexts,
            discounted_mass / (stats.context_count + RESERVED_PROBABILITY_MASS),
            len(leftover_mass),
        )
        lower_order_mass += np.bincount(
            contexts, lower_order_probs[tokens] / stats.count, len(lower_order_mass)
        )
        lower_order_probs[tokens] = stats.probability
    is_context = leftover_mass > 0
    return Shards(summary.shard_bits).send(
        as_records(
            block.keys[is_context],
            leftover_mass[is_context],
            lower_order_mass[is_context],
        )
    )


def _compute_backoff_weights(packets: pa.Table, shards: Shards) -> pa.Table:
    """Compute a shard's backoff weights in log10, so unseen contexts default to weight 1."""
    keys, (leftover_mass, lower_order_mass) = _sum_by_key(
        unpack_records(packets, 3), np.float64
    )
    weights = leftover_mass / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
    return pa.table(pack_records(as_records(keys, np.log10(weights)), shards.bits))


def _score_block(
    summary: ModelSummary, block: Block, counts: np.ndarray, backoffs: np.ndarray
) -> pa.RecordBatch:
    """Score all tokens at once, evaluating the backoff recursion bottom-up from unigrams."""
    sum_by_document = partial(np.add.reduceat, indices=run_starts(block.token_counts))
    level_stats = _iter_level_stats(summary, block, counts)
    unigrams = next(level_stats)
    is_known = unigrams.count > 0
    scores = np.log10(
        np.where(is_known, unigrams.probability, summary.unknown_probability())
    )
    for stats in level_stats:
        backoff_scores = (
            backoffs.view(np.float64)[stats.level.contexts] + scores[stats.level.tokens]
        )
        scores[stats.level.tokens] = np.log10(
            stats.probability, out=backoff_scores, where=stats.count > 0
        )
    smoothed_probs = (unigrams.count + 1) / (
        summary.token_count + summary.vocabulary_size + 1
    )
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.token_counts,
            "n_known": sum_by_document(is_known, dtype=np.int64),
            "base_score": sum_by_document(np.log10(smoothed_probs)),
            "score": sum_by_document(scores),
        }
    )
