"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Features are n-grams of words and word shapes, hashed into a fixed-size feature space. A word
shape encodes the character classes in a word, so weights learned for ``SALE!!`` generalise to
``FREE!!``.

Training uses FTRL-Proximal (McMahan et al., 2013) with iterative parameter mixing: in each epoch
every task trains on its own partition of the examples, and the updates are then averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.arrays import extend_hash, mix64, positions_in_runs
from reelmart.llm.storage import SHUFFLE_CLEANUP_CONF, stored
from reelmart.llm.tasks import (
    to_binary_buffers,
    make_block_udf,
    ship_package,
    iter_text_blocks,
)
from reelmart.llm.words import Words
from reelmart.runtime.session import using_settings

# Feature index reserved for the intercept. No n-gram hashes to it.
INTERCEPT_INDEX = 0
# Maximum number of labels (about 20 MB) to broadcast when joining them to the documents.
MAX_BROADCAST_LABELS = 1_000_000


def _build_char_class_bits() -> np.ndarray:
    """Map each byte value to its character class bit. Each ASCII symbol is its own class."""
    class_ids = np.zeros(256, np.uint64)
    symbols = [code for code in range(0x21, 0x7F) if not chr(code).isalnum()]
    class_ids[symbols] = np.arange(5, 5 + len(symbols))
    for class_id, (first, last) in enumerate(
        [b"az", b"AZ", b"09", b"\x80\xff"], start=1
    ):
        class_ids[first : last + 1] = class_id
    return np.uint64(1) << class_ids


CHAR_CLASS_BITS = _build_char_class_bits()
# Set in a word's shape when the word equals the previous word.
REPEAT_BIT = np.uint64(2**63)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word and word shape n-grams of length 1 to ``order`` into ``2**bits`` features.

    Each occurrence is weighted by ``1 / sqrt(word count)`` of its text.
    """

    order: int = 2
    bits: int = 18

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and feature indices of all n-grams, one n-gram type at a time."""
        rows = np.repeat(np.arange(len(words.counts)), words.counts)
        positions = positions_in_runs(words.counts)
        for unigrams in (
            words.vocabulary_hashes()[words.codes],
            _hash_word_shapes(words, positions),
        ):
            ngrams = unigrams
            for length in range(1, self.order + 1):
                if length > 1:
                    ngrams = extend_hash(np.roll(ngrams, 1), unigrams)
                is_complete = positions >= length - 1
                indices = (ngrams[is_complete] >> (64 - self.bits)).view(np.int64)
                yield rows[is_complete], np.maximum(indices, INTERCEPT_INDEX + 1)

    def vectors(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each text's sparse vector as indices and values, including the intercept."""
        words = Words.of(texts)
        flat_indices = [
            row << self.bits | index for row, index in self.occurrences(words)
        ]
        intercepts = np.arange(len(texts)) << self.bits | INTERCEPT_INDEX
        flat_indices, counts = np.unique(
            np.concatenate([intercepts, *flat_indices]), return_counts=True
        )
        rows, indices = np.divmod(flat_indices, 2**self.bits)
        values = np.where(
            indices == INTERCEPT_INDEX, 1, counts * _length_norm(words)[rows]
        )
        row_ends = np.cumsum(np.bincount(rows))[:-1]
        return np.split(indices, row_ends), np.split(values, row_ends)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-coordinate learning rate of ``alpha / (beta + sqrt(n))``.

    The state has two rows: ``z``, the adjusted gradient sum, and ``n``, the squared gradient sum.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one training example."""
        z, n = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = new_n


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model with one weight per hashed feature, regardless of corpus size."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1, computed from the full text only.

        Every row is scored, including duplicates and regardless of its other columns. A null or
        empty text is scored using only the intercept.
        """
        return make_block_udf(spark, self.score_block, "double")(text)

    def score_block(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        dot_products = sum(
            np.bincount(rows, self.weights[indices], len(texts))
            for rows, indices in self.features.occurrences(words)
        )
        return pa.array(
            _sigmoid(self.weights[INTERCEPT_INDEX] + dot_products * _length_norm(words))
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 3,
    num_partitions: int = 8,
    features: HashedNgrams = HashedNgrams(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityClassifier:
    """Train a classifier to predict ``label`` (0 or 1) from ``text``, joined on ``doc_id``.

    Args:
        max_examples: Maximum number of labelled documents to train on. They are sampled by a
            hash of the id, so the model is independent of row order and input partitioning.
        num_partitions: Number of partitions to split the training examples into.

    Labels that are null or have a null id are ignored. Duplicate rows of a document count once,
    and conflicting labels resolve to the minimum. Null text is treated as empty, and other
    columns are ignored. With no training examples, every text scores 0.5.
    """
    examples = _sample_examples(docs, labels, max_examples)
    partitioned = examples.repartitionById(
        num_partitions, F.pmod("lot", F.lit(num_partitions)).cast("int")
    )
    state = np.zeros((2, 2**features.bits))
    for epoch in range(epochs):
        shuffled = partitioned.sortWithinPartitions(F.xxhash64("lot", F.lit(epoch)))
        state += (
            _compute_state_delta(shuffled, state, features, optimizer) / num_partitions
        )
    return QualityClassifier(features, optimizer.weights(state))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the ``text`` and ``label`` of labelled documents with the lowest id hash (``lot``)."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = (
        matched_labels.withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    if max_examples <= MAX_BROADCAST_LABELS:
        sampled = F.broadcast(sampled)
    texts = docs.select("doc_id", "text").join(sampled, "doc_id")
    return stored(
        texts.groupBy("lot", "label").agg(F.max("text").alias("text")), "examples"
    )


def _compute_state_delta(
    examples: DataFrame,
    state: np.ndarray,
    features: HashedNgrams,
    optimizer: FtrlOptimizer,
) -> np.ndarray:
    """Train on each partition starting from ``state``, and return the sum of the state deltas."""
    spark = examples.sparkSession
    ship_package(spark)
    broadcast_state = spark.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for block in iter_text_blocks(batches):
            for label, indices, values in zip(
                block["label"], *features.vectors(block["text"])
            ):
                optimizer.update(local_state, indices, values, label.as_py())
        z, n = local_state - broadcast_state.value
        updated_indices = np.flatnonzero(n)
        yield pa.record_batch(
            {"slot": updated_indices, "z": z[updated_indices], "n": n[updated_indices]}
        )

    deltas = examples.mapInArrow(train_partition, "slot long, z double, n double")
    with using_settings(spark, SHUFFLE_CLEANUP_CONF):
        sums = (
            deltas.groupBy("slot")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
    broadcast_state.destroy()
    total_delta = np.zeros_like(state)
    total_delta[:, sums["slot"].to_numpy()] = sums["z"].to_numpy(), sums["n"].to_numpy()
    return total_delta


def _hash_word_shapes(words: Words, positions: np.ndarray) -> np.ndarray:
    """Hash each word's character classes and whether it repeats the previous word."""
    content, offsets = to_binary_buffers(words.vocabulary)
    shapes = np.bitwise_or.reduceat(CHAR_CLASS_BITS[content], offsets[:-1])[words.codes]
    shapes[(words.codes == np.roll(words.codes, 1)) & (positions > 0)] |= REPEAT_BIT
    return mix64(shapes)


def _length_norm(words: Words) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(words.counts, 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
