"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, which is checkpointed to Parquet in
between. All stages but the last preserve their input columns, including any extra ones.

Null text is treated as empty, text is never truncated, and empty input produces empty output. The
first stage scores each row independently. From the second stage on, rows with a null ``doc_id``
are dropped, and rows are deduplicated by ``doc_id``, keeping the one with the maximum text value.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.corpus import join_by_id, deduplicate_by_doc_id
from reelmart.llm.exact_dedup import find_exact_duplicates
from reelmart.llm.near_dedup import find_near_duplicates
from reelmart.llm.packing import assemble_sequences, pack_pieces
from reelmart.llm.secret_scan import redact_secrets
from reelmart.llm.storage import load_or_compute
from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import create_scratch_folder
from reelmart.runtime.session import build_session

# Records the source folder that the stage checkpoints were computed from.
SOURCE_MARKER_FILE = "source.txt"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    score = queries.fit_quality_classifier(docs, sf_dir).score(spark, F.col("text"))
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring whitespace differences and keeping the lowest id."""
    return _drop_rejected_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each cluster."""
    return _drop_rejected_documents(docs, find_near_duplicates(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping documents, and recompute ``n_chars`` if present."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each piece's ``ids`` and position in a packed sequence."""
    packed = pack_pieces(queries.build_sequence_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return resume(spark, sf_dir, create_scratch_folder(spark, "pipeline"))


def resume(spark: SparkSession, sf_dir: str, location: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``location`` and skip completed stages.

    To resume a failed job, rerun it with the same arguments. Use a new location if the documents
    have changed.

    Raises:
        ValueError: The location contains checkpoints from a different source folder.
    """
    docs = queries.read_documents(spark, sf_dir)
    folder = Folder(spark, location)
    if not folder.exists(SOURCE_MARKER_FILE):
        folder.write_text(SOURCE_MARKER_FILE, sf_dir)
    if (source := folder.read_text(SOURCE_MARKER_FILE)) != sf_dir:
        raise ValueError(f"{location} holds the stages of {source}, not of {sf_dir}")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, folder.path(name), partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--stages", required=True, help="where each stage's result is kept"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the sequences"
    )
    options = parser.parse_args(argv)
    pieces = resume(build_session(), options.source, options.stages)
    assemble_sequences(pieces).write.parquet(options.output)


def _drop_rejected_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    rejected_ids = dedup_results.filter(~F.col("kept")).select("doc_id")
    return join_by_id(deduplicate_by_doc_id(docs), rejected_ids, "left_anti")


if __name__ == "__main__":
    main()
