"""Tests that each pipeline stage applies its changes and leaves other document data intact."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmart.llm.storage import stored
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    collect_by_doc_id,
    apply_random_edits,
    generate_text,
    create_documents_with_edge_cases,
)

CLEAN_TEXTS = {n: generate_text(n, 120) for n in range(7, 40)}
LOW_QUALITY_TEXTS = {
    n: generate_text(n, 120).upper().replace(" ", "!! ") for n in range(40, 55)
}
# The password is a fake test value.
TEXT_WITH_SECRET = f"{generate_text(60, 50)} password=made-up {generate_text(61, 50)}"
TEXTS = {
    **CLEAN_TEXTS,
    **LOW_QUALITY_TEXTS,
    60: TEXT_WITH_SECRET,
    61: CLEAN_TEXTS[8].replace(" ", "\n", 3),
    62: apply_random_edits(CLEAN_TEXTS[9], seed=0, edits=1),
    63: None,
    64: "",
    65: LONG_TEXT,
}
EXPECTED_OUTPUT_TEXTS = {
    **CLEAN_TEXTS,
    60: TEXT_WITH_SECRET.replace("password=made-up", "[REDACTED]"),
    63: None,
    65: LONG_TEXT,
}


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(row_limit):
        docs = create_documents_with_edge_cases(spark, TEXTS).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        label_rows = [
            *((n, 1) for n in CLEAN_TEXTS),
            *((n, 0) for n in list(LOW_QUALITY_TEXTS)[:10]),
            (60, None),
        ]
        labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
        docs.limit(row_limit).write.parquet(str(tmp_path / "documents.parquet"))
        labels_df.limit(row_limit).write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_handles_edge_cases(spark, write_corpus, library_tokenizer):
    corpus_dir = write_corpus(row_limit=1000)
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir), name))
    *document_dfs, pieces_df = stage_dfs

    assert all(docs.dtypes == document_dfs[0].dtypes for docs in document_dfs)
    ids_by_stage = [
        {row.doc_id for row in docs.select("doc_id").collect()} for docs in document_dfs
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(LOW_QUALITY_TEXTS), {None, 61, 64}, {62}, set()]
    assert collect_by_doc_id(
        document_dfs[-1], "text", "n_chars", *CONFLICTING_COLUMN_NAMES
    ) == {
        doc_id: (text, text and len(text), *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in EXPECTED_OUTPUT_TEXTS.items()
    }

    token_ids_by_doc = {doc_id: [] for doc_id in EXPECTED_OUTPUT_TEXTS}
    for row in pieces_df.orderBy("piece").collect():
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert token_ids_by_doc == {
        i: [*library_tokenizer.encode(t or "").ids, 2]
        for i, t in EXPECTED_OUTPUT_TEXTS.items()
    }


def test_empty_input(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus(row_limit=0)).collect() == []


def test_failed_job_resumes_after_last_completed_stage(
    spark, write_corpus, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(row_limit=1000)
    checkpoint_dir = str(tmp_path / "stages")
    calls = []

    def keep_low_quality(spark, docs, sf_dir):
        calls.append("keep_junk")
        return docs.filter(F.col("doc_id").isin(*LOW_QUALITY_TEXTS)).repartition(4)

    def fail_once(spark, docs, sf_dir):
        calls.append("die_once")
        should_fail = (F.col("doc_id") == max(LOW_QUALITY_TEXTS)) & (
            calls.count("die_once") == 1
        )
        return docs.withColumn(
            "text", F.when(should_fail, F.raise_error("lost")).otherwise(docs.text)
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_low_quality), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.resume(spark, corpus_dir, checkpoint_dir)
    resumed_df = corpus_pipeline.resume(spark, corpus_dir, checkpoint_dir)
    assert calls == ["keep_junk", "die_once", "die_once"]
    assert collect_by_doc_id(resumed_df, "text") == {
        doc_id: (text,) for doc_id, text in LOW_QUALITY_TEXTS.items()
    }


def test_resume_rejects_checkpoints_from_different_source(
    spark, write_corpus, source_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    corpus_pipeline.resume(spark, write_corpus(row_limit=0), str(tmp_path / "stages"))
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.resume(spark, source_dir, str(tmp_path / "stages"))
