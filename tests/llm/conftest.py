"""Shared document and tokenizer fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelmart.llm.queries import VOCABULARY_FILE, read_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_with_edge_cases


@pytest.fixture(scope="session")
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def source_texts(source_dir) -> dict[int, str]:
    table = pq.read_table(f"{source_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return ``EDGE_CASE_TEXTS`` with duplicate rows, a null id and conflicting column names."""
    location = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    create_documents_with_edge_cases(spark, EDGE_CASE_TEXTS).repartition(
        3
    ).write.parquet(location)
    return spark.read.parquet(location)


@pytest.fixture(scope="session")
def tokenizer(spark):
    return read_tokenizer(spark)


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
