"""Small synthetic corpora and reference implementations for checking results."""

import random
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept keep_id component_id label lot row gaps spans rank start end offset length piece "
    "ids words spaced owned removed shard payload key bucket slice size count _salt _word"
).split()


def generate_text(seed: int, word_count: int, vocabulary: int = 3000) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(word_count))
    return " ".join(
        "".join("etaoinshrd"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


# Exceeds the block, chunk and sequence sizes.
LONG_TEXT = "\n".join(generate_text(line, 600) for line in range(1000))

EDGE_CASE_TEXTS = {
    -(2**63): generate_text(2001, 80),
    -7: None,
    0: "",
    1: " \t\r\n\x0b\x0c ",
    2: "one",
    3: "ONE",
    4: "Größe\u00a0und ÉLAN\u2003 漢字 \U0001f600 \x00 \x1c\x85 İ",
    5: "größe\u00a0und élan\u2003 漢字 \U0001f600 \x00 \x1c\x85 i",
    6: generate_text(2001, 80).replace(" ", " \n", 9),
    7: "again " * 90,
    8: "again " * 60 + "and again",
    9: LONG_TEXT,
    10: f"{generate_text(2002, 30)}\n{generate_text(17, 600)}\r\n{generate_text(2003, 30)}\n",
    11: " ",
    2**63 - 1: apply_random_edits(generate_text(2001, 80), seed=1, edits=1),
}


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[str]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def create_documents_with_edge_cases(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create the documents plus rows that add no new document: two more for id 7, and a null id."""
    extra_rows = [(7, texts[7]), (7, None), (None, "a row without an id")]
    df = spark.createDataFrame(
        [*texts.items(), *extra_rows], "doc_id long, text string"
    )
    lang = F.when(F.col("doc_id") > 3, "en")
    return df.withColumns(
        {"lang": lang, **{name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}}
    )


def collect_by_doc_id(result_df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = result_df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
