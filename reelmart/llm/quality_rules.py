"""Quality filters that reject documents which deviate from their language's profile.

Each document is summarized by two histograms: character classes and the most common words of its
language. Each is compared with the language profile by Jensen-Shannon distance. The first detects
all-caps text and runs of symbols; the second detects lists, menus and keyword stuffing.

Only built-in Spark functions are used, and document text is not shuffled unless the language
profiles are too large to broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import WORD_PATTERN, text_or_empty
from reelmart.llm.expressions import array_sum, let, map_adjacent_pairs
from reelmart.llm.storage import stored
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import top_n_per_group

# Character classes in addition to a-z, whitespace and the catch-all class: other lowercase or
# caseless letters, uppercase letters, digits, and common prose punctuation.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:?'"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}""",
)
CONTROL_WHITESPACE = r"\x09-\x0D"
NO_LANGUAGE = ""
# Symbols typical of leftover markup and spam.
SYMBOLS = "#*$%&|<>"
# Language profiles only track short, alphabetic words.
MAX_COMMON_WORD_CHARS = 5
REPEAT_WINDOW = 3
# Wide enough for any word index, since a text has fewer than 2**31 bytes.
POSITION_BITS = 30


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality rules.

    Attributes:
        min_words, max_repeat_percent: Base rules on word count and words in repeated n-grams.
        max_class_distance, max_word_distance: Maximum distance between a long document's histograms
            and its language profile. Shorter documents get an allowance for sampling error.
        min_class_chars, min_histogram_words: Histogram checks are skipped below these lengths.
        min_language_words: Profiles built from fewer words are unreliable and are ignored.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.22
    min_class_chars: int = 200
    min_histogram_words: int = 100
    min_language_words: int = 2000


def build_language_profiles(docs: DataFrame, common_words: int = 24) -> DataFrame:
    """Compute the top ``common_words`` and the character class and word histograms per ``lang``.

    Documents without a language form a separate group. Ties in word frequency are broken
    alphabetically. The last bin of the word histogram counts all remaining words.
    """
    texts = docs.select(
        _language_or_default().alias("lang"), text_or_empty().alias("text")
    )
    class_counts = let(_strip_common_characters(), _count_character_classes)
    class_bins = texts.select("lang", F.posexplode(class_counts).alias("cell", "count"))
    sorted_bins = F.array_sort(F.collect_list(F.struct("cell", "count")))
    bin_totals = class_bins.groupBy("lang", "cell").agg(F.sum("count").alias("count"))
    class_histograms = bin_totals.groupBy("lang").agg(
        sorted_bins["count"].alias("class_histogram")
    )

    words = texts.select("lang", F.explode(_split_words()).alias("word"))
    short_word = F.when(
        F.length("word") <= MAX_COMMON_WORD_CHARS, F.lower("word")
    ).alias("word")
    word_counts = stored(words.groupBy("lang", short_word).count(), "word-counts")
    alpha_words = word_counts.filter(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    top_words = top_n_per_group(
        alpha_words, ["lang"], [F.desc("count"), "word"], common_words, "cell"
    )
    ranked = F.array_sort(F.collect_list(F.struct("cell", "word", "count")))
    vocab = top_words.groupBy("lang").agg(
        ranked["word"].alias("words"), ranked["count"].alias("counts")
    )
    word_totals = word_counts.groupBy("lang").agg(
        F.sum("count").alias("language_words")
    )

    profiles = class_histograms.join(word_totals, "lang").join(vocab, "lang", "left")
    histogram = _append_remainder(
        F.coalesce("counts", F.array()), F.col("language_words")
    )
    return profiles.select(
        "lang",
        "language_words",
        "class_histogram",
        F.coalesce("words", F.array()).alias("common_words"),
        histogram.alias("word_histogram"),
    )


def apply_quality_rules(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for each document and evaluate them against its ``lang`` profile.

    Args:
        profiles: Output of :func:`build_language_profiles` on a trusted corpus. Defaults to
            profiles built from ``docs``.

    Returns:
        One row per input row with ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``,
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
        (words in trigrams that occur at least twice); ``base_failed``; ``kept``; and
        ``class_distance`` and ``word_distance``, which are null when the check is skipped because
        of a minimum length or a missing profile.

    Null text is treated as empty and fails the length rule. Documents without a language skip the
    word histogram check. Thresholds are inclusive, and text is never truncated. Every row is
    evaluated, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output.
    """
    profiles = stored(
        build_language_profiles(docs) if profiles is None else profiles, "profiles"
    )
    texts = docs.select(
        "doc_id", _language_or_default().alias("lang"), text_or_empty().alias("text")
    )
    words = F.col("words")
    n_words = F.size("words").cast("long")
    unusual = F.col("unusual")
    n_chars = array_sum(F.col("class_counts"))
    metrics = (
        lookup_join(texts, profiles, "lang", "left", row_id="doc_id")
        .withColumns({"words": _split_words(), "unusual": _strip_common_characters()})
        .withColumns(
            {
                "window_keys": _sorted_window_keys(words),
                "class_counts": _count_character_classes(unusual),
            }
        )
        .withColumns(
            {
                "n_words": n_words,
                "n_chars": n_chars,
                "word_chars": n_chars - F.col("class_counts")[0],
                "n_symbols": _count_characters(unusual, SYMBOLS),
                "n_dup_lines": _count_duplicate_lines(F.col("text")),
                "n_repeat_words": _count_repeated_words(words, F.col("window_keys")),
                "word_counts": _append_remainder(
                    _count_common_words(words, F.col("common_words")), n_words
                ),
            }
        )
    )
    return _evaluate_rules(metrics, thresholds)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance in [0, 1] between two count arrays, or null if either is all zeros."""

    def normalize(counts: Column) -> Column:
        total = array_sum(counts, "double")
        return let(
            total,
            lambda denominator: F.transform(
                counts, lambda n: F.try_divide(n, denominator)
            ),
        )

    def divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(x == 0, 0.0).otherwise(x * F.log2(2 * x / (p + q)))
                for x in (p, q)
            )
            / 2
        )

    return F.sqrt(
        F.abs(
            array_sum(
                F.zip_with(normalize(left), normalize(right), divergence), "double"
            )
        )
    )


def _evaluate_rules(metrics: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    n_words = F.col("n_words")
    n_chars = F.col("n_chars")
    has_profile = F.col("language_words") >= thresholds.min_language_words
    has_language = F.col("lang") != NO_LANGUAGE

    def profile_distance(kind: str, is_eligible: Column) -> Column:
        histograms = F.col(f"{kind}_counts"), F.col(f"{kind}_histogram")
        return F.when(has_profile & is_eligible, jensen_shannon_distance(*histograms))

    def is_within_threshold(kind: str, threshold: float, sample_size: Column) -> Column:
        """Check the distance, allowing for the divergence expected from sampling noise alone."""
        noise = F.try_divide(F.size(f"{kind}_histogram") - 1, 8 * log(2) * sample_size)
        return F.coalesce(
            F.col(f"{kind}_distance") ** 2 <= threshold**2 + noise, F.lit(True)
        )

    with_distances = metrics.withColumns(
        {
            "class_distance": profile_distance(
                "class", n_chars >= thresholds.min_class_chars
            ),
            "word_distance": profile_distance(
                "word", has_language & (n_words >= thresholds.min_histogram_words)
            ),
        }
    )
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    passes_class_check = is_within_threshold(
        "class", thresholds.max_class_distance, n_chars
    )
    passes_word_check = is_within_threshold(
        "word", thresholds.max_word_distance, n_words
    )
    return with_distances.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & passes_class_check & passes_word_check).alias("kept"),
        "class_distance",
        "word_distance",
    )


def _language_or_default() -> Column:
    return F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE))


def _split_words() -> Column:
    """Split text into words. Splitting on a literal space is several times faster than a regex."""
    return F.array_remove(
        F.split(F.regexp_replace("text", f"[{CONTROL_WHITESPACE}]", " "), " "), ""
    )


def _strip_common_characters() -> Column:
    """Remove spaces and a-z, which often leaves much less text for later regexes to scan."""
    return F.regexp_replace("text", "[a-z ]+", "")


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]++", "")).cast("long")


def _count_character_classes(unusual: Column) -> Column:
    """Count whitespace, a-z, each of ``CHARACTER_CLASSES`` and all other characters, in order."""
    n_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    n_control_spaces = _count_characters(unusual, CONTROL_WHITESPACE)
    n_common = F.octet_length("text") - F.octet_length(unusual)
    base_counts = let(
        n_spaces, lambda count: F.array(count + n_control_spaces, n_common - count)
    )
    class_counts = F.array(
        *(_count_characters(unusual, char_class) for char_class in CHARACTER_CLASSES)
    )
    return F.concat(
        base_counts,
        _append_remainder(class_counts, F.length(unusual) - n_control_spaces),
    )


def _count_common_words(words: Column, common_words: Column) -> Column:
    """Count the occurrences of each common word."""
    short_words = F.filter(words, lambda word: F.length(word) <= MAX_COMMON_WORD_CHARS)

    def lookup_ranks(vocab_csv: Column) -> Column:
        return F.array_remove(
            F.transform(short_words, lambda w: F.find_in_set(F.lower(w), vocab_csv)), 0
        )

    def run_lengths(ranks: Column) -> Column:
        run_starts = F.transform(all_ranks, lambda rank: F.array_position(ranks, rank))
        return map_adjacent_pairs(
            run_starts, lambda start, next_start: next_start - start - 1
        )

    # Add each rank once so it has a run in the sorted array, plus a sentinel to end the last run.
    all_ranks = F.sequence(F.lit(1), F.array_size(common_words) + 1)
    matched_ranks = let(F.array_join(common_words, ","), lookup_ranks)
    return let(F.sort_array(F.concat(matched_ranks, all_ranks)), run_lengths)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(counts, lambda bins: F.array_append(bins, total - array_sum(bins)))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return array_sum(
        map_adjacent_pairs(F.sort_array(lines), lambda a, b: (a == b).cast("int"))
    )


def _sorted_window_keys(words: Column) -> Column:
    """Return sorted keys that each pack an n-gram's hash and start position into one long.

    Longs sort much faster than strings, and only n-grams with equal hashes need to be compared.
    """

    def build_keys(hashes: Column) -> Column:
        def pack_key(first_hash: Column, position: Column) -> Column:
            next_hashes = (
                F.get(hashes, position + offset) for offset in range(1, REPEAT_WINDOW)
            )
            return F.shiftleft(
                F.xxhash64(first_hash, *next_hashes), POSITION_BITS
            ).bitwiseOR(position)

        return F.transform(hashes, pack_key)

    return F.sort_array(
        let(F.transform(words, lambda word: F.xxhash64(word)), build_keys)
    )


def _count_repeated_words(words: Column, window_keys: Column) -> Column:
    """Count words covered by repeated n-grams. Partial n-grams at the end of a text never match."""

    def find_duplicates(
        sorted_items: Column, is_match: Callable[[Column, Column], Column]
    ) -> Column:
        next_items = F.slice(sorted_items, 2, F.size(sorted_items))
        pairs = F.zip_with(
            sorted_items, next_items, lambda a, b: F.when(is_match(a, b), F.array(a, b))
        )
        return F.flatten(F.array_compact(pairs))

    def resolve_ngram(key: Column) -> Column:
        position = key.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(F.get(words, position + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("window"), position.alias("place"))

    candidates = find_duplicates(
        window_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), POSITION_BITS) == 0
    )
    ngrams = F.sort_array(F.transform(F.array_distinct(candidates), resolve_ngram))
    repeated = let(
        ngrams,
        lambda items: find_duplicates(items, lambda a, b: a["window"] == b["window"]),
    )
    positions = F.array_append(F.sort_array(repeated["place"]), F.size(words))
    return array_sum(
        map_adjacent_pairs(positions, lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW)))
    )
