"""Detect and redact credentials in text, including parts that look harmless in isolation.

A credential has up to three parts: an identifier, a secret and an endpoint. *Strong* matches are
always reported. *Weak* matches, such as a username, host or short password, are reported only if
a complementary part appears nearby in the same scope (a paragraph or a config file section).
A secret complements an identifier or an endpoint, and vice versa.

Only built-in Spark functions are used, and only match positions are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.corpus import get_document_texts, deduplicate_by_doc_id
from reelmart.llm.expressions import let
from reelmart.llm.storage import stored

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detector that finds the leftmost non-overlapping matches of a pattern.

    Attributes:
        strong: Regex that marks a match as strong if found within it; None if all are weak.
    """

    kind: str
    part: str | None
    pattern: str
    strong: str | None = None


# The separator between a key and its value, and the characters allowed in a value.
ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
MATCH_ALL_PATTERN = "^"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}{VALUE_CHAR_PATTERN}+",
        strong=rf"^[A-Za-z_]+{ASSIGNMENT_PATTERN}{VALUE_CHAR_PATTERN}{{6}}",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=MATCH_ALL_PATTERN),
    Detector("hex", SECRET, r"[0-9a-f]{24,}", strong=MATCH_ALL_PATTERN),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|(?:client|key)_?id){ASSIGNMENT_PATTERN}[\w.@-]+",
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"(?i)(?<![a-z])(?:pwd|pass(?:phrase)?|key|auth){ASSIGNMENT_PATTERN}{VALUE_CHAR_PATTERN}+",
    ),
    # The username and password before the host in a connection URL.
    Detector("userinfo", SECRET, r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)"),
    # The credential in an HTTP Authorization header.
    Detector(
        "header",
        SECRET,
        rf"(?i)authorization{ASSIGNMENT_PATTERN}(?:bearer|basic|token)\x20+{VALUE_CHAR_PATTERN}+",
    ),
    # 40 mixed-case Base64 characters, the format of a secret access key.
    Detector(
        "key",
        SECRET,
        r"(?<![\w+/])(?=[A-Za-z0-9+/]{40}(?![\w+/=]))(?=.{0,39}[A-Z])(?=.{0,39}[a-z]).{40}",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        r"(?i)(?<![a-z0-9.])(?:"
        r"""[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+"""
        rf"|(?:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}[\w.:/-]+"
        r"|\d{1,3}(?:\.\d{1,3}){3}:\d{2,5})",
    ),
)
# A blank line or a [section] header starts a new scope.
SCOPE_BREAK = Detector("scope", None, r"\n[\x20\t\r]*+(?:\n|\[[\w .-]+\](?=\r?\n))")


def scan_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return each ``doc_id`` with its detected ``spans`` (``kind``, ``start``, ``end``, ``strong``).

    Positions are zero-based code point offsets with an exclusive end. Spans of different kinds may
    overlap. They are sorted by start offset, with ties broken by ``DETECTORS`` order.

    Args:
        max_distance: Maximum number of code points between two parts of the same credential.

    Null and empty texts have no spans, and text is never truncated. Rows with a null id are
    dropped and duplicate ids are deduplicated (see ``deduplicate_by_doc_id``). Other columns are
    ignored, and empty input produces empty output.
    """
    texts = get_document_texts(docs)
    span = F.struct(
        "start", "rank", F.struct("kind", "start", "end", "strong").alias("span")
    )
    spans = F.array_sort(F.collect_list(span))["span"].alias("spans")
    findings = _find_reportable_spans(texts, max_distance).groupBy("doc_id").agg(spans)
    all_docs = texts.select("doc_id").join(findings, "doc_id", "left")
    return all_docs.withColumn("spans", F.coalesce("spans", F.array()))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", max_distance: int = 200
) -> DataFrame:
    """Replace each contiguous region reported by :func:`scan_secrets` with a placeholder.

    Texts without findings, including null texts, and all other columns are left unchanged. Null
    and duplicate ids are handled as in the scan.
    """
    docs = deduplicate_by_doc_id(docs)
    doc_window = Window.partitionBy("doc_id").orderBy("first_byte", "rank")
    prev_max_end = F.max("end_byte").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_reportable_spans(
        docs.select("doc_id", "text"), max_distance
    ).withColumn("covered", prev_max_end)
    gap = F.struct(
        F.zeroifnull("covered").alias("start"), F.col("first_byte").alias("end")
    )
    is_region_start = F.isnull("covered") | (F.col("first_byte") > F.col("covered"))
    last_gap = F.struct(
        F.max("end_byte").alias("start"), F.lit(None).cast("long").alias("end")
    )
    gaps = F.array_append(
        F.array_sort(F.collect_list(F.when(is_region_start, gap))), last_gap
    )
    doc_gaps = stored(spans.groupBy("doc_id").agg(gaps.alias("gaps")), "gaps")

    def redact(content: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            length = F.coalesce(gap["end"], F.length(content)) - gap["start"]
            return F.substring(content, gap["start"] + 1, length).cast("string")

        return F.array_join(F.transform(doc_gaps["gaps"], extract_gap), placeholder)

    redacted = F.when(
        doc_gaps["gaps"].isNotNull(), let(docs["text"].cast("binary"), redact)
    )
    joined = docs.join(doc_gaps, "doc_id", "left")
    return joined.withColumn("text", F.coalesce(redacted, docs["text"])).drop(
        doc_gaps["gaps"]
    )


def _find_reportable_spans(texts: DataFrame, max_distance: int) -> DataFrame:
    """Return all strong matches, plus weak matches with a complementary part nearby.

    The range join splits each text into bins of width ``max_distance`` and only compares parts
    that share a bin. Matches of one kind never overlap, so each bin holds only a few.
    """
    parts = stored(_parts(texts), "credential-parts")

    def explode_bins(margin: int) -> Column:
        bounds = F.col("start") - margin, F.col("end") + margin
        return F.explode(
            F.sequence(*(F.floor(bound / max(max_distance, 1)) for bound in bounds))
        )

    weak = (
        parts.filter(~F.col("strong"))
        .withColumn("cell", explode_bins(max_distance))
        .alias("weak")
    )
    other = parts.withColumn("cell", explode_bins(0)).alias("other")
    join_condition = F.expr(
        f"""weak.doc_id = other.doc_id AND weak.scope = other.scope AND weak.cell = other.cell
        AND (weak.part = '{SECRET}') != (other.part = '{SECRET}')
        AND other.start <= weak.end + {max_distance} AND weak.start <= other.end + {max_distance}"""
    )
    confirmed_weak = (
        weak.join(other, join_condition, "left_semi").drop("cell").distinct()
    )
    return parts.filter("strong").unionByName(confirmed_weak)


def _parts(texts: DataFrame) -> DataFrame:
    """Return every match with its code point offsets, byte offsets and scope index."""
    text = F.col("text")
    hits = F.array_compact(
        F.array(*(_find_matches(text, d, rank) for rank, d in enumerate(DETECTORS)))
    )
    scope_breaks = _find_matches(text, SCOPE_BREAK, -1)
    hits_with_breaks = let(
        hits, lambda arr: F.when(F.size(arr) > 0, F.array_append(arr, scope_breaks))
    )
    matches = (
        texts.select("doc_id", F.inline(hits_with_breaks))
        .select(
            "doc_id",
            "kind",
            "part",
            "rank",
            F.posexplode("matches").alias("index", "match"),
        )
        .select("doc_id", "kind", "part", "rank", "index", "match.*")
        .repartition("doc_id")
    )
    detector_window = Window.partitionBy("doc_id", "rank").orderBy("index")
    end = F.sum("advance").over(detector_window)
    end_byte = F.sum("byte_advance").over(detector_window)
    with_offsets = matches.select(
        "doc_id",
        "kind",
        "part",
        "rank",
        "strong",
        (end - F.col("length")).alias("start"),
        end.alias("end"),
        (end_byte - F.col("byte_length")).alias("first_byte"),
        end_byte.alias("end_byte"),
    )
    is_break = F.col("kind") == SCOPE_BREAK.kind
    scope = F.count_if(is_break).over(Window.partitionBy("doc_id").orderBy("start"))
    return with_offsets.withColumn("scope", scope).filter(~is_break)


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return a detector's matches in a text, or null if there are none.

    Spark does not expose match offsets. Instead, each match records how far it advances the offset:
    its own length plus that of the preceding segment, obtained by splitting on the same pattern.
    """

    def measure_match(match: Column, prefix: Column) -> Column:
        return F.struct(
            (match.rlike(detector.strong) if detector.strong else F.lit(False)).alias(
                "strong"
            ),
            F.length(match).alias("length"),
            F.octet_length(match).alias("byte_length"),
            (F.length(prefix) + F.length(match)).alias("advance"),
            (F.octet_length(prefix) + F.octet_length(match)).alias("byte_advance"),
        )

    matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    match_info = F.zip_with(matches, F.split(text, detector.pattern), measure_match)
    hit = F.struct(
        F.lit(detector.kind).alias("kind"),
        F.lit(detector.part).cast("string").alias("part"),
        F.lit(rank).alias("rank"),
        F.filter(match_info, lambda match: match["length"].isNotNull()).alias(
            "matches"
        ),
    )
    return F.when(text.rlike(detector.pattern), hit)
