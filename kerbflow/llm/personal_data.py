"""PII detection using regex rules, extended by bootstrapping from the rule matches.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Their surrounding
words, such as "call me on", become context patterns. Patterns and candidate identifiers form a
bipartite graph whose sides are scored alternately: a pattern by the fraction of its candidates
known to be of one kind, and a candidate by its best pattern. High-confidence patterns thus find
identifiers that no rule covers, which provide support for more patterns in the next round.

Only DataFrame operations and built-in SQL functions are used. The graph has one edge per distinct
(pattern, value) pair, so duplicate documents do not affect it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm import frames, spans
from kerbflow.llm.frames import ROW_KEY, prepare_for_skew_join
from kerbflow.session import settled

# The kind assigned to spans that no rule matched.
LEARNED_KIND = "identifier"
# Additive smoothing: each pattern is scored as if it had also matched this many non-PII values.
CONFIDENCE_SMOOTHING = 2


@dataclass(frozen=True)
class PiiRule:
    """A regex and a validator for its matches. Matches that fail validation are not retried."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and passes the Luhn check."""
    digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    terms = F.transform(
        digits, lambda d, i: d + (i % 2) * F.when(d > 4, d - 9).otherwise(d)
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Possessive quantifiers and lookbehinds avoid deep recursion and quadratic time on long runs.
PII_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    PiiRule("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number),
    PiiRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)

# Candidate identifiers: six or more grouped digits, or a token containing a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}._@/+%-])(?:[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){5,30}+(?![\p{L}\p{N}@])"
    r"|(?=[A-Za-z._/+%-]{0,64}+[0-9@])[A-Za-z0-9](?:[._@/+%-]?[A-Za-z0-9]){5,}+)"
)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_support: int = 5,
    min_confidence: float = 0.6,
    rounds: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, which replaces spans with markers like ``<EMAIL>``.

    Each span has a ``kind`` and ``start``/``end`` offsets in code points. Spans are sorted by
    start, then by `PII_RULES` order. All rule matches are kept, even where kinds overlap. Any other
    occurrence of a seed or a bootstrapped value becomes a `LEARNED_KIND` span.

    ``seeds`` optionally supplies more known identifiers as ``value`` and ``kind``. A pattern needs
    at least ``min_support`` known values of one kind and a score of at least ``min_confidence``.
    Keeping ``rounds`` low limits semantic drift from the seeds.

    Null or empty text has no spans and is left unchanged. IDs may be null or duplicated, and
    duplicate rows get the same result.
    """
    key = frames.build_row_key(id_col, text_col)
    text = frames.text_or_empty(text_col)
    mentions = settled(_extract_mentions(docs.select(*key, text.alias("text"))))
    known_pii = mentions.filter("kind IS NOT NULL").select("value", "kind")
    if seeds is not None:
        known_pii = known_pii.union(seeds.select("value", "kind").dropna())
    known_pii = _bootstrap_identifiers(
        mentions, known_pii, min_support, min_confidence, rounds
    )

    docs, spans_col = frames.join_lookup(
        docs, key, _resolve_spans(mentions.join(known_pii, "value", "semi"))
    )
    docs = docs.withColumn("pii_spans", F.coalesce(spans_col, F.array())).drop(
        spans_col
    )
    original = F.col(text_col).cast("string")
    return docs.withColumn(
        "redacted_text",
        spans.replace_spans(original, F.col("pii_spans"), _build_redaction_marker),
    )


def redact_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Redact the text column using `find_personal_data`, preserving all rows and other columns."""
    wrapped = docs.select(F.struct("*").alias("row"))
    annotated = find_personal_data(
        wrapped, id_col=f"row.{id_col}", text_col=f"row.{text_col}"
    )
    redacted = F.col("row").withField(text_col, F.col("redacted_text"))
    return annotated.select(redacted.alias("row")).select("row.*")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid rule matches with their ``kind``, and candidates with a null ``kind``."""

    def find_valid_matches(
        pattern: str, kind: str | None, is_valid: Callable[[Column], Column]
    ) -> Column:
        valid = F.filter(
            spans.find_matches(F.col("text"), pattern), lambda m: is_valid(m["value"])
        )
        return F.transform(
            valid, lambda m: m.withField("kind", F.lit(kind).cast("string"))
        )

    rule_matches = (
        find_valid_matches(rule.pattern, rule.kind, rule.is_valid) for rule in PII_RULES
    )
    matches = F.concat(
        *rule_matches,
        find_valid_matches(_CANDIDATE_PATTERN, None, lambda value: F.lit(True)),
    )
    mentions = texts.filter(F.col("text").rlike("[0-9@]")).select(
        *ROW_KEY, F.inline(matches)
    )
    return mentions.select(
        *ROW_KEY,
        "start",
        "end",
        "value",
        "kind",
        _build_context_patterns().alias("patterns"),
    )


def _build_context_patterns() -> Column:
    """Build a mention's patterns: the previous word, the previous two, and one on each side."""
    before = F.lower("before")
    after = F.lower("after")
    word = r"\p{L}++"
    separator = r"[^\p{L}\p{N}\n]{0,4}+"
    prev_word = F.regexp_substr(before, F.lit(rf"{word}{separator}\z"))
    prev_two_words = F.regexp_substr(
        before, F.lit(rf"{word}{separator}{word}{separator}\z")
    )
    next_word = F.regexp_substr(after, F.lit(rf"\A{separator}{word}"))
    slot = F.lit("<>")
    return F.array_compact(
        F.array(
            F.concat(prev_word, slot),
            F.concat(prev_two_words, slot),
            F.concat(prev_word, slot, next_word),
        )
    )


def _bootstrap_identifiers(
    mentions: DataFrame,
    seeds: DataFrame,
    min_support: int,
    min_confidence: float,
    rounds: int,
) -> DataFrame:
    """Return ``value``, ``kind`` and ``score`` for the seeds and the values learned from them."""
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    graph = settled(
        edges.join(
            prepare_for_skew_join(degrees.filter(F.col("degree") > min_support)),
            "pattern",
        )
    )
    # Decimal sums are order-independent, so results do not depend on partitioning.
    score_type = "decimal(7, 6)"
    known_pii = seeds = seeds.distinct().withColumn("score", F.lit(1).cast(score_type))

    learned_count = 0
    for _ in range(rounds):
        score = (
            (F.sum("score") / (F.max("degree") + CONFIDENCE_SMOOTHING))
            .cast(score_type)
            .alias("score")
        )
        patterns = graph.join(known_pii, "value").groupBy("pattern", "kind")
        patterns = patterns.agg(F.count("*").alias("support"), score)
        meets_thresholds = (F.col("support") >= min_support) & (
            F.col("score") >= min_confidence
        )
        candidates = graph.join(patterns.filter(meets_thresholds), "pattern").join(
            seeds, "value", "anti"
        )
        best_matches = candidates.groupBy("value").agg(
            F.max(F.struct("score", "kind")).alias("best")
        )
        learned = settled(best_matches.select("value", "best.kind", "best.score"))
        known_pii = seeds.union(learned)
        prev_count = learned_count
        learned_count = learned.count()
        if learned_count == prev_count:
            break
    return known_pii


def _resolve_spans(mentions: DataFrame) -> DataFrame:
    """Collect sorted spans per document, dropping learned spans that overlap a rule match."""
    is_rule_match = F.col("kind").isNotNull()
    doc_window = Window.partitionBy(*ROW_KEY)
    max_rule_end = F.max(F.when(is_rule_match, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_rule_start = F.min(F.when(is_rule_match, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (
        (max_rule_end > F.col("start")) | (next_rule_start < F.col("end"))
    ).eqNullSafe(True)
    distinct_spans = mentions.select(*ROW_KEY, "start", "end", "kind").distinct()
    resolved = distinct_spans.withColumn("stays", is_rule_match | ~overlaps).filter(
        "stays"
    )

    kind_order = F.array_position(
        F.lit([*(rule.kind for rule in PII_RULES), LEARNED_KIND]), F.col("kind")
    )
    span = F.struct("kind", "start", "end").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", kind_order, span)))
    return (
        resolved.fillna({"kind": LEARNED_KIND})
        .groupBy(*ROW_KEY)
        .agg(sorted_spans["span"])
    )


def _build_redaction_marker(span: Column) -> Column:
    return F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
