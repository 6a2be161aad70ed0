"""PII detection using regular expressions and context patterns learned from the corpus. Uses only built-in Spark functions.

Addresses and numbers that pass validation are seeds. The one or two words before or after a mention are its context
patterns. Confidence is propagated over the bipartite graph of patterns and values (Agichtein and Gravano, 2000), and
identifiers of unknown format are reported once linked to a high-confidence pattern. Values are stored as hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import passes_luhn
from tillhouse.functions.text import matches_fully
from tillhouse.llm.frames import replace_spans, sanitize_text
from tillhouse.operators.joins import skew_join
from tillhouse.session import materialize

DISCOVERED_KIND = "identifier"
# Possessive quantifiers and lookarounds keep matching linear and avoid stack overflows without changing the matches.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<!\d)\d++\.\d++\.\d++\.\d++",
    "card": r"\d(?:[ -]?\d)++",
    "phone": r"\+\d[ ().\d-]+\d",
    # Any token of six or more characters that contains a digit or an @ is a candidate identifier.
    DISCOVERED_KIND: r"(?<![\w@./+-])(?=[A-Za-z_./+-]*+[\d@])[\w@./+-]{5,}[A-Za-z0-9]",
}
KNOWN_KINDS = tuple(kind for kind in PII_PATTERNS if kind != DISCOVERED_KIND)
OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# A long quoted hexadecimal string in an assignment is treated as an access key and also used as a seed.
KEY_VALUE = r"\p{XDigit}{32,}"
KEY_ASSIGNMENT = r"""[=:] *["']\z"""
CONTEXT_CHARACTERS = 80
# Number of hash buckets used to prefilter phrases, which bounds the broadcast size.
PHRASE_FILTER_SIZE = 2**20
ROW_KEY_COLUMNS = ("id", "digest")


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting a context pattern, and the maximum number of propagation iterations.

    A pattern needs `support` distinct trusted values and a mean trust score of `confidence`. In addition, at least
    `cue_share` of its phrase's occurrences in the corpus must be adjacent to a mention, which excludes generic words.
    """

    iterations: int = 3
    support: int = 3
    confidence: float = 0.5
    cue_share: float = 0.2


def find_personal_data(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    seeds: DataFrame | None = None,
    bootstrapping: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a `spans` column of PII matches: `kind`, `start` and `end` in code points, `byte_start` and `byte_end`.

    Spans are sorted by start, then by kind in `PII_PATTERNS` order. Spans of known kinds may overlap each other;
    discovered spans never overlap another span. `seeds` is an optional single-column DataFrame of additional known
    PII values. Seed identifiers, such as quoted access keys, are reported even without a context pattern.

    All rows and columns are preserved, but an existing `spans` column is replaced. Null and empty texts have no spans.
    Texts are never truncated. The key is only used to distribute the work and may be null or duplicated.
    """
    rows = _with_spans(docs.drop("spans"), key, text, seeds, bootstrapping)
    return rows.select(
        "row.*",
        F.transform("spans", lambda span: span.dropFields("order", "covered")).alias(
            "spans"
        ),
    )


def redact_personal_data(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    seeds: DataFrame | None = None,
    bootstrapping: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    A span contained in an earlier one gets no placeholder. Texts without spans, including nulls, are unchanged.
    """

    def trim_overlap(span: Column) -> Column:
        start = F.greatest(span.byte_start, span.covered)
        return F.struct(
            span.kind.alias("kind"), start.alias("start"), span.byte_end.alias("end")
        )

    rows = _with_spans(docs, key, text, seeds, bootstrapping)
    redaction_spans = F.filter(
        F.transform("spans", trim_overlap), lambda span: span.start < span.end
    )
    original = F.col("row")[text]
    masked = replace_spans(
        sanitize_text(original),
        F.col("cuts"),
        lambda span: F.format_string("[%s]", F.upper(span.kind)),
    )
    redacted = F.when(F.size("cuts") > 0, masked.cast("string")).otherwise(original)
    return (
        rows.withColumn("cuts", redaction_spans)
        .select(F.col("row").withField(text, redacted).alias("row"))
        .select("row.*")
    )


def _with_spans(
    docs: DataFrame,
    key: str,
    text: str,
    seeds: DataFrame | None,
    config: BootstrapConfig,
) -> DataFrame:
    """Return each row as a `row` struct with its `spans`. `covered` is the maximum `byte_end` of preceding spans."""
    rows = docs.select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("id"),
        F.xxhash64(text).alias("digest"),
        F.struct("*").alias("row"),
    )
    texts = rows.select(*ROW_KEY_COLUMNS, sanitize_text(rows.row[text]).alias("text"))
    mentions = materialize(_extract_mentions(texts))
    seed_values = mentions.filter("is_seed").select("value")
    if seeds is not None:
        seed_values = seed_values.union(
            seeds.toDF("value").select(_hash_lowercase(F.col("value")))
        )
    discovered = _discover_identifiers(
        _build_pattern_graph(mentions, texts, config), seed_values.distinct(), config
    )

    candidates = mentions.filter(F.col("kind") == DISCOVERED_KIND)
    pii_mentions = mentions.filter(F.col("kind") != DISCOVERED_KIND).unionByName(
        skew_join(candidates, discovered, "value", "left_semi", spread_by="id")
    )
    preceding_window = (
        Window.partitionBy(*ROW_KEY_COLUMNS)
        .orderBy("start", "order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(
        "start", "order", "end", "kind", "byte_start", "byte_end", "covered"
    )
    spans = (
        pii_mentions.withColumn("covered", F.max("byte_end").over(preceding_window))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return rows.join(spans, list(ROW_KEY_COLUMNS), "left").select(
        "row", F.coalesce("spans", F.array()).alias("spans")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid matches with their offsets and context words. Candidates overlapping a known kind are dropped."""

    def scan_pattern(order: int, kind: str) -> Column:
        matches = F.regexp_extract_all("text", F.lit(PII_PATTERNS[kind]), 0).alias(
            "found"
        )
        gaps = F.split("text", PII_PATTERNS[kind])
        return F.struct(
            F.lit(order).alias("order"),
            F.lit(kind).alias("kind"),
            matches,
            gaps.alias("gaps"),
        )

    pattern_scans = F.array(
        *(scan_pattern(order, kind) for order, kind in enumerate(PII_PATTERNS))
    )
    scans = texts.filter(F.col("text").rlike(r"[\d@]")).select(
        *ROW_KEY_COLUMNS, F.inline(pattern_scans)
    )
    match = F.col("match")
    gap = F.get("gaps", F.col("number"))
    left_context = F.right(gap, F.lit(CONTEXT_CHARACTERS))
    right_context = F.left(
        F.get("gaps", F.col("number") + 1), F.lit(CONTEXT_CHARACTERS)
    )
    is_access_key = matches_fully(match, KEY_VALUE) & left_context.rlike(KEY_ASSIGNMENT)
    matches = scans.select("*", F.posexplode("found").alias("number", "match")).select(
        *ROW_KEY_COLUMNS,
        "order",
        "kind",
        "number",
        F.length(match).alias("length"),
        F.octet_length(match).alias("byte_length"),
        (F.length(gap) + F.length(match)).alias("step"),
        (F.octet_length(gap) + F.octet_length(match)).alias("byte_step"),
        _is_valid_match(F.col("kind"), match).alias("passes"),
        ((F.col("kind") != DISCOVERED_KIND) | is_access_key).alias("is_seed"),
        _hash_lowercase(match).alias("value"),
        F.slice(F.reverse(_extract_words(left_context)), 1, 2).alias("before"),
        F.slice(_extract_words(right_context), 1, 2).alias("after"),
    )

    # All the windows reuse one shuffle on the row key, and each window partition holds at most one text's matches.
    matches = matches.repartition(*ROW_KEY_COLUMNS).distinct()
    running_window = Window.partitionBy(*ROW_KEY_COLUMNS, "order").orderBy("number")
    valid_matches = (
        matches.withColumns(
            {
                "end": F.sum("step").over(running_window),
                "byte_end": F.sum("byte_step").over(running_window),
            }
        )
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "byte_start": F.col("byte_end") - F.col("byte_length"),
            }
        )
        .filter("passes")
    )
    is_known = F.col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy(*ROW_KEY_COLUMNS)
    overlaps_prev = F.max(F.when(is_known, F.col("end"))).over(
        doc_window.orderBy("start")
    ) > F.col("start")
    overlaps_next = F.min(F.when(is_known, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    ) < F.col("end")
    mentions = valid_matches.withColumn(
        "stands", is_known | ~F.coalesce(overlaps_prev | overlaps_next, F.lit(False))
    ).filter("stands")
    return mentions.drop(
        "number", "length", "byte_length", "step", "byte_step", "passes", "stands"
    )


def _is_valid_match(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, r"\D", "")
    return (
        F.when(kind == "ip", matches_fully(match, r"\.".join([OCTET_PATTERN] * 4)))
        .when(kind == "card", F.length(digits).between(12, 19) & passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _hash_lowercase(value: Column) -> Column:
    return F.xxhash64(F.lower(value))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the distinct (`pattern`, `value`) edges for patterns that meet the `support` and `cue_share` thresholds."""

    def build_pattern(side: str, *indices: int) -> Column:
        words = [F.get(side, index) for index in indices]
        phrase = F.concat(words[0], *(F.concat(F.lit(" "), word) for word in words[1:]))
        return F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))

    patterns = F.array(
        build_pattern("before", 0),
        build_pattern("before", 1, 0),
        build_pattern("after", 0),
        build_pattern("after", 0, 1),
    )
    edges = (
        mentions.select("value", F.inline(patterns))
        .dropna()
        .groupBy("side", "phrase", "value")
        .count()
    )
    edges = materialize(edges.withColumn("pattern", F.xxhash64("side", "phrase")))
    supported_patterns = (
        edges.groupBy("pattern", "phrase")
        .agg(F.count("*").alias("values"), F.sum("count").alias("mentions"))
        .filter(F.col("values") >= config.support)
    )
    cue_patterns = supported_patterns.join(
        _count_phrases(texts, supported_patterns), "phrase"
    ).filter(F.col("mentions") >= config.cue_share * F.col("count"))
    cue_patterns = materialize(cue_patterns.select("pattern"))
    return materialize(
        skew_join(
            edges, cue_patterns, "pattern", "left_semi", spread_by="value"
        ).select("pattern", "value")
    )


def _count_phrases(texts: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count corpus occurrences of the target unigrams and bigrams, plus a few false positives from the hash filter."""
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(PHRASE_FILTER_SIZE)).alias("slot")
    words = texts.select(_extract_words(F.col("text")).alias("words"))
    words = words.select("*", F.posexplode_outer("words").alias("place", "word"))
    bigram = F.concat(F.get("words", F.col("place") - 1), F.lit(" "), "word")
    phrases = words.select(F.explode(F.array("word", bigram)).alias("phrase")).select(
        "phrase", bucket
    )
    return (
        phrases.join(
            F.broadcast(target_phrases.select(bucket).distinct()), "slot", "left_semi"
        )
        .groupBy("phrase")
        .count()
    )


def _discover_identifiers(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the seeds and all values linked to an accepted pattern.

    A discovered value's trust score is the probability that at least one of its patterns is correct (noisy-OR).
    """
    seeds = seeds.withColumn("trust", F.lit(1.0))
    discovered, count = seeds.limit(0), 0
    for _ in range(config.iterations):
        trust_scores = (
            seeds.union(discovered).groupBy("value").agg(F.max("trust").alias("trust"))
        )
        accepted_patterns = (
            skew_join(edges, trust_scores, "value", "left", spread_by="pattern")
            .groupBy("pattern")
            .agg(
                F.count("trust").alias("support"),
                (F.sum("trust") / (F.count("*") + 1)).alias("confidence"),
            )
            .filter(
                (F.col("support") >= config.support)
                & (F.col("confidence") >= config.confidence)
            )
        )
        discovered = materialize(
            skew_join(edges, accepted_patterns, "pattern", spread_by="value")
            .groupBy("value")
            .agg((1 - F.product(1 - F.col("confidence"))).alias("trust"))
        )
        prev_count, count = count, discovered.count()
        if count == prev_count:
            break
    return seeds.union(discovered).select("value").distinct()
