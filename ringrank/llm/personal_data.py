"""PII detection: regex rules for known formats, and learned context patterns for unknown ones.

Uses mutual bootstrapping (Riloff and Jones 1999), with validated addresses and numbers as seeds.
The words immediately before or after a mention become context patterns. Patterns and the instances
they match form a bipartite graph, over which confidence is propagated iteratively. High-confidence
patterns, such as "reach me on _", then flag identifiers that no rule covers.

Implemented entirely with DataFrame operations. Texts are scanned twice and never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringrank.llm.corpus import select_unique_texts
from ringrank.operators.lookups import fits_broadcast, lookup
from ringrank.sources.scratch import materialize


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return product - F.when(product > 9, 9).otherwise(0)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0)


@dataclass(frozen=True)
class _PiiRule:
    """Detection rule: `hint` prefilters texts, `pattern` finds matches, `valid` validates them."""

    hint: str
    pattern: str
    valid: Callable[[Column], Column]


CONTEXTUAL = "contextual"

# Known PII formats come first; the last rule matches any candidate identifier. Possessive
# quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
_PII_RULES = {
    "email": _PiiRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": _PiiRule("[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": _PiiRule("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _PiiRule(
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CONTEXTUAL: _PiiRule(
        "[0-9]",
        r"(?<![\p{L}\p{N}_./-])(?:\([0-9]++\) ?|[A-Za-z_./-]*+)[0-9]"
        r"(?:[_./-]?[A-Za-z0-9]| [0-9])*+",
        lambda value: (F.length(value) >= 6) & (F.length(_extract_digits(value)) >= 3),
    ),
}
KNOWN_KINDS = tuple(kind for kind in _PII_RULES if kind != CONTEXTUAL)

# Size of the context window on each side of an identifier, in characters.
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting context patterns during bootstrapping.

    A pattern is eligible only if it matches at least `min_instances` distinct instances, and at
    least a `min_focus` fraction of its phrase's occurrences are adjacent to one, which excludes
    stop words like "the". Its confidence is the mean confidence of its instances, smoothed with one
    pseudo-observation of 0. Patterns that reach `min_confidence` are accepted and propagate `decay`
    times their confidence to their instances. Seeds are fixed at 1. `generations` caps the number
    of pattern hops between a seed and an identifier, which limits semantic drift.
    """

    min_instances: int = 4
    min_focus: float = 0.1
    min_confidence: float = 0.5
    decay: float = 0.9
    generations: int = 3

    def __post_init__(self) -> None:
        if self.generations < 1:
            raise ValueError("there must be at least one generation")


@dataclass(frozen=True)
class PersonalDataResult:
    """Detection output: `documents` (`doc_id`, `spans`) and `patterns` (`pattern`, `confidence`)."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PersonalDataResult:
    """Detect each document's PII `spans` (kind, start, end), ordered by start and then by kind.

    Offsets are in code points, and the end is exclusive. Spans of the `KNOWN_KINDS` may overlap
    each other; `contextual` spans never overlap another span. Once a pattern detects an identifier,
    every occurrence of that identifier is flagged.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the minimum text. Duplicate texts do not
    increase a pattern's confidence. Empty input produces empty output.
    """
    texts = select_unique_texts(docs)
    mentions = materialize(_extract_mentions(texts))
    patterns, instances = _propagate_confidence(
        _build_pattern_graph(mentions, texts, config), config
    )
    contextual_mentions = lookup(
        mentions.filter("NOT seed"), instances, ["instance"], "semi"
    )
    sorted_mentions = F.sort_array(F.collect_list(F.struct("start", "form", "end")))
    mentions_by_doc = (
        mentions.filter("seed")
        .union(contextual_mentions)
        .groupBy("doc_id")
        .agg(sorted_mentions.alias("found"))
    )

    def to_span(mention: Column) -> Column:
        kind = F.lit(list(_PII_RULES))[mention["form"]].alias("kind")
        return F.struct(
            kind, mention["start"].alias("start"), mention["end"].alias("end")
        )

    spans = F.coalesce(F.transform("found", to_span), F.array()).alias("spans")
    documents = (
        texts.select("doc_id")
        .join(mentions_by_doc, "doc_id", "left")
        .select("doc_id", spans)
    )
    return PersonalDataResult(documents, patterns)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and candidate identifiers that overlap no seed, with their context words."""
    doc_window = Window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    offset_window = doc_window.partitionBy("doc_id", "form").orderBy("number")
    seed_end, seed_start = (
        F.when(F.col("seed"), F.col(col_name)) for col_name in ("end", "start")
    )
    return (
        _find_matches(texts)
        .repartition("doc_id")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(offset_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("seed", F.col("form") < len(KNOWN_KINDS))
        .filter("valid")
        .withColumn(
            "free_from", F.max(seed_end).over(doc_window.orderBy("start", "form"))
        )
        .withColumn(
            "free_to",
            F.min(seed_start).over(doc_window.orderBy(F.desc("start"), "form")),
        )
        .filter("seed OR (start >= nvl(free_from, 0) AND end <= nvl(free_to, end))")
        .select("doc_id", "form", "start", "end", "seed", "instance", "before", "after")
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return each rule's matches, with the `gap` since its previous match for computing offsets."""

    def apply_rule(rule: _PiiRule) -> Column:
        values = F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("values")
        gaps = F.split("text", rule.pattern).alias("gaps")
        return F.when(F.col("text").rlike(rule.hint), F.struct(values, gaps))

    rule_results = F.posexplode(F.array(*map(apply_rule, _PII_RULES.values()))).alias(
        "form", "found"
    )
    matches_by_rule = texts.filter(F.col("text").rlike("[@0-9]")).select(
        "doc_id", rule_results
    )
    match_context_expr = (
        "arrays_zip(found.values, found.gaps, slice(found.gaps, 2, size(found.gaps)))"
    )
    matches = (
        matches_by_rule.select(
            "doc_id",
            "form",
            F.posexplode(F.expr(match_context_expr)).alias("number", "match"),
        )
        .select("doc_id", "form", "number", "match.*")
        .toDF("doc_id", "form", "number", "value", "before", "after")
        .filter("value IS NOT NULL")
    )
    validity_checks = (
        F.when(F.col("form") == rule_index, rule.valid(F.col("value")))
        for rule_index, rule in enumerate(_PII_RULES.values())
    )
    return matches.select(
        "doc_id",
        "form",
        "number",
        F.length("before").alias("gap"),
        F.length("value").alias("length"),
        F.coalesce(*validity_checks).alias("valid"),
        F.unhex(F.md5("value")).alias("instance"),
        _words(F.right("before", F.lit(_CONTEXT_CHARS))).alias("before"),
        _words(F.left("after", F.lit(_CONTEXT_CHARS))).alias("after"),
    )


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return one edge per eligible `pattern` and matching `instance`, with a `seed` flag."""
    contexts_expr = """stack(4,
        '%s _', try_element_at(before, -1),
        '%s _', try_element_at(before, -2) || ' ' || try_element_at(before, -1),
        '_ %s', get(after, 0),
        '_ %s', get(after, 0) || ' ' || get(after, 1)) AS (side, phrase)"""
    edges = materialize(
        mentions.selectExpr("instance", "seed", contexts_expr)
        .filter("phrase IS NOT NULL")
        .groupBy(F.printf("side", "phrase").alias("pattern"), "phrase", "instance")
        .agg(F.max("seed").alias("seed"), F.count("*").alias("places"))
    )
    frequent_patterns = materialize(
        edges.groupBy("pattern", "phrase")
        .agg(F.count("*").alias("instances"), F.sum("places").alias("places"))
        .filter(F.col("instances") >= config.min_instances)
    )
    pattern_counts = frequent_patterns.join(
        _count_occurrences(texts, frequent_patterns.select("phrase")), "phrase"
    )
    eligible_patterns = pattern_counts.filter(
        F.col("places") >= config.min_focus * F.col("count")
    )
    eligible_edges = lookup(
        edges, materialize(eligible_patterns.select("pattern")), ["pattern"], "semi"
    )
    return materialize(eligible_edges.select("pattern", "instance", "seed"))


def _count_occurrences(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count corpus-wide occurrences of the given unigrams and bigrams."""
    word_pairs_expr = (
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
    )
    ngrams = (
        texts.select(_words("text").alias("words"))
        .selectExpr(word_pairs_expr)
        .selectExpr("explode(array(word, word || ' ' || next)) AS phrase")
    )
    if fits_broadcast(phrases):
        ngrams = ngrams.join(F.broadcast(phrases), "phrase", "semi")
    return ngrams.groupBy("phrase").count()


def _propagate_confidence(
    edges: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and the non-seed instances that they match."""
    instances = edges.select("instance", F.lit(0.0).alias("belief")).limit(0)
    instance_confidence = F.when(F.col("seed"), 1.0).otherwise(F.zeroifnull("belief"))
    for _ in range(config.generations):
        patterns = materialize(
            lookup(edges, instances, ["instance"], "left")
            .groupBy("pattern")
            .agg((F.sum(instance_confidence) / (F.count("*") + 1)).alias("confidence"))
            .filter(F.round("confidence", 9) >= config.min_confidence)
        )
        instances = materialize(
            lookup(edges.filter("NOT seed"), patterns, ["pattern"])
            .groupBy("instance")
            .agg((F.max("confidence") * config.decay).alias("belief"))
        )
        if not instances.count():
            break
    return patterns, instances
