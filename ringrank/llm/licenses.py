"""License detection using the Dice coefficient between word bigrams of texts and templates.

A license may be an entire file or one sentence in a long page, so each document is compared as a
whole, by paragraph, line and sentence, and by runs of consecutive segments, where a segment ends
at a line or sentence boundary. Two lossless filters prune nearly all comparisons. The size filter
limits candidate templates and run lengths, since sets of m and n bigrams score at most
2 min(m, n) / (m + n). The anchor filter skips documents with no anchor bigram, which can't match.

Matching uses only DataFrame operations. Only the templates are broadcast, and no text is shuffled.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringrank.llm.corpus import select_unique_texts
from ringrank.llm.license_templates import TEMPLATES
from ringrank.operators.lookups import fits_broadcast
from ringrank.sources.tables import create_small_df

# Delimiter regex used to split a text into passages for each scope.
_BOUNDARY_PATTERNS = {
    "paragraph": r"\n[ \t\r#*/;!%-]*+\n",
    "line": r"\n",
    "sentence": r"[.!?]\s++(?=\p{Lu})",
}

# Words used interchangeably in license notices, keyed by their canonical form.
_SYNONYMS = {
    "license": ["licence"],
    "licensed": ["licenced", "released", "distributed", "published", "available"],
    "licensee": ["licencee"],
    "licenses": ["licences"],
    "sublicense": ["sublicence"],
    "version": ["v"],
    "work": [
        "project",
        "software",
        "program",
        "library",
        "package",
        "code",
        "file",
        "content",
    ],
}


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return each document's primary `license`, its `dice` score, and all matched `licenses`.

    The primary license is the match with the most shared bigrams. If nothing matches, as with null
    or empty text, `license` and `dice` are null and `licenses` is empty. Long texts are not
    truncated. Rows with a null id are dropped, and duplicate ids keep their minimum text. Empty
    input returns an empty DataFrame. See `find_license_matches` for matching details.
    """
    texts = select_unique_texts(docs)
    primary_match = F.min_by(
        F.struct("license", "dice"), F.expr("struct(-shared, -dice, license)")
    )
    doc_matches = (
        _match_templates(texts, templates, percent)
        .groupBy("doc_id")
        .agg(
            primary_match.alias("main"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
    all_docs = texts.select("doc_id").join(doc_matches, "doc_id", "left")
    return all_docs.select(
        "doc_id", "main.*", F.coalesce("licenses", F.array()).alias("licenses")
    )


def find_license_matches(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Find passages whose Dice coefficient with a template meets the `percent` threshold.

    `templates` contains (license, text) pairs. Returns `doc_id`, the passage's `scope` and
    zero-based `number`, and the `license`, `dice` score and `shared` bigram count of the most
    similar template. Ties are broken by ascending license name.

    For the `run` scope, `number` is the index of the run's first segment, counting only segments
    that contain words. When runs overlap, only the one with the highest `shared` * `dice` is
    returned, so that part of one license isn't reported as another.
    """
    return _match_templates(select_unique_texts(docs), templates, percent)


def _words(text: Column | str = "text") -> Column:
    """Tokenize `text` into lowercase letter sequences and digit sequences."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|[0-9]+"), 0)


def _normalize_word(word: Column) -> Column:
    replacements = (
        F.when(word.isin(synonyms), canonical)
        for canonical, synonyms in _SYNONYMS.items()
    )
    return F.coalesce(*replacements, word)


def _match_templates(
    texts: DataFrame, templates: Sequence[tuple[str, str]], percent: int
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = create_small_df(
        texts.sparkSession, template_rows, "template int, license string, text string"
    )
    templates_df = _with_bigrams(templates_df).withColumn("wanted", F.size("bigrams"))
    bigram_index = templates_df.select(
        "template", "license", "wanted", F.explode("bigrams").alias("bigram")
    )
    if not fits_broadcast(bigram_index):
        raise ValueError("the templates are too large to send to every executor")
    candidates = texts.filter(
        _contains_any_bigram(_select_anchor_bigrams(templates_df, percent))
    )
    runs = _remove_overlaps(
        _select_best_matches(
            _build_candidate_windows(candidates, templates_df, percent), percent
        )
    )
    passages = _with_bigrams(_split_passages(candidates))
    sized_passages = passages.select(
        "doc_id", "scope", "number", "bigrams", F.size("bigrams").alias("size")
    )
    best_match = F.expr(
        "min_by(struct(license, dice, shared), struct(-dice, license, -shared))"
    )
    return (
        sized_passages.withColumn("bigram", F.explode_outer("bigrams"))
        .join(F.broadcast(bigram_index), "bigram")
        .filter(f"200 * least(size, wanted) >= {percent} * bigint(size + wanted)")
        .groupBy("doc_id", "scope", "number", "size", "template", "license", "wanted")
        .agg(F.count("*").alias("shared"))
        .filter(f"200 * shared >= {percent} * (size + wanted)")
        .withColumn("dice", F.expr("2 * shared / (size + wanted)"))
        .groupBy("doc_id", "scope", "number")
        .agg(best_match.alias("closest"))
        .select("doc_id", "scope", "number", "closest.*")
        .unionByName(runs)
    )


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda word, i: F.concat(words[i], F.lit(" "), word))


def _with_bigrams(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("words", F.transform(_words(), _normalize_word))
    return tokenized.withColumn("bigrams", F.array_distinct(_bigrams(F.col("words"))))


def _contains_any_bigram(bigrams: Sequence[str]) -> Column:
    targets = F.split(F.lit(",".join(bigrams)), ",")
    # Bind the words to a lambda argument so the text is tokenized once, not once per reference.
    return F.exists(
        F.array(_words()), lambda words: F.arrays_overlap(_bigrams(words), targets)
    )


def _split_passages(texts: DataFrame) -> DataFrame:
    splits = {
        scope: F.split("text", pattern) for scope, pattern in _BOUNDARY_PATTERNS.items()
    }
    splits["document"] = F.array("text")
    scopes = (
        F.struct(F.lit(scope).alias("scope"), passages.alias("cut"))
        for scope, passages in splits.items()
    )
    by_scope = texts.select("doc_id", F.inline(F.array(*scopes)))
    return by_scope.select(
        "doc_id", "scope", F.posexplode("cut").alias("number", "text")
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator so the optimizer can't inline them into lambdas or filters."""
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def _segment_texts(texts: DataFrame) -> DataFrame:
    """Split each document into segments at line and sentence boundaries.

    Returns the ordered `bigrams`, each word's segment index (`piece`), and the word `offsets` of
    the segment boundaries.
    """
    segments = F.split(
        "text", f"{_BOUNDARY_PATTERNS['line']}|{_BOUNDARY_PATTERNS['sentence']}"
    )
    words = F.transform(
        segments, lambda segment: F.transform(_words(segment), _normalize_word)
    )
    segmented = _with_columns_evaluated_once(
        texts, pieces=F.filter(words, lambda segment: F.size(segment) > 0)
    )
    segment_ids = F.expr(
        "flatten(transform(pieces, (words, at) -> array_repeat(at, size(words))))"
    )
    flattened = _with_columns_evaluated_once(
        segmented, words=F.flatten("pieces"), piece=segment_ids
    )
    offsets = "filter(sequence(0, size(piece)), at -> NOT get(piece, at - 1) <=> get(piece, at))"
    indexed = _with_columns_evaluated_once(
        flattened, bigrams=_bigrams(F.col("words")), offsets=F.expr(offsets)
    )
    return indexed.select("doc_id", "bigrams", "piece", "offsets")


def _build_candidate_windows(
    texts: DataFrame, templates: DataFrame, percent: int
) -> DataFrame:
    """Build a lookahead window for each template and each segment where one of its bigrams starts.

    The window (`ahead`) doubles until it has too many distinct bigrams to match, or repeats every
    bigram of its first segment, at which point longer runs equal those starting at the next
    segment. For each bigram, `ends` holds the `last` segment and the `length` in bigrams of the
    shortest run containing it.
    """
    template_bigrams = templates.select(
        "license", "wanted", F.col("bigrams").alias("wording")
    )
    in_list = "','".join(
        sorted({bigram for row in template_bigrams.collect() for bigram in row.wording})
    )
    hits = F.expr(
        f"filter(arrays_zip(bigrams, piece), hit -> hit.bigrams IN ('{in_list}'))"
    )
    docs = _with_columns_evaluated_once(_segment_texts(texts), hits=hits)
    docs = _with_columns_evaluated_once(docs, held=F.array_distinct("hits.bigrams"))
    has_min_overlap = (
        f"size(array_intersect(wording, held)) * {200 - percent} >= {percent} * wanted"
    )
    start_segments = "array_distinct(filter(hits, hit -> array_contains(wording, hit.bigrams)).piece)"
    start = "offsets[number]"
    segment_len = "(offsets[number + 1] - offsets[number])"
    max_bigrams = f"wanted * {200 - percent} div {percent}"
    stop_condition = f"""reach >= size(bigrams) - {start}
        OR size(array_distinct(slice(bigrams, {start} + 1, reach))) > {max_bigrams}
        OR reach > {segment_len} AND size(array_except(
            slice(bigrams, {start} + 1, {segment_len}), slice(bigrams, {start} + {segment_len} + 1, reach - {segment_len})
        )) = 0"""
    window_sizes = f"""transform(
        sequence(1, int(log2(size(bigrams))) + 1),
        step -> int(least(shiftleft({max_bigrams}, step), size(bigrams)))
    )"""
    window = f"""struct(
        number AS number,
        slice(bigrams, {start} + 1, reach) AS ahead,
        transform(
            slice(piece, {start} + 2, reach),
            at -> struct(at AS last, offsets[at + 1] - {start} - 1 AS length)
        ) AS ends
    )"""
    windows = f"""transform({start_segments}, number -> aggregate(
        {window_sizes},
        int(null),
        (found, reach) -> coalesce(found, if({stop_condition}, reach, null)),
        reach -> {window}
    ))"""
    candidate_pairs = docs.join(F.broadcast(template_bigrams), F.expr(has_min_overlap))
    return candidate_pairs.select(
        "doc_id", *template_bigrams.columns, F.inline(F.expr(windows))
    )


def _select_best_matches(windows: DataFrame, percent: int) -> DataFrame:
    """Select the highest-scoring matching run that begins at the start of each window.

    Only runs whose last segment adds a shared bigram are considered.
    """
    candidate_ends = """array_distinct(transform(
        array_intersect(ahead, wording), bigram -> ends[int(array_position(ahead, bigram)) - 1]
    ))"""
    run_counts = f"""transform(filter({candidate_ends}, run -> run.length <= size(ahead)), run -> struct(
        run.last AS last,
        size(array_distinct(slice(ahead, 1, run.length))) + wanted AS total,
        bigint(size(array_intersect(slice(ahead, 1, run.length), wording))) AS shared
    ))"""
    matching_runs = f"filter({run_counts}, run -> 200 * run.shared >= {percent} * bigint(run.total))"
    ranked_runs = f"""sort_array(transform({matching_runs}, run -> struct(
        -2 * run.shared * run.shared / run.total AS rank,
        license,
        run.last - number AS extent,
        number,
        run.last AS last,
        2 * run.shared / run.total AS dice,
        run.shared AS shared
    )))"""
    return windows.selectExpr("doc_id", f"explode(slice({ranked_runs}, 1, 1)) AS run")


def _remove_overlaps(runs: DataFrame) -> DataFrame:
    """Greedily select disjoint runs from each chain of overlapping runs, highest score first."""
    doc_window = Window.partitionBy("doc_id").orderBy("run.number")
    prev_max_end = F.max("run.last").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    selected_runs = """aggregate(runs, slice(runs, 1, 1), (kept, run) -> if(
        exists(kept, other -> other.number <= run.last AND run.number <= other.last),
        kept,
        concat(kept, array(run))
    ))"""
    return (
        runs.withColumn("is_apart", F.col("run.number") > prev_max_end)
        .withColumn("chain", F.count_if("is_apart").over(doc_window))
        .groupBy("doc_id", "chain")
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
        .select("doc_id", F.inline(F.expr(selected_runs)))
        .select(
            "doc_id", F.lit("run").alias("scope"), "number", "license", "dice", "shared"
        )
    )


def _select_anchor_bigrams(templates: DataFrame, percent: int) -> list[str]:
    """Select bigrams, including synonym variants, such that every match contains at least one.

    At threshold p, a match contains at least p / (2 - p) of its template's bigrams, so it must
    intersect any subset larger than the remainder. The longest bigrams are used because they tend
    to be rare.
    """
    anchors = set()
    for (bigrams,) in templates.select("bigrams").collect():
        max_missing = len(bigrams) * (200 - 2 * percent) // (200 - percent)
        for bigram in sorted(bigrams, key=len, reverse=True)[: max_missing + 1]:
            variants = ([word, *_SYNONYMS.get(word, ())] for word in bigram.split())
            anchors.update(map(" ".join, product(*variants)))
    return sorted(anchors)
