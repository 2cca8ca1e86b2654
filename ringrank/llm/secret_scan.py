"""Secret detection: regexes for known formats, and token efficiency for unknown ones.

A byte-pair encoding (BPE) vocabulary has long tokens for human-written text, but none for random
strings. Words and code identifiers average three or more characters per token, generated keys fewer
than two. The scan is a single pass without a shuffle.
"""

import os
import re
from base64 import b64decode
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.llm.corpus import text_or_empty

# Known secret formats: kind -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"

# Matches one segment of a candidate: a benign format that may tokenize poorly, a label, or unknown.
_SEGMENT = re.compile(
    r"""(?:
        (?i:(?:[0-9a-f]{32}){1,4}|[0-9a-f]{40}|[0-9a-f]{56})  # digest from MD5 to SHA-512
      | md5[-=][\w+/-]{22} | sha1[-=][\w+/-]{27} | sha256[-=][\w+/-]{43}  # named digest in base64
      | sha384[-=][\w+/-]{64} | sha512[-=][\w+/-]{86}
      | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})  # UUID
      | [0-7][0-9A-HJKMNP-TV-Z]{25}  # ULID
      | Qm[1-9A-HJ-NP-Za-km-z]{44}  # content address
      | [A-Z]{0,4}[0-9TZ]++  # number, time or serial number
      | [A-Z]?[a-z]++ | [A-Z]++  # word, maybe of a language that the vocabulary lacks
    )(?![A-Za-z0-9])
    | (?:
        (?:[A-Z]?[a-z]{1,12}|[A-Z]{1,12})[0-9]{1,4} | [a-z][0-9]{1,2}[a-z]  # label like v1 or k8s
      | [A-Z]?[a-z]{2,12}(?:[A-Z][a-z]{2,12}|I[dD]){1,4}  # label like requestId
    )(?=[=_/-])
    | (?P<unknown>[A-Za-z0-9]+)""",
    re.VERBOSE | re.ASCII,
)

# Regex that the tokenizer uses to split text before applying BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# BPE merging is quadratic in the length of a pre-token, so long strings are encoded in chunks.
_CHUNK_CHARS = 512

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    min_length: int = 20,
    max_characters_per_token: float = 1.9,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans` (kind, start, end), ordered by start.

    Offsets are in code points, and the end is exclusive. Spans of the kinds in `SECRET_PATTERNS`
    cover the whole match and may overlap. A `random` span is a run of at least `min_length` base64
    or base64url characters that overlaps no other span and does not consist solely of digests,
    identifiers and words. The whole run, or an unrecognized part of at least `min_length`, must
    also average at most `max_characters_per_token`.

    Tokenization uses the tiktoken rank file at `vocabulary_path`, which is read on the driver and
    broadcast to the executors. By default it is loaded from the TOKENIZER_DIR directory.

    Null and empty texts have no spans, and long texts are not truncated. Each row is scanned
    independently, even if its id is null or duplicated. Empty input produces empty output.
    """
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, path.read_bytes().splitlines())
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        {b64decode(token): int(rank) for token, rank in entries}
    )

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            path.name,
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )

        def looks_random(text: str) -> bool:
            return any(
                characters_per_token(candidate, encoding) <= max_characters_per_token
                for candidate in _extract_candidates(text)
                if len(candidate) >= min_length
            )

        for texts in batches:
            yield pa.array(
                _find_spans(texts, min_length, looks_random), pa.list_(_SPAN_TYPE)
            )

    return docs.select("doc_id", scan_batches(text_or_empty()).alias("spans"))


def characters_per_token(text: str, encoding: tiktoken.Encoding) -> float:
    """Return the mean number of characters per token in `text`."""
    chunks = (
        text[offset : offset + _CHUNK_CHARS]
        for offset in range(0, len(text), _CHUNK_CHARS)
    )
    return len(text) / sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)


def _extract_candidates(text: str) -> list[str]:
    """Return the substrings to test for randomness, or an empty list if all segments are known.

    Candidates are the full string, the range from the first to the last unknown segment, and each
    unknown segment. The shorter ones prevent the words of a long path from masking an embedded key.
    """
    unknown_spans = [
        match.span()
        for match in _SEGMENT.finditer(text.rstrip("="))
        if match["unknown"]
    ]
    if not unknown_spans:
        return []
    bounds = [
        (0, len(text)),
        (unknown_spans[0][0], unknown_spans[-1][1]),
        *unknown_spans,
    ]
    return [text[start:end] for start, end in dict.fromkeys(bounds)]


def _find_spans(
    texts: pa.Array, min_length: int, looks_random: Callable[[str], bool]
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_group_length) in SECRET_PATTERNS.items():
        for row, matches in _find_matches(texts, pattern):
            spans_by_row[row] += [
                (kind, *m.span()) for m in matches if len(m[group]) >= min_group_length
            ]
    for row, candidates in _find_matches(texts, f"[A-Za-z0-9+/_=-]{{{min_length},}}"):
        has_overlap = _make_overlap_checker(spans_by_row[row])
        non_overlapping = (m for m in candidates if not has_overlap(*m.span()))
        spans_by_row[row] += [
            (RANDOM, *m.span()) for m in non_overlapping if looks_random(m[0])
        ]
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield the row index and regex matches of each matching text.

    Arrow's matcher is much faster than `re` but returns no offsets, so it only prefilters the rows.
    """
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, compiled.finditer(texts[row].as_py())


def _make_overlap_checker(spans: list[Span]) -> Callable[[int, int], bool]:
    intervals = sorted(span[1:] for span in spans)
    running_max_end = [0, *accumulate((end for _, end in intervals), max)]
    return lambda start, end: running_max_end[bisect_left(intervals, (end,))] > start
