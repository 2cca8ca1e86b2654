"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from ringrank.llm import jobs
from ringrank.llm.corpus import read_corpus_table
from ringrank.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.support import collect_by_id, make_corpus, generate_words, collect_spans
from tests.support import collect_records


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def _expected_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _make_phone_directory() -> list[str]:
    """Build texts that need two bootstrap generations.

    Seed matches support the pattern "ring _". The local numbers it extracts then support
    "desk _", which has no seed matches of its own.
    """
    lines = [f"Ring +1 202 555 01{n:02d}" for n in range(40)]
    lines += [f"{cue} 555-01{n:02d}" for n in range(8) for cue in ("ring", "Desk:")]
    lines += ["desk EXT-90210", "mentioned 555-0100", "order 777-1234", "the 888-1234"]
    lines += [f"the 10.0.0.{n}, {'the end ' * 20}" for n in range(10)]
    lines += ["copied a@example.org", "copied 999-1234"] * 30
    return [
        f"{line} {'x'.join(generate_words(3, seed))}" for seed, line in enumerate(lines)
    ]


@pytest.mark.parametrize("generations", [1, 2])
def test_each_bootstrap_generation_finds_new_identifiers(spark, request, generations):
    if generations == 2:
        request.getfixturevalue("huge")
    texts = _make_phone_directory()
    docs = make_corpus(spark, enumerate(texts))
    findings = find_personal_data(docs, BootstrapConfig(generations=generations))
    contextual_matches = [
        texts[doc_id][start:end]
        for doc_id, spans in collect_spans(findings.documents).items()
        for kind, start, end in spans
        if kind == "contextual"
    ]
    local_numbers = [f"555-01{n:02d}" for n in range(8)]
    assert sorted(contextual_matches) == sorted(
        local_numbers * 2 + local_numbers[:1]
    ) + ["EXT-90210"] * (generations - 1)
    confidences = collect_by_id(findings.patterns, "confidence", key="pattern")
    if generations == 1:
        assert confidences == {"ring _": pytest.approx(40 / 49)}
    else:
        assert confidences["desk _"] == pytest.approx(8 * 0.9 * 40 / 49 / 10)


def test_rule_based_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = (
        "a@b.c @ . - _ + +1 ( ) 1.2.3 255 256 007 4111111111111111 5550 x 😀 é".split()
        + [" "]
    )
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    spans_by_id = collect_spans(
        find_personal_data(make_corpus(spark, enumerate(texts))).documents
    )
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_id[doc_id] if span[0] != "contextual"
        ] == _expected_spans(text)


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    long_texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 300_000,
        "a." * 10**5,
    ]
    rows = [(doc_id, f"{prefix} é 1.2.3.4") for doc_id, prefix in enumerate(long_texts)]
    expected = {doc_id: [("ip", len(text) - 7, len(text))] for doc_id, text in rows}
    rows += [rows[0], (None, "a@b.c"), (7, None), (8, ""), (9, "a@b" + ".c" * 100_000)]
    expected |= {7: [], 8: [], 9: [("email", 0, 200_003)]}
    rows.append((10, "a@b.c " * 30_000))
    expected[10] = _expected_spans(rows[-1][1])
    assert (
        collect_spans(find_personal_data(make_corpus(spark, rows)).documents)
        == expected
    )
    assert find_personal_data(make_corpus(spark, [])).documents.count() == 0


def test_report_matches_reference_on_sample_data(spark, medium):
    texts = collect_by_id(read_corpus_table(spark, medium), "text")
    for row in collect_records(jobs.personal_data_spans(spark, medium)):
        serialized = ",".join(
            ":".join(map(str, span))
            for span in _expected_spans(texts.pop(row["doc_id"]))
        )
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in RULES] == [
            serialized.count(kind) for kind in RULES
        ]
    assert not texts
