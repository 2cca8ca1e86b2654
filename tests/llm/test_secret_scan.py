"""All keys and passwords in these tests are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid

from ringrank.llm import jobs
from ringrank.llm.corpus import read_corpus_table
from ringrank.llm.secret_scan import find_secrets
from tests.llm.support import collect_by_id, make_corpus, collect_spans
from tests.support import collect_records

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def _expected_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = (
        "Token API_key toKen = : ' \" AKIA A1B2C3D4 0123456789ab xyz 😀".split()
        + [" ", "\n"]
    )
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    for doc_id, spans in collect_spans(
        find_secrets(make_corpus(spark, enumerate(texts)))
    ).items():
        assert [span for span in spans if span[0] != "random"] == _expected_spans(
            texts[doc_id]
        )


def test_detects_random_keys_and_ignores_digests_and_names(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(200)
    ]
    non_secrets = [
        str(uuid.uuid5(uuid.NAMESPACE_URL, "test")),
        "id=01ARZ3NDEKTSV4RRFFQ69G5FAV",
        hashlib.sha256().hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384().digest()).decode(),
        "AbstractSingletonProxyFactoryBean2",
        "/usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft",
        "2026-01-01T10-00-00Z-000123",
    ]
    texts = [f"é {token} end" for token in non_secrets + keys]
    spans_by_id = collect_spans(find_secrets(make_corpus(spark, enumerate(texts))))
    assert not any(spans_by_id[doc_id] for doc_id in range(len(non_secrets)))
    assert list(spans_by_id.values()).count([("random", 2, 42)]) >= 198


def test_detects_padded_base64_and_embedded_keys(spark):
    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    long_path = "/services/organizations/notifications/{}/subscriptions/configuration"
    tokens_by_format = {
        "padded": [base64.b64encode(rng.randbytes(16)).decode() for _ in keys],
        "for URLs": [
            base64.urlsafe_b64encode(rng.randbytes(16)).decode() for _ in keys
        ],
        "long": [base64.b64encode(rng.randbytes(40)).decode() for _ in keys],
        **{
            template: list(map(template.format, keys))
            for template in ("{}_prod", "/v1/{}/send", long_path)
        },
    }
    texts = [
        "N1ciYVTMwXB25R3/sTJ/Kw==",
        *(token for tokens in tokens_by_format.values() for token in tokens),
    ]
    spans_by_id = collect_spans(find_secrets(make_corpus(spark, enumerate(texts))))
    detected = {
        token
        for doc_id, token in enumerate(texts)
        if spans_by_id[doc_id] == [("random", 0, len(token))]
    }
    counts = [
        len(detected.intersection(tokens)) for tokens in tokens_by_format.values()
    ]
    assert min(counts) >= 490, counts
    assert texts[0] in detected


def test_labeled_digests_and_identifiers_are_not_secrets(spark):
    identifier = uuid.uuid5(uuid.NAMESPACE_URL, "test")
    digest = hashlib.sha256()
    texts = [
        f"requestId={identifier}",
        f"/k8s/v1/jobs/{identifier}/status",
        f"X-Trace-ID={identifier}",
        "sha256=" + digest.hexdigest().upper(),
        "integrity=sha256-" + base64.b64encode(digest.digest()).decode(),
    ]
    assert not any(
        collect_spans(find_secrets(make_corpus(spark, enumerate(texts)))).values()
    )


def test_handles_edge_case_rows(spark):
    blob = base64.b64encode(random.Random(3).randbytes(300_000)).decode()
    rows = [(1, None), (1, ""), (None, "secret=abcdef"), (2, "x" * 10**6 + " " + blob)]
    actual = [
        (row["doc_id"], row["spans"])
        for row in collect_records(find_secrets(make_corpus(spark, rows)))
    ]
    assert actual == [
        (1, []),
        (1, []),
        (None, [{"kind": "assign", "start": 0, "end": 13}]),
        (2, [{"kind": "random", "start": 1_000_001, "end": 1_400_001}]),
    ]
    assert find_secrets(make_corpus(spark, [])).count() == 0


def test_report_matches_reference_on_sample_data(spark, medium):
    texts = collect_by_id(read_corpus_table(spark, medium), "text")
    for row in collect_records(jobs.secret_spans(spark, medium)):
        serialized = ",".join(
            ":".join(map(str, span))
            for span in _expected_spans(texts.pop(row["doc_id"]))
        )
        assert row["spans"] == serialized and row["n_hex"] == serialized.count("hex")
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
    assert not texts
