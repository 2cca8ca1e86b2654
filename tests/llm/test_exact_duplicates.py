import random
import re
from collections import defaultdict

import pytest

from ringrank.llm import jobs, jobs_sql
from ringrank.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tests.llm.support import collect_by_id, make_corpus
from tests.support import assert_same_rows, run_sql, values


def _expected_duplicates(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int, bool]]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        n: (min(ids), len(ids), n == min(ids)) for ids in groups.values() for n in ids
    }


def test_sample_matches_reference_sql(spark, medium):
    expected = run_sql(medium, jobs_sql.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(jobs.exact_duplicate_groups(spark, medium), expected)


@pytest.mark.parametrize("bucket_bits", [0, 20])
def test_groups_are_exact_despite_hash_collisions(
    spark, huge, monkeypatch, bucket_bits
):
    monkeypatch.setattr("ringrank.llm.exact_duplicates.BUCKET_BITS", bucket_bits)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(9))) for _ in range(300)]
    texts += ["a" * length for length in range(16)] + ["one large group"] * 150
    texts += [
        None,
        "\t",
        " ",
        "a a",
        "a\x0b\x0c\ra",
        "a\x1ca",
        "A a",
        "a\0",
        "😀a",
        "😁a",
    ]
    result = exact_duplicates(make_corpus(spark, enumerate(texts, -5)), block_bytes=2)
    assert collect_by_id(
        result, "keep_id", "group_size", "kept"
    ) == _expected_duplicates(dict(enumerate(texts, -5)))


def test_compares_long_texts_in_full_and_deduplicates_ids(spark):
    long_text = "word " * 200_000
    rows = [
        (1, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text + "\na"),
        (None, "x"),
        (4, "x"),
        (4, "x"),
    ]
    docs = make_corpus(spark, [*rows, (5, "z"), (5, "y"), (6, "y"), (7, None), (8, "")])
    deduplicated = drop_exact_duplicates(docs, block_bytes=2**17)
    assert deduplicated.columns == docs.columns
    last_chars = [
        (doc_id, text and text[-1])
        for doc_id, text in values(deduplicated, "doc_id", "text")
    ]
    assert last_chars == [(1, "a"), (2, "b"), (4, "x"), (5, "y"), (7, None)]


def test_empty_corpus(spark):
    assert exact_duplicates(make_corpus(spark, [])).count() == 0
