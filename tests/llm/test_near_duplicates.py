import re
from itertools import combinations

import numpy as np
import pytest

from ringrank.llm import jobs
from ringrank.llm.corpus import read_corpus_table
from ringrank.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ringrank.llm.sketches import SimilarityConfig
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    edited,
    generate_words,
    label_components,
)
from tests.support import spark_settings, values


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def _assert_matches_brute_force(result, texts: dict[int, str | None]) -> None:
    shingle_sets = {doc_id: _shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and 4 * overlap >= 3 * (len(left) + len(right) - overlap)
    ]
    labels = label_components(texts, edges)
    expected = {
        n: (len(shingle_sets[n]), label, n == label) for n, label in labels.items()
    }
    assert collect_by_id(result, "n_shingles", "component_id", "kept") == expected


def test_sample_matches_brute_force(spark, small):
    texts = collect_by_id(read_corpus_table(spark, small), "text")
    _assert_matches_brute_force(jobs.near_duplicate_groups(spark, small), texts)


@pytest.mark.parametrize("slice_rows", [1, 8])
def test_finds_all_near_duplicates_in_skewed_buckets(spark, huge, slice_rows):
    page = generate_words(150, 1)
    boilerplate = generate_words(80, 2)
    chain = generate_words(400, 3)
    texts = [edited(page, 1 + seed % 6, seed) for seed in range(90)] + [
        edited(page, 3, 99)
    ] * 60
    texts += [
        " ".join(boilerplate + generate_words(5 + seed, seed)) for seed in range(4, 44)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    docs = make_corpus(spark, enumerate(texts, -20))
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        result = find_near_duplicates(docs, slice_rows=slice_rows)
        _assert_matches_brute_force(result, dict(enumerate(texts, -20)))


def test_inclusive_threshold_and_edge_case_texts(spark):
    words = generate_words(104, 1)
    other_words = generate_words(104, 2)
    long_doc = generate_words(100_000, 3)
    texts = [
        " ".join(part) for part in (words, words[:79], other_words, other_words[:78])
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "words two",
        "É",
        "é",
        "a b",
    ]
    texts += [
        "a " * 5,
        "a " * 50,
        "a " * 4,
        edited(long_doc, 5, 1),
        edited(long_doc, 5, 2),
    ]
    texts.append(" ".join(long_doc[:60_000] + generate_words(40_000, 4)))
    result = find_near_duplicates(make_corpus(spark, enumerate(texts))).toArrow()
    assert [collect_by_id(result, "component_id")[doc_id] for doc_id in range(6)] == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]
    _assert_matches_brute_force(result, dict(enumerate(texts)))


def test_deduplication_returns_unique_ids_and_preserves_columns(spark):
    page = generate_words(200, 1)
    rows = [(2, edited(page, 1, 1)), (2, edited(page, 1, 1)), (3, edited(page, 1, 2))]
    docs = make_corpus(spark, [*rows, (None, "no id"), (4, None, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and values(deduplicated, "doc_id") == [
        2,
        4,
    ]


def test_empty_corpus(spark):
    assert find_near_duplicates(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize(("common", "deviation"), [(300, 0.04), (380, 0.02)])
def test_sketch_accuracy_and_lsh_recall_at_high_similarity(common, deviation):
    config, jaccard = SimilarityConfig(), common / 400
    hash_sets = np.random.default_rng(1).integers(0, 2**64, (2000, 400), np.uint64)
    full_samples, subset_samples = (
        np.array([config.samples(row[:n]) for row in hash_sets]) for n in (400, common)
    )
    estimates = config.estimate(
        config.odd_sketches(full_samples), config.odd_sketches(subset_samples)
    )
    assert (
        estimates.mean() == pytest.approx(jaccard, abs=0.005)
        and estimates.std() < deviation
    )
    assert estimates.min() >= config.lowest_estimate > 0.4
    band_matches = config.band_keys(full_samples) == config.band_keys(subset_samples)
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        jaccard**5, abs=0.01
    )
