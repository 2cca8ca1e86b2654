import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringrank.llm import jobs
from ringrank.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.llm.support import make_corpus
from tests.support import collect_records, values


def _make_source_docs(spark, doc_counts: dict[str | None, int]):
    """Build a corpus with the given number of two-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_corpus(
        spark,
        [(doc_id, "two\twords ", source) for doc_id, source in enumerate(sources)],
    )


def test_redistributes_excess_until_no_source_exceeds_repeat_limit(spark, huge):
    # In code point order, the weights are Z 5, a 2, é 1, null 5. "Z" is capped first, then "a".
    docs = _make_source_docs(spark, {"a": 700, "Z": 100, None: 5200, "é": 4000})
    rows = collect_records(allocate_copies(docs).drop("row"))
    targets = {row["source"]: row["target"] for row in rows}
    assert targets == pytest.approx(
        {"Z": 600, "a": 4200, "é": 15200 / 6, None: 15200 * 5 / 6}
    )
    sampled_sizes = Counter()
    for row in rows:
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
        sampled_sizes[row["source"]] += row["copies"] * row["size"]
    assert sampled_sizes == pytest.approx(targets, rel=0.06)


def test_mix_replicates_rows_unchanged_regardless_of_partitioning(spark):
    docs = _make_source_docs(spark, {"a": 40, "b": 60, "unnamed": 30})
    config = MixConfig({"a": 3, "b": 1, "absent": 9})
    copies = dict(values(allocate_copies(docs, config), "doc_id", "copies"))
    mixed = mix_sources(docs.repartition(7), config).toArrow()
    assert mixed.column_names == docs.columns and set(values(mixed, "copies")) == {
        "extra"
    }
    assert Counter(values(mixed, "doc_id")) == +Counter(copies)
    assert set(values(mixed, "source")) == {"a", "b"}


def test_edge_case_rows(spark):
    rows = [
        (1, None, "void"),
        (2, " ", "void"),
        (None, "a", "b"),
        (3, "a " * 10**5, "b"),
    ]
    result = allocate_copies(make_corpus(spark, [*rows, rows[-1]]))
    expected = [(None, 1, 1), (1, 0, 0), (2, 0, 0), (3, 10**5, 1), (3, 10**5, 1)]
    assert values(result, "doc_id", "size", "copies") == expected


def test_respects_custom_size_and_budget(spark):
    result = allocate_copies(
        _make_source_docs(spark, {"a": 2}), MixConfig(budget=2), size=F.lit(7)
    )
    assert values(result, "target", "copies") == [(28, 2)] * 2


def test_sample_targets_sum_to_corpus_size(spark, medium):
    rows = collect_records(jobs.source_mix(spark, medium))
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert sum(row["taken"] for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.1
    )


def test_accepts_empty_corpus_and_rejects_empty_weights(spark):
    assert mix_sources(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="needs weights"):
        MixConfig(())
