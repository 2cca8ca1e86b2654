"""Test that tasks process text in bounded batches regardless of input size. Texts are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from ringrank.llm import toxicity
from ringrank.sources.scratch import materialize
from ringrank.sources.tables import create_small_df
from tests.llm.support import collect_by_id, make_corpus, generate_words
from tests.support import spark_settings, values

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MODEL = toxicity.SeverityModel({"zorg*": 20.0}, cuts=[4.0], grades=[0, 1])

# 12 MB in total. Odd-indexed texts are toxic.
TEXTS = [
    f"{' '.join(generate_words(500, n))} " * 48 + "zorgle " * 100 * (n % 2)
    for n in range(100)
]


@pytest.fixture
def docs(spark, monkeypatch):
    """Return a single-partition corpus with the session's Arrow batch byte limit unset.

    Feature extraction is patched to raise on oversized batches.
    """
    original_features = toxicity._features

    def extract_with_size_check(texts):
        if texts.nbytes > 3 * 2**20:
            raise ValueError(f"a task was handed {texts.nbytes} bytes at once")
        return original_features(texts)

    monkeypatch.setattr(toxicity, "_features", extract_with_size_check)
    spark.conf.unset(BATCH_BYTES_SETTING)
    return materialize(make_corpus(spark, enumerate(TEXTS)).coalesce(1))


def test_filters_long_texts_in_small_batches(docs):
    assert values(toxicity.drop_toxic(docs, MODEL), "doc_id") == list(range(0, 100, 2))


def test_grades_long_texts_in_small_batches(docs):
    assert collect_by_id(toxicity.grade_documents(docs, MODEL), "grade") == {
        n: n % 2 for n in range(100)
    }


def test_trains_on_long_texts_in_small_batches(spark, docs):
    labels = create_small_df(
        spark, [(n, n % 2) for n in range(100)], "doc_id long, grade int"
    )
    model = toxicity.fit_severity(docs, labels)
    assert model.weights and all(
        feature.startswith("zorg") for feature in model.weights
    )


def test_preserves_configured_batch_size(spark):
    with spark_settings(spark, {BATCH_BYTES_SETTING: "12345"}):
        toxicity.drop_toxic(make_corpus(spark, []), MODEL)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"


def test_feature_extraction_peak_memory_is_below_input_size():
    texts = pa.array(TEXTS)
    tracemalloc.start()
    try:
        row_indices, _, _ = toxicity._extract_features(texts, list(MODEL.weights))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        row_indices.tolist() == list(range(1, 100, 2)) and peak_bytes < texts.nbytes / 2
    )
