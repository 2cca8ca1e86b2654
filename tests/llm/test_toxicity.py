import random

import numpy as np
import pytest

from ringrank.llm import ordinal
from ringrank.llm.corpus import read_corpus_table
from ringrank.llm.toxicity import (
    SeverityModel,
    TrainingConfig,
    drop_toxic,
    fit_severity,
    grade_documents,
)
from ringrank.sources.tables import create_small_df
from tests.llm.support import collect_by_id, make_corpus, edited, generate_words
from tests.support import collect_records, values

# Synthetic insults indexed by severity grade, from non-toxic to most severe.
INSULTS = ["", "grumph", "zorgle", "vexxor"]
MODEL = SeverityModel({"zorg*": 20.0}, cuts=[4.0, 12.0], grades=[0, 1, 2])


def _make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, grade int")


def _make_examples(features: np.ndarray, grades: np.ndarray) -> ordinal.Examples:
    rows, columns = np.nonzero(features)
    return ordinal.Examples(
        grades, rows, columns, features[rows, columns], features.shape[1]
    )


def test_ordinal_regression_recovers_parameters_or_raises_if_not_converged(monkeypatch):
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    latent = features @ [3, 1, 0] + rng.logistic(size=len(features))
    examples = _make_examples(features, np.searchsorted([0.5, 1.5, 3], latent))
    weights, cutpoints = ordinal.fit_ordinal(examples, lasso=0, ridge=0.01)
    assert [*weights, *cutpoints] == pytest.approx([3, 1, 0, 0.5, 1.5, 3], abs=0.12)
    monkeypatch.setattr(ordinal, "MAX_STEPS", 3)
    with pytest.raises(ArithmeticError):
        ordinal.fit_ordinal(examples, lasso=0, ridge=0.01)


def test_model_learns_grades_and_generalizes_to_unseen_word_forms(spark, output):
    def make_text(doc_id: int, suffix: str) -> str:
        words = (
            generate_words(60, doc_id) + [f"{INSULTS[doc_id % 4].upper()}{suffix}!"] * 3
        )
        return " ".join(random.Random(doc_id).sample(words, len(words)))

    train_df = make_corpus(
        spark, [(n, make_text(n, generate_words(1, -n)[0])) for n in range(400)]
    )
    labels = _make_labels(
        spark, [(n, n % 4) for n in range(500)] + [(None, 3), (0, None), (1, 0)]
    )
    fit_severity(train_df, labels, TrainingConfig(sample_rows=300)).save(spark, output)
    test_df = make_corpus(spark, [(n, make_text(n, "ish")) for n in range(1000, 1100)])
    for row in collect_records(
        grade_documents(test_df, SeverityModel.load(spark, output))
    ):
        assert row["grade"] == round(row["expected_severity"]) == row["doc_id"] % 4
        assert sum(row["grade_probabilities"]) == pytest.approx(1)
        assert row["toxic"] == (row["grade"] > 0)


def test_near_duplicate_toxic_pages_do_not_dominate_learned_features(spark):
    page = [f"x{word}" for word in generate_words(300, 1)] + ["zorgle"] * 5
    texts = [
        " ".join(generate_words(40, n) + ["zorgle"] * (n % 2) * 2) for n in range(200)
    ]
    texts += [edited(page, 2, seed) for seed in range(100)]
    grades = [(n, n % 2 if n < 200 else 1) for n in range(300)]
    model = fit_severity(
        make_corpus(spark, enumerate(texts)), _make_labels(spark, grades)
    )
    assert model.weights and all(
        feature.startswith("zorg") for feature in model.weights
    )


def test_precision_and_recall_on_held_out_sample(spark, large):
    docs = read_corpus_table(spark, large)
    labels = read_corpus_table(spark, large, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_severity(docs, labels.filter("doc_id % 4 > 0"))
    assert model.grades == [0, 1, 2, 3] and model.cuts == sorted(model.cuts)
    predictions = collect_by_id(grade_documents(docs, model), "toxic")
    test_labels = collect_by_id(labels.filter("doc_id % 4 = 0"), "grade")
    flagged_labels = [
        grade for doc_id, grade in test_labels.items() if predictions[doc_id]
    ]
    assert sum(flagged_labels) > 0.95 * len(flagged_labels) and sum(
        flagged_labels
    ) > 0.95 * sum(test_labels.values())


def test_grades_each_edge_case_row_on_its_full_text(spark):
    rows = [(1, None), (2, ""), (3, "?!"), (None, "zorgle"), (4, "fine"), (4, "fine")]
    docs = make_corpus(spark, [*rows, (5, "fine " * 2_000_000 + "zorgle " * 400)])
    grades = values(grade_documents(docs, MODEL), "doc_id", "grade")
    assert grades == [(None, 2), (1, 0), (2, 0), (3, 0), (4, 0), (4, 0), (5, 1)]
    non_toxic_df = drop_toxic(docs, MODEL)
    assert non_toxic_df.columns == docs.columns and values(non_toxic_df, "doc_id") == [
        1,
        2,
        3,
        4,
        4,
    ]
    assert grade_documents(make_corpus(spark, []), MODEL).count() == 0


@pytest.mark.parametrize("grades", [[], [0, 0, 0], [0, 0, 1]])
def test_uninformative_labels_yield_no_toxic_predictions(spark, grades):
    docs = make_corpus(spark, enumerate([None, "", "same", "same"]))
    model = fit_severity(docs, _make_labels(spark, enumerate(grades)))
    assert values(grade_documents(docs, model), "toxic") == [False] * 4
