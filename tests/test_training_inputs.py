"""Tests for the training inputs of the answer prediction models."""

from ringrank.plans import learning
from ringrank.sources.scratch import materialize
from tests.support import call


def test_training_data_excludes_disallowed_columns(spark, tables, monkeypatch):
    materialized_columns = set()

    def materialize_spy(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr(learning, "materialize", materialize_spy)
    assert learning.saved_model_scores(spark, tables(call_log=[call()])).count() == 1
    assert "is_answered" in materialized_columns
    assert not materialized_columns & {
        "phone",
        "outcome",
        "connected_secs",
        "process_type_id",
        "score_class",
    }
