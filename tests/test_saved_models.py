"""Tests for scoring with saved models and for rejecting fits that do not converge."""

import math
from datetime import date
from unittest.mock import Mock

import numpy as np
import pytest

from ringrank.models import clusters, effects, fitting, isotonic, logistic
from ringrank.plans import learning
from ringrank.plans.common_sql import outcomes, recency, relief, scored_sql
from ringrank.plans.loading_sql import CALL_LOG_MERGE
from ringrank.sources.outputs import read_stored_table
from ringrank.sources.tables import create_small_df
from tests.support import assert_same_rows, call, collect_records, run_sql, values

MERGED_OUTCOMES_SQL = f"FROM ({outcomes(CALL_LOG_MERGE)})"


def test_predictions_use_saved_models_without_retraining(
    spark, medium, output, monkeypatch
):
    predictions = learning.saved_model_scores(
        spark, medium, output_dir=output
    ).toArrow()
    monkeypatch.setattr(
        learning, "_read_mornings", Mock(side_effect=AssertionError("trained"))
    )
    assert_same_rows(
        learning.saved_model_scores(spark, medium, output_dir=output), predictions
    )
    assert_same_rows(
        read_stored_table(spark, f"{output}/predictions/run_date=2026-08-10"),
        predictions,
    )

    model = logistic.load_logistic(spark, f"{output}/models/logistic")
    factors = {"rate": "answer_rate_{}".format, "recency": recency, "relief": relief}
    terms = (
        f"{model.coefficients[f'{name}_{layer}']}::DOUBLE * {factor(layer)}"
        for name, factor in factors.items()
        for layer in ("phone", "client")
    )
    snapshot_sql = scored_sql(
        f"{MERGED_OUTCOMES_SQL} WHERE call_ts < '2026-08-10'", "TIMESTAMP '2026-08-10'"
    )
    expected_sql = f"""SELECT client_id, phone, score_final,
        1 / (1 + exp(-({model.intercept} + {" + ".join(terms)}))) AS logistic_probability
        FROM ({snapshot_sql})"""
    assert_same_rows(predictions.select([0, 1, 2, 3]), run_sql(medium, expected_sql))

    probabilities = {
        (r["client_id"], r["phone"]): r["boosted_probability"]
        for r in collect_records(predictions)
    }
    holdout = [
        (row["outcome"] != "not_answered", probability)
        for row in collect_records(
            run_sql(medium, f"{MERGED_OUTCOMES_SQL} WHERE call_ts >= '2026-08-10'")
        )
        if (probability := probabilities.get((row["client_id"], row["phone"])))
    ]
    base_rate = sum(answered for answered, _ in holdout) / len(holdout)
    assert (
        sum(
            math.log(p / base_rate if answered else (1 - p) / (1 - base_rate))
            for answered, p in holdout
        )
        > 0
    )


def test_missing_model_raises_and_model_without_training_data_predicts_null(
    spark, tables, output
):
    data_dir = tables(call_log=[call(), call("2026-08-01 00:00", phone="too late")])
    options = {"day": date(2026, 8, 1), "models_dir": output}
    learning.answer_model_logistic(spark, data_dir, output_dir=f"{output}/logistic")
    learning.score_to_probability(spark, data_dir, output_dir=f"{output}/mapping")
    with pytest.raises(FileNotFoundError, match="boosted"):
        learning.saved_model_scores(spark, data_dir, **options)
    learning.answer_model_boosted(spark, data_dir, output_dir=f"{output}/boosted")
    predictions_df = learning.saved_model_scores(spark, data_dir, **options)
    assert values(predictions_df, *predictions_df.columns[3:]) == [(None, None, 0.5)]


def test_score_maps_to_calibration_point_at_or_below_it(spark):
    points = [(20, 0.1), (50, 0.4)]
    mapping_df = create_small_df(
        spark, points, "score_point int, answer_probability double"
    )
    scores_df = create_small_df(
        spark, zip([5.0, 20.0, 49.9, 50.0, 99.0]), "score_final double"
    )
    mapped_df = scores_df.select(
        isotonic.mapped_probability(mapping_df).alias("chance")
    )
    assert values(mapped_df, "chance") == [0.1, 0.1, 0.1, 0.4, 0.4]


def test_unbounded_loss_raises_convergence_error():
    with pytest.raises(fitting.ConvergenceError):
        fitting.minimize(lambda point: (point[0], np.ones(1), np.eye(1)), np.zeros(1))


def test_clustering_raises_when_not_converged(spark, awkward, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_PASSES", 2)
    monkeypatch.setattr(clusters, "SETTLED_SHARE", -1)
    with pytest.raises(fitting.ConvergenceError):
        learning.number_profiles(spark, awkward)


def test_stalled_solver_raises_convergence_error(spark, awkward, monkeypatch):
    monkeypatch.setattr(effects, "MAX_DIRECT_CAMPAIGNS", 0)
    monkeypatch.setattr(effects, "MAX_IDLE_STEPS", 0)
    with pytest.raises(fitting.ConvergenceError):
        learning.campaign_effects(spark, awkward)
