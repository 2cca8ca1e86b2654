"""Validate fitted models against brute-force fits, optimality conditions and held-out calls."""

import math
from dataclasses import replace
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from ringrank import DEFAULTS, Layer, Weights
from ringrank.models import boosted, clusters, effects, logistic
from ringrank.models.weights import load_weights
from ringrank.operators.mornings import compute_start_of_day_scores
from ringrank.plans import learning, queues, scoring
from ringrank.plans.common import read_outcomes
from ringrank.plans.common_sql import CLIENT_CALLS, PAIRS, SCORED, recency, relief
from ringrank.plans.history_sql import CALL_DAY_SCORES
from ringrank.settings import FACTORS
from ringrank.sources.outputs import CommitLog, read_stored_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    call,
    collect_records,
    run_sql,
    spark_settings,
    values,
)

_FACTOR_COLUMNS_SQL = ", ".join(
    f"answer_rate_{layer} AS rate_{layer}, {recency(layer)} AS recency_{layer}, "
    f"{relief(layer)} AS relief_{layer}"
    for layer in ("phone", "client")
)
_LABEL_COLUMNS_SQL = (
    "(outcome <> 'not_answered')::INT AS y, call_ts >= '2026-07-01' AS is_july"
)


def _query_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def _train_test_split(
    data_dir: str, columns: str, source: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split calls into training (before July) and test (July) sets with label column `y`."""
    calls = _query_to_pandas(
        data_dir,
        f"SELECT {columns}, {_LABEL_COLUMNS_SQL} FROM ({source}) WHERE call_ts < '2026-08-01'",
    )
    return calls[~calls.is_july], calls[calls.is_july]


def _split_factor_features(data_dir: str) -> list[tuple[np.ndarray, np.ndarray]]:
    scored_sql = f"FROM ({CALL_DAY_SCORES}) WHERE score_final IS NOT NULL"
    splits = _train_test_split(data_dir, _FACTOR_COLUMNS_SQL, scored_sql)
    return [(split[list(FACTORS)].to_numpy(), split.y.to_numpy()) for split in splits]


def _log_loss(y, p) -> float:
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def _auc(y: pd.Series, y_score: pd.Series) -> float:
    n_pos = y.sum()
    return (y_score.rank()[y == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(y) - n_pos)
    )


@pytest.fixture(params=["awkward", "medium"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_calibrated_weights_are_optimal(spark, data_dir):
    (x, y), (x_test, y_test) = _split_factor_features(data_dir)
    result = pd.DataFrame(collect_records(learning.weight_calibration(spark, data_dir)))
    weights = result.fitted_weight.to_numpy()
    assert tuple(result.factor) == FACTORS
    assert list(result.expert_weight) == [0.42, 0.14, 0.14, 0.18, 0.06, 0.06]
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    # By convexity, the fit is optimal if shifting weight to any one factor cannot reduce the loss.
    gradient = x.T @ (x @ weights - y) / len(y)
    assert gradient @ weights - gradient.min() < 1e-9
    for kind in ("expert", "fitted"):
        loss = np.mean((x_test @ result[f"{kind}_weight"].to_numpy() - y_test) ** 2)
        assert list(result[f"test_loss_{kind}"]) == pytest.approx([loss] * 6)


def test_scoring_job_applies_saved_weights(spark, small, output):
    fitted = collect_records(
        learning.weight_calibration(spark, small, output_dir=output)
    )
    settings = replace(DEFAULTS, weights=load_weights(spark, output))
    scores_df = scoring.contact_scores(spark, small, settings, validate=True)
    weighted_sum = " + ".join(
        f"{row['fitted_weight']!r}::DOUBLE * {row['factor']}" for row in fitted
    )
    expected_sql = f"""SELECT client_id, phone, 100 * ({weighted_sum}) AS score_final
        FROM (SELECT *, {_FACTOR_COLUMNS_SQL} FROM ({SCORED}))"""
    assert_same_rows(
        scores_df.select("client_id", "phone", "score_final"),
        run_sql(small, expected_sql),
    )


def test_logistic_model_minimizes_regularized_loss(spark, data_dir, output):
    result = learning.answer_model_logistic(spark, data_dir, output_dir=output)
    model = logistic.load_logistic(spark, output)
    coefficients = np.array([model.coefficients[name] for name in FACTORS])
    (x, y), _ = _split_factor_features(data_dir)
    errors = 1 / (1 + np.exp(-model.intercept - x @ coefficients)) - y
    assert abs(errors.sum()) < 1e-6
    assert np.abs(x.T @ errors + coefficients).max() < 1e-6
    linear_terms = " + ".join(
        f"{value!r}::DOUBLE * {name}" for name, value in model.coefficients.items()
    )
    expected_sql = f"""SELECT client_id, phone, score_final,
            1 / (1 + exp(-({model.intercept!r} + {linear_terms}))) AS answer_probability
        FROM (SELECT *, {_FACTOR_COLUMNS_SQL} FROM ({SCORED}))"""
    assert_same_rows(result, run_sql(data_dir, expected_sql))


@pytest.mark.parametrize("data", ["medium", "large"])
def test_boosted_trees_outperform_baseline_score_on_held_out_calls(
    spark, request, data, output
):
    data_dir = request.getfixturevalue(data)
    train, test = _train_test_split(
        data_dir, "call_id, score_final AS score", CALL_DAY_SCORES
    )
    result = learning.answer_model_boosted(spark, data_dir, output_dir=output)
    eval_df = test.merge(
        pd.DataFrame(collect_records(result)), "outer", "call_id", validate="1:1"
    )
    assert len(eval_df) == len(test) and (eval_df.answered == eval_df.y).all()
    assert eval_df.answer_probability.between(0, 1, inclusive="neither").all()
    assert _log_loss(eval_df.y, eval_df.answer_probability) < _log_loss(
        eval_df.y, train.y.mean()
    )
    scored_df = eval_df[eval_df.score.notna()]
    assert _auc(scored_df.y, scored_df.answer_probability) >= _auc(
        scored_df.y, scored_df.score
    )
    report = CommitLog(spark, output).record["report"]
    assert report["score"]["auc"] == pytest.approx(_auc(scored_df.y, scored_df.score))
    model_loss = _log_loss(scored_df.y, scored_df.answer_probability)
    assert report["model"]["log_loss"] == pytest.approx(model_loss)


def test_reloaded_trees_reproduce_predictions(spark, awkward, output):
    result = learning.answer_model_boosted(spark, awkward, trees=2, output_dir=output)
    start_of_day_scores = compute_start_of_day_scores(
        read_outcomes(spark, awkward, DEFAULTS), DEFAULTS
    )
    test_df = boosted.build_tree_examples(start_of_day_scores, DEFAULTS).where(
        "is_test"
    )
    predictions_df = boosted.predict(boosted.load_trees(spark, output), test_df)
    assert_same_rows(predictions_df.select(*result.columns), result)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (learning.weight_calibration, ["factor", "fitted_weight"]),
        (learning.score_to_probability, ["score_point", "answer_probability"]),
        (learning.best_hour_model, ["client_id", "daypart", "answer_probability"]),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, awkward, tables, job, columns
):
    rows_by_table = generate_edge_case_tables(seed=1)
    for row in rows_by_table["call_log"]:
        if row["call_ts"] and row["call_ts"] >= datetime(2026, 7, 1):
            row["connected"] = int(row["connected"] != 1)
    flipped_df = job(spark, tables(**rows_by_table))
    original_df = job(spark, awkward)
    assert_same_rows(flipped_df.select(columns), original_df.select(columns))


def test_beta_prior_maximizes_likelihood(spark, data_dir):
    counts = values(run_sql(data_dir, PAIRS), "answered_phone", "attempts_phone")

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(a: float, b: float) -> float:
        return math.fsum(log_beta(k + a, n - k + b) - log_beta(a, b) for k, n in counts)

    fit = learning.answer_prior_fit(spark, data_dir).first()
    assert fit.pairs == len(counts)
    assert fit.prior_mean == pytest.approx(fit.alpha / (fit.alpha + fit.beta))
    assert fit.log_likelihood == pytest.approx(
        log_likelihood(fit.alpha, fit.beta), rel=1e-12
    )
    for a, b in [(1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1)]:
        for step in (1.0001, 3, 100):
            assert (
                log_likelihood(fit.alpha * step**a, fit.beta * step**b)
                < fit.log_likelihood
            )


@pytest.mark.parametrize(
    "answers", [(0, 0, 0, 0), (1, 1, 1, 1), (1, 0, 1, 0), (1, 1, 0, 0)]
)
def test_beta_prior_returns_row_when_no_finite_mle_exists(spark, tables, answers):
    calls = [
        call(connected=answer, client_id=n // 2) for n, answer in enumerate(answers)
    ]
    assert values(
        learning.answer_prior_fit(spark, tables(call_log=calls)), "pairs"
    ) == [2]


@pytest.mark.parametrize("direct_limit", [500, 0])
def test_campaign_effects_match_full_ridge_solution(
    spark, awkward, monkeypatch, direct_limit
):
    monkeypatch.setattr(effects, "MAX_DIRECT_CAMPAIGNS", direct_limit)
    calls = _query_to_pandas(
        awkward,
        f"""SELECT campaign_id, concat(client_id, ':' || phone) AS pair, {_LABEL_COLUMNS_SQL}
            {CLIENT_CALLS} AND campaign_id IS NOT NULL""",
    )
    x = np.hstack(
        [pd.get_dummies(calls[name], dtype=float) for name in ("campaign_id", "pair")]
    )
    solution = np.linalg.solve(
        x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (calls.y - calls.y.mean())
    )
    expected = calls.groupby("campaign_id").y.agg(["size", "mean"]).reset_index()
    expected["adjusted"] = calls.y.mean() + solution[: len(expected)]
    actual = learning.campaign_effects(spark, awkward)
    np.testing.assert_allclose(values(actual, *actual.columns), expected, atol=1e-9)


def _split_daypart_features(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    daypart_sql = """CASE WHEN hour(call_ts) < 11 THEN 'morning' WHEN hour(call_ts) < 14 THEN 'midday'
        WHEN hour(call_ts) < 17 THEN 'afternoon' ELSE 'evening' END AS daypart"""
    return _train_test_split(data_dir, f"client_id, {daypart_sql}", CLIENT_CALLS)


def test_daypart_model_returns_four_dayparts_and_one_best_per_client(spark, awkward):
    train, _ = _split_daypart_features(awkward)
    result = pd.DataFrame(collect_records(learning.best_hour_model(spark, awkward)))
    assert len(result) == 4 * train.client_id.nunique()
    call_counts = result[result.calls > 0].set_index(["client_id", "daypart"]).calls
    assert (
        call_counts.to_dict()
        == train.groupby(["client_id", "daypart"]).size().to_dict()
    )
    assert result.answer_probability.between(0, 1, inclusive="neither").all()
    best = (
        result[result.is_best]
        .set_index("client_id", verify_integrity=True)
        .answer_probability
    )
    assert (
        best.to_dict() == result.groupby("client_id").answer_probability.max().to_dict()
    )


def test_daypart_model_outperforms_per_client_baseline_on_held_out_calls(spark, large):
    train, test = _split_daypart_features(large)
    client_stats = train.groupby("client_id").y.agg(["sum", "size"])
    baseline = (client_stats["sum"] + 5 * train.y.mean()) / (client_stats["size"] + 5)
    eval_df = test.merge(
        pd.DataFrame(collect_records(learning.best_hour_model(spark, large)))
    )
    assert len(eval_df) > 20_000
    assert _log_loss(eval_df.y, eval_df.answer_probability) < _log_loss(
        eval_df.y, eval_df.client_id.map(baseline)
    )


def _min_k_means_cost(points: np.ndarray) -> float:
    rng = np.random.default_rng(1)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(20):
        centers = rng.choice(unique_points, 5, replace=False)
        for _ in range(25):
            squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centers = np.array([points[labels == k].mean(axis=0) for k in set(labels)])
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_number_profiles_are_near_optimal_k_means_clusters(spark, data_dir, output):
    result = learning.number_profiles(spark, data_dir, output_dir=output)
    feature_cols = list(clusters.COORDINATES)
    expected_sql = f"""SELECT client_id, phone, {", ".join(feature_cols)}
        FROM (SELECT *, {_FACTOR_COLUMNS_SQL} FROM ({SCORED}))"""
    assert_same_rows(
        result.drop("profile_id", "center_distance"), run_sql(data_dir, expected_sql)
    )

    df = pd.DataFrame(collect_records(result))
    points = df[feature_cols].to_numpy()
    by_profile = df.groupby("profile_id")[feature_cols]
    assert list(by_profile.groups) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(points[:, None] - by_profile.mean().to_numpy(), axis=2)
    np.testing.assert_allclose(
        df.center_distance, distances[df.index, df.profile_id], atol=1e-9
    )
    assert (distances.argmin(axis=1) == df.profile_id).mean() >= 0.99
    assert (df.center_distance**2).sum() <= 1.05 * _min_k_means_cost(points)
    saved_centers = values(
        read_stored_table(spark, output), "profile_id", *feature_cols, "pairs"
    )
    np.testing.assert_allclose(
        saved_centers, by_profile.mean().assign(n=by_profile.size()).reset_index()
    )


def test_number_profiles_do_not_depend_on_partitioning(spark, awkward):
    expected = learning.number_profiles(spark, awkward).toArrow()
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(learning.number_profiles(spark, awkward), expected)


@pytest.mark.parametrize("kinds", [1, 3, 6])
def test_near_identical_points_populate_as_many_clusters_as_possible(
    spark, tables, kinds
):
    calls = [
        call(connected=int(attempt == 0), client_id=10 * kind + replica)
        for kind in range(kinds)
        for replica in range(2)
        for attempt in range(50 + kind)
    ]
    profile_ids = values(
        learning.number_profiles(spark, tables(call_log=calls)), "profile_id"
    )
    assert set(profile_ids) == set(range(min(kinds, 5)))


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (learning.weight_calibration, 6),
        (learning.weight_feedback_loop, 1),
        (learning.answer_model_logistic, 0),
        (learning.answer_model_boosted, 0),
        (learning.answer_prior_fit, 1),
        (learning.campaign_effects, 0),
        (learning.best_hour_model, 0),
        (learning.number_profiles, 0),
    ],
)
def test_models_handle_empty_tables(spark, empty, job, rows):
    assert len(collect_records(job(spark, empty))) == rows


def test_models_handle_empty_training_set(spark, tables):
    data_dir = tables(call_log=[call("2026-07-02", 1), call("2026-07-03", 0)])
    weights = values(
        learning.weight_calibration(spark, data_dir), "expert_weight", "fitted_weight"
    )
    assert all(expert == fitted for expert, fitted in weights)
    assert values(
        learning.answer_model_logistic(spark, data_dir), "answer_probability"
    ) == [None]
    assert (
        values(learning.answer_model_boosted(spark, data_dir), "answer_probability")
        == [0.5] * 2
    )


def test_models_handle_all_negative_labels(spark, tables):
    data_dir = tables(call_log=[call(f"2026-0{month}-02") for month in range(3, 8)])
    assert values(
        learning.answer_model_logistic(spark, data_dir), "answer_probability"
    ) == [None]
    for job in (learning.answer_model_boosted, learning.best_hour_model):
        probabilities = values(job(spark, data_dir), "answer_probability")
        assert probabilities and all(0 < p < 0.5 for p in probabilities)


_ZERO_RATE_LAYER = Layer(0.5, rate=0.0, recency=0.5, relief=0.5)
_ZERO_RATE_CONFIG = replace(
    DEFAULTS, weights=Weights(_ZERO_RATE_LAYER, _ZERO_RATE_LAYER)
)


def _make_constant_rate_calls() -> list[dict]:
    """Generate calls with a fixed answer rate per client, independent of recency and frequency."""
    rng = Random(5)
    return [
        call(
            datetime(2026, 1, 1) + timedelta(days=rng.uniform(0, 212)),
            int(rng.random() < (0.01, 0.4, 0.97)[client_id % 3]),
            client_id=client_id,
        )
        for client_id in range(240)
        for _ in range(rng.choice([4, 12, 60]))
    ]


def test_feedback_promotes_challenger_once_and_writes_dialer_feed(
    spark, tables, output
):
    data_dir = tables(call_log=_make_constant_rate_calls())
    first_run = learning.weight_feedback_loop(
        spark, data_dir, _ZERO_RATE_CONFIG, output_dir=output
    )
    assert values(first_run, "role", "in_force") == [
        ("challenger", True),
        ("incumbent", False),
    ]
    new_weights = load_weights(spark, f"{output}/weights")
    assert (
        new_weights.effective()["rate_phone"] + new_weights.effective()["rate_client"]
        > 0.8
    )
    next_day_settings = replace(
        DEFAULTS, as_of=datetime(2026, 8, 1, 12), weights=new_weights
    )
    assert_same_rows(
        read_stored_table(spark, f"{output}/feed/run_date=2026-08-01"),
        queues.daily_dialer_feed(spark, data_dir, next_day_settings),
    )

    second_run = learning.weight_feedback_loop(
        spark, data_dir, _ZERO_RATE_CONFIG, output_dir=output
    )
    assert values(second_run, "role", "in_force", "missed_targets") == [
        ("incumbent", True, 0)
    ]
    assert load_weights(spark, f"{output}/weights") == new_weights


def test_feedback_keeps_incumbent_when_gain_is_below_threshold(spark, tables, output):
    decision_df = learning.weight_feedback_loop(
        spark,
        tables(call_log=_make_constant_rate_calls()),
        _ZERO_RATE_CONFIG,
        min_gain=0.99,
        output_dir=output,
    )
    assert values(decision_df, "role", "in_force") == [
        ("challenger", False),
        ("incumbent", True),
    ]
    assert load_weights(spark, f"{output}/weights") == _ZERO_RATE_CONFIG.weights
