"""Jobs that fit models to the call history.

Predictive models are trained on calls before the run month and tested on that month.
"""

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.models import (
    boosted,
    clusters,
    dayparts,
    effects,
    feedback,
    isotonic,
    logistic,
    prior,
)
from ringrank.models.saved import is_saved
from ringrank.models.weights import calibrate, load_weights, save_weights
from ringrank.operators import changes
from ringrank.operators.metrics import PAIR_KEYS
from ringrank.operators.mornings import compute_start_of_day_scores
from ringrank.operators.outcomes import classify_calls
from ringrank.operators.scoring import score_pairs
from ringrank.operators.snapshots import build_pair_snapshots
from ringrank.plans.common import (
    read_calls,
    read_call_log,
    read_outcomes,
    read_pair_metrics,
    get_run_output,
)
from ringrank.plans.queues import daily_dialer_feed
from ringrank.settings import DEFAULTS, LAYERS, Settings, Weights, start_of_day
from ringrank.sources.outputs import OverwriteTable
from ringrank.sources.scratch import materialize, resolve_output_dir
from ringrank.sources.tables import read_table, create_small_df

TREES = 12
DEPTH = 3

# Per-call input columns required by the three answer models.
_HISTORY = ("attempts", "answered", "answer_rate", "days_since_last", "attempts_30d")
_MODEL_INPUTS = (
    *("call_id", "call_ts", "is_answered", "score_final"),
    *(f"{name}_{layer}" for layer in LAYERS for name in _HISTORY),
)

_log = logging.getLogger(__name__)


def _read_mornings(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return compute_start_of_day_scores(
        read_outcomes(spark, data_dir, settings), settings
    )


def weight_calibration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the six score weights to predict answers and compare them with the current weights.

    The fitted weights are saved to `output_dir`, which any job accepts as `--weights`.
    """
    fit = calibrate(_read_mornings(spark, data_dir, settings), settings)
    expert_weights = settings.weights
    save_weights(
        spark, resolve_output_dir(spark, output_dir), Weights.from_effective(fit.fitted)
    )
    losses = (fit.test_loss(expert_weights.effective()), fit.test_loss(fit.fitted))
    return create_small_df(
        spark,
        [
            (name, weight, fit.fitted[name], *losses)
            for name, weight in expert_weights.effective().items()
        ],
        """factor string, expert_weight double, fitted_weight double,
           test_loss_expert double, test_loss_fitted double""",
    )


def weight_feedback_loop(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    min_gain: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Refit the weights if the month's hit rates miss their targets, then publish the dialer feed.

    The champion weights are stored in `<output_dir>/weights`. The challenger replaces them only if,
    on the month's calls, it reduces the loss by the fraction `min_gain` without ranking worse or
    missing more targets. The next day's feed is written to `<output_dir>/feed`. Returns the
    decision table, one row per set of weights, which is also written to `<output_dir>/decisions`.
    """
    folder = resolve_output_dir(spark, output_dir)
    settings = replace(
        settings, weights=load_weights(spark, f"{folder}/weights", settings.weights)
    )
    champion, challenger = feedback.evaluate_champion_challenger(
        read_outcomes(spark, data_dir, settings), settings
    )
    winner = (
        challenger if challenger and challenger.beats(champion, min_gain) else champion
    )
    save_weights(spark, f"{folder}/weights", winner.weights)
    next_run_settings = replace(
        settings, as_of=settings.as_of + timedelta(days=1), weights=winner.weights
    )
    daily_dialer_feed(spark, data_dir, next_run_settings, output_dir=f"{folder}/feed")
    decision = feedback.build_decision_table(spark, champion, challenger, winner)
    return get_run_output(spark, f"{folder}/decisions", settings).publish(
        decision.coalesce(1)
    )


def answer_model_logistic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each pair's answer probability with an interpretable seven-parameter logistic model.

    The model is saved to `output_dir`; `saved_model_scores` applies it on later days.
    """
    mornings = _read_mornings(spark, data_dir, settings)
    folder = resolve_output_dir(spark, output_dir)
    probability = logistic.answer_probability(
        _train_logistic(mornings, settings, folder), settings
    )
    scored = score_pairs(read_pair_metrics(spark, data_dir, settings), settings)
    return scored.select(
        *PAIR_KEYS, "score_final", probability.alias("answer_probability")
    )


def answer_model_boosted(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    trees: int = TREES,
    depth: int = DEPTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict answers for the month's calls with boosted trees, as a benchmark for the score.

    The model is saved to `output_dir` for use by `saved_model_scores`. The log loss and AUC of both
    the model and the score are logged and saved with it.
    """
    mornings = _read_mornings(spark, data_dir, settings)
    return _train_trees(
        mornings, settings, resolve_output_dir(spark, output_dir), trees, depth
    )


def score_to_probability(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish an isotonic calibration table that maps each score point to an answer probability."""
    mornings = _read_mornings(spark, data_dir, settings)
    return _train_calibration(mornings, settings, resolve_output_dir(spark, output_dir))


def saved_model_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    day: date | None = None,
    hour: int = 14,
    models_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the three saved answer models' predictions for calling each pair on `day` at `hour`.

    `models_dir` contains the `logistic`, `boosted` and `mapping` output folders of the three
    training jobs. If it is set, nothing is trained and a missing model raises FileNotFoundError.
    Otherwise models are stored in `<output_dir>/models`, and missing ones are first trained on the
    call log alone. Pairs are scored on the calls before `day`, after applying the change feed.
    `day` defaults to the run date on the command line, and to ten days later in Python.
    """
    day = day or settings.run_date + timedelta(days=10)
    folder = resolve_output_dir(spark, output_dir)
    if models_dir is None:
        models_dir = f"{folder}/models"
        _train_missing_models(spark, data_dir, settings, models_dir)
    logistic_model = logistic.load_logistic(spark, f"{models_dir}/logistic")
    boosted_model = boosted.load_trees(spark, f"{models_dir}/boosted")
    calibration = OverwriteTable(spark, f"{models_dir}/mapping").read()

    feed = changes.filter_valid_changes(read_table(spark, data_dir, "call_feed"))
    calls = changes.merge_call_changes(read_call_log(spark, data_dir, settings), feed)
    outcomes = classify_calls(
        calls, read_table(spark, data_dir, "aux_config"), settings
    )
    scored = score_pairs(build_pair_snapshots(outcomes, settings, [day]), settings)
    planned_calls = scored.withColumn(
        "call_ts", timestamp_ntz_lit(start_of_day(day).replace(hour=hour))
    )
    predictions = boosted.predict(
        boosted_model, planned_calls.select("*", boosted.features())
    ).select(
        *PAIR_KEYS,
        "score_final",
        logistic.answer_probability(logistic_model, settings).alias(
            "logistic_probability"
        ),
        isotonic.mapped_probability(calibration).alias("mapped_probability"),
        F.col("answer_probability").alias("boosted_probability"),
    )
    output_settings = replace(settings, as_of=start_of_day(day))
    return get_run_output(spark, f"{folder}/predictions", output_settings).publish(
        predictions
    )


def _train_missing_models(
    spark: SparkSession, data_dir: str, settings: Settings, folder: str
) -> None:
    trainers = {
        "logistic": _train_logistic,
        "boosted": _train_trees,
        "mapping": _train_calibration,
    }
    if missing := [
        name for name in trainers if not is_saved(spark, f"{folder}/{name}")
    ]:
        mornings = materialize(
            _read_mornings(spark, data_dir, settings).select(*_MODEL_INPUTS)
        )
        for name in missing:
            trainers[name](mornings, settings, f"{folder}/{name}")


def _train_logistic(
    mornings: DataFrame, settings: Settings, path: str
) -> logistic.LogisticModel | None:
    model = logistic.fit_logistic(mornings, settings)
    logistic.save_logistic(mornings.sparkSession, path, model)
    return model


def _train_trees(
    mornings: DataFrame,
    settings: Settings,
    path: str,
    trees: int = TREES,
    depth: int = DEPTH,
) -> DataFrame:
    """Train and save the boosted model; return the run month predictions used in its report."""
    examples = boosted.build_tree_examples(mornings, settings)
    model = boosted.fit_trees(examples, trees, depth)
    predictions = boosted.predict(model, examples.filter("is_test"))
    test_predictions = materialize(predictions.drop("features", "is_test"))
    report = boosted.compare_with_score(test_predictions) if model else {}
    _log.info("boosted trees against the score: %s", report)
    boosted.save_trees(mornings.sparkSession, path, model, report)
    return test_predictions


def _train_calibration(mornings: DataFrame, settings: Settings, path: str) -> DataFrame:
    calibration = isotonic.fit_isotonic(mornings, settings)
    return OverwriteTable(mornings.sparkSession, path).publish(calibration.coalesce(1))


def answer_prior_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a beta prior to pair answer rates; alpha + beta is a suitable `prior_attempts` value."""
    return prior.fit_beta_prior(read_pair_metrics(spark, data_dir, settings))


def campaign_effects(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    ridge: float = 5,
) -> DataFrame:
    """Estimate campaign answer rates, controlling for phone number quality."""
    return effects.adjusted_answer_rates(read_calls(spark, data_dir, settings), ridge)


def best_hour_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the best daypart to call each client, including dayparts with no prior attempts."""
    calls = read_calls(spark, data_dir, settings)
    return dayparts.daypart_probabilities(calls, before=settings.month.start)


def number_profiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    profiles: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster phone numbers into profiles and publish each cluster's centroid and size."""
    features = clusters.build_pair_features(
        read_pair_metrics(spark, data_dir, settings), settings
    )
    assignments, centroids = clusters.cluster(features, profiles)
    OverwriteTable(spark, resolve_output_dir(spark, output_dir)).publish(
        centroids.coalesce(1)
    )
    return assignments
