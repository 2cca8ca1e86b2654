"""Champion/challenger evaluation of the current score weights against newly fitted ones."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ringrank.functions import formula
from ringrank.models.weights import calibrate
from ringrank.operators import backtest, kpis
from ringrank.operators.mornings import compute_start_of_day_scores
from ringrank.operators.scoring import with_final_score
from ringrank.settings import FACTORS, LAYERS, Settings, Weights
from ringrank.sources.scratch import materialize
from ringrank.sources.tables import create_small_df

MONITORED_KPIS = ("hit_rate_a", "hit_rate_e", "lift_a_e")


@dataclass(frozen=True)
class Appraisal:
    """Monthly evaluation metrics for a set of weights. Metrics with too few calls are None."""

    weights: Weights
    hit_rate_a: float | None
    hit_rate_e: float | None
    lift_a_e: float | None
    auc: float | None
    loss: float | None = None

    @property
    def missed_targets(self) -> int:
        kpi_values = {name: getattr(self, name) for name in MONITORED_KPIS}
        return sum(
            value is not None and not kpis.KPI_TARGETS[name].is_met(value)
            for name, value in kpi_values.items()
        )

    def beats(self, other: "Appraisal", min_gain: float) -> bool:
        """Check for a relative loss reduction above `min_gain`, with no worse AUC or KPI misses."""
        if None in (self.loss, self.auc, other.loss, other.auc):
            return False
        return (
            self.loss < other.loss * (1 - min_gain)
            and self.auc >= other.auc
            and self.missed_targets <= other.missed_targets
        )


def evaluate_champion_challenger(
    outcomes: DataFrame, settings: Settings
) -> tuple[Appraisal, Appraisal | None]:
    """Evaluate the current weights on the run month, plus a challenger if they miss a KPI target.

    The challenger is trained only on earlier calls, so the month is a fair holdout set for both.
    """
    holdout = backtest.score_backtest(outcomes, settings, settings.month)
    holdout = materialize(holdout.filter("calls > 0 AND score_final IS NOT NULL"))
    incumbent = _evaluate_weights(holdout, settings)
    if not incumbent.missed_targets:
        return incumbent, None
    fit = calibrate(compute_start_of_day_scores(outcomes, settings), settings)
    challenger = _evaluate_weights(
        holdout, replace(settings, weights=Weights.from_effective(fit.fitted))
    )
    return (
        replace(incumbent, loss=fit.test_loss(settings.weights.effective())),
        replace(challenger, loss=fit.test_loss(fit.fitted)),
    )


def _evaluate_weights(holdout: DataFrame, settings: Settings) -> Appraisal:
    layer_scores = {
        f"score_{layer}": formula.layer_score(layer, settings) for layer in LAYERS
    }
    rescored = with_final_score(holdout.withColumns(layer_scores), settings)
    metrics = backtest.compute_discrimination_metrics(
        rescored, ["score_final"], {"answered": "answered"}
    )
    return Appraisal(
        settings.weights, **kpis.class_kpis(rescored), auc=metrics.first().auc
    )


def build_decision_table(
    spark: SparkSession,
    incumbent: Appraisal,
    challenger: Appraisal | None,
    winner: Appraisal,
) -> DataFrame:
    """Return one row per evaluated set of weights, with its metrics and whether it is active."""
    metric_names = (*MONITORED_KPIS, "auc", "loss")
    rows = [
        (
            role,
            evaluation is winner,
            evaluation.missed_targets,
            *(getattr(evaluation, name) for name in metric_names),
            *evaluation.weights.effective().values(),
        )
        for role, evaluation in (("incumbent", incumbent), ("challenger", challenger))
        if evaluation
    ]
    numeric_fields = ", ".join(
        f"{name} double" for name in (*metric_names, *(f"weight_{f}" for f in FACTORS))
    )
    return create_small_df(
        spark,
        rows,
        f"role string, in_force boolean, missed_targets int, {numeric_fields}",
    )
