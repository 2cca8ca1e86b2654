"""Gradient-boosted trees that predict whether a call is answered from start-of-day features."""

from uuid import uuid4

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.functions.columns import named_exprs
from ringrank.models.fitting import split_train_test
from ringrank.models.saved import load_record, save_record
from ringrank.operators.backtest import compute_discrimination_metrics
from ringrank.settings import Settings
from ringrank.sources.scratch import materialize

# Shrink rates toward a low prior so the trees don't have to learn to discount small samples.
_CLIENT_RATE = "(coalesce(answered_client, 0) + 1) / (coalesce(attempts_client, 0) + 5)"

FEATURES = {
    "phone_rate": f"""(coalesce(answered_phone, 0) + 3 * {_CLIENT_RATE})
        / (coalesce(attempts_phone, 0) + 3)""",
    "client_rate": _CLIENT_RATE,
    "phone_attempts": "coalesce(attempts_phone, 0)",
    "phone_rest": "coalesce(days_since_last_phone, -1)",
    "client_rest": "coalesce(days_since_last_client, -1)",
    "phone_pressure": "coalesce(attempts_30d_phone, 0)",
    "client_pressure": "coalesce(attempts_30d_client, 0)",
    "score": "coalesce(score_final, -1)",
    "hour": "hour(call_ts)",
    "weekday": "weekday(to_date(call_ts))",
}

# Epsilon for clipping probabilities away from 0 and 1.
_MARGIN = 1e-6


def features() -> Column:
    """Build the `features` vector for rows with a `call_ts` and start-of-day scores."""
    return array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})")).alias(
        "features"
    )


def build_tree_examples(scored_calls: DataFrame, settings: Settings) -> DataFrame:
    """Build training and test examples with `features` and the label `answered`."""
    return materialize(
        split_train_test(scored_calls, settings).select(
            "call_id",
            F.col("is_answered").cast("int").alias("answered"),
            "score_final",
            "is_test",
            features(),
        )
    )


def fit_trees(
    examples: DataFrame, num_trees: int, max_depth: int
) -> GBTClassificationModel | None:
    """Fit a model on the training split, or return None if it is empty."""
    train_df = examples.filter("NOT is_test")
    if train_df.isEmpty():
        return None
    classifier = GBTClassifier(
        labelCol="answered",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=200,
        seed=0,
    )
    return classifier.fit(train_df)


def predict(model: GBTClassificationModel | None, examples: DataFrame) -> DataFrame:
    """Add `answer_probability`, defaulting to 0.5 if there is no model."""
    if model is None:
        return examples.withColumn("answer_probability", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(F.greatest(probability, F.lit(_MARGIN)), F.lit(1 - _MARGIN))
    return model.transform(examples).select(
        *examples.columns, clipped.alias("answer_probability")
    )


def compare_with_score(predictions: DataFrame) -> dict[str, dict[str, float | None]]:
    """Compute log loss and AUC for the model and the score, on calls that have both."""
    scored = predictions.filter("score_final IS NOT NULL").selectExpr(
        "answered",
        "1 AS calls",
        "answer_probability AS model",
        "score_final / 100 AS score",
    )
    loss_exprs = {
        name: f"-avg(ln(greatest(if(answered = 1, {name}, 1 - {name}), {_MARGIN})))"
        for name in ("model", "score")
    }
    log_loss = scored.agg(*named_exprs(**loss_exprs)).first()
    metrics = compute_discrimination_metrics(
        scored, list(loss_exprs), {"answered": "answered"}
    ).collect()
    return {
        row.predictor: {"log_loss": log_loss[row.predictor], "auc": row.auc}
        for row in metrics
    }


def save_trees(
    spark: SparkSession, path: str, model: GBTClassificationModel | None, report: dict
) -> None:
    """Save `model` and its report as the active model at `path`; see `save_record` for None."""
    record = {
        "model": f"model={uuid4().hex}",
        "features": list(FEATURES),
        "report": report,
    }
    if model:
        model.save(f"{path}/{record['model']}")
    save_record(spark, path, record if model else {})


def load_trees(spark: SparkSession, path: str) -> GBTClassificationModel | None:
    """Load the active model at `path`, if any."""
    record = load_record(spark, path)
    if record and record["features"] != list(FEATURES):
        raise ValueError(
            f"the trees at {path} were trained on other features; train them again"
        )
    return GBTClassificationModel.load(f"{path}/{record['model']}") if record else None
