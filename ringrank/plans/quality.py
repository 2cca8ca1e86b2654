"""Data quality jobs for the source tables and the scored table."""

from pyspark.sql import DataFrame, SparkSession

from ringrank.operators import code_history, quality, scoring
from ringrank.operators.metrics import PHONE_METRICS, pair_metrics
from ringrank.plans.common import read_outcomes
from ringrank.settings import DEFAULTS, Settings
from ringrank.sources.tables import read_table


def score_invariants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate score invariants and ranges; raises InvariantError if a blocking check fails."""
    metrics = pair_metrics(read_outcomes(spark, data_dir, settings), settings)
    ranked = scoring.rank_pairs(metrics, settings, keep=PHONE_METRICS)
    return quality.enforce_invariants(scoring.with_best_phone_flag(ranked))


def source_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the calls that scoring would silently drop, split or overcount.

    Raises SchemaError if a source column is missing or has an incompatible type.
    """
    table_names = ("call_log", "aux_config", "client_register")
    return quality.audit_sources(
        *(read_table(spark, data_dir, name) for name in table_names), settings
    )


def rpc_at_call_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each pair's right-party contacts under current codes and the codes at call time."""
    history = read_table(spark, data_dir, "aux_config_history")
    outcomes = read_outcomes(spark, data_dir, settings)
    return code_history.compare_current_and_historical_rpc(outcomes, history, settings)
