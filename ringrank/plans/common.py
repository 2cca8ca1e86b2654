"""Read and publish steps shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from ringrank.operators.metrics import pair_totals
from ringrank.operators.outcomes import filter_calls_in_scope, classify_calls
from ringrank.operators.quality import enforce_invariants
from ringrank.operators.scoring import sort_by_queue_order, build_scored_table
from ringrank.settings import Settings
from ringrank.sources.outputs import ParquetExport
from ringrank.sources.scratch import resolve_output_dir
from ringrank.sources.tables import read_source, read_table, get_table_path


def read_call_log(
    spark: SparkSession, data_dir: str, settings: Settings, log_dir: str | None = None
) -> DataFrame:
    """Read raw calls from `log_dir` if given, otherwise `data_dir`. May include out-of-scope calls."""
    path = log_dir or get_table_path(data_dir, "call_log")
    return read_source(spark, path, "call_log", settings.since)


def read_calls(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read in-scope calls, for jobs that don't need outcome classification."""
    return filter_calls_in_scope(read_call_log(spark, data_dir, settings), settings)


def read_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings, log_dir: str | None = None
) -> DataFrame:
    """Read in-scope calls and classify their outcomes."""
    calls_df = read_call_log(spark, data_dir, settings, log_dir)
    return classify_calls(calls_df, read_table(spark, data_dir, "aux_config"), settings)


def read_pair_metrics(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read call outcomes and aggregate them into totals and rates per pair."""
    return pair_totals(read_outcomes(spark, data_dir, settings), settings)


def get_run_output(
    spark: SparkSession, output_dir: str | None, settings: Settings
) -> ParquetExport:
    """Return the export for the run date's partition. A rerun overwrites only that partition."""
    return ParquetExport(
        spark, f"{resolve_output_dir(spark, output_dir)}/run_date={settings.run_date}"
    )


def publish_scores(
    metrics_df: DataFrame,
    register_df: DataFrame,
    settings: Settings,
    output_dir: str | None,
    validate: bool = False,
) -> DataFrame:
    """Score pair metrics, write them in descending score order and return the published table."""
    output = get_run_output(metrics_df.sparkSession, output_dir, settings)
    scored_df = sort_by_queue_order(
        build_scored_table(metrics_df, register_df, settings)
    )
    return output.publish(scored_df, check=enforce_invariants if validate else None)
