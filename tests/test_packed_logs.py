"""Rows per task must not depend on the log's compression ratio. All test data is synthetic."""

from datetime import date, datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringrank import DEFAULTS
from ringrank.operators import metrics, rollup, scoring, tasks
from ringrank.plans import scoring_sql
from ringrank.plans.catalog import JOBS
from ringrank.plans.common import read_outcomes
from ringrank.sources.scratch import materialize
from tests.support import assert_same_rows, call, run_sql, spark_settings, write_tables

NUM_CALLS = 20_000
TASK_ROWS = 1_000
SMALL_TASK_CONF = {tasks.TASK_ROWS_SETTING: str(TASK_ROWS)}


@pytest.fixture(scope="module")
def packed(tmp_path_factory) -> str:
    """Write a call log compressed to under one byte per row and return its directory."""
    calls = [
        call(
            datetime(2026, 6, 28) + timedelta(days=n * 5 // NUM_CALLS),
            int(n % 8 < 2),
            client_id=n % 50,
            phone=str(n % 3),
            mailing_id=n % 4,
        )
        for n in range(NUM_CALLS)
    ]
    data_dir = tmp_path_factory.mktemp("packed")
    write_tables(data_dir, call_log=calls)
    path = data_dir / "call_log.parquet"
    log = pq.read_table(path)
    dictionary_cols = [name for name in log.column_names if name != "call_id"]
    encodings = {"call_id": "DELTA_BINARY_PACKED"}
    pq.write_table(
        log,
        path,
        compression="zstd",
        use_dictionary=dictionary_cols,
        column_encoding=encodings,
    )
    assert path.stat().st_size < NUM_CALLS
    return str(data_dir)


def _has_partial_agg_before_shuffle(df, capsys) -> bool:
    df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    return any(
        "Exchange" in node and "partial_" in child
        for node, child in zip(plan_lines, plan_lines[1:])
    )


@pytest.mark.parametrize(
    "name",
    [
        "contact_scores",
        "contact_scores_distinct_codes",
        "contact_scores_from_rollup",
        "daily_queue_run",
        "phone_metrics",
        "queue_top_phones",
        "score_invariants",
        "score_to_probability",
        "weight_calibration",
        "queue_best_phone",
        "queue_high_priority",
    ],
)
def test_task_count_scales_with_row_count_not_file_size(spark, packed, name):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with spark_settings(spark, SMALL_TASK_CONF):
            actual = JOBS[name](spark, packed).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    post_shuffle_stage_ids = [
        max(job.stageIds) for job in jobs if len(job.stageIds) > 1
    ]
    stages = filter(None, map(tracker.getStageInfo, post_shuffle_stage_ids))
    assert max(stage.numTasks for stage in stages) >= NUM_CALLS / TASK_ROWS
    assert_same_rows(actual, JOBS[name](spark, packed))


def test_log_scan_skips_map_side_aggregation(spark, packed, capsys):
    pairs_df = metrics.pair_metrics(read_outcomes(spark, packed, DEFAULTS), DEFAULTS)
    assert not _has_partial_agg_before_shuffle(pairs_df, capsys)
    assert_same_rows(pairs_df, run_sql(packed, scoring_sql.PHONE_METRICS))


def test_hot_key_aggregation_is_spread_across_partitions(spark, tables):
    data_dir = tables(call_log=[call(connected=n % 2) for n in range(NUM_CALLS)])
    with spark_settings(spark, SMALL_TASK_CONF):
        outcomes_df = read_outcomes(spark, data_dir, DEFAULTS).repartition(20)
        cell_totals_df = materialize(metrics.cell_totals(outcomes_df))
        pairs_df = metrics.pair_metrics(outcomes_df, DEFAULTS)
    partition_totals_df = cell_totals_df.groupBy(F.spark_partition_id()).sum(
        "attempts_phone"
    )
    calls_per_partition = [count for _, count in partition_totals_df.collect()]
    assert (
        sum(calls_per_partition) == NUM_CALLS
        and max(calls_per_partition) < NUM_CALLS / 3
    )
    assert_same_rows(pairs_df, run_sql(data_dir, scoring_sql.PHONE_METRICS))


def test_row_count_estimate_falls_back_to_file_size_without_footer(spark, tmp_path):
    (tmp_path / "calls.csv").write_text("1,1187654321,30\n" * 100)
    assert tasks.estimate_row_count(spark.read.csv(str(tmp_path))) == 100


def test_rollup_scan_skips_map_side_aggregation(spark, packed, capsys):
    outcomes_df = read_outcomes(spark, packed, DEFAULTS)
    log_dates = {date(2026, 6, 29), *rollup.get_boundary_dates(DEFAULTS)}
    rollup_df = materialize(
        rollup.aggregate_daily_pairs(outcomes_df).filter(
            ~F.col("call_date").isin(log_dates)
        )
    )
    pairs_df = rollup.compute_metrics_from_rollup(
        rollup_df, outcomes_df, log_dates, DEFAULTS
    )
    assert not _has_partial_agg_before_shuffle(pairs_df, capsys)
    assert_same_rows(pairs_df, run_sql(packed, scoring_sql.PHONE_METRICS))


def test_top_pairs_plan_has_single_sort(spark, packed, capsys):
    pairs_df = metrics.pair_metrics(read_outcomes(spark, packed, DEFAULTS), DEFAULTS)
    top_df = scoring.get_top_pairs(pairs_df, DEFAULTS, 2)
    top_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    ranked_df = scoring.rank_pairs(pairs_df, DEFAULTS)
    assert_same_rows(
        top_df, ranked_df.filter("phone_rank <= 2").select(*top_df.columns)
    )
