"""Task count must scale with call volume so task size stays bounded. All test data is synthetic."""

from datetime import datetime, timedelta
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from ringrank import DEFAULTS
from ringrank.models import boosted
from ringrank.operators.groups import CROWDED_ROWS_SETTING
from ringrank.operators.mornings import compute_start_of_day_scores
from ringrank.operators.tasks import TASK_ROWS_SETTING
from ringrank.plans import streams_sql
from ringrank.plans.catalog import JOBS
from ringrank.plans.common import read_outcomes
from ringrank.sources.outputs import KeyedTable
from tests.support import assert_same_rows, call, run_sql, spark_settings, write_tables

NUM_CALLS = 2_000
SMALL_TASK_CONF = {TASK_ROWS_SETTING: "100"}


@pytest.fixture(scope="module")
def log(tmp_path_factory) -> str:
    """Write a skewed call log (one client has half the calls) to a path that needs URI escaping."""
    calls = [
        call(
            datetime(2026, 5, 1) + timedelta(hours=n),
            int(n % 7 < 2),
            client_id=n % 200 if n % 2 else 0,
            phone=str(n % 3 if n % 5 == 0 else 0),
            mailing_id=n % 11,
        )
        for n in range(NUM_CALLS)
    ]
    return write_tables(tmp_path_factory.mktemp("loads") / "50% of+all", call_log=calls)


def test_tree_training_partition_size_is_bounded(spark, log):
    with spark_settings(spark, {**SMALL_TASK_CONF, CROWDED_ROWS_SETTING: "100"}):
        scores_df = compute_start_of_day_scores(
            read_outcomes(spark, log, DEFAULTS), DEFAULTS
        )
        examples_df = boosted.build_tree_examples(scores_df, DEFAULTS)
    partition_sizes = [
        n for _, n in examples_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_CALLS and max(partition_sizes) <= 200


@pytest.mark.parametrize(
    "name",
    [
        "maintained_log_scores",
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
def test_job_task_count_scales_with_call_volume(spark, log, name):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with spark_settings(spark, SMALL_TASK_CONF):
            actual = JOBS[name](spark, log).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    post_shuffle_stage_ids = [
        max(job.stageIds) for job in jobs if len(job.stageIds) > 1
    ]
    stages = filter(None, map(tracker.getStageInfo, post_shuffle_stage_ids))
    assert max(stage.numTasks for stage in stages) >= NUM_CALLS / 100
    assert_same_rows(actual, JOBS[name](spark, log))


@pytest.mark.parametrize(
    "name", ["stream_saturation_alerts", "stream_rolling_pressure"]
)
def test_micro_batch_task_count_scales_with_call_volume(spark, log, monkeypatch, name):
    original_merge = KeyedTable.merge
    partition_counts = []

    def merge_spy(table, df, *args, batch):
        partition_counts.append(df.rdd.getNumPartitions())
        original_merge(table, df, *args, batch=batch)

    monkeypatch.setattr(KeyedTable, "merge", merge_spy)
    with spark_settings(spark, {**SMALL_TASK_CONF, CROWDED_ROWS_SETTING: "100"}):
        actual_df = JOBS[name](spark, log, batches=1)
    assert min(partition_counts) > 10
    assert_same_rows(actual_df, run_sql(log, getattr(streams_sql, name.upper())))
