"""Tests for the physical plan properties that keep jobs fast on large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ringrank import DEFAULTS
from ringrank.operators import scoring, survival
from ringrank.operators.groups import CROWDED_ROWS_SETTING
from ringrank.operators.mornings import compute_start_of_day_scores
from ringrank.plans import activity, activity_sql, loading, queues, streams, streams_sql
from ringrank.plans.catalog import JOBS
from ringrank.plans.common import read_outcomes, read_pair_metrics
from ringrank.plans.scoring import call_outcomes, phone_metrics
from ringrank.sources.scratch import materialize
from tests.support import assert_same_rows, call, run_sql, scans_of, spark_settings


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan as text."""

    def get_physical_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield get_physical_plan


def _count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


def test_call_classification_has_no_join_or_shuffle(spark, small, plan):
    plan_text = plan(call_outcomes(spark, small))
    assert "Join" not in plan_text and _count_shuffles(plan_text) == 0


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small, plan):
    plan_text = plan(
        scoring.get_best_pairs(read_pair_metrics(spark, small, DEFAULTS), DEFAULTS)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan_text)
    assert (
        "GreaterThanOrEqual(call_ts" in pushed_filters
        and "IsNotNull(client_id)" in pushed_filters
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*?)>", plan_text)
    expected_columns = ["client_id", "phone", "call_ts", "connected", "process_type_id"]
    assert re.findall(r"(\w+):", read_schema) == expected_columns


def test_exact_distinct_counts_use_one_scan_and_two_shuffles(spark, small, plan):
    plan_text = plan(phone_metrics(spark, small))
    assert plan_text.count("FileScan") == 1 and _count_shuffles(plan_text) == 2
    assert "Expand" not in plan_text and "collect_set" not in plan_text


def test_best_phone_is_selected_without_window(spark, small, plan):
    assert "Window" not in plan(queues.queue_best_phone(spark, small))


def test_top_two_phones_limit_is_applied_before_shuffle(spark, small, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(queues.phone_gap(spark, small))
    )


def test_skewed_client_is_ranked_across_partitions(spark, tables, crowded):
    data_dir = tables(call_log=[call(phone=str(number)) for number in range(5_000)])
    ranked_df = scoring.rank_pairs(
        read_pair_metrics(spark, data_dir, DEFAULTS), DEFAULTS
    )
    partition_sizes = (
        ranked_df.groupBy(F.spark_partition_id()).agg(F.count("phone_rank")).collect()
    )
    assert max(count for _, count in partition_sizes) < 5_000 / 3


def test_skewed_pair_join_is_split_without_aqe(spark, tables, crowded):
    calls = [call(client_id=n if n % 2 else 0) for n in range(4_000)]
    conf = {CROWDED_ROWS_SETTING: "100", "spark.sql.adaptive.enabled": "false"}
    with spark_settings(spark, {**conf, "spark.sql.shuffle.partitions": "16"}):
        outcomes_df = read_outcomes(spark, tables(call_log=calls), DEFAULTS)
        hot_key_df = materialize(
            compute_start_of_day_scores(outcomes_df, DEFAULTS)
        ).filter("client_id = 0")
        partition_sizes = [
            count
            for _, count in hot_key_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 2_000 / 3


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("contact_scores", 1),
        ("rest_forecast", 1),
        ("call_day_scores", 3),
        ("contact_survival", 3),
    ],
)
def test_call_log_scan_count_with_skewed_keys(spark, awkward, crowded, name, expected):
    with scans_of(spark, "call_log") as scans:
        JOBS[name](spark, awkward).collect()
    assert len(scans) == expected


def test_long_attempt_range_is_filled_in_chunks(spark, tables, monkeypatch):
    monkeypatch.setattr(survival, "RUN_LENGTH", 7)
    data_dir = tables(call_log=[call(client_id=int(n < 100)) for n in range(114)])
    expected = run_sql(data_dir, activity_sql.CONTACT_SURVIVAL)
    assert_same_rows(activity.contact_survival(spark, data_dir), expected)


def test_date_filter_prunes_stored_table_partitions(spark, tables, plan):
    data_dir = tables(call_log=[call("2026-03-01"), call("2026-03-02")])
    stored_df = loading.daily_pair_rollup(spark, data_dir)
    filtered_df = stored_df.filter(F.col("call_date") == date(2026, 3, 1))
    assert re.search(r"PartitionFilters: \[[^\]]*2026-03-01", plan(filtered_df))


def test_many_revisions_in_small_files_are_not_broadcast(
    spark, tables, plan, no_broadcasts
):
    data_dir = tables(call_log=[call(f"2026-03-{1 + n // 2:02d}") for n in range(60)])
    saturated_df = streams.stream_rolling_pressure(spark, data_dir)
    assert "Broadcast" not in plan(saturated_df)
    assert_same_rows(
        saturated_df, run_sql(data_dir, streams_sql.STREAM_ROLLING_PRESSURE)
    )
