"""Tests for random trial assignment and bootstrap resampling."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ringrank.operators.trials import assign_arm
from ringrank.plans.common_sql import BEST_PAIRS, FUNNEL_AGGREGATES
from ringrank.plans.evaluation import (
    control_group_split,
    kpi_confidence_intervals,
    trial_readout,
)
from ringrank.plans.evaluation_sql import JULY_BACKTEST_CTES
from ringrank.sources.outputs import read_stored_table
from tests.support import (
    assert_same_rows,
    call,
    collect_records,
    run_sql,
    spark_settings,
    values,
)


def test_control_arm_holds_out_ten_percent_of_each_subgroup(spark, large):
    split_df = control_group_split(spark, large)
    assert_same_rows(
        split_df.drop("arm"),
        run_sql(large, f"SELECT client_id, score_class {BEST_PAIRS}"),
    )
    subgroups = defaultdict(list)
    for row in collect_records(split_df):
        for subgroup in ("all", row["score_class"], row["client_id"] % 10):
            subgroups[subgroup].append(row["arm"] == "control")
    for is_control in subgroups.values():
        assert abs(sum(is_control) - len(is_control) / 10) <= 1 + 1.5 * math.sqrt(
            len(is_control)
        )


def test_arm_assignment_is_stable_when_clients_and_calls_are_added(
    spark, tables, output
):
    base_calls = [call(client_id=client) for client in range(60)]
    all_calls = base_calls + [
        call(connected=1, client_id=client) for client in range(-50, 200)
    ]
    options = {"trial": "autumn/2026 (b)*", "control_share": 0.5}
    before_df = control_group_split(spark, tables(call_log=base_calls), **options)
    after_df = control_group_split(spark, tables(call_log=all_calls[::-1]), **options)
    assert set(values(before_df, "client_id", "arm")) < set(
        values(after_df, "client_id", "arm")
    )
    stored_df = control_group_split(
        spark, tables(call_log=base_calls), trial="spring", output_dir=output
    )
    assert_same_rows(read_stored_table(spark, f"{output}/trial=spring"), stored_df)


def test_arm_assignment_is_independent_across_trials(spark):
    clients_df = spark.range(100_000).toDF("client_id")
    in_both_controls = (assign_arm("one", 0.1) == "control") & (
        assign_arm("two", 0.1) == "control"
    )
    assert clients_df.where(in_both_controls).count() == pytest.approx(1_000, abs=130)


def test_z_score_is_null_for_zero_variance_arms(spark, tables):
    arms = [{"client_id": n, "arm": ("control", "treatment")[n % 2]} for n in range(14)]
    calls = [
        call(connected=int(k <= n % 2), client_id=n)
        for n in range(14)
        for k in range(10)
    ]
    readout_df = trial_readout(spark, tables(call_log=calls, trial_arms=arms))
    assert values(readout_df, "z_score") == [None] * 4


@pytest.mark.parametrize("data", ["empty", "awkward", "medium"])
def test_confidence_intervals_match_reference_bootstrap(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clients = run_sql(
        data_dir,
        f"""{JULY_BACKTEST_CTES} SELECT score_class, client_id, {FUNNEL_AGGREGATES}
            FROM july WHERE score_class IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    intervals = collect_records(kpi_confidence_intervals(spark, data_dir))
    assert sorted(row["score_class"] for row in intervals) == sorted(
        set(clients.score_class)
    )
    for row in intervals:
        members = clients[clients.score_class == row["score_class"]]
        calls = members.calls.to_numpy()
        answered = members.answered.to_numpy()
        assert (row["clients"], row["calls"]) == (len(members), calls.sum())
        assert row["hit_rate"] == pytest.approx(answered.sum() / calls.sum())
        sample_indices = np.random.default_rng(0).integers(
            len(members), size=(20_000, len(members))
        )
        rates = answered[sample_indices].sum(axis=1) / calls[sample_indices].sum(axis=1)
        assert np.percentile(rates, 1) <= row["ci_low"] <= np.percentile(rates, 4.5)
        assert np.percentile(rates, 95.5) <= row["ci_high"] <= np.percentile(rates, 99)


def test_confidence_intervals_do_not_depend_on_partitioning(spark, medium):
    expected = kpi_confidence_intervals(spark, medium).toArrow()
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(kpi_confidence_intervals(spark, medium), expected)
