"""Estimates must stay within their error bounds relative to the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from ringrank.plans import estimates
from ringrank.plans.common_sql import BEST_PAIRS, CLIENT_CALLS, OUTCOMES
from tests.support import call, collect_records, run_sql, values


@pytest.fixture(params=["empty", "awkward", "large"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(3, 0.05 * exact) if exact else 0)


def _assert_quantile(estimate: float, population: list, quantile: float) -> None:
    population = np.array(population)
    assert (population < estimate).sum() <= (quantile + 0.002) * len(population) + 1
    assert (population <= estimate).sum() >= (quantile - 0.002) * len(population) - 1
    assert population.min() <= estimate <= population.max()


def test_campaign_reach(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT campaign_id, date_trunc('month', call_ts)::DATE AS call_month, count(*) AS calls,
                count(DISTINCT client_id) AS clients, count(DISTINCT phone) AS phones
            FROM ({OUTCOMES}) WHERE campaign_id IS NOT NULL
            GROUP BY GROUPING SETS ((campaign_id, call_month), (campaign_id), (call_month))""",
    )
    exact = {
        (row["campaign_id"], row["call_month"]): row for row in collect_records(exact)
    }
    actual = collect_records(estimates.approx_campaign_reach(spark, data_dir))
    assert len(actual) == len(exact)
    for row in actual:
        key = (row["campaign_id"], row["call_month"])
        assert row["grain"] == "_".join(
            n for n, part in zip(("campaign", "month"), key) if part
        )
        assert row["calls"] == exact[key]["calls"]
        _assert_near(row["approx_clients"], exact[key]["clients"])
        _assert_near(row["approx_phones"], exact[key]["phones"])


def test_distinct_phone_count_includes_empty_string_and_excludes_null(spark, tables):
    data_dir = tables(
        call_log=[call(phone=""), call(phone=None, client_id=None, campaign_id=2)]
    )
    reach_df = estimates.approx_campaign_reach(spark, data_dir).filter(
        "grain = 'campaign'"
    )
    assert values(reach_df, "campaign_id", "approx_clients", "approx_phones") == [
        (1, 1, 1),
        (2, 0, 0),
    ]


def test_rolling_reach(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT range::DATE AS run_date, count(call_id) AS calls,
                count(DISTINCT client_id) AS dialed,
                count(DISTINCT client_id) FILTER (outcome = 'right_party') AS reached
            FROM range(DATE '2026-01-31', DATE '2026-08-02', INTERVAL 1 DAY)
            LEFT JOIN ({CLIENT_CALLS}) ON call_ts >= range - INTERVAL 30 DAY AND call_ts < range
            GROUP BY ALL""",
    )
    actual = estimates.approx_rolling_reach(spark, data_dir)
    row_pairs = zip(
        values(actual, *actual.columns), values(exact, *exact.column_names), strict=True
    )
    for approx_row, exact_row in row_pairs:
        assert approx_row[:2] == exact_row[:2]
        _assert_near(approx_row[2], exact_row[2])
        _assert_near(approx_row[3], exact_row[3])


def test_score_cutoffs(spark, data_dir):
    scores = values(
        run_sql(data_dir, f"SELECT score_final {BEST_PAIRS}"), "score_final"
    )
    actual = estimates.approx_score_cutoffs(spark, data_dir)
    rows = values(actual, "top_percent", "clients", "cutoff")
    assert [row[:2] for row in rows] == [
        (percent, len(scores)) for percent in range(5, 100, 5)
    ]
    cutoffs = [cutoff for *_, cutoff in rows]
    if not scores:
        assert set(cutoffs) == {None}
        return
    assert cutoffs == sorted(cutoffs, reverse=True)
    for percent, _, cutoff in rows:
        _assert_quantile(cutoff, scores, 1 - percent / 100)


def test_talk_time(spark, data_dir):
    durations_by_group = defaultdict(list)
    answered_sql = (
        f"FROM ({OUTCOMES}) WHERE outcome <> 'not_answered' AND connected_secs >= 0"
    )
    for row in collect_records(run_sql(data_dir, answered_sql)):
        durations_by_group[row["campaign_id"], row["outcome"]].append(
            row["connected_secs"]
        )
    actual = collect_records(estimates.approx_talk_time(spark, data_dir))
    assert len(actual) == len(durations_by_group)
    for row in actual:
        durations = durations_by_group[row["campaign_id"], row["outcome"]]
        assert row["calls"] == len(durations)
        for percentile in (50, 90, 99):
            _assert_quantile(row[f"p{percentile}_secs"], durations, percentile / 100)


def _assert_frequent_numbers(spark, data_dir: str) -> None:
    dialed = run_sql(
        data_dir, f"SELECT phone FROM ({OUTCOMES}) WHERE phone IS NOT NULL"
    )
    exact_counts = Counter(dialed["phone"].to_pylist())
    total = dialed.num_rows
    actual = collect_records(estimates.approx_overdialed_numbers(spark, data_dir))
    phones = [row["phone"] for row in actual]
    assert len(set(phones)) == len(phones)
    assert {
        phone for phone, count in exact_counts.items() if count >= 0.001 * total
    } <= set(phones)
    for row in actual:
        assert row["total_calls"] == total
        assert exact_counts[row["phone"]] >= 0.0005 * total
        assert abs(row["approx_calls"] - exact_counts[row["phone"]]) <= 0.0005 * total


def test_overdialed_numbers(spark, data_dir):
    _assert_frequent_numbers(spark, data_dir)


def test_detects_borderline_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, tables
):
    phones = [
        f"often-{n % 1000}" if n % 1000 < 30 else f"once-{n}" for n in range(150_000)
    ]
    _assert_frequent_numbers(
        spark, tables(call_log=[call(phone=phone) for phone in phones])
    )
