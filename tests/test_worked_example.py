"""Check each job's output against hand-calculated values for a small synthetic call log.

pair   on 1 July: phone, client, final    on 31 July at noon: phone, client, final
1 a               1.00   0.46    83.8 A                       0.60   0.54    58.2 C
1 b               0.26   0.46    32.0 D                       0.50   0.54    51.2 C
2 a               0.06   0.18     9.6 E                       0.26   0.26    26.0 D
3 c               not yet called                              0.90   0.90    90.0 A
"""

from dataclasses import replace
from datetime import date, datetime

import pytest

from ringrank import DEFAULTS
from ringrank.plans.catalog import JOBS
from ringrank.plans.evaluation import kpi_scorecard
from ringrank.plans.history import rest_forecast
from tests.support import RIGHT_PARTY_CODE, call, values, write_tables


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    right_party_fields = {"connected": 1, "process_type_id": RIGHT_PARTY_CODE}
    message = {
        "message_id": 1,
        "client_id": 1,
        "phone": "b",
        "sent_ts": datetime(2026, 7, 30),
    }
    mailing_pairs = [(1, "a "), (1, "z"), (9, "z")]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        call_log=[
            call(
                "2026-04-20 10:00", phone="a", connected_secs=70, **right_party_fields
            ),
            call("2026-07-10 10:00", phone="a"),
            call("2026-01-15 15:00", phone="b"),
            call("2026-06-25 15:00", phone="b"),
            call(
                "2026-07-10 11:00",
                1,
                phone="b",
                connected_secs=20,
                campaign_id=2,
                mailing_id=2,
            ),
            *(
                call(f"2026-06-{day} 09:00", client_id=2, phone="a")
                for day in range(25, 31)
            ),
            call("2026-07-30 09:00", client_id=2, phone="a"),
            call(
                "2026-07-10 10:59:50",
                client_id=3,
                phone="c",
                connected_secs=30,
                **right_party_fields,
            ),
            call("2025-12-01 10:00", client_id=4),
        ],
        client_register=[{"client_id": 1, "client_code": "one"}, {"client_id": 4}],
        message_log=[{**message, "channel": " SMS", "delivery_status": "Read"}] * 2,
        mailing_entries=[
            {"mailing_id": 1, "client_id": n, "phone": phone}
            for n, phone in mailing_pairs
        ],
    )


FIRST_PAIR_FILTER = "client_id = 1 AND phone = 'a'"

# Job name -> (row filter, columns to select, expected rows in sorted order).
EXPECTED = {
    "contact_scores_six_months": (
        "phone = 'b'",
        "attempts_phone attempts_client",
        [(2, 4)],
    ),
    "client_metrics": (
        "true",
        "attempts_client answer_rate_client days_since_last_client phones_client",
        [(1, 1, 21, 1), (5, 0.4, 21, 2), (7, 0, 1, 1)],
    ),
    "score_contributions": (
        FIRST_PAIR_FILTER,
        "*",
        [(1, "a", 21, 7, 14, 7.2, 3, 6, 58.2)],
    ),
    "mailing_scores": (
        "true",
        "history score_final",
        [("known_phone", 58.2), ("new_client", 26), ("new_phone", 34.4)],
    ),
    "channel_scores": (
        "channel = 'sms'",
        "phone attempts_phone score_final",
        [("b", 1, 86)],
    ),
    "alternative_channel_queue": ("true", "*", [(1, "a", 58.2, "sms", "b", 86, True)]),
    "wilson_scores": (
        "client_id > 1",
        "client_id rate_phone",
        [(2, 0), (3, 1 / (1 + 1.96**2))],
    ),
    "smoothed_scores": (
        FIRST_PAIR_FILTER,
        "rate_phone rate_client",
        [(28 / 13 / 7, 41 / 13 / 10)],
    ),
    "decayed_scores": (
        FIRST_PAIR_FILTER,
        "evidence rate_phone",
        [(2**-3.4 + 2**-0.7, 1 / (1 + 2**2.7))],
    ),
    "extended_scores": ("client_id = 1", "extended_score", [40.96 + 10 / 3, 66.56]),
    "formula_version_impact": (
        FIRST_PAIR_FILTER,
        "old_score_final class_move",
        [(59.4, "same")],
    ),
    "class_actions": (
        "color IN ('orange', 'yellow')",
        "pairs best_phones pair_share mean_score",
        [(0, 0, 0, None), (2, 1, 0.5, 54.7)],
    ),
    "phone_quality_bands": (
        "client_id < 3",
        "*",
        [
            (1, "a", "low", "excellent", "personal", "substantial", True),
            (1, "b", "low", "good", "business_or_third_party", "brief", True),
            (
                2,
                "a",
                "moderate",
                "critical",
                "business_or_third_party",
                "hang_up",
                False,
            ),
        ],
    ),
    "rest_pressure_bands": (
        "phone = 'a'",
        "client_id rest_phone pressure_client",
        [(1, "recent", "none"), (2, "very_recent", "none")],
    ),
    "client_profiles": (
        "client_id < 3",
        "client_code profile",
        [(None, "blocker"), ("one", "receptive")],
    ),
    "shared_phones": ("true", "*", [("a", 2, 9, 1, 1, 2, 1)]),
    "retirement_candidates": ("true", "*", [(2, "a", "critical_rate", 7, 0, 26, 7, 0)]),
    "undialed_clients": (
        "true",
        "client_id earlier_calls month(last_call_ts)",
        [(4, 1, 12)],
    ),
    "campaign_funnel": (
        "grain <> 'mailing'",
        "campaign_id calls answered rpc clients clients_reached",
        [(None, 13, 3, 2, 3, 2), (1, 12, 2, 2, 3, 2), (2, 1, 1, 0, 1, 0)],
    ),
    "campaign_overlap": ("true", "*", [(1, 2, 1, 0, 1 / 3)]),
    "seat_load": (
        "true",
        "month(hour_start) hour(hour_start) conversations busy_secs peak_seats",
        [(4, 10, 1, 70, 1), (7, 10, 1, 10, 1), (7, 11, 2, 40, 2)],
    ),
    "best_hour": (
        "true",
        "client_id best_hour overall_rate",
        [(1, 11, 0.4), (3, 10, 1)],
    ),
    "hour_weekday_profile": (
        "weekday = 5",
        "profile call_hour calls lift",
        [("blocker", 9, 1, None), ("receptive", 10, 2, 1), ("receptive", 11, 1, 2)],
    ),
    "score_drift": (
        "month(snapshot_date) = 8",
        "left(score_class,1) class_share previous_share",
        [
            ("A", 0.25, 1 / 3),
            ("B", 0, 0),
            ("C", 0.5, 0),
            ("D", 0.25, 1 / 3),
            ("E", 0, 1 / 3),
        ],
    ),
    "class_migration": (
        "true",
        "left(from_class,1) left(to_class,1) became_best mean_score_before",
        [
            ("A", "C", 0, 83.8),
            ("D", "C", 0, 32),
            ("E", "D", 0, 9.6),
            ("u", "A", 1, None),
        ],
    ),
    "call_day_scores": (
        "to_date(call_ts) = '2026-07-10'",
        "phone days_since_last_phone days_since_last_client score_final",
        [("a", 81, 15, 85), ("b", 15, 15, 36), ("c", None, None, None)],
    ),
    "fatigue_recency_response": (
        "layer = 'phone'",
        "rest_band pressure_band calls lift",
        [
            ("long_rest", "none", 2, 0),
            ("moderate_rest", "none", 1, 0),
            ("recent", "none", 1, 9),
            ("very_recent", "high", 2, 0),
            ("very_recent", "moderate", 2, 0),
            ("very_recent", "none", 1, 0),
        ],
    ),
    "kpi_hit_rate": (
        "calls > 0",
        "left(score_class,1) calls hit_rate rpc_hit_rate",
        [("A", 1, 0, 0), ("D", 1, 1, 0), ("E", 1, 0, 0), ("u", 1, 1, 1)],
    ),
    "kpi_rpc_by_rank": (
        "true",
        "several_phones rank_group calls hit_rate rpc_share",
        [(False, "1", 1, 0, None), (True, "1", 1, 0, None), (True, "2", 1, 1, None)],
    ),
    "score_discrimination": (
        "target = 'answered' AND predictor <> 'score_phone'",
        "predictor auc ks",
        [
            ("answer_rate_phone", 0.25, 0.5),
            ("score_client", 0.75, 0.5),
            ("score_final", 0.5, 0.5),
        ],
    ),
    "cutoff_tradeoff": (
        "cutoff IN (9, 10, 84)",
        "cutoff pairs_kept clients_kept hit_rate calls_saved_share",
        [(9, 3, 2, 1 / 3, 0), (10, 2, 1, 0.5, 1 / 3), (84, 0, 0, None, 1)],
    ),
    "weight_grid_backtest": (
        "is_current",
        "brier",
        [(0.838**2 + 0.68**2 + 0.096**2) / 3],
    ),
    "fallback_effect": ("misses > 0", "*", [("second_phone", 1, 1, 0, 1)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_values(spark, example, name):
    condition, columns, expected = EXPECTED[name]
    actual_df = (
        JOBS[name](spark, example).filter(condition).selectExpr(*columns.split())
    )
    assert values(actual_df, *actual_df.columns) == list(map(pytest.approx, expected))


def test_rest_forecast_returns_exact_recovery_date(spark, tables):
    """At a 50% answer rate, the score is 52 or 56 before the recovery date and 60 from then on."""
    call_times_by_client = {
        1: ["2026-02-01", "2026-07-25"],
        2: ["2026-02-01", "2026-07-31 09:00"],
        3: ["2026-02-01", "2026-09-01"],
        4: ["2026-07-05 12:00", "2026-07-15"],
        5: ["2026-07-05 11:59", "2026-07-15"],
        6: ["2026-07-30"],
    }
    calls = [
        call(call_ts, answered, client_id=client)
        for client, call_times in call_times_by_client.items()
        for answered, call_ts in enumerate(call_times)
    ]
    forecast_df = rest_forecast(spark, tables(call_log=calls), cutoff=58)
    assert values(forecast_df, "client_id", "recovery_date", "exclusion") == [
        (1, date(2026, 8, 8), "temporary"),
        (2, date(2026, 8, 14), "temporary"),
        (3, date(2026, 9, 15), "temporary"),
        (4, date(2026, 8, 5), "temporary"),
        (5, date(2026, 8, 4), "temporary"),
        (6, None, "permanent"),
    ]


def test_scorecard_excludes_future_days_from_attempt_reduction(spark, tables):
    days = range(date(2026, 5, 1).toordinal(), date(2026, 7, 11).toordinal())
    data_dir = tables(call_log=[call(datetime.fromordinal(day)) for day in days])
    settings = replace(DEFAULTS, as_of=datetime(2026, 7, 11))
    kpis = dict(values(kpi_scorecard(spark, data_dir, settings), "kpi", "kpi_value"))
    assert kpis["attempt_reduction"] == 0
    with pytest.raises(ValueError, match="must end by"):
        kpi_scorecard(spark, data_dir, settings, period=settings.month)


@pytest.mark.parametrize(("right_party_hits", "rate"), [(False, 1), (True, 0.5)])
def test_scorecard_can_restrict_hits_to_right_party_contacts(
    spark, tables, right_party_hits, rate
):
    july_calls = [
        call(connected=1),
        call(connected=1, process_type_id=RIGHT_PARTY_CODE),
    ]
    data_dir = tables(call_log=[call("2026-02-01", 1), *july_calls])
    scorecard_df = kpi_scorecard(spark, data_dir, right_party_hits=right_party_hits)
    assert dict(values(scorecard_df, "kpi", "kpi_value"))["hit_rate_a"] == rate
