"""Tests for the scoring job using small, handwritten call logs."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ringrank import DEFAULTS, Layer, Weights
from ringrank.operators import code_history, quality
from ringrank.plans import quality_sql, scoring
from ringrank.plans.quality import rpc_at_call_time
from ringrank.plans.scoring_sql import CALL_OUTCOMES, SCORE_LAYERS
from ringrank.sources.outputs import read_stored_table
from tests.support import (
    OTHER_CODE,
    PHONE,
    RIGHT_PARTY_CODE,
    assert_same_rows,
    call,
    read_files,
    run_sql,
    values,
)


def test_scope_and_window_have_inclusive_start_and_no_upper_bound(spark, tables):
    call_times = [
        None,
        "2025-12-31 23:59:59.999999",
        "2026-01-01 00:00",
        "2026-07-01 11:59:59.999999",
        "2026-07-01 12:00",
        "2026-08-02 09:00",
    ]
    metrics_df = scoring.phone_metrics(
        spark, tables(call_log=[call(time) for time in call_times])
    )
    columns = ["attempts_phone", "attempts_30d_phone", "days_since_last_phone"]
    assert values(metrics_df, *columns) == [(4, 2, -2)]


def test_days_since_last_call_counts_calendar_days(spark, tables):
    settings = replace(DEFAULTS, as_of=datetime(2026, 7, 31, 0, 1))
    metrics_df = scoring.phone_metrics(
        spark, tables(call_log=[call("2026-07-30 23:59")]), settings
    )
    assert values(metrics_df, "days_since_last_phone") == [1]


def test_mean_talk_time_ignores_nulls_and_truncates_toward_zero(spark, tables):
    durations = {1: [None, 10, 15], 2: [-10, -15], 3: [None]}
    calls = [
        call(connected=1, client_id=c, connected_secs=s)
        for c in durations
        for s in durations[c]
    ]
    metrics_df = scoring.phone_metrics(
        spark, tables(call_log=[*calls, call(connected_secs=900)])
    )
    assert values(metrics_df, "client_id", "avg_connected_secs_phone") == [
        (1, 12),
        (2, -12),
        (3, 0),
    ]


def test_duplicate_codes_fan_out_calls_unless_deduplicated(spark, tables):
    data_dir = tables(
        call_log=[
            call(connected=1, process_type_id=RIGHT_PARTY_CODE),
            call(connected=1),
        ],
        aux_config=[
            *[{"record_id": RIGHT_PARTY_CODE, "field_id": 2126}] * 2,
            {"record_id": OTHER_CODE, "field_id": 7},
        ],
    )
    columns = ["attempts_phone", "rpc_phone"]
    assert values(scoring.contact_scores(spark, data_dir), *columns) == [(3, 2)]
    assert values(scoring.contact_scores_distinct_codes(spark, data_dir), *columns) == [
        (2, 1)
    ]


def test_drops_null_clients_but_keeps_null_phones_and_unmatched_clients(spark, tables):
    calls = [
        call(client_id=None),
        call(phone=None),
        call(phone=f"{PHONE}  "),
        call(client_id=2),
    ]
    data_dir = tables(
        call_log=calls, client_register=[{"client_id": 1, "client_code": "one"}]
    )
    scores_df = scoring.contact_scores(spark, data_dir)
    assert values(
        scores_df, "client_id", "client_code", "phone", "phone_rank", "phones_client"
    ) == [
        (1, "one", None, 1, 2),
        (1, "one", PHONE, 2, 2),
        (2, None, PHONE, 1, 1),
    ]


def test_ranking_applies_tiebreakers_in_order(spark, tables):
    times_by_phone = {
        "rested longer": ["2026-02-01"],
        "tried more": ["2026-03-01", "2026-03-01"],
        "Twin": ["2026-03-01"],
        "twin": ["2026-03-01"],
        "called later": ["2026-04-01"],
    }
    calls = [
        call(time, phone=phone)
        for phone in times_by_phone
        for time in times_by_phone[phone]
    ]
    ranking_df = scoring.phone_ranking(spark, tables(call_log=calls))
    expected = list(zip([1, 2, 3, 4, 5], [1, 2, 3, 3, 5], times_by_phone))
    assert values(ranking_df, "phone_rank", "shared_rank", "phone") == expected


def test_scores_match_reference_sql_exactly(spark, large):
    layers_df = scoring.score_layers(spark, large)
    assert values(layers_df, *layers_df.columns) == values(
        run_sql(large, SCORE_LAYERS), *layers_df.columns
    )


def test_scoring_formula_is_fully_configurable(spark, tables):
    settings = replace(
        DEFAULTS,
        since=datetime(2026, 3, 1),
        as_of=datetime(2026, 3, 20),
        window_days=7,
        right_party_field=9,
        weights=Weights(Layer(0.5, 0.5, 0.5, 0.0), Layer(0.5, 0.0, 0.0, 1.0)),
        recency_limits=(9, 5, 2),
        client_fatigue_limits=(3, 2, 1),
        class_limits=(55, 50, 45, 40),
    )
    data_dir = tables(
        call_log=[call("2026-02-28"), call("2026-03-02", 1), call("2026-03-15")],
        aux_config=[{"record_id": OTHER_CODE, "field_id": 9}],
    )
    row = scoring.contact_scores(spark, data_dir, settings).first()
    assert (row.attempts_phone, row.attempts_30d_phone, row.rpc_phone) == (2, 1, 1)
    assert (row.score_phone, row.score_client) == pytest.approx(
        (0.5 * 0.5 + 0.5 * 0.7, 0.6)
    )
    assert row.score_class[0] == "A"


def test_output_is_sorted_and_rerun_overwrites_only_its_date_partition(
    spark, awkward, tables, output, crowded
):
    previous_settings = replace(DEFAULTS, as_of=datetime(2026, 7, 30))
    previous_scores = scoring.contact_scores(
        spark, awkward, previous_settings, output_dir=output
    ).toArrow()
    scoring.contact_scores(spark, awkward, output_dir=output)
    partition_path = f"{output}/run_date=2026-07-31"
    scores = [row["score_final"] for row in read_files(partition_path)]
    assert len(scores) == previous_scores.num_rows and scores == sorted(
        scores, reverse=True
    )

    scoring.contact_scores(spark, tables(call_log=[call()]), output_dir=output)
    assert read_stored_table(spark, partition_path).count() == 1
    assert_same_rows(
        read_stored_table(spark, f"{output}/run_date=2026-07-30"), previous_scores
    )


def test_cleaning_normalizes_valid_phones_and_quarantines_invalid_phones(
    spark, tables, output
):
    phone_variants = [PHONE, f"0{PHONE}", "(11) 8765-4321"]
    invalid_phones = [None, "12345  ", "9" * 11]
    calls = [call(phone=phone) for phone in phone_variants + invalid_phones] + [
        call("2025-06-01", phone="old")
    ]
    scores_df = scoring.contact_scores_clean_phones(
        spark, tables(call_log=calls), output_dir=output
    )
    assert values(scores_df, "phone", "attempts_client") == [(PHONE, 3)]
    assert (
        values(
            read_stored_table(spark, f"{output}/quarantine/run_date=2026-07-31"),
            "phone",
        )
        == invalid_phones
    )


@pytest.mark.parametrize(
    ("check", "damage"),
    [
        ("unique_pair", lambda df: df.withColumn("phone", F.lit(None).cast("string"))),
        ("count_order", lambda df: df.withColumn("rpc_client", F.lit(9))),
        ("rate_range", lambda df: df.withColumn("rpc_rate_phone", F.lit(float("nan")))),
        (
            "score_range",
            lambda df: df.withColumn("score_final", F.lit(None).cast("double")),
        ),
        ("rank_range", lambda df: df.withColumn("phone_rank", F.lit(3))),
        ("one_best", lambda df: df.withColumn("is_best_phone", F.lit(0))),
    ],
)
def test_invariant_violation_raises(spark, tables, check, damage):
    scores_df = scoring.contact_scores(
        spark, tables(call_log=[call(), call(phone="other")])
    )
    with pytest.raises(quality.InvariantError, match=rf"checks: {check} \(2 rows\)$"):
        quality.enforce_invariants(damage(scores_df))


def test_join_fallback_for_large_code_list_matches_reference_sql(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("ringrank.operators.outcomes.MAX_INLINE_CODES", 2)
    assert_same_rows(
        scoring.call_outcomes(spark, awkward), run_sql(awkward, CALL_OUTCOMES)
    )


def test_sort_fallback_for_large_edit_history_matches_reference_sql(
    spark, awkward, crowded, monkeypatch
):
    monkeypatch.setattr(code_history, "MAX_BROADCAST_EDITS", 2)
    expected = run_sql(awkward, quality_sql.RPC_AT_CALL_TIME)
    assert_same_rows(rpc_at_call_time(spark, awkward), expected)
