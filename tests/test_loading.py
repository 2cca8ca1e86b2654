"""Test table loads for failure recovery, idempotency and late-arriving data."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from ringrank import DEFAULTS, Layer, Weights
from ringrank.plans import history, history_sql, loading, loading_sql
from ringrank.plans.scoring import contact_scores
from ringrank.sources.landing import ReconciliationError
from ringrank.sources.outputs import DatePartitionedTable, read_stored_table
from ringrank.sources.tables import read_table
from tests.support import (
    OTHER_CODE,
    assert_same_rows,
    call,
    change,
    run_sql,
    scans_of,
    stopped_at_commit,
    values,
    write_rows,
)


def _get_input_files(spark, table_path: str, path_filter: str = "") -> set[str]:
    return {
        file
        for file in read_stored_table(spark, table_path).inputFiles()
        if path_filter in file
    }


def test_landing_resumes_after_interruption_and_keeps_committed_files(
    spark, tables, output
):
    timestamps = [
        None,
        "2000-01-01",
        *(f"2026-03-0{day} 23:59:59.999999" for day in range(1, 7)),
    ]
    data_dir = tables(call_log=[call(ts, phone=" as is ") for ts in timestamps * 2])
    with stopped_at_commit(3):
        loading.call_log_landing(spark, data_dir, calls_per_commit=4, output_dir=output)
    committed_files = _get_input_files(spark, output)
    assert read_stored_table(spark, output).count() == 8

    loading.call_log_landing(spark, data_dir, calls_per_commit=4, output_dir=output)
    stored_df = read_stored_table(spark, output)
    assert_same_rows(
        stored_df.drop("call_date"), read_table(spark, data_dir, "call_log")
    )
    assert committed_files < _get_input_files(spark, output)
    assert len({Path(file).parent.name for file in stored_df.inputFiles()}) == len(
        timestamps
    )


def test_landing_rerun_rewrites_only_changed_partitions(spark, tables, output):
    unchanged, updated, deleted = (call(f"2026-03-0{day}") for day in (1, 2, 3))
    loading.call_log_landing(
        spark, tables(call_log=[unchanged, updated, deleted]), output_dir=output
    )
    initial_files = _get_input_files(spark, output)
    updated_dir = tables(call_log=[unchanged, {**updated, "connected": 1}])
    summary_df = loading.call_log_landing(spark, updated_dir, output_dir=output)
    assert_same_rows(summary_df, run_sql(updated_dir, loading_sql.CALL_LOG_LANDING))
    assert (
        initial_files & _get_input_files(spark, output)
        == _get_input_files(spark, output, "2026-03-01")
        != set()
    )


def test_landing_raises_on_reconciliation_mismatch(spark, tables, output, monkeypatch):
    original_replace = DatePartitionedTable.replace
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace",
        lambda table, df, _: original_replace(table, df.limit(1)),
    )
    with pytest.raises(ReconciliationError):
        loading.call_log_landing(
            spark, tables(call_log=[call(), call()]), output_dir=output
        )


def _make_export_lines(**raw_lines: str) -> list[dict]:
    """Build synthetic export records, taking each line ID from a keyword such as `line7`."""
    return [
        {
            "line_id": int(name.removeprefix("line")),
            "file_name": "site.txt",
            "raw_line": text,
        }
        for name, text in raw_lines.items()
    ]


def test_malformed_lines_are_quarantined_with_reason(spark, tables, output):
    lines = _make_export_lines(
        line1="1;1;x;2026-07-01 10:00:00;1;5;1;1",
        line2="NULL;1;x;2026-07-01 10:00:00;1;5;1;1;1",
        line3="3;1;x;2026-02-30 10:00:00;1;5;1;1;1",
        line4="4;1;x;2026-07-01 10:00:00;2;5;1;1;1",
        line5="5;1;x;2026-07-01 10:00:00;1;9999999999;1;1;1",
        line6="6;;;;;;;;",
    )
    loading.call_extract_load(spark, tables(call_extract=lines), output_dir=output)
    reasons = [
        "wrong number of fields",
        "missing call_id",
        "bad call_ts",
        "bad connected",
    ]
    expected = [
        (*line.values(), reason)
        for line, reason in zip(lines, [*reasons, "bad connected_secs"])
    ]
    quarantine_df = read_stored_table(spark, f"{output}/quarantine")
    assert (
        values(quarantine_df, "line_id", "file_name", "raw_line", "reason") == expected
    )
    assert values(read_stored_table(spark, f"{output}/calls"), "call_id", "phone") == [
        (6, None)
    ]


def test_extract_load_is_idempotent(spark, awkward, output):
    def count_stored_rows() -> list[int]:
        file_sets = (
            _get_input_files(spark, f"{output}/{name}")
            for name in ("calls", "quarantine")
        )
        return [spark.read.parquet(*paths).count() for paths in file_sets]

    first_run = loading.call_extract_load(spark, awkward, output_dir=output).toArrow()
    initial_counts = count_stored_rows()
    assert_same_rows(
        loading.call_extract_load(spark, awkward, output_dir=output), first_run
    )
    assert count_stored_rows() == initial_counts


def test_only_higher_line_id_overwrites_loaded_call(spark, tables, output):
    batches = [
        _make_export_lines(line5="1;;first;;;;;;", line6="2;;first;;;;;;"),
        _make_export_lines(line4="1;;second;;;;;;", line7="2;;second;;;;;;"),
    ]
    for lines in batches:
        status_df = loading.call_extract_load(
            spark, tables(call_extract=lines), output_dir=output
        )
    assert values(status_df, "line_id", "line_status") == [
        (4, "superseded"),
        (7, "loaded"),
    ]
    calls_df = read_stored_table(spark, f"{output}/calls")
    assert values(calls_df, "call_id", "phone") == [(1, "first"), (2, "second")]


def test_merge_is_atomic_and_idempotent(spark, awkward, output):
    with stopped_at_commit(2):
        loading.call_log_merge(spark, awkward, output_dir=output)
    log_df = read_table(spark, awkward, "call_log")
    assert_same_rows(read_stored_table(spark, output).select(*log_df.columns), log_df)
    for _ in range(2):
        merged_df = loading.call_log_merge(spark, awkward, output_dir=output)
        assert_same_rows(merged_df, run_sql(awkward, loading_sql.CALL_LOG_MERGE))


def test_merge_ignores_stale_out_of_order_changes(spark, tables, output):
    deleted, updated = log = [call(), call()]
    feeds = [
        [
            change(5, "delete", deleted),
            change(6, "update", {**updated, "phone": "new"}),
        ],
        [
            change(3, "update", deleted),
            change(4, "update", {**updated, "phone": "stale"}),
        ],
    ]
    for feed in feeds:
        data_dir = tables(call_log=log, call_feed=feed)
        merged_df = loading.call_log_merge(spark, data_dir, output_dir=output)
    assert values(merged_df, "phone", "last_change_id") == [("new", 6)]


def test_rollup_overwrites_only_requested_date_range(spark, tables, output):
    initial_dir = tables(call_log=[call(f"2026-03-0{day}") for day in (1, 2, 3, 5)])
    loading.daily_pair_rollup(spark, initial_dir, output_dir=output)
    updated_dir = tables(
        call_log=[call(f"2026-03-0{day} 23:59") for day in (1, 1, 2, 2, 4, 5, 5)]
    )
    date_range = {"first_date": date(2026, 3, 2), "last_date": date(2026, 3, 4)}
    rollup_df = loading.daily_pair_rollup(
        spark, updated_dir, **date_range, output_dir=output
    )
    attempts = {
        day.day: count for day, count in values(rollup_df, "call_date", "attempts")
    }
    assert attempts == {1: 1, 2: 2, 4: 1, 5: 1}


def test_scoring_from_stored_rollup_needs_only_boundary_dates_from_log(
    spark, tables, output
):
    settings = replace(
        DEFAULTS, since=datetime(2026, 2, 3, 9), as_of=datetime(2026, 4, 4, 15)
    )
    boundary_calls = [
        call(f"2026-{day} {hour}")
        for day in ("02-03", "03-05")
        for hour in ("08", "16")
    ]
    other_calls = [
        call(f"2026-0{n}-20", 1, mailing_id=m)
        for n in (1, 2, 3)
        for m in (n, 8, 9, None)
    ]
    full_log_dir = tables(call_log=boundary_calls + other_calls)
    loading.daily_pair_rollup(spark, full_log_dir, output_dir=output)
    assert_same_rows(
        loading.contact_scores_from_rollup(
            spark, tables(call_log=boundary_calls), settings, rollup_dir=output
        ),
        contact_scores(spark, full_log_dir, settings),
    )


def test_rescore_is_correct_when_feed_is_too_large_to_broadcast(
    spark, awkward, no_broadcasts
):
    expected = run_sql(awkward, loading_sql.INCREMENTAL_RESCORE)
    assert_same_rows(loading.incremental_rescore(spark, awkward), expected)


def test_rescore_recovers_from_interruption_and_is_idempotent(spark, awkward, output):
    with stopped_at_commit(2):
        loading.incremental_rescore(spark, awkward, output_dir=output)
    for _ in range(2):
        scores_df = loading.incremental_rescore(spark, awkward, output_dir=output)
        assert_same_rows(scores_df, run_sql(awkward, loading_sql.INCREMENTAL_RESCORE))


def test_rescore_handles_successive_phone_updates_to_same_call(spark, tables, output):
    unchanged, updated = log = [call("2026-07-25", 1), call(phone="first")]
    feed = []
    for i, phone in enumerate(["second", "third"]):
        feed.append(change(i, "update", {**updated, "phone": phone}))
        as_of = datetime(2026, 8 + i, 10)
        data_dir = tables(call_log=log, call_feed=feed)
        scores_df = loading.incremental_rescore(
            spark, data_dir, refresh_at=as_of, output_dir=output
        )
    final_dir = tables(call_log=[unchanged, {**updated, "phone": "third"}])
    expected = contact_scores(spark, final_dir, replace(DEFAULTS, as_of=as_of))
    assert_same_rows(scores_df.drop("previous_class"), expected)


@pytest.mark.parametrize("moved", ["call_log", "aux_config", "since"])
def test_rescore_matches_full_recompute_when_base_inputs_change(
    spark, tables, output, moved
):
    log = [call("2026-02-01", 1), call("2026-03-01")]
    data_dir = tables(call_log=log)
    settings = DEFAULTS
    loading.incremental_rescore(spark, data_dir, output_dir=output)
    if moved == "since":
        settings = replace(settings, since=datetime(2026, 2, 15))
    else:
        rows_by_table = {
            "call_log": [*log, call("2026-04-01"), call(client_id=2)],
            "aux_config": [{"record_id": OTHER_CODE, "field_id": 2126}],
        }
        write_rows(Path(data_dir, f"{moved}.parquet"), moved, rows_by_table[moved])
    as_of = datetime(2026, 8, 16)
    scores_df = loading.incremental_rescore(
        spark, data_dir, settings, refresh_at=as_of, output_dir=output
    )
    expected = contact_scores(spark, data_dir, replace(settings, as_of=as_of))
    assert_same_rows(scores_df.drop("previous_class"), expected)


def test_rescore_applies_only_new_changes_in_one_scan_without_duplicates(
    spark, tables, output
):
    unchanged, updated, deleted = log = [
        call("2026-02-01", 1),
        call("2026-03-01"),
        call(client_id=2),
    ]
    data_dir = tables(call_log=log)
    loading.incremental_rescore(spark, data_dir, output_dir=output)
    change_events = [
        change(5, "update", {**updated, "phone": "second"}),
        change(7, "delete", deleted),
        change(6, "update", {**updated, "phone": "third "}),
        change(1, "update", deleted),
    ]
    for day, event in enumerate(change_events, 16):
        write_rows(Path(data_dir, "call_feed.parquet"), "call_feed", [event])
        as_of = datetime(2026, 8, day)
        with scans_of(spark, "call_log") as scans:
            loading.incremental_rescore(
                spark, data_dir, refresh_at=as_of, output_dir=output
            )
        assert len(scans) == 1
    scores_df = read_stored_table(spark, output)
    final_dir = tables(call_log=[unchanged, {**updated, "phone": "third"}])
    expected = contact_scores(spark, final_dir, replace(DEFAULTS, as_of=as_of))
    assert_same_rows(scores_df.drop("previous_class"), expected)
    assert spark.read.parquet(*_get_input_files(spark, output)).count() == 2


def test_scoring_falls_back_to_log_when_rollup_is_stale(spark, tables, output):
    log = [
        call("2026-01-10"),
        call("2026-02-10 08:00"),
        call("2026-03-01"),
        call("2026-04-01"),
    ]
    data_dir = tables(call_log=log)
    february_settings = replace(DEFAULTS, since=datetime(2026, 2, 10, 9))
    loading.contact_scores_from_rollup(
        spark, data_dir, february_settings, rollup_dir=output
    )
    updated_log = [
        *log[:-1],
        {**log[-1], "mailing_id": 2},
        call("2026-03-01", 1),
        call("2026-07-30"),
    ]
    for rows in (None, updated_log):
        if rows:
            write_rows(Path(data_dir, "call_log.parquet"), "call_log", rows)
        actual = loading.contact_scores_from_rollup(spark, data_dir, rollup_dir=output)
        assert_same_rows(actual, contact_scores(spark, data_dir))
    with pytest.raises(ValueError, match="other right-party codes"):
        loading.contact_scores_from_rollup(
            spark, tables(aux_config=[]), rollup_dir=output
        )


def test_future_snapshot_is_recomputed_and_changed_weights_are_rejected(
    spark, tables, output
):
    calls = [call("2026-07-05", 1), call("2026-07-20"), call("2026-07-25")]
    for known_calls, as_of in (
        (calls[:1], datetime(2026, 7, 10)),
        (calls, datetime(2026, 8, 10)),
    ):
        data_dir = tables(call_log=known_calls)
        settings = replace(DEFAULTS, as_of=as_of)
        stored_df = history.score_snapshots(
            spark, data_dir, settings, output_dir=output
        )
    assert values(
        stored_df.filter("snapshot_date = '2026-08-01'"), "attempts_phone"
    ) == [3]
    changed_settings = replace(settings, weights=Weights(Layer(0.5), Layer(0.5)))
    with pytest.raises(ValueError, match="other settings"):
        history.score_snapshots(spark, data_dir, changed_settings, output_dir=output)


def test_interrupted_backfill_keeps_committed_partitions(spark, awkward, output):
    with stopped_at_commit(2):
        history.score_snapshots(spark, awkward, dates_per_commit=3, output_dir=output)
    committed_files = _get_input_files(spark, output)
    assert len(DatePartitionedTable(spark, output).dates()) == 3
    resumed_df = history.score_snapshots(
        spark, awkward, dates_per_commit=3, output_dir=output
    )
    assert_same_rows(resumed_df, run_sql(awkward, history_sql.SCORE_SNAPSHOTS))
    assert committed_files < _get_input_files(spark, output)


def test_recomputing_one_snapshot_preserves_other_partitions(spark, tables, output):
    april, may = date(2026, 4, 1), date(2026, 5, 1)
    initial_dir, updated_dir = (
        tables(call_log=[call("2026-03-01") for _ in range(n)]) for n in (1, 2)
    )
    history.score_snapshots(spark, initial_dir, dates=[april, may], output_dir=output)
    history.score_snapshots(
        spark, updated_dir, dates=[may], redo=True, output_dir=output
    )
    stored_df = read_stored_table(spark, output)
    assert values(stored_df, "snapshot_date", "attempts_phone") == [
        (april, 1),
        (may, 2),
    ]
