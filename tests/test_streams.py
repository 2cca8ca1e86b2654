"""Test that streaming tables stay correct as files arrive, despite restarts and late data."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from ringrank import DEFAULTS
from ringrank.plans import streams, streams_sql
from ringrank.plans.catalog import JOBS
from ringrank.sources.outputs import KeyedTable, Ledger
from ringrank.streaming.arrivals import BATCH_BYTES_SETTING, read_stream
from ringrank.streaming.counters import track_call_states
from tests.awkward import generate_edge_case_tables
from tests.support import (
    PHONE,
    assert_same_rows,
    call,
    change,
    run_sql,
    spark_settings,
    stopped_at_commit,
    values,
    write_rows,
)

STREAMING_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == streams.__name__
]
STREAM_SOURCE_TABLES = ("call_log", "call_feed", "message_log")


def _append_file_atomically(data_dir: str, table_name: str, rows: list[dict]) -> None:
    """Append a file to a table, staged under a hidden name so streams never read a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    write_rows(table_dir / "_draft", table_name, rows)
    (table_dir / "_draft").rename(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
    )


def _run_reference_query(data_dir: str, job_name: str):
    return run_sql(data_dir, getattr(streams_sql, job_name.upper()))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_table_matches_reference_after_each_incremental_load(
    spark, tables, output, monkeypatch, name
):
    monkeypatch.setattr(Ledger, "max_folders", 1)
    rows_by_table = generate_edge_case_tables(seed=2)
    if name == "stream_hit_rate":
        # The first run fixes the start-of-month score classes, so load pre-July calls first.
        july_start = datetime(2026, 7, 1)
        rows_by_table["call_log"].sort(
            key=lambda row: (row["call_ts"] or datetime.min) >= july_start
        )
    data_dir = tables(**{**rows_by_table, **dict.fromkeys(STREAM_SOURCE_TABLES)})
    for start, end in [(0, 0.6), (0.6, 0.98), (0.98, 1)]:
        for table in STREAM_SOURCE_TABLES:
            num_rows = len(rows_by_table[table])
            _append_file_atomically(
                data_dir,
                table,
                rows_by_table[table][int(start * num_rows) : int(end * num_rows)],
            )
        assert_same_rows(
            JOBS[name](spark, data_dir, output_dir=output),
            _run_reference_query(data_dir, name),
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_input_is_processed_exactly_once_across_restarts(spark, awkward, output, name):
    for commit in (3, 2):
        with stopped_at_commit(commit):
            JOBS[name](spark, awkward, output_dir=output)
    assert_same_rows(
        JOBS[name](spark, awkward, output_dir=output),
        _run_reference_query(awkward, name),
    )
    assert KeyedTable(spark, f"{output}/table").note("batch") == 2


@pytest.mark.parametrize("name", ["stream_hourly_funnel", "stream_hit_rate"])
def test_failure_after_merge_does_not_double_count_batch(
    spark, awkward, output, monkeypatch, name
):
    original_merge = KeyedTable.merge

    def merge_then_fail(table, *args, batch):
        original_merge(table, *args, batch=batch)
        if batch == 1:
            raise OSError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patched.setattr(KeyedTable, "merge", merge_then_fail)
        JOBS[name](spark, awkward, output_dir=output)
    assert_same_rows(
        JOBS[name](spark, awkward, output_dir=output),
        _run_reference_query(awkward, name),
    )


def test_as_of_can_change_only_for_tables_that_do_not_depend_on_it(
    spark, tables, output
):
    data_dir = tables(call_log=[call()])
    later_settings = replace(DEFAULTS, as_of=datetime(2026, 9, 1))
    for settings in (DEFAULTS, later_settings):
        streams.stream_rolling_pressure(
            spark, data_dir, settings, output_dir=f"{output}/free"
        )
    streams.stream_best_phone(spark, data_dir, output_dir=f"{output}/bound")
    with pytest.raises(ValueError, match="use a new output folder"):
        streams.stream_best_phone(
            spark, data_dir, later_settings, output_dir=f"{output}/bound"
        )


@pytest.mark.parametrize("name", ["stream_best_phone", "stream_saturation_alerts"])
def test_batches_too_large_to_broadcast_match_reference(
    spark, awkward, no_broadcasts, monkeypatch, name
):
    monkeypatch.setattr("ringrank.streaming.history._LISTED_CLIENTS", 1)
    assert_same_rows(JOBS[name](spark, awkward), _run_reference_query(awkward, name))


@pytest.mark.parametrize("name", ["stream_dial_sessions", "stream_saturation_alerts"])
def test_retracted_rows_do_not_reappear_in_later_batches(spark, awkward, name):
    assert_same_rows(
        JOBS[name](spark, awkward, batches=7), _run_reference_query(awkward, name)
    )


def test_running_stream_picks_up_new_files(spark, tables, output):
    data_dir = tables(call_feed=None)
    call_row = call()
    _append_file_atomically(data_dir, "call_feed", [change(2, "delete", call_row)])
    live_table = track_call_states(
        read_stream(spark, data_dir, "call_feed", output, batches=1), output
    )
    query = live_table.start(processingTime="0 seconds")
    try:
        query.processAllAvailable()
        _append_file_atomically(
            data_dir,
            "call_feed",
            [change(1, "insert", call_row), change(2, "delete", call_row)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(live_table.read(), "is_deleted", "phone", "changes") == [
        (True, None, 2)
    ]


def test_late_call_merges_two_sessions(spark, tables, output):
    data_dir = tables(call_log=None)
    session_sizes = []
    for call_times in (["10:00", "11:00", "11:30", "12:00:01"], ["10:30"]):
        _append_file_atomically(
            data_dir, "call_log", [call(f"2026-03-02 {time}") for time in call_times]
        )
        sessions_df = streams.stream_dial_sessions(spark, data_dir, output_dir=output)
        session_sizes.append(
            [row[1:] for row in values(sessions_df, "session_start", "calls", "phones")]
        )
    assert session_sizes == [[(1, 1), (2, 1), (1, 1)], [(4, 1), (1, 1)]]


def test_late_call_shifts_alert_timestamp(spark, tables, output):
    data_dir = tables(call_log=None)
    alert_days = []
    for days in ([11, 12, 13, 14, 15, 16], [1]):
        _append_file_atomically(
            data_dir, "call_log", [call(f"2026-03-{day:02d}") for day in days]
        )
        alerts_df = streams.stream_saturation_alerts(spark, data_dir, output_dir=output)
        alert_days.append([time.day for time in values(alerts_df, "call_ts")])
    assert alert_days == [[16], [15]]


def test_late_message_joins_previously_ingested_followup_calls(spark, tables, output):
    data_dir = tables(call_log=None, message_log=None)
    sent_ts = datetime(2026, 3, 2, 10)
    deadline = datetime(2026, 3, 3, 10)
    call_times = [sent_ts, deadline, deadline.replace(microsecond=1), "2026-09-01"]
    _append_file_atomically(
        data_dir, "call_log", [call(time, 1) for time in call_times]
    )
    _append_file_atomically(data_dir, "message_log", [])
    streams.stream_message_followup(spark, data_dir, output_dir=output)
    message = {
        "message_id": 1,
        "client_id": 1,
        "phone": f"{PHONE} ",
        "sent_ts": sent_ts,
    }
    _append_file_atomically(data_dir, "message_log", [message, message])
    followup_df = streams.stream_message_followup(spark, data_dir, output_dir=output)
    assert values(followup_df, "phone", "calls", "first_answer_ts") == [
        (PHONE, 1, deadline)
    ]


def test_single_file_source_must_be_append_only(spark, tables, output):
    calls = [call(), call(), call()]
    data_dir = tables()
    for rows in (calls[:1], calls, calls):
        write_rows(Path(data_dir, "call_log.parquet"), "call_log", rows)
        funnel_df = streams.stream_hourly_funnel(
            spark, data_dir, batches=1, output_dir=output
        )
        assert values(funnel_df, "calls") == [len(rows)]
    write_rows(Path(data_dir, "call_log.parquet"), "call_log", calls[1:])
    with pytest.raises(ValueError, match="were changed since"):
        streams.stream_hourly_funnel(spark, data_dir, output_dir=output)


@pytest.mark.parametrize(
    "name", ["stream_hourly_funnel", "stream_hit_rate", "stream_dial_sessions"]
)
def test_stream_can_start_on_empty_directory(spark, tables, output, name):
    data_dir = tables(call_log=None)
    Path(data_dir, "call_log.parquet").mkdir()
    assert JOBS[name](spark, data_dir, output_dir=output).count() == 0
    _append_file_atomically(data_dir, "call_log", [call()])
    assert values(JOBS[name](spark, data_dir, output_dir=output), "calls") == [1]


def test_batches_respect_byte_limit(spark, tables, output):
    data_dir = tables(call_log=None)
    for _ in range(4):
        _append_file_atomically(data_dir, "call_log", [call()])
    file_size = Path(data_dir, "call_log.parquet", "1.parquet").stat().st_size
    with spark_settings(spark, {BATCH_BYTES_SETTING: str(file_size * 5 // 2)}):
        funnel_df = streams.stream_hourly_funnel(
            spark, data_dir, batches=1, output_dir=output
        )
    assert values(funnel_df, "calls") == [4]
    assert KeyedTable(spark, f"{output}/table").note("batch") == 1


@pytest.mark.parametrize("name", ["stream_dial_sessions", "stream_best_phone"])
def test_late_call_reads_only_affected_history_partition(
    spark, tables, output, monkeypatch, name
):
    data_dir = tables(call_log=None)
    original_read = Ledger.read
    input_files = []
    initial_calls = [
        call(f"2026-0{month}-15", client_id=n)
        for month in range(1, 8)
        for n in range(40)
    ]
    _append_file_atomically(data_dir, "call_log", initial_calls)
    JOBS[name](spark, data_dir, output_dir=output)

    def read_and_record_files(table, parts=None):
        input_files.extend(original_read(table, parts).inputFiles())
        return original_read(table, parts)

    monkeypatch.setattr(Ledger, "read", read_and_record_files)
    _append_file_atomically(data_dir, "call_log", [call("2026-01-15 00:10")])
    assert_same_rows(
        JOBS[name](spark, data_dir, output_dir=output),
        _run_reference_query(data_dir, name),
    )
    assert len({Path(file).parent.name for file in input_files}) == 1
    assert (
        len({partition.name for partition in Path(output, "history").glob("*/part=*")})
        >= 4
    )
