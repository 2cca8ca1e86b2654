"""End-to-end tests for the daily jobs, from raw inputs to the directories the dialer reads."""

from datetime import datetime
from pathlib import Path

import pytest

from ringrank.plans import daily, daily_sql, loading
from ringrank.plans.scoring import contact_scores, phone_metrics
from ringrank.sources.outputs import read_stored_table
from ringrank.sources.tables import TIME_ZONE_SETTING, SchemaError, read_table
from tests.support import (
    assert_same_rows,
    call,
    change,
    read_files,
    run_sql,
    scans_of,
    spark_settings,
    stopped_at_commit,
    values,
)


def _make_export_line(line_id: int, call_id: int, phone: str) -> dict:
    """Build a synthetic export line."""
    raw_line = f"{call_id};1;{phone};2026-07-01 10:00:00;1;5;1;1;1"
    return {"line_id": line_id, "file_name": "site.txt", "raw_line": raw_line}


def test_queues_share_one_scan_and_are_written_in_order(
    spark, awkward, crowded, output
):
    with scans_of(spark, "call_log") as scans:
        result = daily.daily_queue_run(spark, awkward, output_dir=output).toArrow()
    assert len(scans) == 1
    output_dirs = {file.parent for file in Path(output).rglob("*.parquet")}
    queues = [
        read_files(directory)
        for directory in output_dirs
        if "scores" not in directory.parts
    ]
    assert len(queues) == len(set(values(result, "queue_name", "list_name")))
    for entries in queues:
        assert [row["queue_position"] for row in entries] == list(
            range(1, len(entries) + 1)
        )


def test_builds_queues_from_stored_scores_without_call_log(spark, tables, output):
    data_dir = tables(call_log=[call(connected=1), call(client_id=2)])
    contact_scores(spark, data_dir, output_dir=output)
    options = {"classes": ["D"], "cutoffs": {"night": 85}, "scores_dir": output}
    queues_df = daily.daily_queue_run(spark, tables(call_log=None), **options)
    assert values(
        queues_df, "queue_name", "list_name", "queue_position", "client_id"
    ) == [
        ("capacity_queues", "night", 1, 1),
        ("daily_dialer_feed", None, 1, 2),
        ("queue_best_phone", None, 1, 1),
        ("queue_best_phone", None, 2, 2),
        ("queue_high_priority", None, 1, 1),
        ("queue_top_phones", None, 1, 1),
        ("queue_top_phones", None, 2, 2),
    ]


def test_reload_preserves_applied_updates_and_deletes(spark, tables, output):
    calls = [call(f"2026-0{month}-01", phone=f"log{month}") for month in range(1, 5)]
    unchanged, corrected, deleted, edited = calls
    lines = [
        _make_export_line(1, unchanged["call_id"], "outranked"),
        _make_export_line(2, -1, "export"),
        _make_export_line(3, -2, "gone"),
    ]
    feed = [
        change(
            8, "update", {**corrected, "phone": "new", "call_ts": datetime(2026, 6, 1)}
        ),
        change(9, "delete", deleted),
        change(7, "delete", {"call_id": -2}),
    ]
    initial_dir = tables(
        call_log=calls,
        call_extract=[*lines, _make_export_line(4, -3, "a;b")],
        call_feed=feed,
    )
    scores = daily.maintained_log_scores(spark, initial_dir, output_dir=output)
    assert values(scores, "phone") == ["export", "log1", "log4", "new"]
    initial_files = set(read_stored_table(spark, f"{output}/log").inputFiles())

    reload_dir = tables(
        call_log=[
            unchanged,
            corrected,
            deleted,
            {**edited, "phone": "edited", "call_ts": None},
        ],
        call_extract=[*lines, _make_export_line(5, -1, "resent")],
        call_feed=[change(1, "update", corrected), change(2, "insert", deleted)],
    )
    scores = daily.maintained_log_scores(spark, reload_dir, output_dir=output)
    assert values(scores, "phone", "attempts_phone") == [
        ("log1", 1),
        ("new", 1),
        ("resent", 1),
    ]
    unchanged_files = initial_files & set(
        read_stored_table(spark, f"{output}/log").inputFiles()
    )
    assert sorted(Path(file).parent.name[-5:] for file in unchanged_files) == [
        "01-01",
        "06-01",
    ]
    assert values(read_stored_table(spark, f"{output}/quarantine"), "line_id") == [4]
    assert read_files(f"{output}/feed/run_date=2026-08-15")[0]["phone"] == "resent"


def test_recovers_from_failure_at_each_step(spark, awkward, output):
    for commit_number in (2, 3, 2):
        with stopped_at_commit(commit_number):
            daily.maintained_log_scores(spark, awkward, output_dir=output)
    scores = daily.maintained_log_scores(spark, awkward, output_dir=output)
    assert_same_rows(scores, run_sql(awkward, daily_sql.MAINTAINED_LOG_SCORES))


def test_scoring_landed_log_uses_current_rows_and_prunes_partitions(spark, tables):
    out_of_scope = call("2025-06-01")
    first = call()
    second = call()
    landing_dir = tables(call_log=None)
    for calls in (
        [out_of_scope, first],
        [out_of_scope, {**first, "connected": 1}, second],
    ):
        source_dir = tables(call_log=calls)
        loading.call_log_landing(
            spark, source_dir, output_dir=f"{landing_dir}/call_log.parquet"
        )
    with scans_of(spark, "call_log") as scans:
        actual = phone_metrics(spark, landing_dir).toArrow()
    assert_same_rows(actual, phone_metrics(spark, source_dir))
    assert (
        ">= 2026-01-01" in scans[0].partition("PartitionFilters")[2].partition("]")[0]
    )


def test_merged_and_loaded_tables_can_be_scored(spark, tables, output):
    retained, deleted = calls = [call(phone="kept"), call(phone="deleted")]
    feed = [change(1, "delete", deleted)]
    lines = [_make_export_line(1, -1, "export")]
    data_dir = tables(call_log=calls, call_feed=feed, call_extract=lines)
    loading.call_log_merge(spark, data_dir, output_dir=f"{output}/merged")
    loading.call_extract_load(spark, data_dir, output_dir=output)
    for table, phone in (("merged", retained["phone"]), ("calls", "export")):
        scores = contact_scores(spark, data_dir, log_dir=f"{output}/{table}")
        assert values(scores, "phone") == [phone]


def test_reads_booleans_and_tz_aware_timestamps_with_configured_time_zone(
    spark, tables
):
    calls = read_table(spark, tables(call_log=[call()]), "call_log")
    data_dir = tables(call_log=None)
    # Ambiguous in the session time zone: the second 01:30 during the DST fall-back transition.
    timestamp_expr = "TIMESTAMP '2026-11-01 06:30:00Z' AS call_ts"
    source_df = calls.selectExpr(
        "* EXCEPT (call_ts, connected)", timestamp_expr, "true AS connected"
    )
    source_df.write.parquet(f"{data_dir}/call_log.parquet")
    with pytest.raises(SchemaError, match=TIME_ZONE_SETTING):
        read_table(spark, data_dir, "call_log")
    with spark_settings(spark, {TIME_ZONE_SETTING: "America/Sao_Paulo"}):
        scores = daily.maintained_log_scores(spark, data_dir)
    assert values(scores, "last_call_ts", "answered_phone") == [
        (datetime(2026, 11, 1, 3, 30), 1)
    ]
