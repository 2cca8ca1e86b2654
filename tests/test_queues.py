"""Tests for queue ordering, options and output layout."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ringrank import DEFAULTS
from ringrank.plans import queues
from ringrank.plans.common_sql import SCORED, snapshot_sql
from ringrank.sources.files import Location
from ringrank.sources.outputs import OverwriteTable, read_stored_table
from tests.support import (
    assert_same_rows,
    call,
    read_files,
    collect_records,
    run_sql,
    stopped_at_commit,
    values,
)


def _run_date_partition_path(output_dir: str) -> str:
    return f"{output_dir}/run_date=2026-07-31"


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (queues.queue_best_phone, lambda row: -row["score_final"]),
        (queues.queue_high_priority, lambda row: -row["score_final"]),
        (queues.queue_top_phones, lambda row: (row["client_id"], row["phone_rank"])),
        (queues.phone_gap, lambda row: -row["gap"]),
    ],
)
def test_queues_are_sorted(spark, small, crowded, job, key):
    rows = collect_records(job(spark, small))
    assert len(rows) > 5 and rows == sorted(rows, key=key)


def test_feed_files_preserve_queue_order(spark, small, crowded, output):
    feed_df = queues.daily_dialer_feed(spark, small, output_dir=output)
    assert len(feed_df.inputFiles()) > 1
    positions = [
        row["queue_position"] for row in read_files(_run_date_partition_path(output))
    ]
    assert positions == list(range(1, feed_df.count() + 1))


@pytest.mark.parametrize(
    ("job", "name", "position"),
    [
        (queues.capacity_queues, "capacity_level", "queue_position"),
        (queues.message_priority_queue, "product", "send_position"),
        (queues.campaign_dial_lists, "campaign_id", "list_position"),
    ],
)
def test_writes_one_sorted_partition_per_list(
    spark, awkward, crowded, output, job, name, position
):
    list_names = set(values(job(spark, awkward, output_dir=output), name))
    partition_dirs = list(Path(_run_date_partition_path(output)).glob("list=*"))
    assert len(partition_dirs) == len(list_names) > 1
    for rows in map(read_files, partition_dirs):
        assert len({row[name] for row in rows}) == 1
        assert [row[position] for row in rows] == list(range(1, len(rows) + 1))


def test_interrupted_feed_is_not_visible_and_rerun_preserves_other_dates(
    spark, small, output
):
    previous_settings = replace(DEFAULTS, as_of=datetime(2026, 7, 30, 12))
    previous_feed = queues.daily_dialer_feed(
        spark, small, previous_settings, output_dir=output
    ).toArrow()
    with stopped_at_commit(1):
        queues.daily_dialer_feed(spark, small, output_dir=output)
    assert not OverwriteTable(spark, f"{output}/run_date=2026-07-31").exists()

    feed_df = queues.daily_dialer_feed(
        spark, small, top_n=3, classes=["D"], output_dir=output
    )
    expected_sql = f"""SELECT client_id, phone FROM ({SCORED})
        WHERE score_class[1] = 'D' AND phone_rank <= 3"""
    assert_same_rows(feed_df.select("client_id", "phone"), run_sql(small, expected_sql))
    assert_same_rows(
        read_stored_table(spark, f"{output}/run_date=2026-07-30"), previous_feed
    )


def test_direct_parquet_read_never_sees_duplicate_or_partial_output(
    spark, tables, output, monkeypatch
):
    first_dir, second_dir = (
        tables(call_log=[call(connected=1, client_id=n)]) for n in (1, 2)
    )

    def read_client_ids() -> list[int]:
        files = Path(_run_date_partition_path(output)).rglob("*.parquet")
        return [
            n
            for file in files
            for n in pq.ParquetFile(file).read()["client_id"].to_pylist()
        ]

    for _ in range(2):
        queues.daily_dialer_feed(spark, first_dir, output_dir=output)
    with stopped_at_commit(1):
        queues.daily_dialer_feed(spark, second_dir, output_dir=output)
    assert read_client_ids() == values(spark.read.parquet(output), "client_id") == [1]

    def move_then_fail(source, target, original_move=Location.move_to):
        original_move(source, target)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Location, "move_to", move_then_fail)
        queues.daily_dialer_feed(spark, second_dir, output_dir=output)
    assert not Path(_run_date_partition_path(output)).exists()
    queues.daily_dialer_feed(spark, second_dir, output_dir=output)
    assert read_client_ids() == [2]


def test_externally_created_directory_is_not_overwritten(spark, empty, output):
    Path(_run_date_partition_path(output), "theirs").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        queues.daily_dialer_feed(spark, empty, output_dir=output)
    assert Path(_run_date_partition_path(output), "theirs").exists()


def test_combined_score_uses_contact_weight(spark, small):
    for row in collect_records(
        queues.message_priority_queue(spark, small, contact_weight=0.8)
    ):
        expected = 0.8 * row["score_final"] + 20 * row["propensity"]
        assert row["combined_score"] == pytest.approx(expected)


def test_applying_delta_to_old_snapshot_yields_new_snapshot(spark, medium):
    def get_best_phones(day: str) -> dict:
        query = f"FROM ({snapshot_sql(day)}) WHERE phone_rank = 1 AND score_final >= 40"
        rows = values(run_sql(medium, query), "client_id", "phone", "score_class")
        return {client: tuple(entry) for client, *entry in rows}

    entries = get_best_phones("2026-07-01")
    for row in collect_records(queues.dialer_feed_delta(spark, medium, days_back=30)):
        assert entries.pop(row["client_id"], (None, None)) == (
            row["old_phone"],
            row["old_class"],
        )
        if row["change_kind"] != "remove":
            entries[row["client_id"]] = (row["new_phone"], row["new_class"])
    assert entries == get_best_phones("2026-07-31")
