"""Tests for reading input tables and writing output tables."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from ringrank.plans.quality import source_audit
from ringrank.sources.outputs import (
    DatePartitionedTable,
    KeyedTable,
    Ledger,
    OverwriteTable,
    read_stored_table,
)
from ringrank.sources.schemas import SCHEMAS
from ringrank.sources.scratch import resolve_output_dir, get_shared_dir
from ringrank.sources.tables import (
    SchemaError,
    conform_to_schema,
    read_table,
    create_small_df,
)
from tests.support import assert_same_rows, call, values


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark, tables):
    data_dir = tables(client_register=None)
    pq.write_table(
        pa.table({"client_id": ["1"]}), f"{data_dir}/client_register.parquet"
    )
    message = "client_id is string but must be bigint; column client_code is missing"
    with pytest.raises(SchemaError, match=f"table client_register .*{message}"):
        source_audit(spark, data_dir)


def test_missing_table_error_includes_table_name(spark, tables):
    with pytest.raises(FileNotFoundError, match="call_log.parquet"):
        read_table(spark, tables(call_log=None), "call_log")


def test_narrower_integers_and_extra_columns_are_accepted(spark, tables):
    data_dir = tables(aux_config=None)
    int16_table = pa.table(
        [pa.array([5], pa.int16())] * 3, ["extra", "field_id", "record_id"]
    )
    pq.write_table(int16_table, f"{data_dir}/aux_config.parquet")
    df = read_table(spark, data_dir, "aux_config")
    assert df.schema == SCHEMAS["aux_config"] and values(df, *df.columns) == [(5, 5)]


def test_database_rows_are_conformed_to_schema(spark, tables):
    data_dir = tables(call_log=[call(connected=1), call(connected=None)])
    calls_df = read_table(spark, data_dir, "call_log")
    external_df = calls_df.selectExpr(
        "boolean(connected) AS picked_up",
        "int(call_id) AS CALL_ID",
        "* EXCEPT (connected, call_id)",
    )
    assert_same_rows(
        conform_to_schema(external_df, "call_log", {"picked_up": "connected"}), calls_df
    )


def _mock_session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, **{"conf.get.return_value": configured_dir})


def test_shared_dir_is_read_from_session_config():
    session = _mock_session_without_checkpoints("yarn", "hdfs:///shared")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_mock_session_without_checkpoints(master, None))


def test_default_output_dirs_are_unique(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_failed_write_or_validation_preserves_previous_version(spark, output):
    OverwriteTable(spark, output).publish(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(PySparkException):
        OverwriteTable(spark, output).publish(failing_df)
    with pytest.raises(ValueError):
        OverwriteTable(spark, output).publish(
            spark.range(9), check=Mock(side_effect=ValueError)
        )
    assert values(read_stored_table(spark, output), "id") == [0, 1, 2]


def test_reader_keeps_its_snapshot_after_overwrite(spark, output):
    table = OverwriteTable(spark, output)
    old_df = table.publish(spark.range(3))
    old_dir = table.folder()
    assert values(table.publish(spark.range(1)), "id") == [0]
    assert values(old_df, "id") == [0, 1, 2]
    assert table.unused_folders() == [old_dir] and Path(old_dir).is_dir()


def test_second_concurrent_writer_is_rejected(spark, output):
    first_writer = OverwriteTable(spark, output)
    second_writer = OverwriteTable(spark, output)
    first_writer.publish(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish(spark.range(2))
    assert read_stored_table(spark, output).count() == 1


def test_reading_missing_stored_table_raises(spark, output):
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        read_stored_table(spark, output)


def test_date_partitions_are_overwritten_and_cleared_independently(spark, output):
    jan_1, jan_2, jan_3 = (date(2026, 1, day) for day in (1, 2, 3))
    table = DatePartitionedTable(spark, output, "day")
    table.replace(
        create_small_df(spark, [(None, 0), (jan_1, 1), (jan_2, 2)], "day date, n int")
    )
    table.replace(
        create_small_df(spark, [(jan_1, 10)], "day date, n int"), [jan_2, jan_3]
    )
    assert values(read_stored_table(spark, output), "day", "n") == [
        (None, 0),
        (jan_1, 10),
    ]
    assert table.dates() == {None, jan_1, jan_2, jan_3}


@pytest.mark.parametrize("max_folders", [48, 2])
def test_merge_upserts_and_deletes_by_null_safe_keys(
    spark, output, monkeypatch, max_folders
):
    monkeypatch.setattr(Ledger, "max_folders", max_folders)

    def make_df(*rows):
        return create_small_df(spark, rows, "key string, n int")

    table = KeyedTable(spark, output, ["key"])
    table.merge(make_df((None, 1), ("a", 1), ("b", 1), ("c", 1)))
    table.merge(make_df((None, 2), ("d", 2)), deleted=make_df(("a", 1), ("b", 1)))
    table.merge(make_df(("a", 3), ("d", 3)), deleted=make_df(("d", 2)))
    expected = [(None, 2), ("a", 3), ("c", 1), ("d", 3)]
    assert values(read_stored_table(spark, output), "key", "n") == expected
    assert len(table.unused_folders()) == (3 if max_folders == 2 else 0)


def test_append_is_idempotent_for_replayed_batches(spark, output):
    for batch_id in (0, 1, 1, 0, 2):
        Ledger(spark, output).append(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(read_stored_table(spark, output), "id") == [0, 1, 2]
