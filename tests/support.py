"""Helpers for building test inputs and comparing results. All rows are synthetic."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ringrank.sources.outputs import CommitLog
from ringrank.sources.schemas import SCHEMAS

RIGHT_PARTY_CODE = 101
OTHER_CODE = 140
PHONE = "1187654321"

_call_ids = count(1)


def call(
    time: str | datetime | None = "2026-07-20 10:00",
    connected: int | None = 0,
    **overrides,
):
    """Build a call log row, defaulting to an unanswered call to client 1."""
    return {
        "call_id": next(_call_ids),
        "client_id": 1,
        "phone": PHONE,
        "call_ts": datetime.fromisoformat(time) if isinstance(time, str) else time,
        "connected": connected,
        "connected_secs": 30 if connected == 1 else 0,
        "process_type_id": OTHER_CODE,
        "campaign_id": 1,
        "mailing_id": 1,
        **overrides,
    }


def change(change_id: int, kind: str, row: dict) -> dict:
    """Build a change feed row."""
    return {
        "change_id": change_id,
        "change_kind": kind,
        "changed_ts": datetime(2026, 8, 1),
        **row,
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **rows_by_table: list[dict] | None) -> str:
    """Write each input table as a single Parquet file, skipping tables passed as None."""
    rows_by_table.setdefault(
        "aux_config", [{"record_id": RIGHT_PARTY_CODE, "field_id": 2126}]
    )
    for table in SCHEMAS:
        if rows_by_table.get(table, []) is not None:
            write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query).arrow())


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def values(result: DataFrame | pa.Table, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), sorted nulls first."""
    rows = _sort_rows(
        [tuple(row[name] for name in columns) for row in collect_records(result)]
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda n: pa.types.is_floating(actual[n].type)
    )
    for actual_row, expected_row in zip(
        *(_to_sorted_tuples(table, sort_columns) for table in (actual, expected))
    ):
        mismatches = {
            n: (a, b)
            for n, a, b in zip(sort_columns, actual_row, expected_row)
            if not _is_close(a, b)
        }
        assert (
            not mismatches
        ), f"(found, wanted) {mismatches} in {dict(zip(sort_columns, expected_row))}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]


def _to_sorted_tuples(table: pa.Table, columns: list[str]) -> list[tuple]:
    return _sort_rows(list(zip(*(table[name].to_pylist() for name in columns))))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def read_files(folder: str) -> list[dict]:
    """Read the rows of a directory's Parquet files in filename order."""
    files = sorted(Path(folder).glob("*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


@contextmanager
def spark_settings(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Fail the enclosed job just before commit `number` (1-based), after its data is written."""
    commit_counter = count(1)
    original_commit = CommitLog.commit

    def commit_or_fail(log: CommitLog, record: dict) -> None:
        if next(commit_counter) == number:
            raise OSError("stopped for the test")
        original_commit(log, record)

    with patch.object(CommitLog, "commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def scans_of(spark: SparkSession, table: str) -> Iterator[list[str]]:
    """Yield a list populated on exit with a description of each scan of `table` in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield scans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions = (nodes.apply(i).desc() for i in range(nodes.size()))
        scans += [
            text
            for text in descriptions
            if re.match(f"FileScan parquet .*/{table}", text)
        ]
