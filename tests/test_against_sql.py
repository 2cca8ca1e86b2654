"""Test that every job expressible in plain SQL returns the same rows as its reference query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from ringrank.plans.catalog import JOBS
from tests.support import assert_same_rows, run_sql


def _get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if _get_reference_sql(name)]


def _assert_job_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, _get_reference_sql(name))
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, medium, name):
    _assert_job_matches_sql(spark, name, medium)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_rows_with_split_groups(spark, awkward, crowded, name):
    _assert_job_matches_sql(spark, name, awkward)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty, name):
    _assert_job_matches_sql(spark, name, empty)
