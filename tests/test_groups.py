"""Splitting skewed groups must produce the same results as native window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ringrank.operators import groups
from ringrank.operators.groups import GroupedRows, with_row_number
from ringrank.sources.tables import create_small_df
from tests.support import assert_same_rows, collect_records, spark_settings, values

pytestmark = pytest.mark.usefixtures("crowded")

AGGREGATES = {
    "total": (F.sum, "amount"),
    "least": (F.min, "amount"),
    "most": (F.max, "amount"),
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with two hot keys (one null) and many small groups."""
    rng = Random(2)
    records = [
        (
            row_id,
            rng.choice(["hot", None, f"key {rng.randrange(150)}"]),
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, rng.randrange(-9, 9)]),
        )
        for row_id in range(900)
    ]
    return create_small_df(
        spark, records, "id int, key string, grade int, amount bigint"
    )


def _sort_order():
    return [F.desc("grade"), "id"]


def _window_spec():
    return Window.partitionBy("key").orderBy(*_sort_order())


def _apply_native_window(df, window):
    columns = {
        name: agg_fn(column).over(window)
        for name, (agg_fn, column) in AGGREGATES.items()
    }
    return df.withColumns(columns)


def test_isolates_hot_keys(rows):
    assert {None, "hot"} <= set(
        values(GroupedRows.of(rows, ["key"]).crowded_keys, "key")
    )
    assert not {None, "hot"} & set(
        values(GroupedRows.of(rows, ["key"]).ordinary, "key")
    )


def test_detects_hot_keys_by_sampling(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS key")
    with spark_settings(
        spark, {groups.CROWDED_ROWS_SETTING: str(groups.DEFAULT_CROWDED_ROWS)}
    ):
        assert values(GroupedRows.of(df, ["key"]).crowded_keys, "key") == [-1]


def test_totals_match_native_window(rows):
    actual = GroupedRows.of(rows, ["key"]).with_totals(**AGGREGATES).rows()
    assert_same_rows(actual, _apply_native_window(rows, Window.partitionBy("key")))


def test_running_and_preceding_aggregates_match_native_window(rows):
    ordered = GroupedRows.of(rows, ["key"]).ordered_by(*_sort_order())
    assert_same_rows(
        ordered.with_running(**AGGREGATES).rows(),
        _apply_native_window(rows, _window_spec()),
    )
    preceding_window = _window_spec().rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        ordered.with_preceding(**AGGREGATES).rows(),
        _apply_native_window(rows, preceding_window),
    )


@pytest.mark.parametrize("most_crowded", [1, 1000])
def test_row_numbers_are_exact_regardless_of_hot_key_limit(
    rows, monkeypatch, most_crowded
):
    monkeypatch.setattr(groups, "MAX_CROWDED_GROUPS", most_crowded)
    expected = rows.withColumn(
        "place", F.row_number().over(_window_spec()).cast("long")
    )
    assert_same_rows(
        with_row_number(rows, _sort_order(), "place", per=["key"]), expected
    )


def test_global_row_numbering_is_distributed_and_ordered(rows):
    records = collect_records(
        with_row_number(rows, _sort_order(), "place").withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row["place"] for row in records] == list(range(1, 901))
    assert [row["id"] for row in records] == [
        row.id for row in rows.orderBy(*_sort_order()).collect()
    ]
    assert len({row["task"] for row in records}) == 5


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group_matches_native_window(spark, rows, threshold):
    with spark_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        actual = GroupedRows.of(rows, ["key"]).first(3, _sort_order(), "place").rows()
        expected = rows.withColumn("place", F.row_number().over(_window_spec())).filter(
            "place <= 3"
        )
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_native_join(spark, rows, how):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("key 3", 2), (None, 3)], "key string, name int"
    )
    actual = GroupedRows.of(rows, ["key"]).with_lookup(lookup_df, how).rows()
    assert_same_rows(actual, rows.join(lookup_df, "key", how))
