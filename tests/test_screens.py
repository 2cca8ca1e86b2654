"""Tests for Bloom filtering of ID sets too large to broadcast. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from ringrank.operators import changes
from ringrank.operators.lookups import (
    BROADCAST_BYTES_CONF_KEY,
    BloomFilter,
    anti_join_ids,
)
from ringrank.sources.tables import read_table, create_small_df
from tests.support import call, change, spark_settings, values


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = BloomFilter(spark.range(0, 50_000, 10), "id").flag(
        spark.range(50_000), "is_in"
    )
    flagged_ids = set(values(flagged_df.filter("is_in"), "id"))
    assert flagged_ids >= set(range(0, 50_000, 10)) and len(flagged_ids) < 5_250


@pytest.mark.parametrize("room", ["0", "50000"])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(spark, room):
    ids = [None, 1, 3, *range(-3_000, 3_000)]
    excluded_ids = {None, *range(-6_000, 6_000, 3)}
    df, excluded_df = (
        create_small_df(spark, zip(keys), "id bigint") for keys in (ids, excluded_ids)
    )
    with spark_settings(spark, {BROADCAST_BYTES_CONF_KEY: room}):
        remaining_ids = values(anti_join_ids(df, excluded_df, "id"), "id")
    assert remaining_ids == sorted(n for n in ids if n not in excluded_ids)


def test_merging_large_change_feed_avoids_shuffling_unchanged_calls(
    spark, tables, crowded
):
    calls = [call() for _ in range(2_000)]
    feed = [change(n, "delete", row) for n, row in enumerate(calls[::10])]
    data_dir = tables(call_log=calls, call_feed=feed)
    calls_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("call_log", "call_feed")
    )
    with spark_settings(spark, {BROADCAST_BYTES_CONF_KEY: "5000"}):
        merged_df = changes.merge_call_changes(
            calls_df, changes.filter_valid_changes(feed_df)
        )
    partition_sizes = [
        count
        for _, count in merged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_800 and max(partition_sizes) > 1_750
