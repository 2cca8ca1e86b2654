import pytest
from pyspark.sql import functions as F

from ringrank.functions.joins import join_null_safe
from ringrank.operators.lookups import BROADCAST_BYTES_CONF_KEY, fits_broadcast, lookup
from tests.support import assert_same_rows, spark_settings


def _make_join_inputs(spark):
    """Return a skewed DataFrame in which half the join keys are null, and a lookup table."""
    df = spark.range(4000).selectExpr("id", "if(id % 2 = 0, NULL, id) AS key")
    return df, spark.range(2000).selectExpr("nullif(id, 0) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, crowded, no_broadcasts, how):
    df, lookup_df = _make_join_inputs(spark)
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), join_null_safe(df, lookup_df, ["key"], how)
    )


def test_hot_join_key_is_spread_across_partitions(spark, crowded, no_broadcasts):
    joined_df = lookup(*_make_join_inputs(spark), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined_df.filter("key IS NULL").select("task").distinct().count() > 1


def test_broadcast_threshold_is_measured_in_bytes(spark):
    with spark_settings(spark, {BROADCAST_BYTES_CONF_KEY: "1000"}):
        assert fits_broadcast(spark.range(10).selectExpr("'x' AS text"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 100) AS text")
        )
