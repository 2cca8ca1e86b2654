"""Table partitioning by key and time, so that a small update touches only a few files."""

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS_SETTING = "spark.ringrank.historyBuckets"
PERIOD_DAYS = 30
PARTITION_COLUMN = "part"

# A predicate that selects partitions by ID.
PartitionFilter = Callable[[int], bool]


class Layout(NamedTuple):
    """Partitions rows by hash bucket of `key` and, optionally, by period of `time`."""

    key: str
    time: str | None
    buckets: int

    @classmethod
    def by(cls, spark: SparkSession, key: str, time: str | None = None) -> "Layout":
        """Build a layout with the session's bucket count (default: one per two cores, 4 to 256)."""
        default_buckets = min(256, max(4, spark.sparkContext.defaultParallelism // 2))
        return cls(
            key, time, int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column, then rebalance and sort the rows for writing.

        A small partition is written as one sorted file, and a large one is split across several.
        """
        period = _period_index(self.time) if self.time else F.lit(0)
        partitioned = df.withColumn(
            PARTITION_COLUMN, period * self.buckets + self._bucket()
        )
        return partitioned.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, self.time or self.key
        )

    def covering(
        self, keys: DataFrame, start: Column | None = None, end: Column | None = None
    ) -> PartitionFilter:
        """Return a partition filter for `keys`, with optional per-key `start` and `end` bounds."""
        first_period = F.lit(-(2**62)) if start is None else _period_index(start)
        last_period = F.lit(2**62) if end is None else _period_index(end)
        ranges_by_bucket = defaultdict(list)
        for bucket, low, high in (
            keys.select(self._bucket(), first_period, last_period).distinct().collect()
        ):
            ranges_by_bucket[bucket].append(range(low, high + 1))
        return lambda partition_id: any(
            partition_id // self.buckets in periods
            for periods in ranges_by_bucket[partition_id % self.buckets]
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets))


def _period_index(time_column: Column | str) -> Column:
    return F.floor(F.unix_date(F.to_date(time_column)) / PERIOD_DAYS)
