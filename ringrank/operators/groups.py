"""Skew-aware window functions that stay parallel when one group holds a large share of the rows.

A window processes each group in a single task. That works for a typical client with a few phone
numbers, but not for a catch-all client with millions, or a queue that is one group by definition.
`GroupedRows` therefore splits the rows into two DataFrames:

* Non-skewed groups (`ordinary`) use standard windows, which share one shuffle on the group keys.
* Skewed groups (`crowded`) are never shuffled on their keys alone. Their totals come from a partial
  aggregation. For ordered operations they are range-partitioned into slices, and each slice is
  combined with the aggregate of the preceding slices.

Both paths are exact, so the skew threshold only affects performance. Every broadcast has at most
one row per skewed group (capped at `MAX_CROWDED_GROUPS`) plus one per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringrank.functions.joins import join_null_safe
from ringrank.sources.scratch import materialize

CROWDED_ROWS_SETTING = "spark.ringrank.crowdedGroupRows"
DEFAULT_CROWDED_ROWS = 50_000

# Any group outside the N largest holds less than 1/N of all rows.
MAX_CROWDED_GROUPS = 50_000

# Group sizes are estimated from a sample with about this many rows for a group at the threshold.
_SAMPLED_ROWS = 100

# F.sum, F.min or F.max, and the column or expression to apply it to.
Aggregate = tuple[Callable[[Column | str], Column], Column | str]
Transform = Callable[[DataFrame], DataFrame]

_COMBINE = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by `keys`. Chain methods to add columns, then call `rows()` for the DataFrame."""

    keys: tuple[str, ...]
    ordinary: DataFrame | None
    crowded: DataFrame | None = None
    crowded_keys: DataFrame | None = None
    order: tuple[Column | str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], threshold: int | None = None
    ) -> GroupedRows:
        """Group `df` and detect skew. `df` is read several times, so materialize it if expensive."""
        return cls.split(df, keys, find_skewed_groups(df, keys, threshold))

    @classmethod
    def balanced(cls, df: DataFrame, keys: Sequence[str]) -> GroupedRows:
        """Like `of`, but also treat a group as skewed if it exceeds the average rows per task."""
        return cls.of(df, keys, get_task_skew_threshold(df, df.count()))

    @classmethod
    def split(
        cls, df: DataFrame, keys: Sequence[str], skewed_groups: DataFrame | None
    ) -> GroupedRows:
        """Split `df` into non-skewed and skewed rows using the result of `find_skewed_groups`."""
        if skewed_groups is None:
            return cls(tuple(keys), df)
        skewed_keys = F.broadcast(skewed_groups.select(*keys))
        non_skewed = join_null_safe(df, skewed_keys, keys, "anti")
        skewed = join_null_safe(df, skewed_keys, keys, "semi")
        return cls(tuple(keys), non_skewed, skewed, skewed_keys)

    @classmethod
    def whole(cls, df: DataFrame) -> GroupedRows:
        """Treat all rows as a single skewed group."""
        return cls(
            ("_whole",), ordinary=None, crowded=df.withColumn("_whole", F.lit(0))
        )

    def map(self, transform: Transform) -> GroupedRows:
        """Apply a row-wise transform or aggregation that preserves the group keys."""
        return self.branch(transform, transform)

    def branch(self, ordinary: Transform, crowded: Transform) -> GroupedRows:
        """Apply equivalent transforms: `ordinary` to non-skewed groups, `crowded` to skewed ones."""
        return replace(
            self,
            ordinary=None if self.ordinary is None else ordinary(self.ordinary),
            crowded=None if self.crowded is None else crowded(self.crowded),
        )

    def with_totals(self, **aggregates: Aggregate) -> GroupedRows:
        """Add aggregates over each row's whole group."""

        def join_totals(df: DataFrame) -> DataFrame:
            totals = df.groupBy(*self.keys).agg(*aggregate_columns(aggregates))
            return join_null_safe(df, F.broadcast(totals), self.keys)

        window = Window.partitionBy(*self.keys)
        return self.branch(
            lambda df: df.withColumns(_window_aggregates(window, aggregates)),
            join_totals,
        )

    def with_lookup(self, table: DataFrame, how: str = "left") -> GroupedRows:
        """Join a lookup table that has at most one row per group. Null keys never match."""
        keys = list(self.keys)

        def broadcast_join(df: DataFrame) -> DataFrame:
            return df.join(
                F.broadcast(table.join(self.crowded_keys, keys, "semi")), keys, how
            )

        return self.branch(lambda df: df.join(table, keys, how), broadcast_join)

    def first(
        self, n: int, order: Sequence[Column | str], position_col: str
    ) -> GroupedRows:
        """Keep the first `n` rows of each group, with their row numbers in `position_col`."""
        spark = (self.crowded if self.ordinary is None else self.ordinary).sparkSession
        if n <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
            # Up to this threshold, Spark applies the group limit in each task before the shuffle.
            row_number = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(*order)
            )
            numbered = self.map(lambda df: df.withColumn(position_col, row_number))
        else:
            numbered = self.ordered_by(*order).with_position(position_col)
        top_n = numbered.map(lambda df: df.filter(F.col(position_col) <= n))
        return top_n.map(
            lambda df: df.withColumn(position_col, F.col(position_col).cast("int"))
        )

    def ordered_by(self, *order: Column | str) -> GroupedRows:
        """Set the sort order within groups for row numbers and running aggregates.

        Tied rows are ordered arbitrarily and share a slice, so `order` should end in a unique key.
        """

        def range_partition(df: DataFrame) -> DataFrame:
            partitioned = df.repartitionByRange(*self.keys, *order)
            helper_cols = {
                "_slice": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id(),
            }
            # Range bounds are resampled each time the plan runs, so materialize to keep them stable.
            return materialize(
                partitioned.sortWithinPartitions(*self.keys, *order).withColumns(
                    helper_cols
                )
            )

        return replace(self.branch(lambda df: df, range_partition), order=order)

    def with_position(self, name: str) -> GroupedRows:
        """Add a 1-based row number per group. A group's output partitions follow the same order."""

        def number_with_offsets(df: DataFrame) -> DataFrame:
            slices = df.groupBy(*self.keys, "_slice").agg(
                F.expr("count(1) AS size"), F.expr("min(_row) AS first_row")
            )
            preceding_count = F.sum("size").over(self._slices()) - F.col("size")
            offsets = slices.select(
                *self.keys, "_slice", (preceding_count - F.col("first_row")).alias(name)
            )
            return self._join_slices(df, offsets).withColumn(
                name, F.col(name) + F.col("_row") + 1
            )

        def number_with_window(df: DataFrame) -> DataFrame:
            return df.withColumn(
                name, F.row_number().over(self._in_order()).cast("long")
            )

        return self.branch(number_with_window, number_with_offsets)

    def with_running(self, **aggregates: Aggregate) -> GroupedRows:
        """Add running aggregates within each group, including the current row."""
        return self._accumulate(aggregates, Window.currentRow)

    def with_preceding(self, **aggregates: Aggregate) -> GroupedRows:
        """Add running aggregates that exclude the current row (null for a group's first row)."""
        return self._accumulate(aggregates, -1)

    def rows(self) -> DataFrame:
        """Union the non-skewed and skewed rows into one DataFrame."""
        parts = [part for part in (self.ordinary, self.crowded) if part is not None]
        return reduce(
            lambda a, b: a.unionByName(b),
            [_drop_helper_columns(part) for part in parts],
        )

    def _accumulate(
        self, aggregates: Mapping[str, Aggregate], frame_end: int
    ) -> GroupedRows:
        def accumulate_with_window(df: DataFrame) -> DataFrame:
            running_window = self._in_order().rowsBetween(
                Window.unboundedPreceding, frame_end
            )
            return df.withColumns(_window_aggregates(running_window, aggregates))

        def accumulate_across_slices(df: DataFrame) -> DataFrame:
            carry_aggs = {
                f"_carry_{name}": (agg_fn, name)
                for name, (agg_fn, _) in aggregates.items()
            }
            preceding_slices = self._slices().rowsBetween(Window.unboundedPreceding, -1)
            carry_totals = (
                df.groupBy(*self.keys, "_slice")
                .agg(*aggregate_columns(aggregates))
                .withColumns(_window_aggregates(preceding_slices, carry_aggs))
                .drop(*aggregates)
            )
            slice_window = Window.partitionBy(*self.keys, "_slice").orderBy("_row")
            local_cols = _window_aggregates(
                slice_window.rowsBetween(Window.unboundedPreceding, frame_end),
                aggregates,
            )
            combined_cols = {
                name: _COMBINE[agg_fn](F.col(carry_col), F.col(name))
                for carry_col, (agg_fn, name) in carry_aggs.items()
            }
            # Partition by slice ID, since hash partitioning would put several slices in one task.
            partitioned = df.repartitionById(get_shuffle_partitions(df), "_slice")
            joined = self._join_slices(
                partitioned.withColumns(local_cols), carry_totals
            )
            return joined.withColumns(combined_cols).drop(*carry_aggs)

        return self.branch(accumulate_with_window, accumulate_across_slices)

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _join_slices(self, df: DataFrame, slices: DataFrame) -> DataFrame:
        return join_null_safe(df, F.broadcast(slices), [*self.keys, "_slice"])


def find_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    threshold: int | None = None,
    most: int | None = None,
    expand: Transform | None = None,
) -> DataFrame | None:
    """Return the keys and estimated size (`_rows`) of groups over `threshold` rows, or None.

    `most` caps the number of groups returned, largest first. If deriving the keys takes an
    expensive transform, pass it as `expand` so that it runs only on the sample.
    """
    threshold = threshold or get_skew_threshold(df)
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    sample = (df if expand else df.select(*keys)).sample(fraction, seed=0)
    largest_groups = (
        (expand(sample) if expand else sample)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_rows"))
        .filter(F.col("_rows") > threshold)
        .orderBy(F.desc("_rows"))
        .limit(most or MAX_CROWDED_GROUPS)
    )
    collected = largest_groups.toArrow()
    return (
        df.sparkSession.createDataFrame(collected, largest_groups.schema)
        if collected.num_rows
        else None
    )


def get_skew_threshold(df: DataFrame) -> int:
    """Return the configured row count above which a group is treated as skewed."""
    return int(
        df.sparkSession.conf.get(CROWDED_ROWS_SETTING, str(DEFAULT_CROWDED_ROWS))
    )


def get_task_skew_threshold(df: DataFrame, row_count: int) -> int:
    """Return the skew threshold, capped at the rows per task or `_SAMPLED_ROWS` if that is larger."""
    return min(
        get_skew_threshold(df),
        max(_SAMPLED_ROWS, row_count // get_shuffle_partitions(df)),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def aggregate_columns(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    """Convert the aggregates to aliased columns for `agg`."""
    return [agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items()]


def _window_aggregates(
    window: WindowSpec, aggregates: Mapping[str, Aggregate]
) -> dict[str, Column]:
    return {
        name: agg_fn(column).over(window)
        for name, (agg_fn, column) in aggregates.items()
    }


def _drop_helper_columns(df: DataFrame) -> DataFrame:
    return df.drop("_whole", "_slice", "_row")


def with_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    position_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers, either globally or partitioned by the `per` columns."""
    groups = GroupedRows.of(materialize(df), per) if per else GroupedRows.whole(df)
    return groups.ordered_by(*order).with_position(position_col).rows()
