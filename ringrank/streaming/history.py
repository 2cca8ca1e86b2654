"""Event history, stored so that late-arriving events can be processed in event-time order.

A micro-batch recomputes only the keys it affects. History is partitioned by client bucket and time
period, so reads prune unaffected partitions and filter to the affected keys before any shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.functions.clock import interval_lit, timestamp_ntz_lit
from ringrank.functions.columns import named_exprs
from ringrank.functions.joins import join_null_safe
from ringrank.operators.lookups import fits_broadcast, salted_join
from ringrank.sources.layout import Layout, PartitionFilter
from ringrank.sources.outputs import Ledger
from ringrank.sources.scratch import materialize

NO_MARGIN = timedelta(0)

# Maximum number of client IDs to push down as an IN filter, which lets the scan skip row groups.
_LISTED_CLIENTS = 200


class _BatchKeys:
    """One row per key in a micro-batch, materialized and sized once for all subsequent joins."""

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = materialize(df), keys
        self._is_small = fits_broadcast(self._rows)

    def _join(self, df: DataFrame) -> DataFrame:
        if self._is_small:
            return join_null_safe(df, F.broadcast(self._rows), self._keys)
        return salted_join(df, self._rows.hint("merge"), self._keys)


class BatchClients(_BatchKeys):
    """The distinct clients in a micro-batch of calls."""

    def __init__(self, calls: DataFrame) -> None:
        super().__init__(calls.select("client_id").distinct(), ["client_id"])
        self._first = [
            client_id for (client_id,) in self._rows.take(_LISTED_CLIENTS + 1)
        ]

    def among(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these clients."""
        if len(self._first) <= _LISTED_CLIENTS:
            return df.filter(F.col("client_id").isin(self._first))
        return self._join(df)

    def stored_in(self, table: Ledger) -> DataFrame:
        """Read these clients' rows from a table partitioned by client bucket."""
        return self.among(table.read(table.layout.covering(self._rows)))


class KeyTimeRanges(_BatchKeys):
    """The event-time range, from `span_start` to `span_end`, of each key in `events`."""

    def __init__(self, events: DataFrame, keys: Sequence[str]) -> None:
        bounds = named_exprs(span_start="min(event_ts)", span_end="max(event_ts)")
        super().__init__(events.groupBy(*keys).agg(*bounds), keys)
        self._earliest = self._rows.agg(F.min("span_start")).first()[0]

    def parts(
        self,
        table: Ledger,
        before: timedelta = NO_MARGIN,
        after: timedelta | None = NO_MARGIN,
    ) -> PartitionFilter:
        """Return a partition filter for the padded ranges; `after=None` means no upper bound."""
        end = None if after is None else F.col("span_end") + interval_lit(after)
        return table.layout.covering(
            self._rows, F.col("span_start") - interval_lit(before), end
        )

    def events_in(self, history: Ledger, margin: timedelta = NO_MARGIN) -> DataFrame:
        """Read stored events within `margin` of their key's range, adding the range columns."""
        return self.near(
            history.read(self.parts(history, margin, margin)), margin, margin
        )

    def near(
        self,
        df: DataFrame,
        before: timedelta = NO_MARGIN,
        after: timedelta = NO_MARGIN,
        times: tuple[str, str] = ("event_ts", "event_ts"),
    ) -> DataFrame:
        """Return rows that overlap their key's padded range, adding the range columns.

        `times` names the start and end timestamp columns of `df`.
        """
        start, end = map(F.col, times)
        if self._earliest:
            df = df.filter(end >= timestamp_ntz_lit(self._earliest - before))
        return (
            self._join(df)
            .filter(end >= F.col("span_start") - interval_lit(before))
            .filter(start <= F.col("span_end") + interval_lit(after))
        )


def open_event_history(
    spark: SparkSession, job_dir: str, compact: Callable[[DataFrame], DataFrame]
) -> Ledger:
    """Open a job's event history table."""
    return Ledger(
        spark, f"{job_dir}/history", compact, Layout.by(spark, "client_id", "event_ts")
    )
