"""A stored table maintained by a streaming query.

Streams have no watermark, so late calls are never dropped. A job's directory contains `table` (the
output), `progress` (Spark's checkpoint) and, for jobs that need earlier calls, `history`.
Tables record the last committed batch ID, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringrank.sources.layout import Layout
from ringrank.sources.outputs import CommitLog, KeyedTable

# Spark's batch IDs start at 0, and no batch runs until the first file arrives.
_INITIAL_BATCH_ID = -1


def validate_resume_config(spark: SparkSession, job_dir: str, config: object) -> None:
    """Record a job's config and refuse to resume with another, as its totals would mix the two."""
    log = CommitLog(spark, f"{job_dir}/basis")
    if not log.record:
        log.commit({"basis": repr(config)})
    elif log.record["basis"] != repr(config):
        raise ValueError(
            f"{job_dir} was begun with {log.record['basis']}; use a new output folder"
        )


class ChangeSet(NamedTuple):
    """A micro-batch's changes to a table: delete `withdrawn`, then upsert `rows`."""

    rows: DataFrame
    withdrawn: DataFrame | None = None


class StreamingTable:
    """Merges each micro-batch of `stream` into a table with the given keys.

    `compute_changes` takes a micro-batch, its ID and the table, and returns a `ChangeSet`. By
    default rows are upserted unchanged, which suits an aggregation in update mode. A `layout` is
    required if `compute_changes` performs lookups in the table.
    """

    def __init__(
        self,
        stream: DataFrame,
        job_dir: str,
        keys: Sequence[str],
        compute_changes: Callable[
            [DataFrame, int, KeyedTable], ChangeSet
        ] = lambda df, *_: ChangeSet(df),
        layout: Layout | None = None,
    ) -> None:
        self._stream = stream
        self._folder = job_dir
        self._keys = keys
        self._revise = compute_changes
        self._layout = layout

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, passing `trigger` to `DataStreamWriter.trigger`."""
        table = self._open()

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Spark's state store only advances if the replayed batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.merge(*self._revise(batch_df, batch_id, table), batch=batch_id)

        return (
            self._stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/progress")
            .trigger(**trigger)
            .foreachBatch(merge_batch)
            .start()
        )

    def run(self, interval_seconds: float | None = None) -> DataFrame:
        """Process all available data and return the table, or poll every `interval_seconds`."""
        if interval_seconds is None:
            self.start(availableNow=True).awaitTermination()
        else:
            self.start(processingTime=f"{interval_seconds} seconds").awaitTermination()
        if not (table := self._open()).exists():
            empty_df = table.spark.createDataFrame([], self._stream.schema)
            table.merge(
                *self._revise(empty_df, _INITIAL_BATCH_ID, table),
                batch=_INITIAL_BATCH_ID,
            )
        return table.read()

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self._open().read()

    def _open(self) -> KeyedTable:
        spark = self._stream.sparkSession
        return KeyedTable(spark, f"{self._folder}/table", self._keys, self._layout)
