"""Scale the shuffle partition count with the input size to keep the rows per task stable.

Spark coalesces shuffle partitions by compressed size. Call records compress so well that one task
can end up with millions of rows in every sort and hash table of its stage.
"""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from ringrank.operators.groups import get_shuffle_partitions
from ringrank.sources.files import Location

TASK_ROWS_SETTING = "spark.ringrank.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Upper bound on the partition count, unless the session configures more shuffle partitions.
_MAX_TASKS = 20_000

# Assumed size of a call record in files without row count metadata.
_ESTIMATED_ROW_BYTES = 16

# Maximum number of files sampled to estimate the mean row count per file.
_MAX_SAMPLED_FILES = 32


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Hash partition by `keys`, using enough partitions for `row_count` rows.

    If `row_count` is omitted, it is estimated from the input files without scanning the data.
    """
    num_partitions = get_partition_count(
        df, estimate_row_count(df) if row_count is None else row_count
    )
    default_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > default_partitions
        else df.repartition(*keys)
    )


def repartition_evenly(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition round-robin if `row_count` exceeds the target number of rows per task."""
    num_partitions = get_partition_count(df, row_count)
    return df.repartition(num_partitions) if num_partitions > 1 else df


def get_partition_count(df: DataFrame, row_count: int) -> int:
    """Return the partition count for `row_count` rows, based on the session configuration."""
    rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    return min(
        math.ceil(row_count / rows_per_task),
        max(_MAX_TASKS, get_shuffle_partitions(df)),
    )


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count of `df`'s input files from Parquet metadata, falling back to file size."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    sampled_rows = sum(
        _estimate_file_rows(Location(df.sparkSession, unquote(file)))
        for file in sampled_files
    )
    return sampled_rows * len(files) // len(sampled_files)


def _estimate_file_rows(file: Location) -> int:
    row_count = file.parquet_rows()
    return file.size() // _ESTIMATED_ROW_BYTES if row_count is None else row_count
