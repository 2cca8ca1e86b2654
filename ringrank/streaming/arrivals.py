"""Streaming sources for the input tables."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ringrank.sources.files import Location, fingerprint_files
from ringrank.sources.outputs import ParquetExport
from ringrank.sources.schemas import SCHEMAS
from ringrank.sources.scratch import materialize
from ringrank.sources.tables import (
    conform_to_schema,
    resolve_read_schema,
    read_source,
    get_table_path,
)

BATCH_BYTES_SETTING = "spark.ringrank.maxBatchBytes"
DEFAULT_BATCH_BYTES = 16 * 2**30


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_dir: str,
    batches: int | None = None,
) -> DataFrame:
    """Stream a table in micro-batches of a single file or at most `BATCH_BYTES_SETTING` bytes.

    `batches` sets the approximate minimum number of micro-batches for the existing data. A source
    directory is monitored in place, even if it is empty. A single-file source is staged under
    `job_dir`, and each restart stages any rows added to the file since.
    """
    if batches is not None and batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    path = get_table_path(data_dir, table)
    schema = SCHEMAS[table]
    source = Location(spark, path)
    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    # By default, Spark ignores files modified more than a week before the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if source.is_file():
        staging_dir = f"{job_dir}/deliveries/{table}"
        num_files = max(batches or 1, math.ceil(source.size() / max_bytes))
        _stage_new_rows(spark, path, table, staging_dir, num_files)
        return (
            reader.schema(schema).option("maxFilesPerTrigger", 1).parquet(staging_dir)
        )
    if Location(spark, f"{path}/_commits").exists():
        raise ValueError(f"{path} holds replaced files too; a stream needs plain files")
    if not source.is_empty():
        schema = resolve_read_schema(spark, path, table)
        max_bytes = (
            min(max_bytes, math.ceil(source.size() / batches)) if batches else max_bytes
        )
    stream = reader.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(path)
    return conform_to_schema(stream, table)


def _stage_new_rows(
    spark: SparkSession, path: str, table: str, staging_dir: str, num_files: int
) -> None:
    """Stage new rows as a numbered increment of `num_files` files if the source has changed."""
    num_staged = sum(map(str.isdigit, Location(spark, staging_dir).names()))
    fingerprint = fingerprint_files(spark, path)
    if ParquetExport(spark, f"{staging_dir}/{num_staged}").note("stamp") == fingerprint:
        return
    df = read_source(spark, path, table)
    if num_staged:
        staged_df = spark.read.schema(df.schema).parquet(
            staging_dir, recursiveFileLookup=True
        )
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"rows taken from {path} were changed since; use a new output folder"
            )
        df = materialize(df.exceptAll(staged_df))
    rows_per_file = math.ceil(df.count() / num_files)
    increment = ParquetExport(spark, f"{staging_dir}/{num_staged + 1}")
    increment.publish(df, notes={"stamp": fingerprint}, maxRecordsPerFile=rows_per_file)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, assuming rows with the same key are exact duplicates.

    Spark shuffles every row to its key's state partition before dropping duplicates. Deduplicating
    map-side first prevents a heavily repeated row from overloading the task that owns its key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
