"""Input tables, read with their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringrank.sources.files import Location
from ringrank.sources.outputs import read_stored_table
from ringrank.sources.schemas import SCHEMAS

# The dialer's time zone. Required for sources with TIMESTAMP rather than TIMESTAMP_NTZ columns.
TIME_ZONE_SETTING = "spark.ringrank.sourceTimeZone"

# Source types that can be losslessly upcast to each declared type.
_UPCASTABLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"float"},
}


class SchemaError(ValueError):
    """Raised when a source column is missing or has an incompatible type."""


def check_schema(actual_schema: StructType, table: str) -> None:
    """Raise a SchemaError listing any missing or mistyped columns of `table`."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] not in {
            expected,
            *_UPCASTABLE_TYPES.get(expected, ()),
        }:
            errors.append(
                f"column {field.name} is {actual_types[field.name]} but must be {expected}"
            )
    if "timestamp" in map(actual_types.get, SCHEMAS[table].names):
        errors.append(
            f"to read instants, state the dialer's time zone in {TIME_ZONE_SETTING}"
        )
    if errors:
        raise SchemaError(f"table {table} can't be used: {'; '.join(errors)}")


def get_table_path(data_dir: str, table: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `data_dir`; see `read_source`."""
    return read_source(spark, get_table_path(data_dir, table), table)


def read_source(
    spark: SparkSession, path: str, table: str, since: datetime | None = None
) -> DataFrame:
    """Read plain Parquet files, or the current rows of a table maintained by an ingestion job.

    The schema is validated because Spark would otherwise read a missing column as nulls and use
    them in scoring. For date-partitioned logs, partitions before `since` are pruned.
    """
    if Location(spark, f"{path}/_commits").exists():
        df = read_stored_table(spark, path)
        df = df.where("NOT is_deleted") if "is_deleted" in df.columns else df
        if since and "call_date" in df.columns:
            df = df.where(f"call_date >= DATE '{since.date()}'")
        return conform_to_schema(df, table)
    return conform_to_schema(
        spark.read.schema(resolve_read_schema(spark, path, table)).parquet(path), table
    )


def resolve_read_schema(spark: SparkSession, path: str, table: str) -> StructType:
    """Return the files' schema for the declared columns, with numeric types upcast as declared."""
    declared_types = {field.name: field.dataType for field in SCHEMAS[table]}
    schema = StructType()
    for field in _read_parquet_schema(spark, path, Location(spark, path).modified()):
        if expected := declared_types.get(field.name.lower()):
            can_upcast = field.dataType.simpleString() in _UPCASTABLE_TYPES.get(
                expected.simpleString(), ()
            )
            schema.add(field.name.lower(), expected if can_upcast else field.dataType)
    return schema


@lru_cache(maxsize=64)
def _read_parquet_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Return the schema, cached until `modified` changes, as reading a footer runs a Spark job."""
    return spark.read.parquet(path).schema


def conform_to_schema(
    df: DataFrame, table: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform a DataFrame from any source, such as JDBC, to a table's declared schema.

    Booleans, which databases return for bit columns, are cast to 0 and 1. TIMESTAMP columns are
    converted to local time in the zone configured by `TIME_ZONE_SETTING`.
    """
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    if df.schema == SCHEMAS[table]:
        return df.selectExpr(*SCHEMAS[table].names)
    conversions = {
        name: df[name].cast("int") for name, dtype in df.dtypes if dtype == "boolean"
    }
    if time_zone := df.sparkSession.conf.get(TIME_ZONE_SETTING, None):
        ts_columns = (name for name, dtype in df.dtypes if dtype == "timestamp")
        conversions |= {
            name: _to_local_timestamp(df[name], time_zone) for name in ts_columns
        }
    df = df.withColumns(conversions)
    check_schema(df.schema, table)
    return df.to(SCHEMAS[table])


def _to_local_timestamp(timestamp: Column, time_zone: str) -> Column:
    """Convert via UTC; a cast would use the session time zone, where DST can repeat an hour."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as labels or fitted values."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
