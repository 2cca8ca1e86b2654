"""Text exports from other dialer sites: one call per line, nine fields separated by semicolons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from ringrank.sources.outputs import KeyedTable
from ringrank.sources.schemas import CALL_COLUMNS, SCHEMAS

# Spark's casts accept spaces, plus signs, fractions and partial dates; the export format doesn't.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{3})?\z"

# Matches a leading byte order mark or a trailing carriage return.
_BOM_OR_CR_PATTERN = r"\A\ufeff|\r\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding `is_data`, `reason` and the typed call columns.

    `is_data` is false for headers and empty lines. `reason` holds the validation error for an
    invalid data line, and only those lines retain `raw_line`. The call columns are null unless the
    line is valid. Malformed input never raises an error.
    """
    fields = SCHEMAS["call_log"].fields
    text_columns = {
        f"text_{field.name}": F.expr(
            f"nullif(nullif(get(fields, {index}), ''), 'NULL')"
        )
        for index, field in enumerate(fields)
    }
    reason = F.when(F.size("fields") != len(fields), "wrong number of fields")
    reason = reason.when(F.expr("text_call_id IS NULL"), "missing call_id")
    for name in CALL_COLUMNS:
        reason = reason.when(
            F.expr(f"text_{name} IS NOT NULL AND {name} IS NULL"), f"bad {name}"
        )
    reason = reason.when(F.expr("connected NOT IN (0, 1)"), "bad connected")
    return (
        lines.withColumn("line", F.regexp_replace("raw_line", _BOM_OR_CR_PATTERN, ""))
        .selectExpr(
            "*",
            "(line <> '' AND NOT startswith(line, 'call_id;')) IS TRUE AS is_data",
            f"split(line, ';', {len(fields) + 1}) AS fields",
        )
        .withColumns(text_columns)
        .withColumns({field.name: _parse_field(field) for field in fields})
        .withColumn("reason", F.when(F.col("is_data"), reason))
        .selectExpr(
            *(name for name in lines.columns if name != "raw_line"),
            "if(reason IS NULL, NULL, raw_line) AS raw_line",
            "is_data",
            "reason",
            *(
                f"if(is_data AND reason IS NULL, {name}, NULL) AS {name}"
                for name in CALL_COLUMNS
            ),
        )
    )


def _parse_field(field: StructField) -> Column:
    """Cast a field's text to its type, returning null if it is malformed or the cast fails."""
    text = F.col(f"text_{field.name}")
    if field.dataType == StringType():
        return text
    pattern = (
        _TIMESTAMP_PATTERN if field.dataType == TimestampNTZType() else _INTEGER_PATTERN
    )
    return F.when(text.rlike(pattern), text.try_cast(field.dataType))


def get_latest_versions(parsed: DataFrame) -> DataFrame:
    """Return the call columns and `line_id` from the latest valid line for each call."""
    version = F.struct(*CALL_COLUMNS, "line_id")
    valid = parsed.filter("call_id IS NOT NULL")
    return (
        valid.groupBy("call_id")
        .agg(F.max_by(version, "line_id").alias("last"))
        .select("last.*")
    )


def get_line_statuses(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return each line's load status, given the loaded calls and their source `line_id`."""
    loaded_lines = loaded.selectExpr("line_id", "true AS is_loaded")
    return parsed.join(loaded_lines, "line_id", "left").selectExpr(
        "line_id",
        """CASE WHEN NOT is_data THEN 'skipped'
                WHEN reason IS NOT NULL THEN 'rejected'
                WHEN is_loaded THEN 'loaded'
                ELSE 'superseded' END AS line_status""",
        *CALL_COLUMNS,
    )


def quarantine_invalid_lines(parsed: DataFrame, quarantine: KeyedTable) -> None:
    """Quarantine each new invalid line with its raw text, file name and rejection reason."""
    columns = ["line_id", "file_name", "raw_line", "reason"]
    rejected = parsed.filter("reason IS NOT NULL").select(*columns)
    if quarantine.exists():
        rejected = rejected.join(quarantine.read(), "line_id", "anti")
    quarantine.merge(rejected)
