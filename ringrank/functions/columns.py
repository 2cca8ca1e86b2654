"""Helpers for building column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build a column from each SQL expression, aliased to its keyword."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return named_exprs(**{column: f"sum({column})" for column in columns})


def step_function(column: str, thresholds: Sequence[float], values: Sequence) -> Column:
    """Return the value for the first threshold that `column` meets or exceeds.

    Inputs below the last threshold map to the last value. Null input returns null.
    """
    metric = F.col(column)
    result = F.when(metric < thresholds[-1], values[-1])
    for threshold, value in zip(thresholds, values[:-1], strict=True):
        result = result.when(metric >= threshold, value)
    return result
