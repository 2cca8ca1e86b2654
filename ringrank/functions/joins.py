"""Null-safe joins for nullable join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins.

    Calls with a null phone still form a client-phone pair, which must match itself in a join.
    """
    renames = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in renames.items())
    )
    return left.join(right.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )
