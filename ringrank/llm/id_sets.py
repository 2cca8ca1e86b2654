"""Bitmap-backed document id sets for filtering documents without shuffling their text.

Each row stores the bits for 64 consecutive ids. With dense ids, any subset of 50 million documents
is therefore small enough to broadcast. Larger sets fall back to a shuffle join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.operators.lookups import lookup
from ringrank.sources.scratch import materialize

_BITMAP_POSITION_EXPRS = (
    "shiftright(bigint(doc_id), 6) AS block",
    "shiftleft(1L, int(bigint(doc_id) & 63)) AS bit",
)


@dataclass(frozen=True)
class IdSet:
    """A set of non-null document ids. `bitmaps` stores the `bits` of each non-empty `block`."""

    bitmaps: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "IdSet":
        """Build a set from the `doc_id` column, which may contain duplicates."""
        positions = df.filter("doc_id IS NOT NULL").selectExpr(*_BITMAP_POSITION_EXPRS)
        return cls(
            materialize(positions.groupBy("block").agg(F.bit_or("bit").alias("bits")))
        )

    def pick(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` is in the set, unchanged."""
        return self._marked(docs).filter("member").select("row.*")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` is null or not in the set, unchanged."""
        return self._marked(docs).filter("NOT member").select("row.*")

    def _marked(self, docs: DataFrame) -> DataFrame:
        wrapped = docs.selectExpr(*_BITMAP_POSITION_EXPRS, "struct(*) AS row")
        joined = lookup(wrapped, self.bitmaps, ["block"], "left", spread_by=["bit"])
        return joined.withColumn("member", F.expr("nvl(bits & bit, 0) <> 0"))
