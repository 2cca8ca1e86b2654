"""Null-safe joins that stay parallel when the join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.functions.joins import join_null_safe
from ringrank.operators.groups import (
    find_skewed_groups,
    get_skew_threshold,
    get_shuffle_partitions,
)
from ringrank.sources.scratch import materialize

BROADCAST_BYTES_CONF_KEY = "spark.ringrank.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead in a broadcast hash table, in bytes.
_ROW_OVERHEAD = 64

# Layout of a `BloomFilter` block (one row): 64-bit word count, broadcast size and target key count.
_BLOCK_WORDS = 16
_BLOCK_BYTES = _ROW_OVERHEAD + 8 * (_BLOCK_WORDS + 4)
_BLOCK_KEYS = 2 * _BLOCK_WORDS


def fits_broadcast(table: DataFrame) -> bool:
    """Scan `table` and return whether its estimated size is within the broadcast threshold."""
    row_bytes = sum(
        (_estimate_bytes(table[name], dtype) for name, dtype in table.dtypes),
        F.lit(_ROW_OVERHEAD),
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        table
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def _estimate_bytes(column: Column, dtype: str) -> Column:
    if dtype.startswith(("array", "map", "struct")):
        return _estimate_bytes(F.to_json(column), "string")
    return 8 + (
        F.zeroifnull(F.octet_length(column))
        if dtype in ("string", "binary")
        else F.lit(0)
    )


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `table` is small enough, or a sort-merge join hint otherwise.

    Without a hint, Spark relies on file sizes, and rows that compress to a few megabytes can take
    up gigabytes as a hash table.
    """
    return F.broadcast(table) if fits_broadcast(table) else table.hint("merge")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Broadcast-join `table` if it is small enough, and fall back to `salted_join` otherwise.

    `table` is read twice, so materialize it if it is expensive to compute.
    """
    if fits_broadcast(table):
        return join_null_safe(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table.hint("merge"), keys, how, spread_by)


class BloomFilter:
    """A blocked Bloom filter over a table's integer `key`, sized to always fit in a broadcast.

    It has no false negatives and few false positives. The false positive rate rises once the table
    has more keys than the broadcast threshold allows for.
    """

    def __init__(self, table: DataFrame, key: str) -> None:
        target_blocks = math.ceil(table.count() / _BLOCK_KEYS)
        max_bytes = _get_broadcast_threshold(table)
        num_blocks = max(1, min(target_blocks, max_bytes // _BLOCK_BYTES))
        key_hash = f"xxhash64(bigint({key}))"
        bit_masks = (
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(4)
        )
        self._bits = F.expr(" | ".join(bit_masks))
        self._word = F.expr(f"int(pmod(shiftright({key_hash}, 24), {_BLOCK_WORDS}))")
        self._block = F.expr(f"pmod(shiftright({key_hash}, 32), {num_blocks})")
        bit_positions = table.select(
            self._block.alias("_block"),
            self._word.alias("word"),
            self._bits.alias("bits"),
        )
        words = F.array(
            *(F.expr(f"bit_or(if(word = {n}, bits, 0L))") for n in range(_BLOCK_WORDS))
        )
        # Build blocks after the shuffle, since a key's bit positions are much smaller than a block.
        blocks = (
            bit_positions.repartition("_block")
            .groupBy("_block")
            .agg(words.alias("_words"))
        )
        self._blocks = materialize(blocks)

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Flag possible matches in column `name` without a shuffle. Equal keys get equal flags."""
        joined = rows.join(
            F.broadcast(self._blocks), self._block == F.col("_block"), "left"
        )
        might_contain = (
            F.col("_words")[self._word].bitwiseAND(self._bits).eqNullSafe(self._bits)
        )
        return joined.withColumn(name, might_contain).drop("_block", "_words")


def anti_join_ids(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` is not in `table`. Optimized for few matches.

    If the IDs are too large to broadcast, only the rows flagged by a `BloomFilter` are shuffled and
    compared. Both inputs are then read several times, so materialize them if they are expensive.
    """
    ids = table.select(key)
    if fits_broadcast(ids):
        return join_null_safe(rows, F.broadcast(ids), [key], "anti")
    flagged = BloomFilter(ids, key).flag(rows, "_suspect")
    unmatched, candidates = (
        flagged.filter(f"{negation} _suspect").drop("_suspect")
        for negation in ("NOT", "")
    )
    return unmatched.unionByName(
        salted_join(candidates, ids.hint("merge"), [key], "anti", like=rows)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the skewed keys of `rows`.

    Rows with a skewed key are salted by a hash of `spread_by` (all columns by default), and the
    matching rows in `table` are replicated for each salt value. Pass `like` to detect skew from a
    DataFrame that has the same key distribution as `rows` but is cheaper to sample.
    """
    skewed_keys = find_skewed_groups(rows if like is None else like, keys)
    if skewed_keys is None:
        return join_null_safe(rows, table, keys, how)
    salts_per_key = F.least(
        F.ceil(F.col("_rows") / get_skew_threshold(rows)),
        F.lit(get_shuffle_partitions(rows)),
    )
    skewed_keys = F.broadcast(skewed_keys.select(*keys, salts_per_key.alias("_salt")))
    num_salts = F.coalesce("_salt", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*(spread_by or rows.columns)), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = join_null_safe(rows, skewed_keys, keys, "left").withColumn(
        "_salt", row_salt
    )
    replicated = join_null_safe(table, skewed_keys, keys, "left").withColumn(
        "_salt", all_salts
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")
