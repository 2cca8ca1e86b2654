"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(its "name"). Adjacent ids are then paired and the pairs assigned ids in the same way, level by
level, until one id remains per document. Two documents get the same final id if and only if their
texts are equal. Hashes are used only for partitioning, so collisions cannot cause false matches.

The text is shuffled once. Each later level shuffles integers, about half as many as the one before.
"""

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringrank.llm.corpus import SPACES, select_unique_texts, filter_kept_documents
from ringrank.operators.groups import (
    GroupedRows,
    find_skewed_groups,
    get_shuffle_partitions,
    get_task_skew_threshold,
)
from ringrank.sources.scratch import materialize

# Bit layout of a part id, from high to low: series, bucket, and rank within the sorted bucket.
BUCKET_BITS = 20
_RANK_BITS = 32

# Maximum total size of the hot blocks in the broadcast dictionary.
_DICTIONARY_BYTES = 32 * 2**20


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with one space. Single spaces are skipped for performance."""
    return F.regexp_replace(text, f"[{SPACES}](?:[{SPACES}]+|(?<! ))", " ")


def exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose full texts are equal after `collapse_whitespace`.

    Returns one row per document with `doc_id`, `identity` (a content id valid within this run),
    `keep_id` (the group's smallest id), `group_size` and `kept` (whether the document is retained).

    Null and empty texts are treated as equal. Longer texts only require more levels. Rows with a
    null id are dropped, and duplicate ids count once, using the text that sorts first. Empty input
    produces empty output.
    """
    content_ids = _compute_content_ids(select_unique_texts(docs), block_bytes)
    groups = GroupedRows.balanced(content_ids, ["identity"])
    totals = groups.with_totals(keep_id=(F.min, "doc_id"), group_size=(F.sum, F.lit(1)))
    return totals.rows().withColumn("kept", F.expr("doc_id = keep_id"))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return one row per document retained by `exact_duplicates`, preserving all columns."""
    return filter_kept_documents(docs, exact_duplicates(docs, block_bytes))


def _compute_content_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Compute each document's content id by repeatedly assigning ids to parts and pairing them.

    Parts are blocks at the first level and id pairs afterward. `width` is a document's part count.
    """
    split_blocks = partial(_blocks, block_bytes=block_bytes)
    max_hot_blocks = _DICTIONARY_BYTES // max(block_bytes, 1024)
    parts = split_blocks(texts)
    hot_parts = find_skewed_groups(
        texts,
        ["part"],
        get_task_skew_threshold(texts, texts.count()),
        max_hot_blocks,
        split_blocks,
    )
    level_results = []
    for level in count():
        pairs = materialize(
            _pair_adjacent_ids(_assign_part_ids(parts, hot_parts, level))
        )
        level_results.append(
            pairs.filter("width = 1").selectExpr("doc_id", "part.left AS identity")
        )
        parts = pairs.filter("width > 1").withColumn(
            "width", F.expr("(width + 1) div 2")
        )
        if not (remaining_count := parts.count()):
            break
        hot_parts = find_skewed_groups(
            parts, ["part"], get_task_skew_threshold(parts, remaining_count)
        )
    return materialize(
        reduce(DataFrame.union, level_results).coalesce(get_shuffle_partitions(texts))
    )


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split the bytes of each text into blocks. An empty text produces one empty block."""
    content = texts.select(
        "doc_id", collapse_whitespace("text").cast("binary").alias("content")
    )
    length = F.greatest(F.length("content"), F.lit(1))
    starts = F.sequence(F.lit(1), length, F.lit(block_bytes))
    blocks = F.transform(
        starts, lambda start: F.substring("content", start, block_bytes)
    )
    block_count = F.ceil(length / block_bytes)
    doc_blocks = content.select(
        "doc_id", block_count.alias("width"), blocks.alias("blocks")
    )
    return doc_blocks.select(
        "doc_id", "width", F.posexplode_outer("blocks").alias("position", "part")
    )


def _assign_part_ids(
    parts: DataFrame, hot_parts: DataFrame | None, level: int
) -> DataFrame:
    """Add each part's integer id as the `name` column.

    `hot_parts` would skew their buckets, so their ids come from a broadcast dictionary instead.
    Their rows pass through the sort with null content, distributed evenly across buckets.
    """
    if hot_parts is None:
        return _assign_ids_by_sort(parts, F.xxhash64("part"), 2 * level)
    dictionary = _assign_ids_by_sort(hot_parts, F.xxhash64("part"), 2 * level + 1)
    joined = parts.join(
        F.broadcast(dictionary.selectExpr("part", "name AS known")), "part", "left"
    )
    is_rare = F.isnull("known")
    bucket_hash = F.when(is_rare, F.xxhash64("part")).otherwise(
        F.xxhash64("doc_id", "position")
    )
    masked_parts = joined.withColumn("part", F.when(is_rare, F.col("part")))
    parts_with_ids = _assign_ids_by_sort(masked_parts, bucket_hash, 2 * level)
    return parts_with_ids.withColumn("name", F.coalesce("known", "name"))


def _assign_ids_by_sort(
    parts: DataFrame, bucket_hash: Column, series: int
) -> DataFrame:
    bucket = F.pmod(bucket_hash, F.lit(1 << BUCKET_BITS)) + (series << BUCKET_BITS)
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("part"))
    part_id = F.shiftleft("bucket", _RANK_BITS) + rank
    return parts.withColumn("bucket", bucket).withColumn("name", part_id)


def _pair_adjacent_ids(parts_with_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into one part. A trailing unpaired id is padded with 0."""

    def select_id(parity: int) -> Column:
        return F.max(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(0)
        )

    pairs = parts_with_ids.groupBy(
        "doc_id", "width", F.expr("position div 2").alias("position")
    )
    return pairs.agg(
        F.struct(select_id(0).alias("left"), select_id(1).alias("right")).alias("part")
    )
