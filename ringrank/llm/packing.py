"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split (Ding et al. 2024). Chunks are hash-partitioned into
shards of a few thousand, which spreads large sources and duplicate clusters across all shards. Each
shard is packed independently, longest chunk first. Packing shuffles only sizes, not texts.
"""

from bisect import bisect_left, insort
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.llm.corpus import select_unique_texts, words
from ringrank.operators.groups import GroupedRows
from ringrank.operators.lookups import salted_join
from ringrank.sources.scratch import materialize

_CHUNK_KEYS = ("doc_id", "copy", "start")
_PLACEMENT_SCHEMA = (
    "bin_id long, offset long, doc_id long, copy long, start long, size long,"
    " source string, cluster long, bin_size long"
)


@dataclass(frozen=True)
class BinConstraints:
    """Constraints on the contents of a bin.

    A bin holds at most `capacity` tokens from at most `max_sources` sources. It never contains both
    sources of a pair in `rivals`, or two chunks from the same duplicate cluster.
    """

    capacity: int = 2048
    max_sources: int = 3
    rivals: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_sources) < 1:
            raise ValueError("a bin must have room for a token and a source")


def pack_documents(
    docs: DataFrame,
    constraints: BinConstraints = BinConstraints(),
    size: Column | None = None,
    cluster: Column | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign each document chunk to the best-fitting bin in its shard that satisfies `constraints`.

    `size` is the document's token count and defaults to its word count. `cluster` identifies its
    duplicate cluster; if omitted or null, documents with identical words form a cluster.

    Returns one row per chunk: `bin_id` and the `offset` in that bin; `doc_id`, `copy`, and `start`
    and `size` in the document; `source`, a hash of the `cluster`, and the bin's total `bin_size`.

    Rows with the same id, including null, are all packed and distinguished by a one-based `copy`
    number. A document with no tokens gets one row of size 0 and no bin. Null is treated as its own
    source. Ties are broken by id and by bin creation order, so results are deterministic. Empty
    input returns an empty DataFrame.
    """
    chunks = materialize(
        _split_into_chunks(_number_copies(docs, size, cluster), constraints.capacity)
    )
    shard = F.pmod(
        F.xxhash64(*_CHUNK_KEYS), F.lit(max(1, ceil(chunks.count() / shard_pieces)))
    )

    def pack(shard_pdf: pd.DataFrame) -> pd.DataFrame:
        return _pack_shard(shard_pdf, constraints)

    # Cast ids to strings because pandas loses precision on 64-bit integer columns containing nulls.
    sharded = chunks.withColumns(
        {"shard": shard, "doc_id": F.col("doc_id").cast("string")}
    )
    packed = (
        sharded.where("size > 0")
        .groupBy("shard")
        .applyInPandas(pack, _PLACEMENT_SCHEMA)
    )
    return packed.unionByName(chunks.where("size = 0"), allowMissingColumns=True)


def build_packed_texts(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Return the ordered `doc_ids` and `texts` per `bin_id`, for bins packed by word count.

    Words are joined by single spaces. Rows with the same id are assumed to have the same text, and
    chunks with a null id get a null text.
    """
    binned = placements.where("bin_id IS NOT NULL")
    spans = binned.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "size")).alias("cuts")
    )
    tokenized = (
        select_unique_texts(docs).join(spans, "doc_id").withColumn("words", words())
    )

    def with_text(span: Column) -> Column:
        span_words = F.slice(
            "words", span["start"].cast("int") + 1, span["size"].cast("int")
        )
        return span.withField("text", F.array_join(span_words, " "))

    texts = tokenized.select("doc_id", F.inline(F.transform("cuts", with_text)))
    binned_texts = salted_join(binned, texts, ["doc_id", "start", "size"], "left")
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
    bins = binned_texts.groupBy("bin_id").agg(sorted_chunks.alias("pieces"))
    return bins.selectExpr("bin_id", "pieces.doc_id AS doc_ids", "pieces.text AS texts")


def _number_copies(
    docs: DataFrame, size: Column | None, cluster: Column | None
) -> DataFrame:
    length = F.greatest(F.size(words()) if size is None else size, F.lit(0))
    cluster_hash = (
        F.lit(None)
        if cluster is None
        else F.when(cluster.isNotNull(), F.xxhash64(cluster))
    )
    sized_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        length.cast("long").alias("length"),
        F.coalesce(cluster_hash, F.xxhash64(words())).alias("cluster"),
        F.monotonically_increasing_id().alias("row"),
    )
    by_id = GroupedRows.balanced(materialize(sized_docs), ["doc_id"])
    return (
        by_id.ordered_by("source", "cluster", "length", "row")
        .with_position("copy")
        .rows()
    )


def _split_into_chunks(copies: DataFrame, capacity: int) -> DataFrame:
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity)
    )
    size = F.least(F.col("length") - F.col("start"), F.lit(capacity))
    chunks = copies.withColumn("start", F.explode(starts))
    return chunks.select(*_CHUNK_KEYS, size.alias("size"), "source", "cluster")


def _pack_shard(chunks: pd.DataFrame, constraints: BinConstraints) -> pd.DataFrame:
    chunks = chunks.astype({"doc_id": "Int64"})
    chunks = chunks.sort_values(
        ["size", *_CHUNK_KEYS], ascending=[False, True, True, True]
    )
    # Bits are assigned per shard, so the bitmasks are exact for any number of sources or clusters.
    source_bits = _bits(chunks["source"])
    cluster_bits = _bits(chunks["cluster"][chunks["cluster"].duplicated()])
    conflict_masks = dict.fromkeys(source_bits, 0)
    for source_a, source_b in constraints.rivals:
        if source_a in conflict_masks and source_b in conflict_masks:
            conflict_masks[source_a] |= source_bits[source_b]
            conflict_masks[source_b] |= source_bits[source_a]
    items = (
        (
            size,
            source_bits[source],
            conflict_masks[source],
            cluster_bits.get(cluster, 0),
        )
        for size, source, cluster in zip(
            chunks["size"], chunks["source"], chunks["cluster"]
        )
    )
    chunks["bin_id"] = chunks.pop("shard") * 2**24 + list(_best_fit(items, constraints))
    sizes = chunks.groupby("bin_id")["size"]
    return chunks.assign(
        offset=sizes.cumsum() - chunks["size"], bin_size=sizes.transform("sum")
    )


def _bits(keys: Iterable) -> dict:
    return {key: 1 << i for i, key in enumerate(dict.fromkeys(keys))}


def _best_fit(
    items: Iterable[tuple[int, int, int, int]], constraints: BinConstraints
) -> Iterator[int]:
    """Yield a bin index for each (size, source bit, conflicting-source mask, cluster bit) item."""
    open_bins: list[tuple[int, int]] = []
    source_masks: list[int] = []
    cluster_masks: list[int] = []
    for size, source_bit, conflict_mask, cluster_bit in items:
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            free_space, bin_idx = open_bins[i]
            conflict = (
                cluster_masks[bin_idx] & cluster_bit
                or source_masks[bin_idx] & conflict_mask
            )
            if (
                not conflict
                and (source_masks[bin_idx] | source_bit).bit_count()
                <= constraints.max_sources
            ):
                del open_bins[i]
                break
        else:
            free_space = constraints.capacity
            bin_idx = len(source_masks)
            source_masks.append(0)
            cluster_masks.append(0)
        source_masks[bin_idx] |= source_bit
        cluster_masks[bin_idx] |= cluster_bit
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
        yield bin_idx
