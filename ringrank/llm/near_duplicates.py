"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact shingle verification.

1. Compute each document's band keys and odd sketch in one pass over the texts. Deduplicate
   documents with identical shingle sets, keeping the smallest id.
2. Group documents that share a band key into a bucket, and compare each bucket as one tile. The
   sketches select the few candidates whose texts need to be fetched.
3. Split skewed buckets into random slices first, differently for each band. Comparing within
   slices takes linear time and already connects a cluster of near-identical documents of any size.
4. Resolve cross-slice pairs exactly. Documents with too many unique shingles can't have a match,
   which prunes those that only share boilerplate, and pairs within a bucket's largest component
   are already connected. Only the remaining pairs are compared tile by tile.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.llm.corpus import select_unique_texts, filter_kept_documents
from ringrank.llm.id_sets import IdSet
from ringrank.llm.sketches import SimilarityConfig
from ringrank.llm.tiles import find_verified_edges, filter_candidates
from ringrank.operators.components import connected_components
from ringrank.operators.groups import GroupedRows
from ringrank.operators.lookups import lookup
from ringrank.sources.scratch import materialize

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch array<long>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_rows: int = 128,
) -> DataFrame:
    """Cluster documents that are directly or transitively similar.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the cluster's smallest
    id), and `kept` (whether the document is the cluster's representative). `slice_rows` limits how
    many rows a task compares at once and does not affect the result.

    Texts that are null or have no words never match, even each other. Long texts are not truncated.
    Rows with a null id are dropped, and duplicate ids keep their minimum text. Empty input returns
    an empty DataFrame.
    """
    texts = select_unique_texts(docs).withColumn("text", F.col("text").cast("binary"))
    signatures = _compute_signatures(texts, similarity)
    unique_docs = signatures.filter("doc_id = original AND n_shingles > 0")
    components = _find_components(unique_docs, texts, similarity, slice_rows)
    members = GroupedRows.balanced(
        signatures.select("doc_id", "n_shingles", "original"), ["original"]
    )
    return (
        members.with_lookup(components.toDF("original", "root"))
        .rows()
        .selectExpr("doc_id", "n_shingles", "nvl(root, original) AS component_id")
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, per document kept by `find_near_duplicates`."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's signature and `original`, the smallest id with the same shingles."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            samples = np.empty((len(batch), similarity.sample_count), np.uint32)
            for i, text in enumerate(batch["text"]):
                shingles = similarity.shingles(text.as_py())
                sizes.append(len(shingles))
                digests.append(blake2b(shingles, digest_size=16).digest())
                samples[i] = similarity.samples(shingles)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
            }
            columns["buckets"] = _to_list_array(similarity.band_keys(samples))
            columns["sketch"] = _to_list_array(similarity.odd_sketches(samples))
            yield pa.record_batch(columns)

    signatures = materialize(
        texts.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA)
    )
    grouped = (
        GroupedRows.balanced(signatures, ["digest"])
        .with_totals(original=(F.min, "doc_id"))
        .rows()
    )
    canonical_id = F.expr("if(n_shingles = 0, doc_id, original)")
    return materialize(grouped.withColumn("original", canonical_id).drop("digest"))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _find_components(
    unique_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    slice_rows: int,
) -> DataFrame:
    """Return `node` and `component` for each of `unique_docs` that has a near duplicate."""
    members = materialize(_find_shared_buckets(unique_docs))
    skewed_members = members.filter(F.col("bucket_size") > slice_rows)
    intra_slice = _filter_tile_candidates(
        _tiles_within_slices(members, slice_rows), unique_docs, similarity
    )
    candidate_ids = IdSet.of(
        intra_slice.select("doc_id").union(skewed_members.select("doc_id"))
    )
    texts = materialize(candidate_ids.pick(texts))
    components = connected_components(
        find_verified_edges(intra_slice.join(texts, "doc_id"), similarity)
    )
    if skewed_members.isEmpty():
        return components

    skewed_ids = IdSet.of(skewed_members)
    texts = skewed_ids.pick(texts)
    unique_docs = skewed_ids.pick(unique_docs)
    candidates = _prune_skewed_buckets(skewed_members, texts, similarity)
    cross_slice = _filter_tile_candidates(
        _tiles_across_slices(candidates, components, slice_rows),
        unique_docs,
        similarity,
    )
    if cross_slice.isEmpty():
        return components
    cross_slice_edges = find_verified_edges(
        cross_slice.join(texts, "doc_id"), similarity
    )
    return connected_components(components.union(cross_slice_edges))


def _find_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    members = unique_docs.select(
        "doc_id", F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = GroupedRows.of(members, ["bucket"]).with_totals(
        bucket_size=(F.sum, F.lit(1))
    )
    return buckets.rows().filter("bucket_size > 1")


def _filter_tile_candidates(
    assignments: DataFrame, unique_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join tile assignments to their signatures and keep the near-duplicate candidates."""
    # The upper 32 bits of a band key are enough for pairwise comparison.
    keys = F.expr("transform(buckets, key -> int(shiftright(key, 32))) AS keys")
    joined = assignments.join(
        unique_docs.select("doc_id", "n_shingles", "sketch", keys), "doc_id"
    )
    earlier_keys = F.slice("keys", 1, F.col("band")).alias("earlier")
    tiles = joined.select(
        "doc_id", "tile", "party", "component", "n_shingles", "sketch", earlier_keys
    )
    return materialize(filter_candidates(tiles, similarity))


def _slice_id(num_slices: Column | str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), num_slices)


def _tiles_within_slices(members: DataFrame, slice_rows: int) -> DataFrame:
    tile = F.xxhash64("bucket", _slice_id(F.ceil(F.col("bucket_size") / slice_rows)))
    doc_id = F.col("doc_id")
    return members.withColumns({"tile": tile, "party": doc_id, "component": doc_id})


def _prune_skewed_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members of skewed buckets that share enough shingles to possibly have a match.

    Sets of sizes m and n need p(m + n) / (1 + p) common shingles to reach Jaccard similarity p. A
    matching set is at least as large as both the bucket's smallest set and p times the document's
    own set. `texts` contains the texts of `members`.
    """
    shingle_counts = materialize(
        members.join(_count_shared_shingles(texts, similarity), "doc_id")
    )
    buckets = GroupedRows.balanced(shingle_counts, ["bucket"]).with_totals(
        smallest=(F.min, "size")
    )
    p = similarity.percent
    has_min_overlap = (
        f"100 * shared >= {p} * size AND {100 + p} * shared >= {p} * (size + smallest)"
    )
    return buckets.rows().filter(has_min_overlap).select("doc_id", "band", "bucket")


def _count_shared_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count each document's shingles (`size`) and those also in another document (`shared`)."""

    def compute_batch_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                similarity.shingles(text.as_py()).view(np.int64)
                for text in batch["text"]
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})

    doc_shingles = materialize(
        texts.mapInArrow(compute_batch_shingles, "doc_id long, shingles array<long>")
    )
    unshared_deltas = (
        doc_shingles.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .selectExpr("doc_id", "0 AS size", "-1 AS shared")
    )
    base_counts = doc_shingles.selectExpr(
        "doc_id", "size(shingles) AS size", "size(shingles) AS shared"
    )
    totals = (F.sum(name).alias(name) for name in ("size", "shared"))
    return base_counts.union(unshared_deltas).groupBy("doc_id").agg(*totals)


def _tiles_across_slices(
    members: DataFrame, components: DataFrame, slice_rows: int
) -> DataFrame:
    """Pair each slice outside a bucket's largest component with every slice in that bucket."""
    labeled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labeled = materialize(
        labeled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    slice_counts = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil(F.max("count") / slice_rows).alias("inside"),
            F.ceil((F.sum("count") - F.max("count")) / slice_rows).alias("outside"),
        )
        .filter("outside > 0")
    )
    is_outside_largest = F.col("component") != F.col("largest")
    outside_slices = F.col("outside")
    slice_id = F.when(is_outside_largest, _slice_id(outside_slices)).otherwise(
        outside_slices + _slice_id("inside")
    )
    num_tiles = outside_slices + F.when(is_outside_largest, F.col("inside")).otherwise(
        0
    )
    return (
        lookup(labeled, materialize(slice_counts), ["bucket"])
        .withColumn("own", slice_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn(
            "tile", F.expr("xxhash64(bucket, least(own, other), greatest(own, other))")
        )
        .withColumn("party", F.expr("if(own = other, doc_id, own)"))
    )
