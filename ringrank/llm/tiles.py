"""Pairwise document comparison within tiles, which are small blocks of near-duplicate candidates.

A tile's rows have these columns:

* `tile`, `doc_id`, `n_shingles` and `sketch` (the odd sketch);
* `earlier`: the document's keys for the LSH bands preceding the tile's band, so that a pair is
  compared only in the first band where it collides;
* `party`: a subgroup id; pairs within a subgroup are covered by another tile and skipped here;
* `component`: the connected component id; pairs already known to be connected are also skipped.

Pairs are generated only within a task, in bounded batches. The output never has more rows than the
input.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringrank.llm.sketches import SimilarityConfig


def filter_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep rows whose sketch is similar to another in their tile. Only these need their text."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _iter_candidate_pairs(batch, similarity):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    return _partition_by_tile(tiles).mapInArrow(filter_batches, tiles.schema)


def find_verified_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges (`a`, `b`) verified by exact Jaccard similarity on the binary `text` column.

    Only a spanning forest of each tile's similar pairs is emitted, which preserves connectivity.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            edges = np.array(
                list(_iter_spanning_edges(batch, similarity)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch(
                [batch["doc_id"].take(indices) for indices in edges.T], ["a", "b"]
            )

    return _partition_by_tile(tiles).mapInArrow(verify_batches, "a long, b long")


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to tile boundaries, so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tile_ids = combined["tile"].to_numpy()
        if last_tile_start := int(tile_ids.searchsorted(tile_ids[-1])):
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending


def _iter_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that pass the sketch filter, grouped by row offset."""
    tile_ids, subgroup_ids, component_ids, shingle_counts = (
        batch[name].to_numpy() for name in ("tile", "party", "component", "n_shingles")
    )
    sketches = batch["sketch"].flatten().to_numpy().reshape(len(batch), -1)
    is_earlier_band = (
        np.arange(similarity.bands)
        < batch["earlier"].value_lengths().to_numpy()[:, None]
    )
    earlier_keys = np.zeros(is_earlier_band.shape, np.int32)
    earlier_keys[is_earlier_band] = batch["earlier"].flatten().to_numpy()
    remaining_in_tile = (
        tile_ids.searchsorted(tile_ids, "right") - 1 - np.arange(len(batch))
    )
    for offset in range(1, remaining_in_tile.max() + 1):
        left = np.flatnonzero(remaining_in_tile >= offset)
        left = left[
            (subgroup_ids[left] != subgroup_ids[left + offset])
            & (component_ids[left] != component_ids[left + offset])
        ]
        pair_sizes = shingle_counts[left], shingle_counts[left + offset]
        left = left[
            100 * np.minimum(*pair_sizes)
            >= similarity.percent * np.maximum(*pair_sizes)
        ]
        left = left[
            similarity.estimate(sketches[left], sketches[left + offset])
            >= similarity.lowest_estimate
        ]
        left = left[
            ~(
                (earlier_keys[left] == earlier_keys[left + offset])
                & is_earlier_band[left]
            ).any(axis=1)
        ]
        yield left, left + offset


def _iter_spanning_edges(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    texts = batch["text"]
    component_ids = batch["component"].to_pylist()
    parent = dict(zip(component_ids, component_ids))

    @cache
    def get_shingles(row: int) -> np.ndarray:
        return similarity.shingles(texts[row].as_py())

    def find_root(row: int) -> int:
        node = component_ids[row]
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in _iter_candidate_pairs(batch, similarity):
        for a, b in zip(left.tolist(), right.tolist()):
            if find_root(a) != find_root(b) and similarity.holds(
                get_shingles(a), get_shingles(b)
            ):
                parent[find_root(a)] = find_root(b)
                yield a, b
