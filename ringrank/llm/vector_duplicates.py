"""Near-duplicate detection for embeddings, using tiled int8 products with rigorous error bounds.

Each label's vectors are split into slices, normalized and quantized to int8. Every pair of slices
forms a tile. If the quantization errors of u and v are e and f, their dot product changes by at
most e + f + ef, so the quantized product safely prunes nearly all pairs. A tile fetches the full
vectors only for the remaining candidates, to compute cosine similarity in double precision. The
result matches an exact all-pairs comparison.

Identical vectors are deduplicated first. A tile returns one row per linked vector, never one per
pair. The cost is still quadratic in the number of distinct vectors per label, so labels should be
cluster assignments rather than span the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.llm.corpus import deduplicate_by_id
from ringrank.operators.components import (
    connected_components,
    local_connected_components,
)
from ringrank.operators.groups import GroupedRows
from ringrank.sources.scratch import materialize

_VALID_VECTOR_SQL = """coalesce(
    label IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('inf'))
    AND exists(embedding, x -> x <> 0), false)"""

_VECTOR_COLUMNS = ("original", "copies", "embedding")
_TILE_KEYS = ("cell", "low", "high")
_SLICE_SCHEMA = (
    "cell long, slices long, own long,"
    " ids array<long>, codes binary, scales array<double>, errors array<double>"
)

# Well above any double-precision rounding error in a bound.
_ROUNDING_TOLERANCE = 1e-9
_NUMBERS_AT_ONCE = 2**19


def vector_duplicates(
    embeddings: DataFrame, threshold: float = 0.93, slice_rows: int = 2048
) -> DataFrame:
    """Link vectors with the same `label` and an `embedding` cosine similarity >= `threshold`.

    Returns one row per vector: `vec_id`, its number of direct neighbors (`n_links`), the smallest
    id in its connected component (`component_id`), and whether it represents that component
    (`kept`). `slice_rows` bounds per-task memory and does not affect the result.

    Vectors that are null, empty, zero, unlabeled, or contain a null or non-finite element are never
    linked, and vectors of different lengths never match. Rows with a null id are dropped, and
    duplicate ids keep their smallest vector. Empty input produces empty output.
    """
    if threshold > 1:
        raise ValueError("no cosine is above 1")
    input_df = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    vectors = deduplicate_by_id(input_df, "vec_id", "embedding")
    valid_df = _with_canonical_ids(vectors.filter(_VALID_VECTOR_SQL))
    tiles = _build_tiles(valid_df.filter("vec_id = original"), threshold, slice_rows)
    edges = materialize(_find_edges(tiles, threshold))
    components = connected_components(edges.select("original", "root")).toDF(
        "original", "root"
    )
    link_counts = edges.groupBy("original").agg(F.sum("links").alias("links"))
    members = GroupedRows.balanced(
        valid_df.select("vec_id", "original", "copies"), ["original"]
    )
    linked = members.with_lookup(
        materialize(link_counts.join(components, "original"))
    ).rows()
    return (
        linked.selectExpr("vec_id", "nvl(links, 0) + copies - 1", "nvl(root, original)")
        .union(
            vectors.filter(f"NOT {_VALID_VECTOR_SQL}").selectExpr(
                "vec_id", "0", "vec_id AS alone"
            )
        )
        .toDF("vec_id", "n_links", "component_id")
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def _with_canonical_ids(vectors: DataFrame) -> DataFrame:
    """Add the smallest id (`original`) and size (`copies`) of each group of identical vectors."""
    digest = F.sha2(F.to_json(F.struct("label", "embedding")), 256)
    groups = GroupedRows.balanced(
        materialize(vectors.withColumn("digest", digest)), ["digest"]
    )
    totals = groups.with_totals(original=(F.min, "vec_id"), copies=(F.sum, F.lit(1)))
    return materialize(totals.rows().drop("digest"))


def _assign_slices(vectors: DataFrame, slice_rows: int) -> DataFrame:
    """Add the label and length group (`cell`), slice count (`slices`) and slice id (`own`)."""
    cells = GroupedRows.balanced(
        vectors.withColumn("width", F.size("embedding")), ["label", "width"]
    )
    counted = cells.with_totals(
        cell=(F.min, "original"), peers=(F.sum, F.lit(1))
    ).rows()
    num_slices = F.ceil(F.col("peers") / slice_rows)
    slice_id = F.pmod(F.xxhash64("original"), num_slices)
    return counted.select(
        *_VECTOR_COLUMNS, "cell", num_slices.alias("slices"), slice_id.alias("own")
    )


def _build_tiles(vectors: DataFrame, threshold: float, slice_rows: int) -> DataFrame:
    """Return the full vectors each tile needs. Single-slice cells become tiles without pruning."""
    sliced = _assign_slices(vectors, slice_rows)
    single_slice = sliced.filter("slices = 1").selectExpr(
        "* EXCEPT (slices)", "own AS low", "own AS high"
    )
    candidates = _find_candidates(
        _quantize_slices(sliced.filter("slices > 1")), threshold
    )
    return single_slice.unionByName(
        candidates.join(vectors.select(*_VECTOR_COLUMNS), "original")
    )


def _quantize_slices(sliced: DataFrame) -> DataFrame:
    """Return one row per slice with its vectors' `ids`, int8 `codes`, `scales` and `errors`."""

    def quantize(table: pa.Table) -> pa.Table:
        vectors = QuantizedVectors.of(_to_embedding_matrix(table))
        columns = {name: table[name][:1] for name in ("cell", "slices", "own")}
        columns |= {
            "ids": [table["original"].to_numpy()],
            "codes": [vectors.codes.tobytes()],
        }
        return pa.table(
            columns | {"scales": [vectors.scales], "errors": [vectors.errors]}
        )

    return sliced.groupBy("cell", "own").applyInArrow(quantize, _SLICE_SCHEMA)


def _find_candidates(slices: DataFrame, threshold: float) -> DataFrame:
    """Compare every pair of slices in a cell and return each tile's candidate vectors."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        ids, scales, errors = (
            _flatten(tile[name]) for name in ("ids", "scales", "errors")
        )
        codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.int8).reshape(
            len(ids), -1
        )
        slice_keys = tile.select([*_TILE_KEYS, "own"]).take(
            pc.list_parent_indices(tile["ids"])
        )
        vectors = QuantizedVectors(codes, scales, errors)
        is_candidate = np.zeros(len(ids), bool)
        for a, b in vectors.possible_pairs(*_get_slice_indices(slice_keys), threshold):
            is_candidate[a] = is_candidate[b] = True
        return slice_keys.append_column("original", [ids]).filter(is_candidate)

    return (
        slices.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            filter_candidates, "cell long, low long, high long, own long, original long"
        )
    )


def _find_edges(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked vector's neighbor count (`links`) and component `root` per tile."""

    def verify_candidates(tile: pa.Table) -> pa.Table:
        ids, copies = (tile[name].to_numpy() for name in ("original", "copies"))
        values = _rescale_rows(_to_embedding_matrix(tile))
        norms = np.linalg.norm(values, axis=1)
        link_counts = np.zeros(len(ids), np.int64)
        root = np.arange(len(ids))
        for a, b in QuantizedVectors.of(values).possible_pairs(
            *_get_slice_indices(tile), threshold
        ):
            is_match = (
                np.einsum("ij,ij->i", values[a], values[b]) / (norms[a] * norms[b])
                >= threshold
            )
            a, b = a[is_match], b[is_match]
            np.add.at(link_counts, np.r_[a, b], copies[np.r_[b, a]])
            root = local_connected_components(len(ids), root[a], root[b])[root]
        return pa.table(
            {"original": ids, "links": link_counts, "root": ids[root]}
        ).filter(link_counts > 0)

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        verify_candidates, "original long, links long, root long"
    )


def _get_slice_indices(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's two slices, which may be the same slice."""
    slice_ids = tile["own"].to_numpy()
    return [
        np.flatnonzero(slice_ids == tile[side][0].as_py()) for side in ("low", "high")
    ]


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return _flatten(table["embedding"]).reshape(len(table), -1)


def _rescale_rows(values: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow, preserving cosines."""
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values.astype(np.float64), -exponents)


@dataclass(frozen=True)
class QuantizedVectors:
    """Unit vectors approximated by `scales * codes`, with L2 quantization `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "QuantizedVectors":
        values = _rescale_rows(values)
        normalized = values / np.linalg.norm(values, axis=1, keepdims=True)
        scales = np.abs(normalized).max(axis=1) / 127
        codes = np.rint(normalized / scales[:, None]).astype(np.int8)
        return cls(
            codes, scales, np.linalg.norm(normalized - codes * scales[:, None], axis=1)
        )

    def upper_bounds(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return upper bounds on the pairwise cosine similarities between two sets of vectors."""
        # BLAS has no integer matrix product, but float32 represents sums below 2**24 exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        products = self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        max_error = np.outer(1 + self.errors[rows], 1 + self.errors[columns]) - (
            1 - _ROUNDING_TOLERANCE
        )
        return products * np.outer(self.scales[rows], self.scales[columns]) + max_error

    def possible_pairs(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of pairs that may reach the threshold, from two equal or disjoint sets."""
        is_self_join = np.array_equal(rows, columns)
        for row_batch in _iter_batches(rows, len(columns)):
            a, b = np.nonzero(self.upper_bounds(row_batch, columns) >= threshold)
            pairs = np.c_[row_batch[a], columns[b]]
            if is_self_join:
                pairs = pairs[pairs[:, 0] < pairs[:, 1]]
            yield from (batch.T for batch in _iter_batches(pairs, self.codes.shape[1]))


def _iter_batches(items: np.ndarray, elements_per_item: int) -> Iterator[np.ndarray]:
    batch_size = 1 + _NUMBERS_AT_ONCE // max(1, elements_per_item)
    return (
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    )
