"""Connected components of a graph represented as an edge list."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.operators.groups import GroupedRows
from ringrank.operators.lookups import salted_join
from ringrank.sources.scratch import materialize

# Approximate number of edges a task processes per chunk, which bounds its memory usage.
LINKS_AT_ONCE = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node in a two-column edge list, ignoring self-loops.

    The component ID is its smallest node ID. Uses randomized contraction (Bögeholz, Brand and
    Todor 2020): each iteration merges nodes with their neighbors and continues with the edges
    between the merged nodes, until the remaining edges fit in one chunk. The graph shrinks
    geometrically, so even a long chain takes a logarithmic number of iterations.
    """
    edges = materialize(links.toDF("a", "b").filter("a <> b"))
    mappings = []
    while edges.count() > LINKS_AT_ONCE:
        local_labels = _label_local_components(
            edges, luck=lambda endpoint: F.xxhash64(endpoint, F.lit(len(mappings)))
        )
        mapping = local_labels.groupBy("node").agg(
            F.min_by("component", "luck").alias("component")
        )
        mappings.append(materialize(mapping))
        edges = materialize(_contract(edges, mappings[-1]))
    components = materialize(
        _label_local_components(edges.coalesce(1), luck=F.col).drop("luck")
    )
    if not mappings:
        return components
    for mapping in reversed(mappings):
        resolved = salted_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = materialize(
            resolved.selectExpr("node", "nvl(final, component) AS component")
        )
    with_min_node = GroupedRows.of(components, ["component"]).with_totals(
        smallest=(F.min, "node")
    )
    return materialize(with_min_node.rows().selectExpr("node", "smallest AS component"))


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, computed in memory within a task."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint in "ab":
        relabeled = salted_join(
            relabeled, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], like=edges
        )
    cross_edges = relabeled.filter("new_a <> new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _label_local_components(
    edges: DataFrame, luck: Callable[[str], Column]
) -> DataFrame:
    """Within each chunk of edges, label each node with the connected node that minimizes `luck`."""

    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priorities = np.r_[priority_a, priority_b][first_indices]
        order = np.argsort(priorities)
        roots = order[
            local_connected_components(
                len(nodes), *np.argsort(order)[endpoints].reshape(2, -1)
            )
        ]
        labels = {
            "node": nodes[order],
            "component": nodes[roots],
            "luck": priorities[roots],
        }
        return pa.record_batch(labels)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= LINKS_AT_ONCE:
                yield label_chunk(chunk)
                chunk = []
        if chunk:
            yield label_chunk(chunk)

    with_priorities = edges.select(
        "a", "b", *(luck(endpoint).alias(f"luck_{endpoint}") for endpoint in "ab")
    )
    return with_priorities.mapInArrow(
        label_partition, "node long, component long, luck long"
    )
