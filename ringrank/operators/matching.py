"""Greedy one-to-one matching of clients to phone numbers, in queue order."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.phones import is_dialable
from ringrank.operators.components import connected_components
from ringrank.operators.groups import with_row_number
from ringrank.operators.lookups import salted_join
from ringrank.operators.metrics import PAIR_KEYS
from ringrank.operators.scoring import queue_order
from ringrank.sources.scratch import materialize

COLUMNS = (*PAIR_KEYS, "phone_rank", "score_final", "score_class")

# Maximum number of candidates per connected component that a task scans sequentially.
SCAN_ROWS = 200_000

# A parallel pass has stalled if it leaves more than this fraction of the candidates unresolved.
_STALLED = 0.8


def assign_numbers(ranked: DataFrame) -> DataFrame:
    """Compute, in parallel, the dialable pairs that a greedy scan of the whole queue would select.

    A candidate that ranks first for both its client and its phone is guaranteed to be selected.
    Each pass selects all such pairs and drops conflicting candidates (Blelloch, Fineman and Shun
    2012), which resolves most of those remaining. Only dependency chains stall this. In that case,
    the remaining candidates are split into connected components, which share no client or phone and
    are scanned in parallel. For a very large component, only the first `SCAN_ROWS` rows are
    scanned, which is safe because they don't depend on later rows. The parallel passes then resume.
    """
    candidates = materialize(ranked.filter(is_dialable("phone")).select(*COLUMNS))
    remaining = candidates.count()
    match_fn = _select_mutual_best
    matches = candidates.limit(0)
    while remaining:
        new_matches = materialize(match_fn(candidates))
        matches = matches.unionByName(new_matches)
        for key in PAIR_KEYS:
            candidates = candidates.join(new_matches.select(key), key, "anti")
        candidates = materialize(candidates.select(*COLUMNS))
        prev_count = remaining
        remaining = candidates.count()
        should_scan = match_fn is _select_mutual_best and (
            remaining <= SCAN_ROWS or remaining > _STALLED * prev_count
        )
        match_fn = _walk_groups if should_scan else _select_mutual_best
    return matches


def _select_mutual_best(candidates: DataFrame) -> DataFrame:
    best_sql = "min(struct(-score_final, client_id, phone_rank, phone, score_final, score_class))"
    best_per_client, best_per_phone = (
        candidates.groupBy(key).agg(F.expr(f"{best_sql} AS first")).select("first.*")
        for key in PAIR_KEYS
    )
    return best_per_client.join(best_per_phone, list(PAIR_KEYS), "semi").select(
        *COLUMNS
    )


def _walk_groups(candidates: DataFrame) -> DataFrame:
    nodes = candidates.withColumn("node", F.xxhash64("client_id"))
    components = connected_components(nodes.select("node", F.xxhash64("phone")))
    with_component = salted_join(nodes, components, ["node"])
    numbered = with_row_number(
        with_component, queue_order(), "position", per=["component"]
    )
    sorted_candidates = (
        numbered.filter(F.col("position") <= SCAN_ROWS)
        .repartition("component")
        .sortWithinPartitions("component", "position")
        .select("component", *COLUMNS)
    )
    return sorted_candidates.mapInArrow(_greedy_match, sorted_candidates.schema).drop(
        "component"
    )


def _greedy_match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_component, matched_nodes = None, set()
    for batch in batches:
        keep_mask = []
        for component, *endpoints in zip(
            *(batch[name].to_pylist() for name in ("component", *PAIR_KEYS))
        ):
            if component != current_component:
                current_component = component
                matched_nodes = set()
            keep_mask.append(matched_nodes.isdisjoint(endpoints))
            if keep_mask[-1]:
                matched_nodes.update(endpoints)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
