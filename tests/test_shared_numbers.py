"""Test grouping and matching on shared phone numbers against sequential Python implementations."""

import re
from collections import Counter
from random import Random
from unittest.mock import Mock

import pytest

from ringrank.operators import components, matching
from ringrank.plans.common_sql import SCORED
from ringrank.plans.queues import conflict_free_queue
from ringrank.plans.reports import shared_phone_groups
from ringrank.sources.tables import create_small_df
from tests.support import call, collect_records, run_sql, spark_settings, values


def _is_dialable(phone: str | None) -> bool:
    return bool(phone and re.fullmatch("[0-9]{10,11}", phone) and len(set(phone)) > 1)


def _find_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def _assert_connected_components(spark, data_dir: str) -> None:
    pairs = collect_records(run_sql(data_dir, SCORED))
    first_client_by_phone = {}
    edges = []
    for pair in pairs:
        client, phone = pair["client_id"], pair["phone"]
        neighbor = (
            first_client_by_phone.setdefault(phone, client)
            if _is_dialable(phone)
            else client
        )
        edges.append((client, neighbor))
    root_by_client = _find_connected_components(edges)
    sizes = Counter(root_by_client.values())
    attempts = Counter()
    for pair in pairs:
        attempts[root_by_client[pair["client_id"]]] += pair["attempts_30d_phone"]
    groups_df = shared_phone_groups(spark, data_dir)
    expected = [
        (client, root, sizes[root], attempts[root])
        for client, root in root_by_client.items()
    ]
    assert values(groups_df, *groups_df.columns) == sorted(expected)


def _assert_matching(spark, data_dir: str) -> None:
    queue = run_sql(
        data_dir, f"FROM ({SCORED}) ORDER BY score_final DESC, client_id, phone_rank"
    )
    matched_nodes, expected = set(), []
    for pair in collect_records(queue):
        endpoints = {pair["client_id"], pair["phone"]}
        if _is_dialable(pair["phone"]) and not endpoints & matched_nodes:
            matched_nodes |= endpoints
            expected.append(tuple(pair[name] for name in matching.COLUMNS))
    assert values(conflict_free_queue(spark, data_dir), *matching.COLUMNS) == sorted(
        expected
    )


def _make_client_chain(num_clients: int) -> list[dict]:
    """Build calls for equally scored clients, where consecutive clients share a phone number."""
    return [
        call(client_id=client, phone=str(1_100_000_000 + client + offset))
        for client in range(num_clients)
        for offset in (0, 1)
    ]


@pytest.mark.parametrize("check", [_assert_connected_components, _assert_matching])
@pytest.mark.parametrize("data", ["empty", "large"])
def test_matches_reference_on_standard_inputs(spark, request, check, data):
    check(spark, request.getfixturevalue(data))


@pytest.mark.parametrize("check", [_assert_connected_components, _assert_matching])
def test_matches_reference_on_edge_cases_with_skew_handling(
    spark, awkward, crowded, check
):
    check(spark, awkward)


def test_client_chain_forms_single_component(spark, tables):
    groups_df = shared_phone_groups(spark, tables(call_log=_make_client_chain(5_000)))
    assert set(values(groups_df, "group_id", "group_clients")) == {(0, 5_000)}


def test_connected_components_with_small_edge_batches(spark, crowded, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 8)
    rng = Random(3)
    nodes = rng.sample(range(-(10**6), 10**6), 400)
    edges = [(a, b) for a, b in zip(nodes, nodes[1:]) if rng.random() < 0.99]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        components_df = components.connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        )
        component_by_node = dict(values(components_df, "node", "component"))
    assert component_by_node == _find_connected_components(edges)


def test_long_dependency_chain_is_matched_in_chunks(spark, tables, monkeypatch):
    monkeypatch.setattr(matching, "SCAN_ROWS", 150)
    _assert_matching(spark, tables(call_log=_make_client_chain(200)))


@pytest.mark.parametrize("chains", [1, 8])
def test_independent_chains_are_matched_in_single_pass(
    spark, tables, monkeypatch, chains
):
    walk_spy = Mock(wraps=matching._walk_groups)
    monkeypatch.setattr(matching, "SCAN_ROWS", 100)
    monkeypatch.setattr(matching, "_walk_groups", walk_spy)
    calls = [row for row in _make_client_chain(50 * chains) if row["client_id"] % 50]
    _assert_matching(spark, tables(call_log=calls))
    assert walk_spy.call_count == 1
