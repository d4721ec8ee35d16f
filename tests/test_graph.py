"""Test graph components against brute-force reachability, and check debt settlement invariants."""

from collections import Counter, defaultdict
from random import Random

import pytest

from ledgerloom.graph import strong
from ledgerloom.graph.connected import connected_components
from ledgerloom.graph.strong import strongly_connected_components
from ledgerloom.queries.friends import settle_up_transfers
from ledgerloom.queries.friends_sql import PAIRWISE_DEBTS
from tests.support import connect, create_df

EDGES_SCHEMA = "layer string, src bigint, dst bigint"


def compute_reachable_nodes(edges):
    """Map each source node to the set of nodes reachable from it, including itself."""
    successors = defaultdict(set)
    for layer, src, dst in edges:
        successors[layer, src].add((layer, dst))
    reachable = {}
    for start in list(successors):
        visited, frontier = {start}, {start}
        while frontier:
            frontier = {
                neighbor for node in frontier for neighbor in successors[node]
            } - visited
            visited |= frontier
        reachable[start] = frozenset(visited)
    return reachable


def compute_expected_components(edges):
    return set(
        compute_reachable_nodes(
            [*edges, *((layer, dst, src) for layer, src, dst in edges)]
        ).values()
    )


def compute_expected_sccs(edges):
    reachable = compute_reachable_nodes(edges)
    sccs = {
        frozenset(n for n in reachable[node] if node in reachable.get(n, ()))
        for node in reachable
    }
    return {members for members in sccs if len(members) > 1}


def collect_component_sets(components_df):
    rows = components_df.select("layer", "node", "leader").collect()
    assert len({(layer, node) for layer, node, _ in rows}) == len(rows)
    members = defaultdict(set)
    for layer, node, component_id in rows:
        members[layer, component_id].add((layer, node))
    return set(map(frozenset, members.values()))


def generate_test_edges():
    """Build a sparse random layer and a layer with a long cycle, a path, a star and a self-loop."""
    rng = Random(5)
    node_ids = rng.sample(range(-(2**40), 2**40), 400)
    sparse_edges = [
        ("sparse", rng.choice(node_ids[:150]), rng.choice(node_ids[:150]))
        for _ in range(200)
    ]
    cycle_edges = [("shapes", node_ids[i], node_ids[(i + 1) % 200]) for i in range(200)]
    path_edges = [("shapes", node_ids[i], node_ids[i + 1]) for i in range(199, 260)]
    star_edges = [("shapes", node_ids[300], leaf) for leaf in node_ids[301:399]]
    back_edges = [
        ("shapes", node_ids[260], node_ids[258]),
        ("shapes", node_ids[399], node_ids[399]),
    ]
    return (
        sparse_edges
        + sparse_edges[:9]
        + cycle_edges
        + path_edges
        + star_edges
        + back_edges
    )


@pytest.mark.parametrize("max_task_edges", [10_000, 40])
def test_connected_components(spark, max_task_edges):
    edges = generate_test_edges()
    result_df = connected_components(
        create_df(spark, EDGES_SCHEMA, edges), max_task_edges
    )
    assert collect_component_sets(result_df) == compute_expected_components(edges)


@pytest.mark.parametrize("max_task_edges", [10_000, 120])
def test_strongly_connected_components(spark, max_task_edges):
    edges = generate_test_edges()
    result_df = strongly_connected_components(
        create_df(spark, EDGES_SCHEMA, edges), max_task_edges
    )
    assert collect_component_sets(result_df) == compute_expected_sccs(edges)


def test_no_task_exceeds_edge_limit(spark, monkeypatch):
    max_task_edges = 100
    original_find_rings = strong.find_rings

    def find_rings_with_limit(edges):
        if len(edges) > max_task_edges:
            raise MemoryError(f"{len(edges)} edges in one task")
        return original_find_rings(edges)

    monkeypatch.setattr(strong, "find_rings", find_rings_with_limit)
    cycle_sizes = [2, 3, 30, 49, 50, 51, 99, 100] * 6
    edges = [
        (str(cycle_id), n, (n + 1) % size)
        for cycle_id, size in enumerate(cycle_sizes)
        for n in range(size)
    ]
    result_df = strongly_connected_components(
        create_df(spark, EDGES_SCHEMA, edges), max_task_edges
    )
    assert sorted(map(len, collect_component_sets(result_df))) == sorted(cycle_sizes)


def assert_valid_settlement(spark, folder):
    debts = connect(folder).sql(PAIRWISE_DEBTS).fetchall()
    transfers = settle_up_transfers(spark, folder).collect()
    assert transfers and all(transfer.amount > 0 for transfer in transfers)

    def compute_net_balances(payments):
        balances = Counter()
        for currency, payer, payee, amount in payments:
            balances[currency, payer] -= amount
            balances[currency, payee] += amount
        return {node: amount for node, amount in balances.items() if amount}

    assert compute_net_balances(transfers) == compute_net_balances(debts)
    payers = [(transfer.currency, transfer.payer_id) for transfer in transfers]
    payees = [(transfer.currency, transfer.payee_id) for transfer in transfers]
    assert not set(payers) & set(payees)

    components = compute_expected_components([debt[:3] for debt in debts])
    component_by_node = {
        node: component for component in components for node in component
    }
    assert [component_by_node[payer] for payer in payers] == [
        component_by_node[payee] for payee in payees
    ]
    unsettled_counts = Counter(
        component_by_node[node] for node in compute_net_balances(debts)
    )
    for component, transfer_count in Counter(
        component_by_node[payer] for payer in payers
    ).items():
        assert transfer_count < unsettled_counts[component]


def test_settlement_clears_all_debts_with_bounded_transfer_count(spark, sample_folder):
    assert_valid_settlement(spark, sample_folder)


@pytest.mark.usefixtures("tiny_hot_groups")
def test_settlement_handles_edge_case_debts_in_skewed_components(spark, odd_folder):
    assert_valid_settlement(spark, odd_folder)
