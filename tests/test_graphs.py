"""Compare the graph algorithms and the debt analyses built on them with brute-force implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallyhouse.debts.network import (
    find_circle_members,
    creditor_rank,
    household_communities,
    find_household_members,
)
from tallyhouse.debts.settlement import compute_transfers
from tallyhouse.graphs.communities import VOTE_SCALE, detect_communities
from tallyhouse.graphs.loops import strongly_connected_components
from tests.support import make_df, sort_rows, collect_rows, run_reference_sql

EDGE_SCHEMA = "src string, dst string"


def compute_reachability(edges) -> dict[str, set[str]]:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachability = {}
    for start in {node for edge in edges for node in edge}:
        visited, frontier = {start}, {start}
        while (
            frontier := {node for current in frontier for node in successors[current]}
            - visited
        ):
            visited |= frontier
        reachability[start] = visited
    return reachability


def to_component_sets(assignments) -> set[frozenset]:
    components = defaultdict(set)
    for node, component_id in assignments:
        components[component_id].add(node)
    return set(map(frozenset, components.values()))


def generate_random_edges(num_nodes: int, num_edges: int) -> list[tuple[str, str]]:
    rng = random.Random(3)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def test_connected_components_on_chain_star_and_random_edges(spark, as_if_large):
    chain = list(itertools.pairwise(f"c{i:03}" for i in range(200)))
    edges = (
        chain
        + [(f"leaf{i}", "hub") for i in range(50)]
        + generate_random_edges(120, 90)
        + [("😀", "ｚ")] * 2
    )
    non_self_edges = [(src, dst) for src, dst in edges if src != dst]
    reachability = compute_reachability(
        non_self_edges + [edge[::-1] for edge in non_self_edges]
    )
    shares_df = make_df(
        spark,
        "debtor string, creditor string, share int",
        [(*edge, 1) for edge in edges],
    )
    assert collect_rows(find_circle_members(shares_df)) == sort_rows(
        (node, min(reachable), len(reachable))
        for node, reachable in reachability.items()
    )


@pytest.mark.parametrize(
    "small_piece", [0, 48], ids=["by splitting alone", "finishing small pieces"]
)
def test_strongly_connected_components_on_random_graph_with_chained_triangles(
    spark, as_if_large, small_piece
):
    triangles = [
        (f"t{i}.{vertex}", f"t{i}.{(vertex + 1) % 3}")
        for i in range(8)
        for vertex in range(3)
    ]
    edges = (
        generate_random_edges(60, 80)
        + triangles
        + [(f"t{i}.0", f"t{i + 1}.0") for i in range(7)]
    )
    reachability = compute_reachability(edges)
    expected = {
        frozenset(other for other in reachable if node in reachability[other])
        for node, reachable in reachability.items()
    }
    assert (
        to_component_sets(
            strongly_connected_components(
                make_df(spark, EDGE_SCHEMA, edges), small_piece
            ).collect()
        )
        == expected
    )


def test_strongly_connected_components_on_thousand_node_cycle(spark):
    cycle = [(f"r{i}", f"r{(i + 1) % 1000}") for i in range(1000)]
    assignments = strongly_connected_components(
        make_df(spark, EDGE_SCHEMA, [*cycle, ("r0", "outside")])
    ).collect()
    assert sorted(map(len, to_component_sets(assignments))) == [1, 1000]


@pytest.mark.parametrize("data", ["sample", "dirty"])
def test_creditor_rank_matches_twenty_pagerank_iterations(spark, request, data):
    folder = request.getfixturevalue(data)
    balances = Counter()
    for share in run_reference_sql("signed_shares", folder).to_pylist():
        balances[share["debtor"], share["creditor"]] += share["share"]
    debts = {pair: float(amount) for pair, amount in balances.items() if amount > 0}
    total_owed = Counter()
    for (debtor, _), amount in debts.items():
        total_owed[debtor] += amount
    users = {name for pair in debts for name in pair}
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        contributions = dict.fromkeys(
            users,
            sum(scores[name] for name in users if name not in total_owed) / len(users),
        )
        for (debtor, creditor), amount in debts.items():
            contributions[creditor] += scores[debtor] * amount / total_owed[debtor]
        scores = {
            name: 0.15 / len(users) + 0.85 * contributions[name] for name in users
        }
    assert dict(creditor_rank(spark, folder).collect()) == pytest.approx(
        scores, rel=1e-11
    )


def test_transfers_match_greedy_settlement(spark, as_if_large):
    rng, balances, expected = random.Random(5), [], []
    for circle_id, size in dict(large=200, small=4, pair=1).items():
        amounts = [rng.randint(-6, 6) for _ in range(size)]
        members = [
            (f"{circle_id} {i}", amount)
            for i, amount in enumerate([*amounts, -sum(amounts)])
        ]
        balances += [(circle_id, name, Decimal(amount)) for name, amount in members]
        sorted_members = sorted(
            members, key=lambda member: (-abs(member[1]), member[0])
        )
        payers, payees = (
            [name for name, amount in sorted_members for _ in range(sign * amount)]
            for sign in (-1, 1)
        )
        expected += [
            (circle_id, *pair, f"{amount}.00")
            for pair, amount in Counter(zip(payers, payees)).items()
        ]
    result_df = compute_transfers(
        make_df(
            spark,
            "circle_id string, username string, net_balance decimal(20,2)",
            balances,
        )
    )
    assert collect_rows(result_df) == sort_rows(expected)


def test_detects_known_households_despite_cross_edges_and_hub_account(
    spark, as_if_large
):
    rng = random.Random(11)
    households = [
        [f"home{i}.{member}" for member in range(2 + i % 6)] for i in range(24)
    ]
    shares = [
        pair
        for household in households
        for pair in itertools.combinations(household, 2)
        for _ in range(rng.randint(5, 30))
    ]
    shares += [
        (household[0], next_household[-1])
        for household, next_household in itertools.pairwise(households)
    ]
    shares += [
        (member, "desk") for household in households for member in household
    ] * 35
    shares_df = make_df(
        spark,
        "debtor string, creditor string, share int",
        [(*pair, 1) for pair in shares],
    )
    actual = to_component_sets(
        find_household_members(shares_df).select("username", "household_id").collect()
    )
    assert actual == {*map(frozenset, households), frozenset(["desk"])}


def test_community_detection_converges_to_stable_labels(spark):
    rng = random.Random(3)
    edges = [(f"left{i}", f"right{j}") for i in range(6) for j in range(6)]
    edges += [tuple(map(str, rng.sample(range(40), 2))) for _ in range(120)]
    labels = dict(
        detect_communities(make_df(spark, EDGE_SCHEMA, edges))
        .select("node", "component")
        .collect()
    )
    edge_weights = Counter(edges) + Counter(pair[::-1] for pair in edges)
    degrees = Counter(node for node, _ in edge_weights.elements())
    votes = defaultdict(Counter)
    for (node, neighbour), weight in edge_weights.items():
        votes[node][labels[neighbour]] += math.ceil(
            VOTE_SCALE * weight / math.sqrt(degrees[node] * degrees[neighbour])
        )
    assert all(
        votes[node][labels[node]] == max(votes[node].values()) for node in degrees
    )


def test_households_match_member_lists_of_owed_all_expenses(spark, sample):
    household_by_user = dict(
        household_communities(spark, sample)
        .select("username", "household_id")
        .collect()
    )
    member_list_counts = Counter(
        row["owed_by"]
        for row in run_reference_sql("silver_entries", sample).to_pylist()
        if row["owed_all"]
    )
    households = {
        frozenset(text[1:-1].split(", "))
        for text, count in member_list_counts.items()
        if text and count >= 10
    }
    detected_ids = [
        {household_by_user[name] for name in household} for household in households
    ]
    assert len(households) > 20
    assert all(len(ids) == 1 for ids in detected_ids)
    assert len(set().union(*detected_ids)) == len(households)
