"""Test graph, set, period and ranking operators against brute-force results on small random inputs."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from pricepact.columns import AGREEMENT, CUSTOMER, MATERIAL, VALID_FROM, VALID_TO
from pricepact.operators.baskets import find_top_cooccurrences
from pricepact.operators.cover import greedy_set_cover
from pricepact.operators.graphs import (
    ContractedGraph,
    find_ancestors,
    connected_components,
    roll_up_values,
)
from pricepact.operators.periods import with_validity_flag
from pricepact.operators.ranking import medians
from pricepact.operators.sets import find_similar_sets
from pricepact.plans.insights.competition import compute_win_share
from tests.support import compute_greedy_set_cover, rows_of


def name(number: int) -> str:
    return f"n{number:03d}"


def generate_random_sets(seed: int, sets: int, members: int) -> dict[str, set[str]]:
    """Generate sets of widely varying sizes; a third are near or exact duplicates of an earlier set."""
    rng = random.Random(seed)
    generated = [set(range(members))]
    for index in range(1, sets):
        if index % 3 == 0:
            generated.append(
                rng.choice(generated)
                | set(rng.sample(range(members), rng.randrange(3)))
            )
        else:
            generated.append(
                set(rng.sample(range(members), rng.choice([1, 3, 5, 10, members // 2])))
            )
    return {
        name(index): set(map(name, elements))
        for index, elements in enumerate(generated)
    }


def flatten_sets(sets: dict[str, set[str]]) -> list[tuple[str, str]]:
    return [
        (key, member) for key, elements in sets.items() for member in sorted(elements)
    ]


def test_find_ancestors_handles_cycles_and_long_chains(spark):
    rng = random.Random(2)
    edges = [(name(rng.randrange(30)), name(rng.randrange(30))) for _ in range(40)]
    edges += [(name(index), name(index + 1)) for index in range(29, 70)] + edges[:5]
    expected = []
    for start in {child for child, _ in edges}:
        visited, frontier, distance = {start}, {start}, 0
        while (
            frontier := {parent for child, parent in edges if child in frontier}
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            expected += [(start, ancestor, distance) for ancestor in frontier]
    result_df = find_ancestors(
        spark.createDataFrame(edges, "node string, parent string")
    )
    assert rows_of(result_df) == sorted(expected)


def test_contracted_graph_preserves_distances_and_cycles(spark):
    rng = random.Random(11)
    edges = [(node, rng.randrange(max(node - 4, 0), node + 3)) for node in range(150)]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(25)]
    edges += [(200 + node, 200 + (node + 1) % 9) for node in range(9)] + [
        (209, 200),
        (210, 209),
    ]
    edges += [(300 + node, 300 + (node + 1) % 21) for node in range(21)]
    marked = {*rng.sample(range(150), 12), 305, 999}
    expected_ancestors = []
    expected_cycle_nodes = []
    for start in {node for edge in edges for node in edge} | marked:
        visited, frontier, distance = set(), {start}, 0
        while frontier:
            expected_ancestors += [
                (start, node, distance) for node in frontier & marked
            ]
            visited, distance = visited | frontier, distance + 1
            frontier = {
                parent for child, parent in edges if child in frontier
            } - visited
        expected_cycle_nodes += [(start,)] * any(
            child in visited and parent == start for child, parent in edges
        )
    edges_df = spark.createDataFrame(edges, ["node", "parent"])
    graph = ContractedGraph(edges_df, spark.createDataFrame(zip(marked), ["node"]))
    assert rows_of(graph.marked_ancestors()) == sorted(expected_ancestors)
    assert rows_of(graph.nodes_in_cycles()) == sorted(expected_cycle_nodes)


def test_roll_up_values_counts_each_descendant_once(spark):
    rng = random.Random(0)
    tree = [(node, rng.randrange(max(0, node - 8), node)) for node in range(1, 40)]
    random_edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(8)]
    connected_cycle = [
        (40, 41),
        (41, 42),
        (42, 40),
        (43, 41),
        (44, 43),
        (44, 5),
        (45, 44),
    ]
    disconnected_cycle = [(46, 47), (47, 48), (48, 46), (48, 49), (50, 47)]
    edges = [
        *tree,
        *random_edges,
        *connected_cycle,
        *disconnected_cycle,
        (51, 51),
        (52, 51),
        tree[0],
    ]
    expected = []
    for root in range(54):
        descendants = {root}
        while (
            frontier := {node for node, parent in edges if parent in descendants}
            - descendants
        ):
            descendants |= frontier
        expected.append((root, sum(2**node for node in descendants)))
    values_df = spark.range(54).selectExpr(
        "id AS node", "shiftleft(1L, int(id)) AS bit"
    )
    assert (
        rows_of(
            roll_up_values(spark.createDataFrame(edges, ["node", "parent"]), values_df)
        )
        == expected
    )


@pytest.mark.parametrize("links_per_task", [0, 20, 1000])
def test_connected_components_handles_chain_star_and_pairs(spark, links_per_task):
    chain = range(150)
    star = range(200, 300)
    pairs = [(400, 401), (402, 403)]
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in star),
        *pairs,
        *pairs,
        (500, 500),
    ]
    edges_df = spark.createDataFrame(
        [(name(a), name(b)) for a, b in edges], ["node", "other"]
    )
    expected = [
        (name(node), name(min(component)), len(component))
        for component in (chain, star, *pairs)
        for node in component
    ]
    assert rows_of(connected_components(edges_df, links_per_task)) == expected


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    sets = generate_random_sets(3, sets=80, members=40)
    eligible_keys = [key for key in sets if len(sets[key]) >= 3]
    expected = [
        (a, b, len(sets[a]), len(sets[b]), float(similarity))
        for a, b in combinations(eligible_keys, 2)
        if (similarity := Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        >= threshold
    ]
    members_df = spark.createDataFrame(flatten_sets(sets) * 2, ["set", "member"])
    assert rows_of(find_similar_sets(members_df, threshold, min_size=3)) == expected


@pytest.mark.parametrize("size, wide_baskets", [(20, 1), (20, 5), (5, 2)])
def test_top_cooccurrences_are_exact_with_identical_memberships_and_wide_baskets(
    spark, size, wide_baskets
):
    baskets = generate_random_sets(4, sets=size, members=60)
    for basket in (0, 2, 4):
        baskets[name(basket)] |= {f"{name(index)} twin" for index in range(0, 60, 5)}
    pair_counts = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    ranked = defaultdict(list)
    for (item, partner), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count > 1 and len(ranked[item]) < 3:
            ranked[item].append((item, len(ranked[item]) + 1, partner, count))
    baskets_df = spark.createDataFrame(flatten_sets(baskets) * 2, ["basket", "item"])
    actual = rows_of(
        find_top_cooccurrences(baskets_df, 3, wide_baskets),
        "item",
        "position",
        "partner",
        "together",
    )
    assert actual == sorted(row for top_rows in ranked.values() for row in top_rows)


@pytest.mark.parametrize("rows_per_task", [0, 100, 10_000])
def test_distributed_set_cover_matches_greedy_reference(spark, rows_per_task):
    rows = []
    for problem, size in (("small", 8), ("large", 40)):
        sets = {
            key: members
            for key, members in generate_random_sets(size, size, 50).items()
            if len(members) < 20
        }
        rows += [(problem, *entry) for entry in flatten_sets(sets)] * 2
    members_df = spark.createDataFrame(rows, ["problem", "set", "member"])
    assert rows_of(
        greedy_set_cover(members_df, rows_per_task)
    ) == compute_greedy_set_cover(rows)


@pytest.mark.parametrize("narrow_limit", [0, 4, 1000])
def test_win_share_is_independent_of_narrow_limit(spark, narrow_limit):
    rng = random.Random(5)
    customers = generate_random_sets(6, sets=25, members=30)
    materials = generate_random_sets(7, sets=27, members=30)
    costs = {offer: rng.randrange(1, 4) for offer in flatten_sets(materials)}
    counts_by_agreement = defaultdict(Counter)
    for agreement, customer in flatten_sets(customers):
        other_agreements = [
            key for key in customers if key != agreement and customer in customers[key]
        ]
        for material in materials[agreement]:
            competing_costs = [
                costs[key, material]
                for key in other_agreements
                if material in materials[key]
            ]
            is_best = all(
                cost >= costs[agreement, material] for cost in competing_costs
            )
            counts_by_agreement[agreement].update(
                offers=1, sole=int(not competing_costs), best=int(is_best)
            )
    eligibility_df = spark.createDataFrame(
        flatten_sets(customers), [AGREEMENT, CUSTOMER]
    )
    offers = [(*offer, cost) for offer, cost in costs.items()]
    offers_df = spark.createDataFrame(offers, [AGREEMENT, MATERIAL, "cost"])
    expected = [
        (agreement, *counts.values())
        for agreement, counts in counts_by_agreement.items()
    ]
    assert (
        rows_of(compute_win_share(eligibility_df, offers_df, narrow_limit)) == expected
    )


def test_medians_handles_skewed_clustered_and_repeated_values(spark):
    rng = random.Random(8)
    groups = {
        "single": [3.0],
        "spread": [rng.lognormvariate(0, 5) for _ in range(200)],
        "close": [1 + rng.random() / 1000 for _ in range(201)],
        "repeated": [1.0] * 50 + [9.0] * 50,
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = medians(spark.createDataFrame(rows, ["key", "value"]), ["key"], "value")
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(rows_of(result_df, "key", "median")) == expected


def test_validity_flag_handles_nested_reversed_and_open_ended_periods(spark):
    rng = random.Random(9)
    starts = [(rng.randrange(4), rng.randrange(3, 60)) for _ in range(30)]
    periods = [
        (key, name(day), name(day + rng.randrange(-3, 12))) for key, day in starts
    ]
    days = [(key, name(day)) for key in range(5) for day in range(75)]
    periods_df = spark.createDataFrame(
        [*periods, (4, name(0), None)], ["key", VALID_FROM, VALID_TO]
    )
    days_df = spark.createDataFrame(days, ["key", "day"])
    assert rows_of(
        with_validity_flag(days_df, periods_df, ["key"], "day", "in_force")
    ) == [
        (
            key,
            day,
            any(
                period_key == key and start <= day <= end
                for period_key, start, end in periods
            ),
        )
        for key, day in days
    ]
