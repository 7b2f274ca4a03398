"""Compare graph operators with reference traversals on long chains, hubs and cycles."""

import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.errors import NotConverged
from tallyhouse.operators.graphs import (
    connected_groups,
    follow_parents,
    transitive_closure,
)
from tests.support.compare import sort_rows, collect_sorted

EDGE_SCHEMA = "source bigint, target bigint"


def bfs_distances(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        if None not in (source, target):
            adjacency[source].add(target)
    for start in list(adjacency):
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from ((start, node, hops) for node in frontier)


def make_edge_case_graph():
    rng = random.Random(2)
    path = rng.sample(range(-50, 50), 70)
    hub_edges = [(node, 2**62) for node in range(200, 260)]
    random_edges = [
        (rng.randrange(300, 380), rng.randrange(300, 380)) for _ in range(90)
    ]
    return [
        *zip(path, path[1:]),
        *hub_edges,
        *random_edges,
        *random_edges[:9],
        (500, 500),
        (501, None),
        (502, 503),
        (503, 502),
    ]


def test_closure_finds_shortest_paths_in_logarithmic_passes(spark):
    edges = make_edge_case_graph()
    result_df = transitive_closure(
        spark.createDataFrame(edges, EDGE_SCHEMA), max_passes=7
    )
    assert collect_sorted(result_df) == sort_rows(bfs_distances(edges))


@pytest.mark.parametrize("links_at_a_time", [1_000, 2])
def test_connected_components_are_labeled_by_min_node_id(
    spark, monkeypatch, links_at_a_time
):
    monkeypatch.setattr(
        "tallyhouse.operators.graphs.LINKS_PER_CONTRACTION", links_at_a_time
    )
    edges, component_ids = make_edge_case_graph(), {}
    for node, reachable_node, _ in bfs_distances(
        edges + [edge[::-1] for edge in edges]
    ):
        component_ids[node] = min(reachable_node, component_ids.get(node, node))
    result_df = connected_groups(
        spark.createDataFrame(edges, EDGE_SCHEMA), max_passes=12
    )
    assert collect_sorted(result_df) == sort_rows(component_ids.items())


@pytest.mark.parametrize("cycle_lengths", [[], [1, 2, 4, 37]])
def test_follow_parents_with_and_without_cycles(spark, cycle_lengths):
    rng = random.Random(4)
    ids = iter(rng.sample(range(10_000), 1_000))
    parents = {next(ids): None, next(ids): -1}
    for length in cycle_lengths:
        cycle = [next(ids) for _ in range(length)]
        parents.update(zip(cycle, cycle[1:] + cycle[:1]))
    for branch_parent in rng.sample(list(parents), 2):
        branch = [next(ids) for _ in range(21)]
        parents.update(zip(branch, [branch_parent, *branch]))
    for _ in range(200):
        parents[next(ids)] = rng.choice(list(parents))

    root_info, descendant_counts = {}, Counter()
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])
        descendant_counts.update(chain[1:])
        root_info[node] = (
            (None, None, True)
            if parents[chain[-1]] in chain
            else (chain[-1], len(chain) - 1, False)
        )
    result_df = follow_parents(
        spark.createDataFrame(parents.items(), "node bigint, parent bigint"),
        max_passes=8,
    )
    assert collect_sorted(result_df) == sort_rows(
        (node, *info, descendant_counts[node]) for node, info in root_info.items()
    )


@pytest.mark.parametrize("job", [transitive_closure, connected_groups, follow_parents])
def test_raises_when_not_converged_within_max_passes(spark, monkeypatch, job):
    monkeypatch.setattr("tallyhouse.operators.graphs.LINKS_PER_CONTRACTION", 1)
    chain_df = spark.range(40).selectExpr(
        "id AS source", "id + 1 AS target", "id AS node", "id + 1 AS parent"
    )
    with pytest.raises(NotConverged):
        job(chain_df, max_passes=2)
