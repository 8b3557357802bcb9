"""Compare the pointer-doubling hierarchy operators with a naive parent-by-parent traversal."""

import random

import pytest

from starmart.operators.hierarchy import resolve_root_paths, add_subtree_totals
from tests.support import sort_rows, collect_sorted


def random_parent_map():
    rng = random.Random(11)
    return {node: rng.choice([None, 999, *range(80)]) for node in range(80)}


HIERARCHY_CASES = {
    "empty": {},
    "roots only": {1: None, 2: None},
    "deep chain": {node: node - 1 if node else None for node in range(70)},
    "long loop": {node: (node + 7) % 37 for node in range(37)},
    "loops with tails": {
        0: 0,
        1: 2,
        2: 1,
        3: 0,
        4: 2,
        **{n: n - 1 for n in range(5, 25)},
        30: 99,
    },
    "tangled": random_parent_map(),
}


def walk_ancestors(parents, node):
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited, (
        "rooted" if node is None else "loop" if node in visited else "broken"
    )


def level(node):
    return node % 7 or None


@pytest.fixture(params=HIERARCHY_CASES)
def parents(request):
    return HIERARCHY_CASES[request.param]


@pytest.fixture
def nodes(spark, parents):
    rows = [
        (node, parents[node], f"n{node}", level(node), node * node) for node in parents
    ]
    return spark.createDataFrame(
        rows, "id long, parent long, name string, level int, worth long"
    )


def test_root_paths(nodes, parents):
    expected = []
    for node in parents:
        visited, outcome = walk_ancestors(parents, node)
        path = " > ".join(f"n{ancestor}" for ancestor in reversed(visited))
        max_level = max(filter(None, map(level, visited)), default=None)
        details = (visited[-1], len(visited) - 1, path, max_level)
        expected.append(
            (node, outcome, *(details if outcome == "rooted" else [None] * 4))
        )
    assert collect_sorted(
        resolve_root_paths(nodes, "id", "parent", "name", "level")
    ) == sort_rows(expected)


def test_subtree_totals(nodes, parents):
    expected = [
        (
            node,
            sum(
                other * other
                for other in parents
                if node in walk_ancestors(parents, other)[0]
            ),
        )
        for node in parents
    ]
    totals_df = add_subtree_totals(nodes, "id", "parent", ["worth"])
    assert collect_sorted(totals_df, "id", "tree_worth") == sort_rows(expected)
