"""Test union-find against a reference implementation that merges sets."""

import random

from levyline.llm.union_find import union_find
from tests.compare import table, collect_sorted_tuples
from tests.llm.corpus import find_connected_components


def test_root_is_smallest_vertex_for_chains_stars_cycles_and_self_loops(spark):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(range(30), range(1, 31)),
        *zip(path, path[1:]),
        *((999, n) for n in range(200, 300)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (500, 500)]
    expected = find_connected_components(
        [vertex for edge in edges for vertex in edge], edges
    )
    roots = union_find(table(spark, "a bigint, b bigint", [*edges, (600, None)]))
    assert collect_sorted_tuples(roots) == sorted(
        (vertex, root) for vertex, root in expected.items() if vertex != root
    )
