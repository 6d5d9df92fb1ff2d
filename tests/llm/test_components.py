"""Connected components against repeated relabelling."""

import random

import pytest

from tally.llm.components import connected_components


@pytest.mark.parametrize("nodes,count", [(300, 260), (50, 0), (200, 400)])
def test_components_of_random_links(spark, nodes, count):
    rnd = random.Random(nodes)
    links = [(rnd.randrange(nodes), rnd.randrange(nodes)) for _ in range(count)]
    lowest = list(range(nodes))
    for _ in range(nodes):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    linked = {node for a, b in links if a != b for node in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert sorted(map(tuple, got)) == sorted((node, lowest[node]) for node in linked)
