"""Connected components: long chains, separate groups, hubs, odd rows."""

import random

from dinelens.operators.components import connected_components


def labels(df):
    return {r["node"]: r["component"] for r in df.collect()}


def test_long_chain_with_shuffled_numbers_and_separate_pair(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(299)] + [(1001, 1000), (1000, 1001), (7, 7), (None, 3)]
    got = labels(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b"))
    assert got == {**{i: 0 for i in range(300)}, 1000: 1000, 1001: 1000}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    root = list(range(400))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    want = {x: find(x) for a, b in edges if a != b for x in (a, b)}
    assert labels(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")) == want


def test_empty_edges(spark):
    assert labels(connected_components(spark.createDataFrame([], "a long, b long"), "a", "b")) == {}
