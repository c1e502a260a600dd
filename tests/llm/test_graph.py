"""Connected components against a plain union of sets."""

import random

from pricefold.llm.graph import connected_components


def components(edges):
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def test_components_of_stars_chains_and_random_edges(spark):
    rng = random.Random(5)
    star = [(0, n) for n in range(1, 40)]
    chain = [(n, n + 1) for n in range(100, 160)]
    scattered = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)]
    signed = [(-5, 7), (7, 7), (-9, 7)]
    for edges in (star, star + chain + scattered + signed + star):
        expected = components([e for e in edges if e[0] != e[1]])
        got = connected_components(spark.createDataFrame(edges + [(None, 1)], "a long, b long")).collect()
        assert len(got) == len(expected) and {r.node: r.root for r in got} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
