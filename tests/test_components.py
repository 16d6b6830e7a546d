"""Connected components against a plain union of sets, on made-up graphs of awkward shapes."""

import random

from landscore.operators.components import _hooked, connected_components


def plain_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_plain_version(spark):
    draw = random.Random(7)
    chain = list(range(1000, 1600))
    draw.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(5000, n) for n in range(2000, 6000)]           # a busy node within a range, with a loop
    edges += [(draw.randrange(9000), draw.randrange(9000, 9900)) for _ in range(300)]
    edges += edges[:50] + [(b, a) for a, b in edges[:50]]
    nodes = range(10000)
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len(nodes)
    assert {r.node: r.label for r in got} == plain_components(nodes, edges)


def test_components_without_edges_or_nodes(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert connected_components(none.selectExpr("src as node"), none).count() == 0
    two = spark.createDataFrame([(1,), (2,), (2,)], "node long")
    assert sorted(map(tuple, connected_components(two, none).collect())) == [(1, 1), (2, 2)]


def test_edges_of_a_busy_node_are_not_brought_together(spark):
    # 8 input partitions; all edges but a few have the same end.
    edges = spark.range(0, 40000, 1, 8).selectExpr("if(id % 100 = 0, id, -1L) as at", "id as other")
    sizes = [n for n in _hooked(edges, 40000).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    assert sum(sizes) == 40000 and max(sizes) < 40000 / 6
