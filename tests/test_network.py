import numpy as np

from tarmac.operators import graph


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src string, dst string, weight long")


def test_components_and_hops(spark):
    e = _edges(spark, [("B", "C", 1), ("C", "D", 2), ("X", "Y", 1), ("A", "B", 1), ("Q", "Q", 3)])
    comps = {r.node: r.component for r in graph.connected_components(e).collect()}
    assert comps == {"A": "A", "B": "A", "C": "A", "D": "A", "X": "X", "Y": "X", "Q": "Q"}
    hops = {r.node: r.legs for r in graph.hop_distances(e, "B").collect()}
    assert hops == {"B": 0, "C": 1, "D": 2}
    assert graph.hop_distances(e, "NOPE").count() == 0


def test_pagerank_matches_dense_solution(spark):
    rows = [("A", "B", 3), ("A", "C", 1), ("B", "C", 2), ("C", "A", 1), ("C", "D", 1), ("E", "A", 5)]
    ranks = {r.node: r.rank for r in graph.weighted_pagerank(_edges(spark, rows)).collect()}
    nodes = sorted(ranks)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in rows:
        m[idx[u], idx[v]] += w
    out = m.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        flow = (r[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    for node in nodes:
        assert abs(ranks[node] - r[idx[node]]) <= 1e-6 * r[idx[node]]
    assert abs(sum(ranks.values()) - 1) < 1e-9


def test_airport_rank_on_routes_matches_dense_solution(spark, small):
    from tarmac.plans import network
    from tarmac.sources import tables
    edges = network.route_edges(tables.flight_records(spark, small)).collect()
    ranks = {r.airport: r.rank for r in network.airport_rank(spark, small).collect()}
    nodes = sorted({e.src for e in edges} | {e.dst for e in edges})
    assert sorted(ranks) == nodes
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[idx[e.src], idx[e.dst]] += e.weight
    out = m.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        flow = (r[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    for node in nodes:
        assert abs(ranks[node] - r[idx[node]]) <= 1e-4 * r[idx[node]]
