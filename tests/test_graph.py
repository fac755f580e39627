import numpy as np

from strata.operators.graph import connected_components, pagerank


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "a int, b int")


def test_pagerank_matches_power_iteration(spark):
    # Weighted multigraph with a self-loop, a dangling vertex (5) and rows with a null end.
    pairs = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (2, 5), (None, 1), (4, None)]
    got = {r["id"]: r["rank"] for r in pagerank(_edges(spark, pairs), "a", "b").collect()}
    nodes = sorted(got)
    assert nodes == [1, 2, 3, 4, 5]
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a is not None and b is not None:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (w.T @ share + r[out == 0].sum() / n)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-8 * r[idx[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_connected_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (10, 11), (11, 10), (7, 7), (20, None), (None, 30), (5, 4), (4, 6)]
    got = {r["id"]: (r["component"], r["size"]) for r in connected_components(_edges(spark, pairs), "a", "b").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        for v in (a, b):
            if v is not None:
                find(v)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == want
