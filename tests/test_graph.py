import numpy as np

from fareflow.operators.graph import pagerank


def _power_iteration(edges, damping=0.85, steps=2000):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(steps):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        r = (1 - damping) / n + damping * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_iteration(spark):
    # Weighted edges with a self-loop and a dangling node (4 has no outgoing trips).
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 3, 5.0), (3, 1, 1.0), (1, 4, 2.0), (5, 1, 1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, w double")
    got = {r["node"]: r["score"] for r in pagerank(df).collect()}
    expected = _power_iteration(edges)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-8
