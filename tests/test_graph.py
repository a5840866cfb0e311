"""The worked department graph and shortest paths against Floyd-Warshall."""

import itertools
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transit_analytics.operators import estimates, graph, pairs
from transit_analytics.plans.pipelines import MatrixPipeline

A, B, C, D, E = 1, 2, 3, 4, 5
# (from, to, trips, mean minutes) of the worked example.
WORKED = [(A, B, 5, 10), (B, A, 5, 6), (B, C, 5, 4), (A, C, 4, 3), (C, C, 5, 12), (D, E, 5, 7)]


def worked_trips(spark):
    rows = [(f, t, float(m)) for f, t, n, m in WORKED for _ in range(n)]
    return spark.createDataFrame(rows, "from_dept long, to_dept long, duration double")


def matrix(spark, directed):
    empty = spark.createDataFrame([], "dept long, dept_name string, unit string")
    mp = MatrixPipeline(worked_trips(spark), empty, empty, directed=directed)
    return {(r["from_dept"], r["to_dept"]): r["transit_time_pred"] for r in mp.estimates.collect()}, mp


def test_worked_matrix_undirected(spark):
    got, mp = matrix(spark, directed=False)
    n = None
    expected = {
        A: [22.5, 10, 10, n, n], B: [6, 22.5, 4, n, n], C: [10, 4, 12, n, n],
        D: [n, n, n, 22.5, 7], E: [n, n, n, 7, 22.5],
    }
    for f, row in expected.items():
        for t, v in zip((A, B, C, D, E), row):
            assert got[(f, t)] == v, (f, t)
    mape = estimates.fallback_mape(mp.paths, mp.stats).first()
    assert mape["n_pairs"] == 1 and math.isclose(mape["mape"], 0.4)
    cov = pairs.pair_coverage(worked_trips(spark)).first()
    assert (cov["covered_trips"], cov["trips"]) == (25, 29)


def test_worked_matrix_directed(spark):
    got, _ = matrix(spark, directed=True)
    assert got[(A, C)] == 14
    assert got[(C, A)] is None and got[(C, B)] is None and got[(E, D)] is None


def test_components_match_reachability(spark):
    _, mp = matrix(spark, directed=False)
    comp = {r["dept"]: (r["component"], r["size"]) for r in
            graph.department_components(mp.nodes, mp.stats).collect()}
    assert comp == {A: (A, 3), B: (A, 3), C: (A, 3), D: (D, 2), E: (D, 2)}


def floyd_warshall(n, edges, directed):
    inf = math.inf
    d = [[0 if i == j else inf for j in range(n)] for i in range(n)]
    for f, t, w in edges:
        d[f][t] = min(d[f][t], w)
        if not directed:
            d[t][f] = min(d[t][f], w)
    for k, i, j in itertools.product(range(n), repeat=3):
        if d[i][k] + d[k][j] < d[i][j]:
            d[i][j] = d[i][k] + d[k][j]
    return d


@settings(max_examples=6, deadline=None)
@given(
    n=st.integers(min_value=2, max_value=6),
    raw=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(1, 50)),
                 min_size=1, max_size=12),
    directed=st.booleans(),
)
def test_paths_equal_floyd_warshall(spark, n, raw, directed):
    edges = [(f % n, t % n, float(w)) for f, t, w in raw]
    nodes = spark.createDataFrame([(100 + i, i + 1) for i in range(n)], "dept long, id long")
    e = spark.createDataFrame([(f + 1, t + 1, w) for f, t, w in edges],
                              "`from` long, `to` long, weight double")
    got = {(r["from_dept"] - 100, r["to_dept"] - 100): r["shortest_path_dept"]
           for r in graph.all_pairs_shortest_paths(nodes, e, directed).collect()}
    want = floyd_warshall(n, edges, directed)
    assert len(got) == n * n
    for i in range(n):
        for j in range(n):
            w = want[i][j]
            assert (got[(i, j)] is None) if w == math.inf else math.isclose(got[(i, j)], w)
