"""Graph algorithms against brute-force versions; sampling independent of partitioning."""

from __future__ import annotations

import os

import numpy as np

from chirpline.operators import graph as G
from chirpline.plans import archive_reports as AR

# A small weighted graph made up for the test, with a dangling node (e) and a separate pair.
EDGES = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0), ("c", "e", 1.0),
         ("x", "y", 1.0)]


def _dense_pagerank(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, t, w in edges:
        out[idx[s]] += w
        m[idx[t], idx[s]] += w
    pr = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = pr[out == 0].sum()
        contrib = m @ np.divide(pr, out, out=np.zeros(n), where=out > 0)
        pr = (1 - d) / n + d * (contrib + dangling / n)
    return dict(zip(nodes, pr))


def test_pagerank_matches_dense_solution(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string, weight double")
    got = {r.node: r.rank for r in G.pagerank(df).collect()}
    want = _dense_pagerank(EDGES)
    assert set(got) == set(want)
    for node, rank in want.items():
        assert abs(got[node] - rank) <= 1e-6 * rank
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    links = spark.createDataFrame([(s, t) for s, t, _ in EDGES] + [("z", "z")], "a string, b string")
    nodes = links.selectExpr("a as node").union(links.selectExpr("b as node"))
    got = {r.node: (r.label, r.size) for r in G.with_component_size(G.connected_components(nodes, links)).collect()}
    assert got["e"] == ("a", 5) and got["d"] == ("a", 5)
    assert got["y"] == ("x", 2)
    assert got["z"] == ("z", 1)


def test_sample_does_not_depend_on_partitioning(spark, sf001):
    first = {(r.source_file, r.line_no) for r in AR.sample_archive_lines(spark, sf001, seed=7).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        second = {(r.source_file, r.line_no) for r in AR.sample_archive_lines(spark, sf001, seed=7).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    n = spark.read.parquet(os.path.join(sf001, "archive_lines.parquet")).count()
    assert first == second
    assert abs(len(first) - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1
