"""Neighbours of neighbours find what the first random cells miss."""

import numpy as np

from cinestar.llm import neighbours as N


def _recall(spark, nodes, points, rounds: int, k: int = 8) -> float:
    found = N.neighbour_graph(nodes, "<f4", k=k, rounds=rounds).collect()
    far = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    np.fill_diagonal(far, np.inf)
    true = {(a, int(b)) for a, row in enumerate(far.argsort(axis=1)[:, :k]) for b in row}
    return len(true & {(r.a, r.b) for r in found}) / len(true)


def test_rounds_improve_the_graph(spark, monkeypatch):
    monkeypatch.setattr(N, "CELL", 60)
    monkeypatch.setattr(N, "PARTITIONS", 2)
    points = np.random.default_rng(5).standard_normal((900, 8)).astype("<f4")
    nodes = spark.createDataFrame([(i, bytearray(p.tobytes())) for i, p in enumerate(points)], "node bigint, vector binary")
    assert _recall(spark, nodes, points, rounds=0) < 0.7
    assert _recall(spark, nodes, points, rounds=4) >= 0.9


def test_a_search_round_stores_once_and_finds_the_nearest(spark, monkeypatch):
    points = np.random.default_rng(6).standard_normal((30, 4)).astype("<f4")
    nodes = spark.createDataFrame([(i, bytearray(p.tobytes())) for i, p in enumerate(points)], "node bigint, vector binary")
    edges = N.neighbour_graph(nodes, "<f4", k=8).localCheckpoint()
    writes = []
    monkeypatch.setattr(N, "stored", lambda df, what: writes.append(what) or df.localCheckpoint())
    start = nodes.filter("node % 10 = 0").selectExpr("node AS query_id", "node", "vector")
    found = N.search_graph(start, nodes, edges, "<f4", kept=5).collect()
    far = np.sqrt(((points[:, None].astype(float) - points[None]) ** 2).sum(axis=2))
    assert {(r.query_id, r.node) for r in found} == {(q, int(n)) for q in (0, 10, 20) for n in far[q].argsort()[:5]}
    # The start, then a write for each of a few rounds.
    assert len(writes) <= 5
