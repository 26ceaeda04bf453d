"""The mix against targets found by another method."""

import random

import pytest

from cinestar.llm.mixing import mix


def _level(sizes: dict, weights: dict) -> dict:
    """Targets as water poured over all sources: each rises with its weight until it is full at three times its size."""
    low, high = 0.0, 3.0 * sum(sizes.values())
    for _ in range(200):
        level = (low + high) / 2
        full = sum(min(3 * n, level * weights[s]) for s, n in sizes.items())
        low, high = (level, high) if full < sum(sizes.values()) else (low, level)
    return {s: min(3 * n, high * weights[s]) for s, n in sizes.items()}


def test_each_source_takes_its_target(spark):
    rng = random.Random(4)
    # Made-up texts: "a" and "b" are too small for their weights, so their excess goes to the others.
    docs = [(s, rng.choice([1, 1, 2, 5, 9, 30])) for s, n in (("a", 12), ("b", 9), ("c", 300), ("d", 150), (None, 60)) for _ in range(n)]
    rows = spark.createDataFrame([(i, s, " ".join(["word"] * n)) for i, (s, n) in enumerate(docs)], "doc_id bigint, source string, text string")
    sizes = {s: sum(n for t, n in docs if t == s) for s in ("a", "b", "c", "d", None)}
    targets = _level(sizes, {"a": 5, "b": 2, "c": 1, "d": 5, None: 2})
    assert any(t == 3 * sizes[s] for s, t in targets.items())
    taken = dict.fromkeys(sizes, 0)
    for r in mix(rows).collect():
        source, n = docs[r.doc_id]
        assert (r.size, r.source_size) == (n, sizes[source]) and r.taken <= 3 * n and r.taken % n == 0
        assert r.target == pytest.approx(targets[source], rel=1e-6)
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
