"""Hard negatives against a full comparison of made-up vectors, and the curve that orders them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinestar.llm.hard_negatives import hard_negatives, hilbert_keys, products


def brute(rows, every):
    x = {i: (label, np.floor(np.array(v, np.float64) * 256).astype(np.int64)) for i, label, v in rows}
    out = []
    for a in (i for i in x if i % every == 0):
        scored = sorted((-int(x[a][1] @ v), i, label) for i, (label, v) in x.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == x[a][0]][:5]:
            fits = [s for s in scored if s[2] != x[a][0] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once, block", [(8192, 1024), (9, 32)])
def test_equals_a_full_comparison(spark, at_once, block):
    random = np.random.default_rng(3)
    middle = random.standard_normal((4, 8))
    rows = [(i, int(random.integers(0, 5)), (middle[i % 4] + 0.4 * random.standard_normal(8)).round(2).tolist()) for i in range(700)]
    rows[200:260] = [(i, i % 3, rows[200][2]) for i in range(200, 260)]  # many equal vectors
    odd = [(900, None, [1.0] * 8), (910, 1, None), (920, 1, [None] * 8), (930, 1, [float("inf")] * 8), (940, 1, [float("nan")] * 8)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id bigint, label int, embedding array<double>, rank int")
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, at_once=at_once, block=block)
    assert sorted(map(tuple, got.collect())) == brute(rows, 10)


def test_few_rows_repeated_ids_and_an_empty_table(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0]), (2, 2, [0.9, 5.0]), (2, 3, [9.0, 9.0]), (3, 2, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>")
    assert [tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
    assert hard_negatives(df, F.col("vec_id") == 7).count() == hard_negatives(df.filter("vec_id > 7"), F.lit(True)).count() == 0


def test_the_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), axis=-1).reshape(-1, dims)
        keys = hilbert_keys(cells, bits)
        walk = cells[sorted(range(len(keys)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_products_stay_exact_for_large_components():
    a, b = np.array([[(1 << 26) - 1, 3]]), np.array([[(1 << 26) - 1, 5]])
    assert products(a, b)[0, 0] == ((1 << 26) - 1) ** 2 + 15 and products(a * 1000, b)[0, 0] == 1000 * (((1 << 26) - 1) ** 2 + 15)
