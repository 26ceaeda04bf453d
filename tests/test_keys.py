"""Gapless surrogate keys and survivor selection against brute-force versions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinestar.operators.keys import dense_keys, survivors


def _rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        a = rnd.choice([None, "tt1", "tt2", "tt10", "tt2380709", "tt23807088"])
        b = rnd.choice([None, 0, 1, 2, 3])
        out.append((a, b, f"v{rnd.randint(0, 5)}"))
    # Repeated whole rows and one hot key.
    out += [("tt1", 1, "v1")] * 25
    return out


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_dense_keys_match_global_row_number(spark, buckets):
    df = spark.createDataFrame(_rows(300), "a string, b int, c string")
    got = dense_keys(df, ["a", "b"], "k", buckets=buckets)
    want = df.withColumn("k", F.row_number().over(Window.orderBy("a", "b", "c")).cast("decimal(10,0)"))
    assert got.columns[0] == "k"
    assert sorted(got.collect()) == sorted(want.select("k", "a", "b", "c").collect())
    keys = [r.k for r in got.select("k").collect()]
    assert sorted(keys) == list(range(1, 326))


def test_dense_keys_order_strings_in_binary_order(spark):
    df = spark.createDataFrame([("tt2380709",), ("tt23807088",)], "t string")
    got = {r.t: int(r.k) for r in dense_keys(df, ["t"], "k").collect()}
    assert got == {"tt23807088": 1, "tt2380709": 2}


def test_dense_keys_empty(spark):
    df = spark.createDataFrame([], "t string")
    assert dense_keys(df, ["t"], "k").count() == 0


def test_survivors_pick_first_in_order(spark):
    df = spark.createDataFrame(
        [("k1", "b", 2), ("k1", "a", 9), ("k1", None, 5), ("k2", "z", 1), ("k2", "z", 0)] + [("hot", "x", 1)] * 50,
        "key string, name string, n int")
    got = {r.key: (r.name, r.n) for r in survivors(df, "key", ["name", "n"]).collect()}
    assert got == {"k1": (None, 5), "k2": ("z", 0), "hot": ("x", 1)}


def test_copies_of_one_row_spread_over_buckets(spark):
    # A third of the rows are copies of one row.
    df = spark.createDataFrame([("hot", 1)] * 600 + [(f"k{i:04d}", i) for i in range(1200)], "a string, b int")
    from cinestar.context import new_scratch_dir
    path = new_scratch_dir(spark, "test-keys")
    keyed = dense_keys(df, ["a"], "k", buckets=8, stage_dir=path)
    per_bucket = spark.read.parquet(f"{path}/_keyed").groupBy("__bucket").count().collect()
    assert len(per_bucket) > 1 and max(r["count"] for r in per_bucket) < 600
    assert sorted(int(r.k) for r in keyed.select("k").collect()) == list(range(1, 1801))
    hot = sorted(int(r.k) for r in keyed.filter("a = 'hot'").collect())
    assert hot == list(range(1, 601))
