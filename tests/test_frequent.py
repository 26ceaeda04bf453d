"""Most frequent values against a full count."""

import random
from collections import Counter

import pytest

from cinestar.operators.frequent import frequent_values


@pytest.mark.parametrize("groups", [1, 7, 1 << 18])
@pytest.mark.parametrize("skew", [1, 4])
def test_equals_a_full_count(spark, groups, skew):
    """Flat and steep distributions with ties, and values that share a group or don't."""
    rng = random.Random(skew)
    values = [f"v{int(300 * rng.random() ** skew)}" for _ in range(3000)] + ["", " "] + [None] * 900
    counts = Counter(v for v in values if v is not None)
    found = frequent_values(spark.createDataFrame([(v,) for v in values], "word string"), "word", 10, groups)
    assert [(r.value, r.n) for r in found.collect()] == sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]


def test_few_values_and_an_empty_table(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "word int")
    assert [tuple(r) for r in frequent_values(df, "word").collect()] == [(2, 2), (1, 1)]
    assert frequent_values(df.limit(0), "word").collect() == []
