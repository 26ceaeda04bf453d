"""Checks pass on clean inputs and fail on seeded defects."""

import pytest
from pyspark.sql import functions as F

from cinestar.operators.profile import profile_key
from cinestar.plans import quality as Q


def test_write_band_halts_on_empty_table():
    assert Q.write_band("dim_crew", 2)[-1] == "PASS"
    assert Q.write_band("dim_genre", 40)[-1] == "FAIL"
    with pytest.raises(Q.CheckFailed):
        Q.write_band("dim_title", 0)


def test_profile_key_counts_duplicates_both_ways(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    r = profile_key(df, "t", ["k"]).first()
    assert (r.total_rows, r.null_key_rows, r.duplicated_keys, r.surplus_rows, r.is_valid) == (6, 2, 2, 3, False)


def test_code_list_checks_fail_on_defects(spark):
    langs = spark.createDataFrame([(f"l{i}", "x") for i in range(160)], "LanguageCode string, LanguageDescription string")
    regions = spark.createDataFrame([(f"r{i}", "x", "1" if i < 5 else "0") for i in range(210)],
                                    "RegionCode string, RegionDescription string, IsHistorical string")
    assert Q.code_list_checks(langs, regions).filter(~F.col("passed")).count() == 0
    with pytest.raises(Q.CheckFailed):
        Q.code_list_checks(langs.limit(10), regions)


def test_row_count_checks(spark):
    gold = {"dim_crew": spark.range(2), "dim_genre": spark.range(3)}
    got = {r.table_name: r.matches for r in Q.row_count_checks(gold, {"dim_crew": 2, "dim_genre": 4}).collect()}
    assert got == {"DIM_CREW": True, "DIM_GENRE": False}


def test_orphans_with_a_hot_key_match_plain_anti_join(spark):
    from cinestar.operators.lookup import orphans
    # A third of the made-up child rows share one key, which has no parent.
    child = spark.createDataFrame([("k0",)] * 300 + [(f"k{i}",) for i in range(1, 600)] + [(None,)], "k string")
    parent = spark.createDataFrame([(f"k{i}",) for i in range(1, 500)], "k string")
    want = child.join(parent.withColumnRenamed("k", "p"), child["k"] == F.col("p"), "left_anti")
    for bound in (100_000, 5):  # broadcast orphan keys, and the shuffle semi-join beyond the bound
        got = orphans(child, parent, "k", "k", max_broadcast=bound)
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
        assert got.filter("k = 'k0'").count() == 300 and got.filter("k is null").count() == 1


def test_orphan_count_matches_row_level_anti_join(spark):
    from cinestar.operators.lookup import key_coverage
    # Made-up keys: a third of the rows share one orphan key, plus NULLs and repeats.
    child = spark.createDataFrame([("k0",)] * 300 + [(f"k{i}",) for i in range(1, 600)] + [("k1",)] * 5
                                  + [(None,)] * 3, "k string")
    parent = spark.createDataFrame([(f"k{i}",) for i in range(1, 500)] + [(None,)], "k string")
    want = child.join(parent.withColumnRenamed("k", "p"), child["k"] == F.col("p"), "left_anti").count()
    assert key_coverage({"child": child.select("k")}, parent.select("k")).collect()[0].orphan_rows == want == 300 + 100 + 3
    empty = child.limit(0)
    assert key_coverage({"child": empty.select("k")}, parent.select("k")).collect()[0].orphan_rows == 0


def test_key_coverage_of_several_children(spark):
    from cinestar.operators.lookup import key_coverage
    def keys(*values):
        return spark.createDataFrame([(v,) for v in values], "k int")
    found = key_coverage({"a": keys(1, 1, 2, 9, None), "b": keys(3, 3, 3), "none": keys()}, keys(1, 2, 2, 3, None, None))
    assert [tuple(r) for r in found.collect()] == [("a", 2, 3, 3, 2, 2, 2), ("b", 0, 1, 3, 1, 3, 1), ("none", 0, 0, 3, 0, None, None)]
