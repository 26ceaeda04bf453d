"""Column and list profiles against brute-force pandas versions."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinestar.operators import profile as P

ROWS = [("a", "x,y"), ("a", " none "), (None, ""), ("b", "x,,y"), (" ", None), ("\\N", "Z,x")]


def test_profile_columns_match_pandas(spark):
    df = spark.createDataFrame(ROWS, "c1 string, c2 string")
    got = {r.column_name: r for r in P.profile_columns(P.value_counts(df, "t")).collect()}
    pdf = pd.DataFrame(ROWS, columns=["c1", "c2"])
    for c in ["c1", "c2"]:
        s = pdf[c]
        r = got[c]
        assert r.total_rows == len(s)
        assert r.null_count == s.isna().sum()
        assert r.unique_count == s.dropna().nunique()
        assert r.empty_string_count == (s.dropna().str.strip(" ") == "").sum()
        assert r.none_literal_count == (s.dropna().str.strip(" ").str.lower() == "none").sum()
        assert r.null_pct == round(100 * s.isna().sum() / len(s), 2)


def test_profile_list_column(spark):
    df = spark.createDataFrame(ROWS, "c1 string, c2 string")
    r = P.profile_list(df, "t", "c2").first()
    assert (r.min_items, r.max_items) == (1, 3)
    assert r.distinct_items == 4  # x, y, ' none ', Z
    assert r.top_items == ["x", "y", " none ", "Z"][:2] + sorted([" none ", "Z"])
    empty = P.profile_list(df.filter("c2 is null"), "t", "c2").first()
    assert empty.min_items is None and empty.top_items == []


def test_sample_values_smallest_first(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "a", None, "B", "c", "d", "e", "f"]], "v string")
    got = [r.value for r in P.sample_values(df, "t", 5).orderBy("sample_rank").collect()]
    assert got == ["B", "a", "b", "c", "d"]


def test_sample_values_leave_larger_values_out_early(spark):
    df = spark.range(0, 20_000).selectExpr("cast(id as string) as many", "cast(id % 3 as string) as few", "cast(null as string) as none", "id as number")
    bounds = P.smallest_value_bounds(df, 5)
    assert sum(v <= bounds[0] for v in map(str, range(20_000))) < 2000
    assert bounds[2] is None
    got = {}
    for r in P.sample_values(df, "t", 5).orderBy("sample_rank").collect():
        got.setdefault(r.column_name, []).append(r.value)
    smallest = sorted(map(str, range(20_000)))[:5]
    assert got == {"many": smallest, "few": ["0", "1", "2"], "number": smallest}


def test_side_by_side_joins_one_row_results_without_a_join(spark):
    from cinestar.operators.profile import side_by_side
    a = spark.range(10).agg(F.count(F.lit(1)).alias("n"))
    b = spark.range(10).agg(F.max("id").alias("hi"), F.min("id").alias("lo"))
    got = side_by_side(a, b)
    assert got.columns == ["n", "hi", "lo"]
    assert [tuple(r) for r in got.collect()] == [(10, 9, 0)]
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    with pytest.raises(Exception, match="(?i)more than one row"):
        side_by_side(a, spark.range(2).withColumnRenamed("id", "x")).collect()


def test_approx_profile_within_five_percent_of_exact(spark, data_dir):
    from cinestar.plans.model import SOURCES
    from cinestar.sources.raw import read_source
    src = f"{data_dir}/sf0.01"
    for name in ["title_principals", "name_basics"]:
        df = read_source(spark, src, name, SOURCES.get(name), "parquet")
        pdf = df.toPandas()
        got = {r.column_name: r for r in P.approx_profile(P.melt(df, name)).collect()}
        assert set(got) == set(pdf.columns)
        for c in pdf.columns:
            exact = pdf[c].dropna().nunique()
            r = got[c]
            assert r.dataset == name and r.total_rows == len(pdf)
            assert r.null_count == pdf[c].isna().sum()
            assert abs(r.approx_unique_count - exact) <= 0.05 * exact, (name, c)
