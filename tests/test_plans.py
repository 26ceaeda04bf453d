"""Plan shapes that matter at scale, read from the physical plans of the queries."""

import pytest

from cinestar import jobs
from cinestar.operators.keys import dense_keys
from cinestar.plans.catalogue import open_catalogue

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
QUERIES = ["top_rated_movies_of_year", "top_rated_by_year_genre", "rating_trend", "crew_popularity",
           "prolific_people", "top_directors_by_genre", "episodes_per_season", "crew_of_title",
           "title_categories", "join_coverage", "gold_orphans", "profile_sources", "approx_profile_sources"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name", QUERIES)
def test_queries_run_without_python(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = _plan(jobs.titles_in_year(spark, sf))
    assert "EqualTo(startYear,2023)" in plan
    assert "originalTitle" not in plan and "runtimeMinutes" not in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf):
    plan = _plan(jobs.top_rated_by_year_genre(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_keys_use_a_single_partition_only_for_bucket_counts(spark):
    df = spark.range(0, 5000).selectExpr("cast(id % 97 as string) as k", "id")
    keyed = dense_keys(df, ["k"], "key", buckets=8)
    plan = _plan(keyed)
    assert "SinglePartition" not in plan
    assert keyed.count() == 5000


def test_gold_reads_are_column_pruned(spark, sf):
    cat = open_catalogue(spark, sf)
    plan = _plan(cat.gold("dim_principals").select("Category"))
    assert "Characters" not in plan and "Job" not in plan


def test_bucketed_gold_tables_join_without_a_shuffle(spark, sf):
    from cinestar.plans.publish import bucketed_layout
    cat = open_catalogue(spark, sf)
    out = {r.table_name: r.row_count for r in bucketed_layout(cat, "gold_bucketed_test").collect()}
    assert out["dim_principals"] == cat.gold("dim_principals").count()
    # Each bucket is written by one task.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(spark.table("gold_bucketed_test.gold_dim_principals").inputFiles()) <= buckets
    joined = (spark.table("gold_bucketed_test.gold_dim_principals")
              .join(spark.table("gold_bucketed_test.gold_dim_title"), "TitleKey")
              .groupBy("Tconst").count())
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning(TitleKey" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)
