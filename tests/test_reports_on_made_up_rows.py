"""Dropped rows, reporting views, the published catalog and credit reports with known answers, on rows made up for the test."""

import datetime as dt

import pytest
from cinestar.plans import analytics as A
from cinestar.plans import publish
from cinestar.plans import quality as Q
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.model import GOLD_TABLES, SOURCES
from cinestar.sources.export import declared_schema


@pytest.fixture()
def cat(spark):
    cat = Catalogue(spark, "made-up")
    cat.set_gold("dim_title", spark.createDataFrame(
        [(1, "tt1", "One", True), (2, "tt2", "Two", True), (3, "tt1", "Old", False)], "TitleKey int, Tconst string, PrimaryTitle string, IsCurrent boolean"))
    cat.set_gold("dim_name", spark.createDataFrame([(1, "nm1", "Ann"), (2, "nm2", "Bo")], "NameKey int, NCONST string, PrimaryName string"))
    return cat


def test_every_dropped_row_is_reported_with_its_reference(spark, cat):
    silver = {
        # The second row lacks both references, the third is there twice.
        "title_principals": ([("tt1", "nm1"), ("tt8", "nm8"), ("tt2", "nm9"), ("tt2", "nm9")], "tconst string, nconst string"),
        "title_ratings": ([("tt1",), ("tt7",), ("TT1",)], "tconst string"),
        "title_episode": ([("tt1", "tt2"), ("tt1", "tt6"), ("tt5", "tt6")], "tconst string, parentTconst string"),
        "title_akas": ([("tt2",), ("tt4",)], "titleId string"),
        # A title without crew is not dropped from anything.
        "title_crew": ([("tt1", "nm1,nm7", None), ("tt3", None, "nm2"), ("tt0", None, None)], "tconst string, directors string, writers string")}
    for name, (rows, schema) in silver.items():
        cat.set_silver(name, spark.createDataFrame(rows, schema))
    got = sorted((r.gold_table, r.source_key, r.reference_column, r.reference_value) for r in Q.gold_orphans(cat).collect())
    assert got == sorted([
        ("DIM_PRINCIPALS", "tt8", "tconst", "tt8"), ("DIM_PRINCIPALS", "tt8", "nconst", "nm8"),
        ("DIM_PRINCIPALS", "tt2", "nconst", "nm9"), ("DIM_PRINCIPALS", "tt2", "nconst", "nm9"),
        ("FACT_TITLE_RATINGS", "tt7", "tconst", "tt7"), ("FACT_TITLE_RATINGS", "TT1", "tconst", "TT1"),
        ("FACT_EPISODES", "tt1", "parentTconst", "tt6"), ("FACT_EPISODES", "tt5", "tconst", "tt5"), ("FACT_EPISODES", "tt5", "parentTconst", "tt6"),
        ("BRIDGE_AKAS", "tt4", "titleId", "tt4"), ("BRIDGE_TITLE_CREW", "tt3", "tconst", "tt3"), ("BRIDGE_TITLE_CREW", "tt1", "directors", "nm7")])


def test_credit_reports_count_each_title_once(spark, cat):
    # The last credit belongs to an expired version of a title.
    cat.set_gold("dim_principals", spark.createDataFrame(
        [(1, 1, "actor", "Unknown", "Cook"), (1, 1, "writer", "script", "Unknown"), (1, 2, "actor", "Unknown", "Cook"), (2, 2, "actor", "script", "Spy"),
         (3, 1, "actor", "script", "Spy")], "TitleKey int, NameKey int, Category string, Job string, Characters string"))
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(A.title_categories(cat)) == [("tt1", "actor", 2), ("tt1", "writer", 1), ("tt2", "actor", 1)]
    assert rows(A.title_jobs(cat)) == [("tt1", "script"), ("tt2", "script")]
    assert rows(A.title_characters(cat)) == [("tt1", "Cook"), ("tt2", "Spy")]
    diversity = A.crew_diversity(cat)
    assert rows(diversity) == [("tt1", 2, 2), ("tt2", 1, 1)]
    # Credits are aggregated below the join with the titles.
    plan = A.title_jobs(cat)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_a_person_on_most_titles_is_spread_over_tasks(spark, cat):
    links = [(1, 1, 1)] * 300 + [(2, 1, 2), (2, 2, 1), (2, 9, 1)]
    cat.set_gold("bridge_title_crew", spark.createDataFrame(links, "TitleKey int, NameKey int, CrewKey int"))
    crew = A.crew_of_title(cat)
    got = [tuple(r) for r in crew.collect()]
    assert got == [("tt1", "One", "Ann", "director")] * 300 + [("tt2", "Two", "Bo", "director"), ("tt2", "Two", "Ann", "writer")]
    assert "__rsalt" in crew._jdf.queryExecution().optimizedPlan().toString()


def test_reporting_views_cut_timestamps_to_milliseconds(spark):
    cat = Catalogue(spark, "made-up")
    for t in GOLD_TABLES:
        cat.set_gold(t.name, spark.createDataFrame([], declared_schema(spark, t)))
    cat.set_gold("dim_title", spark.createDataFrame([(1, dt.datetime(2026, 1, 5, 7, 8, 9, 123987)), (2, None)], "TitleKey int, load_timestamp timestamp"))
    old = spark.conf.get("spark.sql.session.timeZone")
    view = publish.serving_views(cat, "made_up_")
    assert dict(view.dtypes) == {"TitleKey": "int", "load_timestamp": "timestamp_ntz"}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The wall clock of UTC, whatever the session's time zone is.
        got = {r.TitleKey: r.t for r in spark.sql("SELECT TitleKey, CAST(load_timestamp AS STRING) AS t FROM made_up_dim_title").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[2] is None and got[1].endswith("08:09.123")
    assert spark.table("made_up_fact_episodes").count() == 0
