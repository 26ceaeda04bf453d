"""Gold tables from small silver inputs built in the test."""

import pytest
from pyspark.sql import functions as F

from cinestar.plans import gold as G

# Titles, people and codes below are made up for the tests.
TITLE_COLS = ("tconst string, titleType string, primaryTitle string, originalTitle string, isAdult int, "
              "startYear int, endYear int, runtimeMinutes int, genres string")
NAME_COLS = ("nconst string, primaryName string, birthYear int, deathYear int, primaryProfession string, "
             "knownForTitles string")


@pytest.fixture()
def titles(spark):
    rows = [("tt1", "movie", "A", "A", 0, 2000, -9999, 90, "Drama,,Short"),
            ("tt1", "movie", "B", "B", 0, 2000, -9999, 90, "Comedy"),
            ("tt2", "tvseries", "S", "S", 0, 1999, 2001, -9999, "Unknown"),
            ("tt3", "tvepisode", "E", "E", 0, 2000, -9999, 30, "Drama,Drama")]
    return spark.createDataFrame(rows, TITLE_COLS)


@pytest.fixture()
def names(spark):
    rows = [("nm1", "Ann", -9999, -9999, "actor,producer", "tt1"),
            ("nm2", "Bob", -9999, -9999, "Unknown", "tt1")]
    return spark.createDataFrame(rows, NAME_COLS)


def test_dim_genre_keeps_unknown_but_bridge_skips_it(titles, ctx):
    genres = G.dim_genre(titles, ctx)
    assert [r.GenreName for r in genres.orderBy("GenreKey").collect()] == \
        ["Comedy", "Drama", "Short", "Unknown"]
    keyed = G.title_survivors_keyed(titles)
    bridge = G.bridge_title_genre(keyed, genres, ctx)
    got = sorted((int(r.TitleKey), r.GenreOrder) for r in bridge.collect())
    # tt1's survivor is the "A" row (Drama,,Short): positions 0 and 2; tt3 lists Drama twice.
    assert got == [(1, 0), (1, 2), (3, 0), (3, 1)]


def test_bridge_title_crew_links_and_drops(spark, titles, names, ctx):
    dim_t = G.dim_title(G.title_survivors_keyed(titles), ctx)
    dim_n = G.dim_name(G.name_survivors_keyed(names), ctx)
    crew = spark.createDataFrame([("tt1", "nm1,nm9", "nm1"), ("tt9", "nm1", "Unknown")],
                                 "tconst string, directors string, writers string")
    got = sorted((int(r.CrewKey), int(r.TitleKey), int(r.NameKey))
                 for r in G.bridge_title_crew(crew, dim_t, dim_n, ctx).collect())
    assert got == [(1, 1, 1), (2, 1, 1)]


def test_bridge_akas_maps_unknown_and_former_codes(spark, titles, ctx):
    dim_t = G.dim_title(G.title_survivors_keyed(titles), ctx)
    regions = G.dim_region(spark.createDataFrame(
        [("us", "United States", "0"), ("suhh", "Soviet Union", "1")],
        "RegionCode string, RegionDescription string, IsHistorical string"), ctx)
    languages = G.dim_language(spark.createDataFrame([("en", "English")],
                                                     "LanguageCode string, LanguageDescription string"), ctx)
    akas = spark.createDataFrame(
        [("tt1", 1, "A", "US", "en", 1), ("tt1", 2, "B", "SUHH", "Unknown", 0),
         ("tt1", 3, "C", "Unknown", "EN", 0), ("tt9", 1, "X", "US", "en", 1)],
        "titleId string, ordering int, title string, region string, language string, isOriginalTitle int")
    got = sorted((r.AkasTitle, int(r.RegionKey), int(r.LanguageKey))
                 for r in G.bridge_akas(akas, dim_t, regions, languages, ctx).collect())
    assert got == [("A", 1, 1), ("B", -9999, -9999), ("C", -9999, 1)]


def test_fact_episodes_drop_unknown_series(spark, titles, ctx):
    dim_t = G.dim_title(G.title_survivors_keyed(titles), ctx)
    eps = spark.createDataFrame([("tt3", "tt2", 1, 1), ("tt3", "tt404", 1, 2), ("tt3", "tt2", 1, 1)],
                                "tconst string, parentTconst string, seasonNumber int, episodeNumber int")
    facts = G.fact_episodes(eps, dim_t, ctx).collect()
    assert sorted(int(r.EpisodeKey) for r in facts) == [1, 2]
    assert {(int(r.TitleKey), int(r.SeriesTitleKey)) for r in facts} == {(3, 2)}


def test_bridge_profession_primary_flag(names, ctx):
    profs = G.dim_profession(names, ctx)
    assert [r.Profession for r in profs.orderBy("ProfessionKey").collect()] == ["Unknown", "actor", "producer"]
    b = G.bridge_profession(G.name_survivors_keyed(names), profs, ctx)
    assert sorted((int(r.NameKey), int(r.ProfessionKey), r.IsPrimary) for r in b.collect()) == \
        [(1, 2, 1), (1, 3, 0)]


def test_dim_date_spans_known_years(spark):
    titles = spark.createDataFrame([(2000,), (-9999,), (2001,)], "ReleaseYear int")
    cal = G.dim_date(titles)
    rows = cal.orderBy("DateKey").collect()
    assert len(rows) == 366 + 365
    assert rows[0].DateKey == 20000101 and rows[-1].DateKey == 20011231
    assert rows[0].DayName == "Saturday" and rows[0].IsWeekend and rows[0].Quarter == 1


def test_hot_keys_join_apart_with_the_same_result(spark):
    from cinestar.operators.lookup import hot_keys, resolve_key, resolve_key_salted, stored_hot_keys
    # A third of the made-up credits belong to one person, 50 of them identical copies.
    credits = spark.createDataFrame([("nm1", i) for i in range(250)] + [("nm1", 7)] * 50
                                    + [(f"nm{i}", i) for i in range(2, 600)]
                                    + [("nm404", 1), (None, 2)], "nconst string, n int").repartition(4)
    names = spark.createDataFrame([(f"nm{i}", i) for i in range(1, 600)], "NCONST string, NameKey int")
    assert [r["__hot"] for r in hot_keys(credits, "nconst").collect()] == ["nm1"]
    plain = resolve_key(credits, names, "nconst", "NCONST", "NameKey")
    assert [r["__hot"] for r in stored_hot_keys(credits, "nconst").collect()] == ["nm1"]
    for hot in (None, stored_hot_keys(credits, "nconst"), credits.selectExpr("nconst as __hot").distinct()):
        salted = resolve_key_salted(credits, names, "nconst", "NCONST", "NameKey", hot=hot, salts=5)
        assert salted.columns == plain.columns
        assert sorted(salted.collect()) == sorted(plain.collect())
        assert salted.filter("nconst = 'nm1'").count() == 300


def test_lookups_leave_out_columns_that_no_table_keeps(spark, ctx):
    titles = spark.createDataFrame([("tt1", 1), ("tt2", 2)], "Tconst string, TitleKey int")
    names = spark.createDataFrame([("nm1", 1)], "NCONST string, NameKey int")
    # A made-up audit column that fails when it is read.
    audit = F.raise_error(F.lit("read")).cast("string")
    credits = spark.createDataFrame([("tt1", 1, "nm1", "actor", "Unknown", "X")],
                                    "tconst string, ordering long, nconst string, category string, job string, characters string")
    assert G.dim_principals(credits.withColumn("loaded_by", audit), titles, names, ctx).count() == 1
    episodes = spark.createDataFrame([("tt1", "tt2", 1, 1)], "tconst string, parentTconst string, seasonNumber int, episodeNumber int")
    assert G.fact_episodes(episodes.withColumn("loaded_by", audit), titles, ctx).count() == 1
