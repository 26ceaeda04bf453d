"""Code-list queries against a brute-force HTML parse, and the queries built on the lists against SQL."""

import pytest

from cinestar import jobs
from cinestar.plans.catalogue import LANGUAGE_PAGE_URL, REGION_PAGE_URL
from cinestar.plans.reference_sql import with_layers
from tests import html_codes
from tests.test_reference_sql import _key, _norm


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def pages(con):
    return dict(con.sql("SELECT url, html FROM code_pages").fetchall())


@pytest.fixture(scope="module")
def con(sf):
    import duckdb
    from cinestar.plans.model import SOURCES
    c = duckdb.connect()
    for name in list(SOURCES) + ["code_pages"]:
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf}/{name}.parquet')")
    return c


@pytest.fixture(scope="module")
def code_con(con, pages):
    langs = html_codes.language_codes(pages[LANGUAGE_PAGE_URL])
    regions = html_codes.region_codes(pages[REGION_PAGE_URL])
    con.execute("CREATE TABLE ref_language_codes (LanguageCode VARCHAR, LanguageDescription VARCHAR)")
    con.executemany("INSERT INTO ref_language_codes VALUES (?, ?)", list(langs.items()))
    con.execute("CREATE TABLE ref_region_codes (RegionCode VARCHAR, RegionDescription VARCHAR, IsHistorical VARCHAR)")
    con.executemany("INSERT INTO ref_region_codes VALUES (?, ?, ?)", [(k, *v) for k, v in regions.items()])
    return con


def test_language_codes_match_parser(spark, sf, pages):
    got = {r.LanguageCode: r.LanguageDescription for r in jobs.codes_from_language_page(spark, sf).collect()}
    assert got == html_codes.language_codes(pages[LANGUAGE_PAGE_URL])


def test_region_codes_match_parser(spark, sf, pages):
    got = {r.RegionCode: (r.RegionDescription, r.IsHistorical) for r in jobs.codes_from_region_page(spark, sf).collect()}
    assert got == html_codes.region_codes(pages[REGION_PAGE_URL])


# Code dimensions and the localised-title bridge over the parsed lists.
_DIMS = (
    "dim_region AS (SELECT CAST(row_number() OVER (ORDER BY RegionCode, RegionDescription) AS DECIMAL(10,0)) "
    "AS RegionKey, RegionCode, RegionDescription FROM (SELECT DISTINCT RegionCode, RegionDescription "
    "FROM ref_region_codes WHERE IsHistorical = '0' AND trim(RegionCode) <> '' AND trim(RegionDescription) <> '') "
    "UNION ALL SELECT -9999, 'Unknown', 'Unknown'), "
    "dim_language AS (SELECT CAST(row_number() OVER (ORDER BY LanguageCode, LanguageDescription) AS DECIMAL(10,0)) "
    "AS LanguageKey, LanguageCode, LanguageDescription FROM (SELECT DISTINCT LanguageCode, LanguageDescription "
    "FROM ref_language_codes WHERE trim(LanguageCode) <> '' AND trim(LanguageDescription) <> '') "
    "UNION ALL SELECT -9999, 'Unknown', 'Unknown'), "
    "bridge_akas AS (SELECT CAST(row_number() OVER (ORDER BY t.TitleKey, coalesce(r.RegionKey, -9999), "
    "coalesce(l.LanguageKey, -9999), a.ordering NULLS FIRST, "
    "a.title, a.isOriginalTitle) AS DECIMAL(10,0)) AS TitleAkasKey, t.TitleKey, "
    "coalesce(r.RegionKey, -9999) AS RegionKey, coalesce(l.LanguageKey, -9999) AS LanguageKey, "
    "a.title AS AkasTitle, a.isOriginalTitle AS IsOriginalTitle FROM s_title_akas a "
    "JOIN dim_title t ON t.Tconst = a.titleId "
    "LEFT JOIN (SELECT * FROM dim_region WHERE RegionKey <> -9999) r ON lower(r.RegionCode) = lower(a.region) "
    "LEFT JOIN (SELECT * FROM dim_language WHERE LanguageKey <> -9999) l ON lower(l.LanguageCode) = lower(a.language))")


def _sql(body: str) -> str:
    base = with_layers(["s:title_akas", "dim_title"], "SELECT 1")
    return base[: base.rindex("SELECT 1")].rstrip() + ",\n" + _DIMS + "\n" + body


AKAS_QUERIES = {
    "gold_dim_region": "SELECT RegionKey, RegionCode, RegionDescription FROM dim_region",
    "gold_dim_language": "SELECT LanguageKey, LanguageCode, LanguageDescription FROM dim_language",
    "gold_bridge_akas": "SELECT * FROM bridge_akas",
    "title_regions": "SELECT DISTINCT t.Tconst, r.RegionCode, r.RegionDescription FROM bridge_akas b "
                     "JOIN dim_title t USING (TitleKey) JOIN dim_region r USING (RegionKey) WHERE b.RegionKey <> -9999",
    "title_languages": "SELECT DISTINCT t.Tconst, l.LanguageCode, l.LanguageDescription FROM bridge_akas b "
                       "JOIN dim_title t USING (TitleKey) JOIN dim_language l USING (LanguageKey) "
                       "WHERE b.LanguageKey <> -9999",
    "regional_releases": "SELECT r.RegionCode, r.RegionDescription, count(DISTINCT b.TitleKey) AS title_count "
                         "FROM bridge_akas b JOIN dim_region r USING (RegionKey) WHERE b.RegionKey <> -9999 GROUP BY ALL",
    "language_coverage": "SELECT l.LanguageCode, l.LanguageDescription, count(DISTINCT b.TitleKey) AS title_count "
                         "FROM bridge_akas b JOIN dim_language l USING (LanguageKey) WHERE b.LanguageKey <> -9999 "
                         "GROUP BY ALL",
}


@pytest.mark.parametrize("name", sorted(AKAS_QUERIES))
def test_akas_queries_match_sql(spark, sf, code_con, name):
    rel = code_con.sql(_sql(AKAS_QUERIES[name]))
    df = getattr(jobs, name)(spark, sf).select(*rel.columns)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert got == want
