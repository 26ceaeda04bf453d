"""Gold-level checks and summaries against pandas versions computed from the same gold tables, at sf0.01."""

import math

import pytest
from pyspark.sql import functions as F

from cinestar import jobs
from cinestar.plans.catalogue import open_catalogue

UNKNOWN = -9999


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def gold(spark, sf):
    cat = open_catalogue(spark, sf)
    # Only the needed columns: pandas timestamps cannot hold the open end date 9999-12-31.
    return lambda name, *cols: cat.gold(name).select(*cols).toPandas()


def _pct(part, whole):
    return None if whole == 0 else round(100.0 * part / whole + 1e-12, 2)


def test_sentinel_rates_match_pandas(spark, sf, gold):
    columns = [("dim_title", "ReleaseYear", UNKNOWN), ("dim_title", "EndYear", UNKNOWN),
               ("dim_title", "RuntimeMinutes", UNKNOWN), ("dim_name", "BirthYear", UNKNOWN),
               ("dim_name", "DeathYear", UNKNOWN), ("fact_episodes", "SeasonNumber", UNKNOWN),
               ("fact_episodes", "EpisodeNumber", UNKNOWN), ("bridge_akas", "RegionKey", UNKNOWN),
               ("bridge_akas", "LanguageKey", UNKNOWN), ("dim_principals", "Job", "Unknown"),
               ("dim_principals", "Characters", "Unknown")]
    got = {(r.table_name, r.column_name): r for r in jobs.sentinel_rates(spark, sf).collect()}
    assert len(got) == len(columns)
    for table, column, sentinel in columns:
        df = gold(table, column)
        hits = int((df[column] == sentinel).sum())
        r = got[(table.upper(), column)]
        assert (r.sentinel, r.total_rows, r.sentinel_rows) == (str(sentinel), len(df), hits)
        assert r.sentinel_pct == pytest.approx(_pct(hits, len(df)))
        assert r.suspect == (column in ("RegionKey", "LanguageKey") and _pct(hits, len(df)) >= 50)


def test_bridge_conditional_counts_match_pandas(spark, sf, gold):
    prof, crew = gold("bridge_profession", "IsPrimary"), gold("bridge_title_crew", "CrewKey")
    akas = gold("bridge_akas", "RegionKey", "LanguageKey")
    want = dict(primary_professions=(prof.IsPrimary == 1).sum(), secondary_professions=(prof.IsPrimary == 0).sum(),
                director_links=(crew.CrewKey == 1).sum(), writer_links=(crew.CrewKey == 2).sum(),
                matched_regions=(akas.RegionKey != UNKNOWN).sum(), unknown_regions=(akas.RegionKey == UNKNOWN).sum(),
                matched_languages=(akas.LanguageKey != UNKNOWN).sum(),
                unknown_languages=(akas.LanguageKey == UNKNOWN).sum())
    [row] = jobs.bridge_conditional_counts(spark, sf).collect()
    assert row.asDict() == {k: int(v) for k, v in want.items()}


def test_dimension_member_checks_match_pandas(spark, sf, gold):
    titles = gold("dim_title", "Tconst", "IsCurrent", F.col("EndDate").cast("string").alias("EndDate"))
    current = titles[titles.IsCurrent]
    want = {"region_unknown_members": (int((gold("dim_region", "RegionKey").RegionKey == UNKNOWN).sum()), 1),
            "language_unknown_members": (int((gold("dim_language", "LanguageKey").LanguageKey == UNKNOWN).sum()), 1),
            "title_expired_rows": (int((~titles.IsCurrent | (titles.EndDate != "9999-12-31 00:00:00")).sum()), 0),
            "title_current_per_tconst": (int((current.groupby("Tconst").size() > 1).sum()), 0)}
    got = {r.check_name: (r.observed, r.passed) for r in jobs.dimension_member_checks(spark, sf).collect()}
    assert got == {k: (n, n == ok) for k, (n, ok) in want.items()}


def test_approx_rating_quantiles_within_rank_error(spark, sf, gold):
    facts = gold("fact_title_ratings", "TitleKey", "AverageRating", "NumVotes")
    facts = facts[facts.AverageRating.notna()].copy()
    facts["rating"] = facts.AverageRating.astype(float).round(1)
    best = (facts.sort_values(["TitleKey", "NumVotes", "rating"], ascending=[True, False, False])
            .drop_duplicates("TitleKey"))
    titles = gold("dim_title", "TitleKey", "ReleaseYear")
    rated = best.merge(titles, on="TitleKey")
    rated = rated[rated.ReleaseYear != UNKNOWN]
    per_year = {y: sorted(g.rating.tolist()) for y, g in rated.groupby("ReleaseYear")}
    got = jobs.approx_rating_quantiles(spark, sf).collect()
    assert {r.ReleaseYear for r in got} == set(per_year)
    for r in got:
        values = per_year[r.ReleaseYear]
        n = len(values)
        assert r.rated_titles == n
        for q, v in ((0.5, r.approx_median), (0.9, r.approx_p90)):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks, (r.ReleaseYear, q, v)
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n), (r.ReleaseYear, q, v)


def test_contract_violations_match_pandas_with_seeded_defects(spark, sf):
    from cinestar.plans import quality as Q
    cat = open_catalogue(spark, sf)
    tables = cat.all_gold()
    genre = tables["dim_genre"]
    # Made-up defects: a NULL key and a genre name one character over its limit.
    bad = spark.createDataFrame([(None, "x" * 101)], "GenreKey decimal(10,0), GenreName string")
    tables["dim_genre"] = genre.unionByName(bad, allowMissingColumns=True)
    got = {(r.table_name, r.column_name, r.rule): (r.limit_value, r.violations)
           for r in Q.contract_violations(tables).collect()}
    assert len(got) == len(Q.contract_rules())
    for table, col, rule, limit in Q.contract_rules():
        values = tables[table].select(col).toPandas()[col]
        n = int(values.isna().sum()) if rule == "not_null" else int((values.dropna().str.len() > limit).sum())
        assert got[(table.upper(), col, rule)] == (limit, n), (table, col, rule)
    assert got[("DIM_GENRE", "GenreKey", "not_null")][1] == 1
    assert got[("DIM_GENRE", "GenreName", "max_length")][1] == 1


def test_sampled_profile_samples_only_large_sources(spark, sf):
    from cinestar.plans import profiling
    cat = open_catalogue(spark, sf)
    sizes = {s: cat.raw(s).count() for s in ["title_ratings", "title_principals"]}
    small, large = sorted(sizes, key=sizes.get)
    threshold, rows = sizes[small], 2000
    first = profiling.sampled_profile(cat, threshold=threshold, rows=rows, seed=42).collect()
    again = profiling.sampled_profile(cat, threshold=threshold, rows=rows, seed=42).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    for r in first:
        assert r.source_rows == cat.raw(r.dataset).count()
        if r.source_rows > threshold:
            want = min(rows, r.source_rows)
            assert r.sampled and abs(r.profiled_rows - want) <= 5 * want ** 0.5
        else:
            assert not r.sampled and r.profiled_rows == r.source_rows
    assert {r.dataset for r in first if r.sampled} >= {large}
    assert {r.dataset for r in first if not r.sampled} >= {small}
